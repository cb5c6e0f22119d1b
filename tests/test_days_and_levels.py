"""Journeys, rankings under resampling, change points and redeliveries, against plain loops on small tables."""

from __future__ import annotations

import datetime
import itertools
import random

import numpy as np

from contrail.operators import certainty, timetable
from contrail.plans import rollups
from contrail.schema import FLIGHT_FIELDS
from contrail.sources.deliveries import delivery_differences


def _flights(spark, rows):
    """Flight rows made up for the test: all fields as text, those not named are null."""
    fields = [*FLIGHT_FIELDS, "source_file"]
    made = [tuple(row.get(f) for f in fields) for row in rows]
    table = spark.createDataFrame(made, ", ".join(f"{f} string" for f in fields))
    return table.selectExpr("*", "CAST('2008-05-01' AS TIMESTAMP_NTZ) AS ingested_at")


def _hhmm(minute):
    return str(minute // 60 * 100 + minute % 60)


def test_earliest_arrivals_equal_exhaustive_search(spark):
    rng, rows, plain = random.Random(5), [], []
    for day, _ in itertools.product((1, 2), range(60)):
        origin, dest = rng.sample("ABCDEFG", 2) if rng.random() < 0.7 else ("A", rng.choice("BCD"))
        leaves, lasts, zone = rng.randrange(0, 1440), rng.randrange(40, 400), rng.choice((-60, 0, 60))
        arrives = leaves + lasts + zone
        rows.append({
            "Year": "2001", "Month": "1", "DayofMonth": str(day), "Origin": origin, "Dest": dest, "CRSDepTime": _hhmm(leaves),
            "CRSArrTime": _hhmm(arrives % 1440), "CRSElapsedTime": str(lasts),
        })
        plain.append((day, origin, dest, leaves, arrives))
    rows += [{"Year": "Year"}, {**rows[0], "CRSElapsedTime": "0"}, {**rows[0], "CRSDepTime": "1275"}, {**rows[0], "Dest": None}]
    origins = [x[1] for x in plain]
    start = max(sorted(set(origins)), key=origins.count)
    best = {}

    def fly(day, at, ready, n):
        for d, origin, dest, leaves, arrives in plain:
            if d == day and origin == at and leaves >= ready and n <= 5:
                if dest != start:
                    best[day, dest] = min(best.get((day, dest), (arrives, n)), (arrives, n))
                fly(day, dest, arrives + 30, n + 1)

    fly(1, start, -1, 1)
    fly(2, start, -1, 1)
    got = {(r.flight_date.day, r.airport): (r.arrival_minute, r.n_flights) for r in timetable.earliest_arrivals(_flights(spark, rows)).collect()}
    assert got == best
    assert timetable.earliest_arrivals(_flights(spark, rows[-4:-3])).isEmpty()


def _delays(carrier, day, on_time, late):
    base = {"Year": "2001", "Month": str(day // 28 + 1), "DayofMonth": str(day % 28 + 1), "UniqueCarrier": carrier, "DepDelay": "0"}
    return [{**base, "ArrDelay": "0"}] * on_time + [{**base, "ArrDelay": "90"}] * late


def test_rank_certainty_tells_clear_from_close_calls(spark):
    rows = [x for c, good, bad in (("A", 190, 10), ("B", 170, 30), ("C", 100, 100), ("D", 100, 100), ("E", 20, 180)) for x in _delays(c, 0, good, bad)]
    got = {r.carrier: r for r in certainty.carrier_rank_certainty(_flights(spark, rows)).collect()}
    assert got["A"].in_top_3 == got["B"].in_top_3 == got["E"].in_bottom_3 == 1.0 and got["E"].in_top_3 == 0.0
    assert abs(got["C"].in_top_3 - 0.5) < 0.06 and abs(got["C"].in_top_3 + got["D"].in_top_3 - 1) < 1e-9
    assert got["A"].probability == 0.95 and got["A"].n_flights == 200
    random.Random(1).shuffle(rows)
    again = certainty.carrier_rank_certainty(_flights(spark, rows).repartition(5))
    assert {r.carrier: r for r in again.collect()} == got


def test_rank_certainty_of_two_carriers_holds_both(spark):
    got = certainty.carrier_rank_certainty(_flights(spark, _delays("A", 0, 30, 10) + _delays("B", 0, 10, 30))).collect()
    assert {(r.carrier, r.in_top_3, r.in_bottom_3) for r in got} == {("A", 1.0, 1.0), ("B", 1.0, 1.0)}


def test_periods_equal_trying_every_cut():
    rng = np.random.default_rng(2)
    for n, _ in itertools.product((1, 2, 5, 9), range(12)):
        values = rng.integers(0, 4, n) / 4
        penalty = 4 * values.var() * np.log(n) / 3
        ways = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            parts = np.split(values, list(cuts))
            total = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)
            ways.append((round(total, 9), len(parts), (0, *cuts)))
        assert tuple(certainty.periods(values, penalty)) == min(ways)[2]


def test_planted_shift_is_found_and_flat_series_have_none(spark):
    rows = [x for day in range(40) for x in _delays("S", day, *((9, 1) if day < 25 else (4, 6))) + _delays("F", day, 7, 3)]
    got = sorted(tuple(r) for r in certainty.on_time_change_points(_flights(spark, rows)).collect())
    date = lambda day: datetime.date(2001, day // 28 + 1, day % 28 + 1)
    assert [(c, p, a, b, n, round(level, 9)) for c, p, a, b, n, level in got] == [
        ("F", 1, date(0), date(39), 40, 0.7), ("S", 1, date(0), date(24), 25, 0.9), ("S", 2, date(25), date(39), 15, 0.4),
    ]


def test_redelivery_shows_only_what_changed(spark):
    lines = [
        ("in/d1/1999.csv", ["Year,Month", "1999,a", "1999,b", "1999,b", ""]), ("in/d1/2000.csv", ["2000,a"]),
        ("in/d2/1999.csv", ["1999,b", "1999,a", "1999,b"]), ("in/d3/1999.csv", ["1999,b", "1999,B", "1999,a", "1999,a"]),
        ("in/d3/2000.csv", ["Year,Month"]),
    ]
    table = spark.createDataFrame([(p, i, x) for p, xs in lines for i, x in enumerate(xs)], "path string, offset long, line string")
    got = {tuple(r) for r in delivery_differences(table).collect()}
    assert got == {
        ("in/d1/1999.csv", "1999,a", 0, 1), ("in/d1/1999.csv", "1999,b", 0, 2), ("in/d1/2000.csv", "2000,a", 0, 1),
        ("in/d3/1999.csv", "1999,b", 2, 1), ("in/d3/1999.csv", "1999,B", 0, 1), ("in/d3/1999.csv", "1999,a", 1, 2),
        ("in/d3/2000.csv", "2000,a", 1, 0),
    }


def test_redelivered_year_replaces_only_its_own_totals(spark, tmp_path):
    store = str(tmp_path / "totals")
    year = lambda y, good, bad: [{**row, "source_file": f"{y}.csv.bz2"} for row in _delays("A", 0, good, bad)]
    rollups.store_yearly_totals(_flights(spark, year(2000, 3, 1) + year(2001, 1, 3)), store)
    kept = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "totals" / "file_year=2000").iterdir()}
    rollups.store_yearly_totals(_flights(spark, year(2001, 4, 0)), store)
    assert {f.name: f.stat().st_mtime_ns for f in (tmp_path / "totals" / "file_year=2000").iterdir()} == kept
    got = {(r.first_year, r.last_year): r.value for r in rollups.answers_by_span(spark, store).where("side = 'highest'").collect()}
    assert got == {(2000, 2000): 0.75, (2001, 2001): 1.0, (2000, 2001): 0.875}


def test_longer_journeys_take_no_more_jobs(spark):
    def jobs(n_stops: int) -> int:
        stops = ["A", *(f"S{i}" for i in range(n_stops))]
        day = {"Year": "2001", "Month": "1", "DayofMonth": "1", "CRSElapsedTime": "20"}
        rows = [day | {"Origin": a, "Dest": b, "CRSDepTime": f"{6 + i}00", "CRSArrTime": f"{6 + i}20"} for i, (a, b) in enumerate(itertools.pairwise(stops))]
        group = f"journeys-{n_stops}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert timetable.earliest_arrivals(_flights(spark, rows)).count() == n_stops
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(9) == jobs(2)
