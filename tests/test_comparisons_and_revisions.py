"""Network importance, byte offsets of lines in files, revisions of flights, and hand-worked comparisons."""

from __future__ import annotations

import bz2
import datetime as dt

import pytest

from contrail.operators import comparisons, revisions
from contrail.plans import jobs
from contrail.schema import RAW_FLIGHTS_SCHEMA
from contrail.session import HUGE_METHOD_LIMIT
from contrail.sources.lines import line_ledger, read_lines_with_offsets
from contrail.streaming import live

# Invented flights: every test changes the fields it is about.
USUAL = {
    "Year": "2004", "Month": "5", "DayofMonth": "3", "UniqueCarrier": "AA", "FlightNum": "1", "Origin": "X", "Dest": "Y", "CRSDepTime": "800",
    "CRSArrTime": "900", "CRSElapsedTime": "60", "ArrDelay": "0", "DepDelay": "0", "Cancelled": "0", "source_file": "2004.csv.bz2",
    "ingested_at": dt.datetime(2004, 5, 4),
}


def flights(spark, *changes):
    rows = [tuple((USUAL | c).get(name) for name in RAW_FLIGHTS_SCHEMA.names) for c in changes]
    return spark.createDataFrame(rows, RAW_FLIGHTS_SCHEMA)


def test_carriers_are_compared_where_they_meet(spark):
    late, other = {"ArrDelay": "16"}, {"UniqueCarrier": "BB"}
    table = flights(spark, {}, late, other, other, other | late, other | late, {"Origin": "Q"})
    rows = {r.carrier: tuple(r)[1:] for r in comparisons.carrier_on_time_like_for_like(table).collect()}
    assert rows == {"AA": (2, 0.5, 0.5, 1.0), "BB": (4, 0.5, 0.5, 1.0)}


def test_longer_timetables_hide_delays(spark):
    later = {"source_file": "2005.csv.bz2", "CRSElapsedTime": "70"}
    rows = comparisons.on_time_without_padding(flights(spark, {}, later | {"ArrDelay": "10"}, later)).orderBy("file_year").collect()
    assert [tuple(r) for r in rows] == [(2004, 1, 1.0, 1.0, 0.0), (2005, 2, 1.0, 0.5, 10.0)]


def test_corrections_replace_and_keep_their_history(spark, tmp_path):
    def at(day, **changes):
        return changes | {"ingested_at": dt.datetime(2004, 5, day)}

    table = flights(spark, at(6, ArrDelay="NA"), at(4, ArrDelay="20"), at(5, ArrDelay="20"), at(7, ArrDelay="5"), at(7, ArrDelay="3"), at(8, ArrDelay="x"))
    history = revisions.flight_revision_history(table).orderBy("version").collect()
    assert [(r.version, r.ArrDelay, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history] == [(1, 20, 4, 6), (2, None, 6, 7), (3, 5, 7, None)]
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    for first, rest in ((True, "day(ingested_at) >= 7"), (False, "day(ingested_at) < 7")):
        table.where(rest).write.mode("append").parquet(landing)
        for _ in range(2):  # a restart with nothing new changes nothing
            assert [tuple(r) for r in live.run_current_on_time_stream(spark, landing, root).collect()] == [("AA", 1, 1, 1.0)], first


def test_large_methods_of_the_delivery_stream_are_avoided(spark, tmp_path):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "65535")
    try:
        flights(spark, {}).write.parquet(str(tmp_path / "landing"))
        live.run_current_on_time_stream(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
        assert spark.conf.get(limit) == HUGE_METHOD_LIMIT
    finally:
        spark.conf.set(limit, before)


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_lines_know_the_byte_where_they_start(spark, tmp_path, ending):
    # Invented lines of many lengths, some with letters of two bytes, some empty.
    lines = [("é" if i % 7 else "") * (i % 11) + f"{i * 7919 % 100003}," * (i % 13) for i in range(12_000)]
    raw = ending.join(lines).encode() + ending.encode()
    (tmp_path / "a.csv").write_bytes(raw)
    (tmp_path / "b.csv.bz2").write_bytes(bz2.compress(raw, 1))
    expected, at = [], 0
    for line in lines:
        expected.append((at, line))
        at += len(line.encode()) + len(ending)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = read_lines_with_offsets(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name in ("a.csv", "b.csv.bz2"):
        assert sorted((r.offset, r.line) for r in got if r.path.endswith(name)) == expected


def test_every_line_has_an_outcome(spark, tmp_path):
    kept = ",".join(["1"] * 29)
    rows = [("f", 0, "Year,Month"), ("f", 12, ""), ("f", 14, kept), ("f", 80, kept + ",1"), ("f", 150, "x" + kept)]
    table = spark.createDataFrame(rows, "path string, offset long, line string")
    outcomes = ["header", "blank", "kept", "malformed", "malformed"]
    assert [r.outcome for r in line_ledger(table).orderBy("offset").collect()] == outcomes
    written = jobs.write_line_ledger(table, str(tmp_path / "ledger"))
    assert [r.outcome for r in written.orderBy("offset").collect()] == outcomes
