"""Journeys by the timetable: how early each airport could be reached on a day, changing planes where needed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import flight_date, not_header, parse_int, typed_once
from contrail.session import checkpoint_root


def timetable(flights: DataFrame) -> DataFrame:
    """Scheduled departures and arrivals in minutes after the midnight that begins the flight's date.

    A flight may land one or more days later; which day follows from its
    scheduled duration, to the nearest whole day. Flights that cannot be timed
    are left out.
    """

    def minutes(hhmm: str):
        return F.expr(f"CASE WHEN {hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60 THEN floor({hhmm} / 100) * 60 + {hhmm} % 100 END")

    typed = typed_once(
        flights.where(not_header()), flight_date().alias("flight_date"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
        parse_int("CRSDepTime").alias("_dep"), parse_int("CRSArrTime").alias("_arr"), parse_int("CRSElapsedTime").cast("long").alias("_lasts"),
    )
    rows = typed.select("flight_date", "origin", "dest", minutes("_dep").alias("leaves"), minutes("_arr").alias("_clock"), "_lasts").where("_lasts > 0").dropna()
    days = F.floor((F.col("leaves") + F.col("_lasts") - F.col("_clock")) / 1440 + 0.5)
    return rows.select("flight_date", "origin", "dest", "leaves", (F.col("_clock") + days * 1440).alias("arrives"))


def _reached_on_a_day(flights: pd.DataFrame, start: str, change_minutes: int) -> pd.DataFrame:
    """Earliest arrival and fewest flights for each airport reached from ``start``, for the flights of one date.

    Journeys grow by one flight in each round, and only airports that the last
    round reached earlier than before are looked at again.
    """
    places, names = pd.factorize(pd.concat([flights["origin"], flights["dest"]]))
    origin, dest = places[: len(flights)], places[len(flights) :]
    leaves, arrives = flights["leaves"].to_numpy(), flights["arrives"].to_numpy()
    never = np.iinfo(np.int64).max // 2
    at_start = np.asarray(names == start)
    arrival, n_flights = np.full(len(names), never), np.zeros(len(names), dtype=np.int64)
    ready, flown = np.where(at_start, -never, never), 0
    while (ready < never).any():
        flown += 1
        taken = leaves >= ready[origin]
        found = arrival.copy()
        np.minimum.at(found, dest[taken], arrives[taken])
        sooner = (found < arrival) & ~at_start
        arrival[sooner], n_flights[sooner] = found[sooner], flown
        ready = np.where(sooner, arrival + change_minutes, never)
    reached = n_flights > 0
    return pd.DataFrame({"airport": np.asarray(names)[reached], "arrival_minute": arrival[reached], "n_flights": n_flights[reached]})


def earliest_arrivals(flights: DataFrame, change_minutes: int = 30) -> DataFrame:
    """For every date the earliest scheduled arrival at each airport from the busiest one, and the fewest flights it takes.

    No journey leaves its date, so Spark deals the timetable out by date and
    each date is searched on its own, however many flights a journey takes.
    Flights of the same times and airports are one, and of those that leave
    together the first to arrive is enough.
    """
    checkpoint_root(flights.sparkSession)
    least = [F.min("arrives").cast("long").alias("arrives"), F.count(F.lit(1)).alias("n")]
    table = timetable(flights).groupBy(F.unix_date("flight_date").alias("day"), "origin", "dest", F.col("leaves").cast("long").alias("leaves")).agg(*least).checkpoint()
    busiest = table.groupBy("origin").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "origin").first()
    start = busiest["origin"] if busiest else ""

    def search(day: tuple, timed: pd.DataFrame) -> pd.DataFrame:
        return _reached_on_a_day(timed, start, change_minutes).assign(day=day[0])

    reached = table.drop("n").groupBy("day").applyInPandas(search, "day int, airport string, arrival_minute int, n_flights long")
    return reached.select(F.date_from_unix_date("day").alias("flight_date"), "airport", "arrival_minute", "n_flights")
