"""Flights whose delays were delivered more than once: every version, and the one that counts now.

Stores correct a flight by sending it again. A flight is known by its date,
carrier, number, origin and scheduled departure. The latest delivery counts;
of several at the same instant, the one with the greatest arrival delay, then
the greatest departure delay, missing ones lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.fields import field_is_valid, not_header, on_time_flag, parse_int
from contrail.functions.sqltext import NOT_HEADER, int_of

FLIGHT_KEY = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "CRSDepTime")
_CODES = ("UniqueCarrier", "Origin")


def delivered_delays(flights: DataFrame) -> DataFrame:
    """Deliveries of identified flights whose delays are 'NA' or valid: key, ``ingested_at`` and both delays."""
    key = [F.col(c) if c in _CODES else parse_int(c).alias(c) for c in FLIGHT_KEY]
    usable = flights.where(not_header() & field_is_valid("ArrDelay") & field_is_valid("DepDelay"))
    typed = usable.select(*key, "ingested_at", parse_int("ArrDelay").alias("ArrDelay"), parse_int("DepDelay").alias("DepDelay"))
    return typed.dropna(subset=list(FLIGHT_KEY))


def flight_revision_history(flights: DataFrame) -> DataFrame:
    """Every version of a flight's delays with the period in which it was current.

    Deliveries that change nothing make no new version. The last version has
    no end.
    """
    delays = F.max(F.struct("ArrDelay", "DepDelay")).alias("_delays")
    standing = delivered_delays(flights).groupBy(*FLIGHT_KEY, F.col("ingested_at").alias("valid_from")).agg(delays)
    in_time = Window.partitionBy(*FLIGHT_KEY).orderBy("valid_from")
    changed = standing.withColumn("_before", F.lag("_delays").over(in_time)).where(~F.col("_delays").eqNullSafe(F.col("_before")))
    return changed.select(
        *FLIGHT_KEY, F.row_number().over(in_time).cast("long").alias("version"), "_delays.ArrDelay", "_delays.DepDelay",
        "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per flight with the delivery that counts. Applied again to such rows, it merges them."""
    order = ["ingested_at", "ArrDelay", "DepDelay"]
    best = deliveries.groupBy(*FLIGHT_KEY).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*FLIGHT_KEY, *(f"_best.{c}" for c in order))


def on_time_of_latest(latest: DataFrame) -> DataFrame:
    """On-time probability per carrier over the deliveries that count, where both delays are known."""
    known = latest.dropna(subset=["ArrDelay", "DepDelay"])
    on_time = F.sum(on_time_flag(F.col("ArrDelay"), F.col("DepDelay"))).alias("n_on_time")
    counts = known.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(on_time, F.count(F.lit(1)).alias("n_flights"))
    return counts.withColumn("probability", F.col("n_on_time") / F.col("n_flights"))


_KEY_SQL = ", ".join(c if c in _CODES else f"{int_of(c)} AS {c}" for c in FLIGHT_KEY)
_KEYS = ", ".join(FLIGHT_KEY)
_DELIVERIES_SQL = f"""
deliveries AS (
  SELECT * FROM (
    SELECT {_KEY_SQL}, ingested_at, {int_of('ArrDelay')} AS ArrDelay, {int_of('DepDelay')} AS DepDelay
    FROM flights f WHERE {NOT_HEADER} AND (f.ArrDelay = 'NA' OR ({int_of('f.ArrDelay')}) IS NOT NULL)
      AND (f.DepDelay = 'NA' OR ({int_of('f.DepDelay')}) IS NOT NULL))
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FLIGHT_KEY)})"""

REVISION_HISTORY_SQL = f"""
WITH {_DELIVERIES_SQL},
standing AS (SELECT * FROM deliveries QUALIFY
  row_number() OVER (PARTITION BY {_KEYS}, ingested_at ORDER BY ArrDelay DESC NULLS LAST, DepDelay DESC NULLS LAST) = 1),
changed AS (SELECT * FROM standing WINDOW w AS (PARTITION BY {_KEYS} ORDER BY ingested_at)
  QUALIFY row_number() OVER w = 1
  OR lag(ArrDelay) OVER w IS DISTINCT FROM ArrDelay OR lag(DepDelay) OVER w IS DISTINCT FROM DepDelay)
SELECT {_KEYS}, row_number() OVER w AS version, ArrDelay, DepDelay, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY {_KEYS} ORDER BY ingested_at)"""

CURRENT_ON_TIME_SQL = f"""
WITH {_DELIVERIES_SQL},
latest AS (SELECT * FROM deliveries QUALIFY row_number() OVER (
  PARTITION BY {_KEYS} ORDER BY ingested_at DESC, ArrDelay DESC NULLS LAST, DepDelay DESC NULLS LAST) = 1)
SELECT UniqueCarrier AS carrier, CAST(count_if(ArrDelay <= 15 AND DepDelay <= 15) AS BIGINT) AS n_on_time, count(*) AS n_flights,
       count_if(ArrDelay <= 15 AND DepDelay <= 15) / count(*) AS probability
FROM latest WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL GROUP BY UniqueCarrier"""
