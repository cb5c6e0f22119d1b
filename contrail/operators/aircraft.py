"""What happens to single aircraft in a day: delays they carry along, and queues before take-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.fields import flight_date, not_header, parse_decimal, parse_int
from contrail.functions.sqltext import NOT_HEADER, date_of, decimal_of, int_of

#: Tail numbers that name no aircraft, besides those of zeros only.
NO_TAILS = ("", "NA", "N/A", "UNKNOW")


def aircraft_delay_chains(flights: DataFrame, late_above: int = 15) -> DataFrame:
    """One row per late flight, traced to the flight with which its aircraft's lateness began that day.

    A chain is an unbroken run of late flights of one aircraft on one date, by
    scheduled departure; a flight on time ends it. Of several records for the
    same aircraft, date and scheduled time, the latest delivery counts, chosen
    by an aggregate that reduces repeated rows before they are shuffled. An
    aircraft's day has few flights, so the running sums stay small.
    """
    tail = F.col("TailNum")
    usable = not_header() & tail.isNotNull() & ~tail.isin(*NO_TAILS) & ~tail.rlike(r"^0+\z") & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    rows = flights.where(usable).select(
        flight_date().alias("flight_date"), tail.alias("tail_num"), parse_int("CRSDepTime").alias("crs_dep_time"), "ingested_at",
        parse_int("ArrDelay").alias("arr_delay"), parse_int("DepDelay").alias("dep_delay"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
    ).dropna(subset=["flight_date", "crs_dep_time", "arr_delay", "dep_delay"])
    latest = F.max(F.struct("ingested_at", "arr_delay", "dep_delay", "origin", "dest")).alias("r")
    current = rows.groupBy("flight_date", "tail_num", "crs_dep_time").agg(latest).select("flight_date", "tail_num", "crs_dep_time", "r.*")
    late = (F.col("arr_delay") > late_above) | (F.col("dep_delay") > late_above)
    day = Window.partitionBy("tail_num", "flight_date").orderBy("crs_dep_time")
    chained = current.withColumn("_chain", F.sum((~late).cast("long")).over(day)).where(late)
    chain = Window.partitionBy("tail_num", "flight_date", "_chain").orderBy("crs_dep_time")
    return chained.select(
        "flight_date", "tail_num", "crs_dep_time", "origin", "dest", "arr_delay", F.row_number().over(chain).cast("long").alias("position"),
        F.first("crs_dep_time").over(chain).alias("first_dep_time"), F.first("origin").over(chain).alias("first_origin"),
        F.sum("arr_delay").over(chain).alias("chain_minutes"),
    )


def airport_taxi_queues(flights: DataFrame, slot: int = 1440) -> DataFrame:
    """Mean taxi-out time at each airport by the number of aircraft already taxiing when a flight leaves its gate.

    An airport's queue is a running count: one more at each gate departure, one
    less at each take-off. It is kept for slots of a day each, and a small
    table of slots carries the count over, so a hub's whole history never meets
    in one task. A flight that takes off in the minute it leaves is ahead of
    nobody.
    """
    clock = parse_int("CRSDepTime")
    rows = flights.where(not_header()).select(
        flight_date().alias("_date"), F.col("UniqueCarrier").alias("_carrier"), parse_int("FlightNum").alias("_number"), F.col("Origin").alias("airport"),
        F.when(clock.between(0, 2400) & (clock % 100 < 60), clock).alias("_clock"), "ingested_at",
        parse_int("DepDelay").cast("long").alias("delay"), parse_decimal("TaxiOut").alias("taxi"),
    ).where("taxi >= 0").dropna()
    identity = ["_date", "_carrier", "_number", "airport", "_clock"]
    current = rows.groupBy(*identity).agg(F.max(F.struct("ingested_at", "delay", "taxi")).alias("r")).select(*identity, "r.delay", "r.taxi")
    leaves = F.unix_date("_date").cast("long") * 1440 + F.floor(F.col("_clock") / 100) * 60 + F.col("_clock") % 100 + F.col("delay")
    # Queues are looked at in whole minutes, so a take-off counts from the next whole minute on.
    timed = current.select("airport", "taxi", leaves.alias("leaves")).withColumn("off", F.col("leaves") + F.ceil(F.least("taxi", F.lit(1e12))))
    # Take-offs of a minute come before the gate departures of the same minute.
    events = F.array(
        F.struct((F.col("leaves") * 2 + 1).alias("at"), (F.col("off") > F.col("leaves")).cast("int").alias("change"), F.col("taxi").alias("taxi")),
        F.struct((F.col("off") * 2).alias("at"), (-(F.col("off") > F.col("leaves")).cast("int")).alias("change"), F.lit(None).cast("double").alias("taxi")),
    )
    moves = timed.select("airport", F.inline(events)).withColumn("_slot", F.floor(F.col("at") / (2 * slot)))
    slots = moves.groupBy("airport", "_slot").agg(F.sum("change").alias("_net"))
    before = Window.partitionBy("airport").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("airport", "_slot", F.coalesce(F.sum("_net").over(before), F.lit(0)).alias("_carried"))
    earlier = Window.partitionBy("airport", "_slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = moves.withColumn("_inside", F.coalesce(F.sum("change").over(earlier), F.lit(0))).where("taxi IS NOT NULL")
    ahead = counted.join(carried, ["airport", "_slot"]).withColumn("n_ahead", F.col("_carried") + F.col("_inside"))
    return ahead.groupBy("airport", "n_ahead").agg(F.count(F.lit(1)).alias("n_flights"), F.avg("taxi").alias("avg_taxi_out"))


AIRCRAFT_DELAY_CHAINS_SQL = f"""
WITH f AS (
  SELECT {date_of('Year', 'Month', 'DayofMonth')} AS flight_date, TailNum AS tail_num, {int_of('CRSDepTime')} AS crs_dep_time,
         {int_of('ArrDelay')} AS arr_delay, {int_of('DepDelay')} AS dep_delay, Origin AS origin, Dest AS dest, ingested_at
  FROM flights WHERE {NOT_HEADER} AND Origin IS NOT NULL AND Dest IS NOT NULL AND TailNum IS NOT NULL
    AND TailNum NOT IN ('', 'NA', 'N/A', 'UNKNOW') AND NOT regexp_full_match(TailNum, '0+')),
u AS (
  SELECT * FROM f WHERE flight_date IS NOT NULL AND crs_dep_time IS NOT NULL AND arr_delay IS NOT NULL AND dep_delay IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_date, tail_num, crs_dep_time
                             ORDER BY ingested_at DESC, arr_delay DESC, dep_delay DESC, origin DESC, dest DESC) = 1),
l AS (
  SELECT *, arr_delay > 15 OR dep_delay > 15 AS late,
         count_if(NOT (arr_delay > 15 OR dep_delay > 15)) OVER (PARTITION BY flight_date, tail_num ORDER BY crs_dep_time) AS chain
  FROM u)
SELECT flight_date, tail_num, crs_dep_time, origin, dest, arr_delay, row_number() OVER w AS position,
       first(crs_dep_time) OVER w AS first_dep_time, first(origin) OVER w AS first_origin, CAST(sum(arr_delay) OVER w AS BIGINT) AS chain_minutes
FROM l WHERE late WINDOW w AS (PARTITION BY flight_date, tail_num, chain ORDER BY crs_dep_time)"""


AIRPORT_TAXI_QUEUES_SQL = f"""
WITH f AS (
  SELECT {date_of('Year', 'Month', 'DayofMonth')} AS day, UniqueCarrier AS carrier, {int_of('FlightNum')} AS number, Origin AS airport,
         {int_of('CRSDepTime')} AS clock, CAST({int_of('DepDelay')} AS BIGINT) AS delay, {decimal_of('TaxiOut')} AS taxi, ingested_at
  FROM flights WHERE {NOT_HEADER} AND UniqueCarrier IS NOT NULL AND Origin IS NOT NULL),
u AS (
  SELECT airport, taxi, (day - DATE '1970-01-01') * 1440 + clock // 100 * 60 + clock % 100 + delay AS leaves FROM f
  WHERE day IS NOT NULL AND number IS NOT NULL AND delay IS NOT NULL AND taxi >= 0 AND clock BETWEEN 0 AND 2400 AND clock % 100 < 60
  QUALIFY row_number() OVER (PARTITION BY day, carrier, number, airport, clock ORDER BY ingested_at DESC, delay DESC, taxi DESC) = 1),
q AS (
  SELECT a.airport, a.taxi,
         (SELECT count(*) FROM u b WHERE b.airport = a.airport AND b.leaves < a.leaves AND b.leaves + b.taxi > a.leaves) AS n_ahead
  FROM u a)
SELECT airport, n_ahead, count(*) AS n_flights, avg(taxi) AS avg_taxi_out FROM q GROUP BY ALL"""
