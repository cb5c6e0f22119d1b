"""Fair comparisons: carriers at the same airports, years with the same timetable, days with the weeks before.

A plain on-time share mixes how well a carrier flies with where and when it
flies. The measures here set each figure against what was usual for the same
place and time. Flights are always summed up before anything is compared, so
windows and joins run over routes, days and months, never over single flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.fields import cancelled_flag, file_year, flight_date, not_header, parse_int
from contrail.functions.sqltext import CANCELLED, COUNTED_FLIGHTS, NOT_HEADER, date_of, int_of
from contrail.operators.ontime import ON_TIME_MINUTES, counted_flights

USUAL_DAYS = 28


def carrier_on_time_like_for_like(flights: DataFrame) -> DataFrame:
    """Each carrier's on-time share beside that of the others at the same airports in the same months.

    ``expected`` is the share the carrier would have had if each of its
    flights had been as punctual as all other carriers' flights from that
    airport in that month. Flights that no other carrier can be compared with
    are left out.
    """
    cell = ["year", "month", "Origin"]
    counted = counted_flights(flights).select(
        parse_int("Year").alias("year"), parse_int("Month").alias("month"), "Origin", F.col("UniqueCarrier").alias("carrier"), "on_time"
    )
    own = counted.dropna().groupBy(*cell, "carrier").agg(F.sum("on_time").alias("k"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*cell)
    beside = own.withColumns({"_n": F.sum("n").over(whole) - F.col("n"), "_k": F.sum("k").over(whole) - F.col("k")}).where("_n > 0")
    totals = beside.groupBy("carrier").agg(
        F.sum("n").alias("n_flights"), F.sum("k").alias("_on_time"), F.sum(F.col("n") * F.col("_k") / F.col("_n")).alias("_expected")
    )
    shares = totals.select(
        "carrier", "n_flights", (F.col("_on_time") / F.col("n_flights")).alias("probability"), (F.col("_expected") / F.col("n_flights")).alias("expected")
    )
    return shares.withColumn("ratio", F.col("probability") / F.nullif("expected", F.lit(0.0)))


def on_time_without_padding(flights: DataFrame) -> DataFrame:
    """Each file year's on-time share as scheduled, and as if routes had kept their first timetable.

    A route's timetable in a year is the median of its scheduled minutes (the
    lower one of two); its padding is what that has grown by since the route's
    first year.
    """
    route = ["file_year", "Origin", "Dest"]
    counted = (
        counted_flights(flights)
        .select(file_year().alias("file_year"), "Origin", "Dest", F.col("arr").cast("long"), "dep", parse_int("CRSElapsedTime").alias("scheduled"))
        .dropna()
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY scheduled)").cast("long")
    timetables = counted.groupBy(*route).agg(median.alias("minutes"))
    first = F.first("minutes").over(Window.partitionBy("Origin", "Dest").orderBy("file_year"))
    padding = timetables.select(*route, (F.col("minutes") - first).alias("padding"))
    punctual_start = (F.col("dep") <= ON_TIME_MINUTES).alias("left_on_time")
    delays = counted.groupBy(*route, "arr", punctual_start).agg(F.count(F.lit(1)).alias("n")).join(padding, route)

    def share(delay: F.Column) -> F.Column:
        return F.sum(F.when(F.col("left_on_time") & (delay <= ON_TIME_MINUTES), F.col("n")).otherwise(0)) / F.sum("n")

    return delays.groupBy("file_year").agg(
        F.sum("n").alias("n_flights"),
        share(F.col("arr")).alias("probability"),
        share(F.col("arr") + F.col("padding")).alias("unpadded_probability"),
        (F.sum(F.col("padding") * F.col("n")) / F.sum("n")).alias("avg_padding"),
    )


def airport_daily_disruption(flights: DataFrame) -> DataFrame:
    """Per airport and day the share of departures cancelled or late, beside that of the four weeks before."""
    cancelled = F.coalesce(cancelled_flag() == 1, F.lit(False))
    rows = flights.where(not_header()).select(
        F.col("Origin").alias("origin"), flight_date().alias("flight_date"), cancelled.alias("cancelled"), parse_int("DepDelay").alias("dep")
    )
    counts = rows.where("origin IS NOT NULL AND flight_date IS NOT NULL AND (cancelled OR dep IS NOT NULL)")
    disrupted = F.col("cancelled") | (F.col("dep") > ON_TIME_MINUTES)
    daily = counts.groupBy("origin", "flight_date").agg(F.count(F.lit(1)).alias("n_flights"), F.count_if(disrupted).alias("n_disrupted"))
    before = Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-USUAL_DAYS, -1)
    return daily.withColumns({
        "share": F.col("n_disrupted") / F.col("n_flights"),
        "usual_share": F.sum("n_disrupted").over(before) / F.sum("n_flights").over(before),
    })


def carrier_route_delay_share(flights: DataFrame) -> DataFrame:
    """How each carrier's arrival-delay minutes spread over its routes, busiest first.

    Delays under 15 minutes add nothing. ``cumulative_share`` sums up the
    routes to this rank, so rank 10 shows the part of the ten busiest.
    """
    late = parse_int("ArrDelay")
    flown = flights.where(not_header()).select(
        F.col("UniqueCarrier").alias("carrier"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), F.when(late >= 15, late).alias("late")
    )
    routes = flown.dropna(subset=["carrier", "origin", "dest"]).groupBy("carrier", "origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"), F.coalesce(F.sum("late"), F.lit(0)).alias("delay_minutes")
    )
    own = Window.partitionBy("carrier")
    busiest = own.orderBy(F.col("n_flights").desc(), "origin", "dest")
    total = F.nullif(F.sum("delay_minutes").over(own), F.lit(0).cast("long"))
    so_far = F.sum("delay_minutes").over(busiest.rowsBetween(Window.unboundedPreceding, 0))
    return routes.select(
        "carrier", F.row_number().over(busiest).cast("long").alias("busy_rank"), "origin", "dest", "n_flights", "delay_minutes",
        (F.col("delay_minutes") / total).alias("share"), (so_far / total).alias("cumulative_share"),
    )


LIKE_FOR_LIKE_SQL = f"""
WITH {COUNTED_FLIGHTS},
own AS (
  SELECT y, m, Origin, UniqueCarrier AS carrier, count(*) AS n, sum(on_time) AS k
  FROM (SELECT *, {int_of('Year')} AS y, {int_of('Month')} AS m FROM counted)
  WHERE y IS NOT NULL AND m IS NOT NULL AND Origin IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.y, a.m, a.Origin, a.carrier, a.n, a.k, sum(b.k) / sum(b.n) AS others
  FROM own a JOIN own b ON a.y = b.y AND a.m = b.m AND a.Origin = b.Origin AND a.carrier <> b.carrier GROUP BY ALL)
SELECT carrier, CAST(sum(n) AS BIGINT) AS n_flights, sum(k) / sum(n) AS probability, sum(n * others) / sum(n) AS expected,
       (sum(k) / sum(n)) / nullif(sum(n * others) / sum(n), 0) AS ratio
FROM pairs GROUP BY carrier"""

WITHOUT_PADDING_SQL = f"""
WITH {COUNTED_FLIGHTS},
f AS (SELECT * FROM (SELECT file_year, Origin, Dest, arr, dep, {int_of('CRSElapsedTime')} AS scheduled FROM counted)
      WHERE scheduled IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL),
steps AS (SELECT *, cume_dist() OVER (PARTITION BY file_year, Origin, Dest ORDER BY scheduled) AS part FROM f),
t AS (SELECT file_year, Origin, Dest, min(scheduled) AS minutes FROM steps WHERE part >= 0.5 GROUP BY ALL),
p AS (SELECT *, minutes - first_value(minutes) OVER (PARTITION BY Origin, Dest ORDER BY file_year) AS padding FROM t)
SELECT file_year, count(*) AS n_flights, avg(CAST(arr <= 15 AND dep <= 15 AS INT)) AS probability,
       avg(CAST(CAST(arr AS BIGINT) + padding <= 15 AND dep <= 15 AS INT)) AS unpadded_probability, avg(padding) AS avg_padding
FROM f JOIN p USING (file_year, Origin, Dest) GROUP BY file_year"""

DAILY_DISRUPTION_SQL = f"""
WITH r AS (
  SELECT Origin AS origin, {date_of('Year', 'Month', 'DayofMonth')} AS flight_date,
         coalesce(({CANCELLED}) = 1, false) AS cancelled, {int_of('DepDelay')} AS dep
  FROM flights WHERE {NOT_HEADER}),
d AS (
  SELECT origin, flight_date, count(*) AS n_flights, count_if(cancelled OR dep > 15) AS n_disrupted FROM r
  WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND (cancelled OR dep IS NOT NULL) GROUP BY ALL)
SELECT d.origin, d.flight_date, d.n_flights, CAST(d.n_disrupted AS BIGINT) AS n_disrupted, d.n_disrupted / d.n_flights AS share,
       sum(b.n_disrupted) / sum(b.n_flights) AS usual_share
FROM d LEFT JOIN d b ON b.origin = d.origin AND b.flight_date BETWEEN d.flight_date - 28 AND d.flight_date - 1 GROUP BY ALL"""

ROUTE_DELAY_SHARE_SQL = f"""
WITH r AS (
  SELECT UniqueCarrier AS carrier, Origin AS origin, Dest AS dest, count(*) AS n_flights,
         CAST(coalesce(sum(late) FILTER (late >= 15), 0) AS BIGINT) AS delay_minutes
  FROM (SELECT *, {int_of('ArrDelay')} AS late FROM flights WHERE {NOT_HEADER})
  WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY ALL)
SELECT carrier, row_number() OVER w AS busy_rank, origin, dest, n_flights, delay_minutes,
       delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY carrier), 0) AS share,
       sum(delay_minutes) OVER w / nullif(sum(delay_minutes) OVER (PARTITION BY carrier), 0) AS cumulative_share
FROM r WINDOW w AS (PARTITION BY carrier ORDER BY n_flights DESC, origin, dest ROWS UNBOUNDED PRECEDING)"""
