"""On-time probability: the share of flights with known delays that left and arrived on time.

A flight counts when both ArrDelay and DepDelay are valid integers; it is on
time when both are at most 15 minutes (the inclusive rule). Cancelled and
Diverted are not consulted. Every measure here is a two-phase hash
aggregate: a partial count per task, one shuffle of (key, two counters), and a
final merge. A hot key (one carrier flying a tenth of all flights) only makes
one partial counter larger, never one task longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.fields import file_year, not_header, on_time_flag, parse_int
from contrail.functions.sqltext import COUNTED_FLIGHTS, int_of
from contrail.operators.ranking import extremes, rank_desc

ON_TIME_MINUTES = 15


def counted_flights(flights: DataFrame, threshold: int = ON_TIME_MINUTES) -> DataFrame:
    """Non-header rows with both delays valid, with typed ``arr``/``dep`` and the ``on_time`` flag."""
    return (
        flights.where(not_header())
        .withColumn("arr", parse_int("ArrDelay"))
        .withColumn("dep", parse_int("DepDelay"))
        .where(F.col("arr").isNotNull() & F.col("dep").isNotNull())
        .withColumn("on_time", on_time_flag(F.col("arr"), F.col("dep"), threshold))
    )


def flight_on_time_flags(flights: DataFrame) -> DataFrame:
    """One row per flight with known delays: carrier, file year and the 0/1 flag."""
    return counted_flights(flights).select(
        F.col("UniqueCarrier").alias("carrier"), file_year().alias("file_year"), F.col("on_time")
    )


def on_time_probability(counted: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Per key: on-time flights, counted flights and their ratio. Rows with a null key are skipped."""
    src = counted.select(*[c.alias(n) for n, c in keys.items()], "on_time")
    for n in keys:
        src = src.where(F.col(n).isNotNull())
    return (
        src.groupBy(*keys)
        .agg(F.sum("on_time").cast("long").alias("n_on_time"), F.count(F.lit(1)).alias("n_flights"))
        .withColumn("probability", F.col("n_on_time") / F.col("n_flights"))
    )


def carrier_on_time_probability(flights: DataFrame) -> DataFrame:
    return on_time_probability(counted_flights(flights), {"carrier": F.col("UniqueCarrier")})


def ontime_carrier_ranking(flights: DataFrame) -> DataFrame:
    """Carriers ranked by on-time probability, highest first."""
    ranked = rank_desc(carrier_on_time_probability(flights), "carrier", "probability")
    return ranked.select("rank", "carrier", "n_on_time", "n_flights", "probability")


def carrier_on_time_named(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per-carrier probability with the description of the exactly equal carrier code."""
    names = carriers.select(F.col("code").alias("carrier"), "description")
    return (
        carrier_on_time_probability(flights)
        .join(names, "carrier", "left")
        .select("carrier", "n_on_time", "n_flights", "probability", "description")
    )


def carrier_on_time_extremes(flights: DataFrame, k: int = 3) -> DataFrame:
    return extremes(carrier_on_time_probability(flights), "carrier", "probability", k)


def carrier_on_time_by_year(flights: DataFrame) -> DataFrame:
    counted = counted_flights(flights).withColumn("file_year", file_year())
    return on_time_probability(counted, {"file_year": F.col("file_year"), "carrier": F.col("UniqueCarrier")})


def carrier_on_time_by_month(flights: DataFrame) -> DataFrame:
    counted = (
        counted_flights(flights)
        .withColumn("_yr", parse_int("Year"))
        .withColumn("_mo", parse_int("Month"))
        .where(F.col("_yr").isNotNull() & F.col("_mo").between(1, 12))
    )
    return on_time_probability(
        counted, {"year": F.col("_yr"), "month": F.col("_mo"), "carrier": F.col("UniqueCarrier")}
    )


def origin_on_time_probability(flights: DataFrame) -> DataFrame:
    return on_time_probability(counted_flights(flights), {"origin": F.col("Origin")})


def dest_on_time_probability(flights: DataFrame) -> DataFrame:
    return on_time_probability(counted_flights(flights), {"dest": F.col("Dest")})


def route_on_time_probability(flights: DataFrame) -> DataFrame:
    return on_time_probability(
        counted_flights(flights), {"origin": F.col("Origin"), "dest": F.col("Dest")}
    )


def carrier_airport_on_time(flights: DataFrame) -> DataFrame:
    return on_time_probability(
        counted_flights(flights), {"carrier": F.col("UniqueCarrier"), "origin": F.col("Origin")}
    )


def on_time_by_day_of_week(flights: DataFrame) -> DataFrame:
    counted = counted_flights(flights).withColumn("day_of_week", parse_int("DayOfWeek"))
    return on_time_probability(counted.where(F.col("day_of_week").between(1, 7)), {"day_of_week": F.col("day_of_week")})


def on_time_by_departure_hour(flights: DataFrame) -> DataFrame:
    crs = parse_int("CRSDepTime")
    counted = counted_flights(flights).withColumn("_crs", crs).where(F.col("_crs").between(0, 2400))
    counted = counted.withColumn("hour", (F.floor(F.col("_crs") / 100) % 24).cast("int"))
    return on_time_probability(counted, {"hour": F.col("hour")})


def on_time_rule_variants(flights: DataFrame, threshold: int = ON_TIME_MINUTES) -> DataFrame:
    """Per carrier, the on-time share under the inclusive, strict and arrival-only rules, in one pass."""
    counted = counted_flights(flights, threshold).where(F.col("UniqueCarrier").isNotNull())
    arr, dep = F.col("arr"), F.col("dep")
    n = F.count(F.lit(1))
    return counted.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(
        n.alias("n_flights"),
        (F.count_if((arr <= threshold) & (dep <= threshold)) / n).alias("p_inclusive"),
        (F.count_if((arr < threshold) & (dep < threshold)) / n).alias("p_strict"),
        (F.count_if(arr < threshold) / n).alias("p_arrival_only"),
    )


def carrier_on_time_yoy_change(flights: DataFrame) -> DataFrame:
    """Change in each carrier's on-time probability against the previous file year.

    A ``lag`` over each carrier's years of the (year, carrier) table, which is
    computed once; only pairs of consecutive calendar years are kept.
    """
    by_year = carrier_on_time_by_year(flights).select("file_year", "carrier", "probability")
    w = Window.partitionBy("carrier").orderBy("file_year")
    return (
        by_year.withColumn("_prev_year", F.lag("file_year").over(w))
        .withColumn("prev_probability", F.lag("probability").over(w))
        .where(F.col("_prev_year") == F.col("file_year") - 1)
        .withColumn("change", F.col("probability") - F.col("prev_probability"))
        .select("file_year", "carrier", "probability", "prev_probability", "change")
    )


def _probability_sql(keys: str, select_keys: str, where: str = "TRUE") -> str:
    return (
        f"WITH {COUNTED_FLIGHTS} SELECT {select_keys}, CAST(sum(on_time) AS BIGINT) AS n_on_time, "
        f"count(*) AS n_flights, sum(on_time) / count(*) AS probability FROM counted WHERE {where} GROUP BY {keys}"
    )


CARRIER_PROBABILITY_SQL = _probability_sql("UniqueCarrier", "UniqueCarrier AS carrier", "UniqueCarrier IS NOT NULL")

ONTIME_CARRIER_RANKING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY probability DESC, carrier) AS BIGINT) AS rank, "
    f"carrier, n_on_time, n_flights, probability FROM ({CARRIER_PROBABILITY_SQL})"
)

CARRIER_ON_TIME_EXTREMES_SQL = f"""
WITH p AS ({CARRIER_PROBABILITY_SQL})
SELECT * FROM (
  SELECT 'highest' AS side, CAST(row_number() OVER (ORDER BY probability DESC, carrier) AS BIGINT) AS rank, carrier, probability FROM p
  UNION ALL
  SELECT 'lowest', CAST(row_number() OVER (ORDER BY probability ASC, carrier) AS BIGINT), carrier, probability FROM p
) WHERE rank <= 3"""

CARRIER_ON_TIME_BY_YEAR_SQL = _probability_sql(
    "file_year, UniqueCarrier", "file_year, UniqueCarrier AS carrier", "UniqueCarrier IS NOT NULL"
)

CARRIER_ON_TIME_BY_MONTH_SQL = f"""
WITH {COUNTED_FLIGHTS}
SELECT yr AS year, mo AS month, UniqueCarrier AS carrier, CAST(sum(on_time) AS BIGINT) AS n_on_time,
       count(*) AS n_flights, sum(on_time) / count(*) AS probability
FROM (SELECT *, {int_of('Year')} AS yr, {int_of('Month')} AS mo FROM counted)
WHERE yr IS NOT NULL AND mo BETWEEN 1 AND 12 AND UniqueCarrier IS NOT NULL
GROUP BY yr, mo, UniqueCarrier"""

ORIGIN_ON_TIME_SQL = _probability_sql("Origin", "Origin AS origin", "Origin IS NOT NULL")
DEST_ON_TIME_SQL = _probability_sql("Dest", "Dest AS dest", "Dest IS NOT NULL")
ROUTE_ON_TIME_SQL = _probability_sql(
    "Origin, Dest", "Origin AS origin, Dest AS dest", "Origin IS NOT NULL AND Dest IS NOT NULL"
)
CARRIER_AIRPORT_ON_TIME_SQL = _probability_sql(
    "UniqueCarrier, Origin", "UniqueCarrier AS carrier, Origin AS origin",
    "UniqueCarrier IS NOT NULL AND Origin IS NOT NULL",
)

ON_TIME_BY_DAY_OF_WEEK_SQL = f"""
WITH {COUNTED_FLIGHTS}
SELECT day_of_week, CAST(sum(on_time) AS BIGINT) AS n_on_time, count(*) AS n_flights, sum(on_time) / count(*) AS probability
FROM (SELECT *, {int_of('DayOfWeek')} AS day_of_week FROM counted) WHERE day_of_week BETWEEN 1 AND 7
GROUP BY day_of_week"""

ON_TIME_BY_DEPARTURE_HOUR_SQL = f"""
WITH {COUNTED_FLIGHTS}
SELECT CAST((crs // 100) % 24 AS INTEGER) AS hour, CAST(sum(on_time) AS BIGINT) AS n_on_time, count(*) AS n_flights,
       sum(on_time) / count(*) AS probability
FROM (SELECT *, {int_of('CRSDepTime')} AS crs FROM counted) WHERE crs BETWEEN 0 AND 2400
GROUP BY 1"""

ON_TIME_RULE_VARIANTS_SQL = f"""
WITH {COUNTED_FLIGHTS}
SELECT UniqueCarrier AS carrier, count(*) AS n_flights,
       count_if(arr <= 15 AND dep <= 15) / count(*) AS p_inclusive,
       count_if(arr < 15 AND dep < 15) / count(*) AS p_strict,
       count_if(arr < 15) / count(*) AS p_arrival_only
FROM counted WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier"""

CARRIER_ON_TIME_YOY_CHANGE_SQL = f"""
WITH y AS ({CARRIER_ON_TIME_BY_YEAR_SQL})
SELECT c.file_year, c.carrier, c.probability, p.probability AS prev_probability, c.probability - p.probability AS change
FROM y c JOIN y p ON p.carrier = c.carrier AND p.file_year = c.file_year - 1"""

FLIGHT_ON_TIME_FLAGS_SQL = f"WITH {COUNTED_FLIGHTS} SELECT UniqueCarrier AS carrier, file_year, on_time FROM counted"

CARRIER_ON_TIME_NAMED_SQL = f"""
SELECT p.carrier, p.n_on_time, p.n_flights, p.probability, c.description
FROM ({CARRIER_PROBABILITY_SQL}) p LEFT JOIN carriers c ON c.code = p.carrier"""
