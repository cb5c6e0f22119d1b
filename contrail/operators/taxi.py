"""Taxi time: minutes between gate and runway, credited to the airport where they happen.

Each flight gives up to two legs: its taxi-out at the origin and its taxi-in at
the destination. Legs are unpivoted with ``inline(array(struct, struct))`` so
both come from a single scan, and the mean is per leg (pooled over both
directions), never a mean of two means. Sums and counts aggregate in two
phases; only (key, sum, count) triples cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import file_year, not_header, parse_decimal
from contrail.functions.sqltext import NOT_HEADER, TAXI_LEGS, decimal_of, int_of
from contrail.operators.ranking import extremes, min_support, rank_desc


def taxi_legs(flights: DataFrame, *carry: str) -> DataFrame:
    """(airport, minutes, leg) for every valid, placed leg; ``carry`` columns ride along."""
    legs = F.array(
        F.struct(F.col("Origin").alias("airport"), parse_decimal("TaxiOut").alias("minutes"), F.lit("out").alias("leg")),
        F.struct(F.col("Dest").alias("airport"), parse_decimal("TaxiIn").alias("minutes"), F.lit("in").alias("leg")),
    )
    return (
        flights.where(not_header())
        .select(*carry, F.inline(legs))
        .where(F.col("airport").isNotNull() & F.col("minutes").isNotNull())
    )


def taxi_average(legs: DataFrame, *keys: str) -> DataFrame:
    """Per key: total minutes, number of legs and the per-leg mean."""
    return (
        legs.groupBy(*keys)
        .agg(F.sum("minutes").alias("total_minutes"), F.count(F.lit(1)).alias("n_obs"))
        .withColumn("avg_minutes", F.col("total_minutes") / F.col("n_obs"))
    )


def airport_taxi_average(flights: DataFrame) -> DataFrame:
    return taxi_average(taxi_legs(flights), "airport")


def taxi_airport_ranking(flights: DataFrame) -> DataFrame:
    ranked = rank_desc(airport_taxi_average(flights), "airport", "avg_minutes")
    return ranked.select("rank", "airport", "total_minutes", "n_obs", "avg_minutes")


def airport_taxi_min_support(flights: DataFrame, min_obs: int = 25) -> DataFrame:
    """Airports with at least ``min_obs`` legs: a HAVING over the pooled mean."""
    return min_support(airport_taxi_average(flights), "n_obs", min_obs).select(
        "airport", "total_minutes", "n_obs", "avg_minutes"
    )


def airport_taxi_extremes(
    flights: DataFrame, k: int = 3, min_obs: int = 0, exclude: tuple[str, ...] = ()
) -> DataFrame:
    """The k longest and k shortest mean taxi times, after an optional support floor and exclusions."""
    avg = airport_taxi_average(flights)
    if min_obs:
        avg = min_support(avg, "n_obs", min_obs)
    if exclude:
        avg = avg.where(~F.col("airport").isin(list(exclude)))
    return extremes(avg, "airport", "avg_minutes", k, extra=("n_obs",) if min_obs else ())


def airport_taxi_out_in_split(flights: DataFrame) -> DataFrame:
    legs = taxi_legs(flights)
    is_out = F.col("leg") == "out"
    return legs.groupBy("airport").agg(
        F.count_if(is_out).alias("n_out"),
        F.avg(F.when(is_out, F.col("minutes"))).alias("avg_out"),
        F.count_if(~is_out).alias("n_in"),
        F.avg(F.when(~is_out, F.col("minutes"))).alias("avg_in"),
    )


def airport_taxi_by_year(flights: DataFrame) -> DataFrame:
    legs = taxi_legs(flights.withColumn("file_year", file_year()), "file_year")
    return taxi_average(legs, "file_year", "airport")


def carrier_taxi_time(flights: DataFrame) -> DataFrame:
    """Per carrier, the pooled mean of the taxi-out and taxi-in legs of its flights."""
    legs = F.array(parse_decimal("TaxiOut"), parse_decimal("TaxiIn"))
    per_leg = (
        flights.where(not_header() & F.col("UniqueCarrier").isNotNull())
        .select(F.col("UniqueCarrier").alias("carrier"), F.explode(legs).alias("minutes"))
        .where(F.col("minutes").isNotNull())
    )
    return taxi_average(per_leg, "carrier").select("carrier", "total_minutes", "n_obs", "avg_minutes")


def airport_taxi_median(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median leg per airport; rank error at most 1/accuracy, exact leg count.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates in two phases like a sum and returns one of the group's values.
    """
    return taxi_legs(flights).groupBy("airport").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"),
    )


def state_taxi_time(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Pooled taxi mean per state, rolling airport totals up through the airport list.

    Legs are first reduced to one row per airport, so the lookup join sees one
    row per airport code whatever the flight volume, and Spark chooses the
    join from the measured sizes of both sides.
    """
    per_airport = airport_taxi_average(flights)
    states = airports.select(F.col("iata").alias("airport"), "state")
    return (
        per_airport.join(states, "airport", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("n_airports"),
            F.sum("n_obs").alias("n_obs"),
            (F.sum("total_minutes") / F.sum("n_obs")).alias("avg_minutes"),
        )
    )


def unchanged_taxi_averages(flights: DataFrame) -> DataFrame:
    """Airports whose cumulative mean taxi time did not move from one present file year to the next."""
    from contrail.operators.progressive import unchanged_taxi_averages as unchanged

    return unchanged(flights)


AIRPORT_TAXI_SQL = (
    f"WITH {TAXI_LEGS} SELECT airport, sum(minutes) AS total_minutes, count(*) AS n_obs, "
    "sum(minutes) / count(*) AS avg_minutes FROM legs GROUP BY airport"
)

TAXI_AIRPORT_RANKING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY avg_minutes DESC, airport) AS BIGINT) AS rank, "
    f"airport, total_minutes, n_obs, avg_minutes FROM ({AIRPORT_TAXI_SQL})"
)

AIRPORT_TAXI_MIN_SUPPORT_SQL = f"SELECT * FROM ({AIRPORT_TAXI_SQL}) WHERE n_obs >= 25"


def _extremes_sql(source: str, extra: str = "") -> str:
    return f"""
WITH p AS ({source})
SELECT * FROM (
  SELECT 'highest' AS side, CAST(row_number() OVER (ORDER BY avg_minutes DESC, airport) AS BIGINT) AS rank, airport{extra}, avg_minutes FROM p
  UNION ALL
  SELECT 'lowest', CAST(row_number() OVER (ORDER BY avg_minutes ASC, airport) AS BIGINT), airport{extra}, avg_minutes FROM p
) WHERE rank <= 3"""


AIRPORT_TAXI_EXTREMES_SQL = _extremes_sql(AIRPORT_TAXI_SQL)
AIRPORT_TAXI_EXTREMES_SUPPORTED_SQL = _extremes_sql(AIRPORT_TAXI_MIN_SUPPORT_SQL, ", n_obs")

TAXI_LEGS_SQL = f"WITH {TAXI_LEGS} SELECT airport, minutes, leg FROM legs"

AIRPORT_TAXI_OUT_IN_SPLIT_SQL = f"""
WITH {TAXI_LEGS}
SELECT airport, count_if(leg = 'out') AS n_out, avg(CASE WHEN leg = 'out' THEN minutes END) AS avg_out,
       count_if(leg = 'in') AS n_in, avg(CASE WHEN leg = 'in' THEN minutes END) AS avg_in
FROM legs GROUP BY airport"""

AIRPORT_TAXI_BY_YEAR_SQL = (
    f"WITH {TAXI_LEGS} SELECT file_year, airport, sum(minutes) AS total_minutes, count(*) AS n_obs, "
    "sum(minutes) / count(*) AS avg_minutes FROM legs GROUP BY file_year, airport"
)

CARRIER_TAXI_TIME_SQL = f"""
SELECT UniqueCarrier AS carrier, sum(m) AS total_minutes, count(*) AS n_obs, sum(m) / count(*) AS avg_minutes
FROM (SELECT UniqueCarrier, {decimal_of('TaxiOut')} AS m FROM flights WHERE {NOT_HEADER}
      UNION ALL SELECT UniqueCarrier, {decimal_of('TaxiIn')} FROM flights WHERE {NOT_HEADER})
WHERE m IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier"""

AIRPORT_TAXI_NAMED_SQL = f"""
WITH t AS ({AIRPORT_TAXI_SQL})
SELECT t.airport, t.n_obs, t.total_minutes, t.avg_minutes, a.airport AS name, a.city, a.state
FROM t LEFT JOIN airports a ON a.iata = t.airport"""

STATE_TAXI_TIME_SQL = f"""
WITH {TAXI_LEGS}
SELECT a.state, count(DISTINCT l.airport) AS n_airports, count(*) AS n_obs, sum(minutes) / count(*) AS avg_minutes
FROM legs l LEFT JOIN airports a ON a.iata = l.airport GROUP BY a.state"""


def airport_taxi_named(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Pooled taxi mean per airport with the name, city and state of the exactly equal code."""
    names = airports.select(F.col("iata").alias("airport"), F.col("airport").alias("name"), "city", "state")
    return (
        airport_taxi_average(flights)
        .join(names, "airport", "left")
        .select("airport", "n_obs", "total_minutes", "avg_minutes", "name", "city", "state")
    )

STREAM_AIRPORT_TAXI_SQL = f"SELECT airport, total_minutes, n_obs, avg_minutes FROM ({AIRPORT_TAXI_SQL})"


def airport_hourly_taxi_profile(flights: DataFrame) -> DataFrame:
    """Mean taxi-out per origin airport and scheduled departure hour: when each airport's runways queue.

    Uses taxi-out legs only (the departure queue), with a valid scheduled
    departure time from 0 to 2400; 2400 is hour 0.
    """
    from contrail.functions.fields import parse_int

    crs = parse_int("CRSDepTime")
    legs = (
        flights.where(not_header() & F.col("Origin").isNotNull())
        .select(
            F.col("Origin").alias("airport"),
            crs.alias("_crs"),
            parse_decimal("TaxiOut").alias("minutes"),
        )
        .where(F.col("minutes").isNotNull() & F.col("_crs").between(0, 2400))
        .withColumn("hour", (F.floor(F.col("_crs") / 100) % 24).cast("int"))
    )
    return legs.groupBy("airport", "hour").agg(
        F.count(F.lit(1)).alias("n_obs"), F.avg("minutes").alias("avg_taxi_out")
    )


AIRPORT_HOURLY_TAXI_PROFILE_SQL = f"""
SELECT Origin AS airport, CAST((crs // 100) % 24 AS INTEGER) AS hour, count(*) AS n_obs, avg(m) AS avg_taxi_out
FROM (SELECT Origin, {int_of('CRSDepTime')} AS crs, {decimal_of('TaxiOut')} AS m FROM flights WHERE {NOT_HEADER})
WHERE Origin IS NOT NULL AND m IS NOT NULL AND crs BETWEEN 0 AND 2400
GROUP BY 1, 2"""
