"""Measures over growing year prefixes: the first year, the first two years, and so on.

Rather than rerun a job per prefix (reading early years again and again), the
measure's additive parts (sums and counts) are aggregated once per
(file year, key) in a single scan, then each through-year adds up the years
before it. The per-year table also holds one row with a null key for every
file year present, from the rows that add nothing to the measure, so the
list of through-years comes from the same small table (through a window over
it) instead of a second scan. That table is years x keys, a calendar- and
code-bounded size, whatever the number of flights. A key with no rows in a
later year still appears there, carried forward.

Ratios are always recomputed from the summed parts, never averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.fields import (
    cancellation_code,
    cancelled_flag,
    file_year,
    not_header,
    on_time_flag,
    parse_decimal,
    parse_int,
)
from contrail.functions.sqltext import COUNTED_FLIGHTS, TAXI_LEGS
from contrail.operators.ranking import extremes, rank_desc


def file_years(flights: DataFrame) -> DataFrame:
    """The distinct file years of the non-header rows."""
    return flights.where(not_header()).select(file_year().alias("file_year")).where(
        F.col("file_year").isNotNull()
    ).distinct()


def cumulative_totals(
    per_year: DataFrame,
    keys: str | Sequence[str],
    measures: Sequence[str],
    fill: dict | None = None,
) -> DataFrame:
    """Per (through_year, key): each measure summed over file years up to through_year.

    ``per_year`` has one row per (file_year, key) and at least one row for
    every file year present (rows with null keys count as years but are not
    reported). ``new_<measure>`` holds the through-year's own total (``fill``
    when the key had no rows that year).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    known = per_year.where(F.col("file_year").isNotNull())
    all_years = F.collect_set("file_year").over(Window.partitionBy())
    later = F.filter(F.col("_years"), lambda y: y >= F.col("file_year"))
    spread = known.withColumn("_years", all_years).select("*", F.explode(later).alias("through_year"))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    same_year = F.col("file_year") == F.col("through_year")
    out = (
        spread.where(not_null)
        .groupBy("through_year", *keys)
        .agg(
            *[F.sum(m).alias(m) for m in measures],
            *[F.sum(F.when(same_year, F.col(m))).alias(f"new_{m}") for m in measures],
        )
    )
    if fill:
        out = out.fillna({f"new_{m}": v for m, v in fill.items()})
    return out


def on_time_per_year(flights: DataFrame) -> DataFrame:
    """(file_year, carrier, n_on_time, n_flights); rows without both delays fall in a null-carrier row."""
    arr, dep = parse_int("ArrDelay"), parse_int("DepDelay")
    counted = arr.isNotNull() & dep.isNotNull()
    carrier = F.when(counted, F.col("UniqueCarrier"))
    return (
        flights.where(not_header())
        .groupBy(file_year().alias("file_year"), carrier.alias("carrier"))
        .agg(
            F.sum(F.when(counted, on_time_flag(arr, dep))).cast("long").alias("n_on_time"),
            F.count_if(counted).alias("n_flights"),
        )
    )


def taxi_per_year(flights: DataFrame) -> DataFrame:
    """(file_year, airport, total_minutes, n_obs); rows without a valid leg fall in a null-airport row."""
    legs = F.array(
        F.struct(F.col("Origin").alias("airport"), parse_decimal("TaxiOut").alias("minutes")),
        F.struct(F.col("Dest").alias("airport"), parse_decimal("TaxiIn").alias("minutes")),
    )
    valid = F.col("airport").isNotNull() & F.col("minutes").isNotNull()
    return (
        flights.where(not_header())
        .select(file_year().alias("file_year"), F.inline(legs))
        .groupBy("file_year", F.when(valid, F.col("airport")).alias("airport"))
        .agg(
            F.sum(F.when(valid, F.col("minutes"))).alias("total_minutes"),
            F.count_if(valid).alias("n_obs"),
        )
    )


def cancellations_per_year(flights: DataFrame) -> DataFrame:
    """(file_year, code, n_flights) over cancelled rows; other rows fall in a null-code row."""
    cancelled = F.coalesce(cancelled_flag() == 1, F.lit(False))
    return (
        flights.where(not_header())
        .groupBy(file_year().alias("file_year"), F.when(cancelled, cancellation_code()).alias("code"))
        .agg(F.count_if(cancelled).alias("n_flights"))
    )


def cumulative_on_time(flights: DataFrame) -> DataFrame:
    cum = cumulative_totals(on_time_per_year(flights), "carrier", ["n_on_time", "n_flights"])
    return cum.withColumn("probability", F.col("n_on_time") / F.col("n_flights"))


def ontime_progressive_years(flights: DataFrame) -> DataFrame:
    ranked = rank_desc(cumulative_on_time(flights), "carrier", "probability", ["through_year"])
    return ranked.select("through_year", "rank", "carrier", "n_on_time", "n_flights", "probability")


def progressive_carrier_extremes(flights: DataFrame, k: int = 3) -> DataFrame:
    return extremes(cumulative_on_time(flights), "carrier", "probability", k, ["through_year"])


def cumulative_taxi(flights: DataFrame, fill_new: bool = False) -> DataFrame:
    fill = {"total_minutes": 0.0, "n_obs": 0} if fill_new else None
    cum = cumulative_totals(taxi_per_year(flights), "airport", ["total_minutes", "n_obs"], fill)
    return cum.withColumn("avg_minutes", F.col("total_minutes") / F.col("n_obs"))


def taxi_progressive_years(flights: DataFrame) -> DataFrame:
    ranked = rank_desc(cumulative_taxi(flights), "airport", "avg_minutes", ["through_year"])
    return ranked.select("through_year", "rank", "airport", "total_minutes", "n_obs", "avg_minutes")


def progressive_airport_taxi_extremes(flights: DataFrame, k: int = 3, min_obs: int = 25) -> DataFrame:
    supported = cumulative_taxi(flights).where(F.col("n_obs") >= min_obs)
    return extremes(supported, "airport", "avg_minutes", k, ["through_year"], extra=("n_obs",))


def cancellation_progressive_years(flights: DataFrame) -> DataFrame:
    cum = cumulative_totals(cancellations_per_year(flights), "code", ["n_flights"])
    ranked = rank_desc(cum, "code", "n_flights", ["through_year"])
    return ranked.select("through_year", "rank", "code", "n_flights")


def unchanged_taxi_averages(flights: DataFrame) -> DataFrame:
    """Airports whose cumulative mean did not move from one present file year to the next.

    Built on the cumulative per-(year, airport) totals, then a ``lag`` over the
    present years of each airport (years x airports rows).
    """
    cum = cumulative_taxi(flights, fill_new=True)
    w = Window.partitionBy("airport").orderBy("through_year")
    return (
        cum.withColumn("prev_avg", F.lag("avg_minutes").over(w))
        .withColumn("prev_n", F.lag("n_obs").over(w))
        .where(F.col("prev_n").isNotNull() & (F.col("prev_n") > 0) & (F.col("avg_minutes") == F.col("prev_avg")))
        .select("through_year", "airport", "avg_minutes", F.col("new_n_obs").alias("n_new_obs"))
    )


_YEARS_SQL = (
    "SELECT DISTINCT CAST(regexp_extract(source_file, '([0-9]+)[.]csv', 1) AS INTEGER) AS through_year "
    "FROM flights WHERE Year IS DISTINCT FROM 'Year' AND regexp_extract(source_file, '([0-9]+)[.]csv', 1) <> ''"
)

CUMULATIVE_ON_TIME_SQL = f"""
WITH {COUNTED_FLIGHTS}, years AS ({_YEARS_SQL})
SELECT y.through_year, c.UniqueCarrier AS carrier, CAST(sum(on_time) AS BIGINT) AS n_on_time, count(*) AS n_flights,
       sum(on_time) / count(*) AS probability
FROM counted c JOIN years y ON c.file_year <= y.through_year
WHERE c.UniqueCarrier IS NOT NULL GROUP BY y.through_year, c.UniqueCarrier"""

ONTIME_PROGRESSIVE_YEARS_SQL = f"""
SELECT through_year, CAST(row_number() OVER (PARTITION BY through_year ORDER BY probability DESC, carrier) AS BIGINT) AS rank,
       carrier, n_on_time, n_flights, probability FROM ({CUMULATIVE_ON_TIME_SQL})"""

PROGRESSIVE_CARRIER_EXTREMES_SQL = f"""
WITH p AS ({CUMULATIVE_ON_TIME_SQL})
SELECT * FROM (
  SELECT through_year, 'highest' AS side,
         CAST(row_number() OVER (PARTITION BY through_year ORDER BY probability DESC, carrier) AS BIGINT) AS rank, carrier, probability FROM p
  UNION ALL
  SELECT through_year, 'lowest',
         CAST(row_number() OVER (PARTITION BY through_year ORDER BY probability ASC, carrier) AS BIGINT), carrier, probability FROM p
) WHERE rank <= 3"""

CUMULATIVE_TAXI_SQL = f"""
WITH {TAXI_LEGS}, years AS ({_YEARS_SQL})
SELECT y.through_year, l.airport, sum(minutes) AS total_minutes, count(*) AS n_obs, sum(minutes) / count(*) AS avg_minutes
FROM legs l JOIN years y ON l.file_year <= y.through_year GROUP BY y.through_year, l.airport"""

TAXI_PROGRESSIVE_YEARS_SQL = f"""
SELECT through_year, CAST(row_number() OVER (PARTITION BY through_year ORDER BY avg_minutes DESC, airport) AS BIGINT) AS rank,
       airport, total_minutes, n_obs, avg_minutes FROM ({CUMULATIVE_TAXI_SQL})"""

PROGRESSIVE_AIRPORT_TAXI_EXTREMES_SQL = f"""
WITH p AS (SELECT * FROM ({CUMULATIVE_TAXI_SQL}) WHERE n_obs >= 25)
SELECT * FROM (
  SELECT through_year, 'highest' AS side,
         CAST(row_number() OVER (PARTITION BY through_year ORDER BY avg_minutes DESC, airport) AS BIGINT) AS rank, airport, n_obs, avg_minutes FROM p
  UNION ALL
  SELECT through_year, 'lowest',
         CAST(row_number() OVER (PARTITION BY through_year ORDER BY avg_minutes ASC, airport) AS BIGINT), airport, n_obs, avg_minutes FROM p
) WHERE rank <= 3"""

UNCHANGED_TAXI_AVERAGES_SQL = f"""
WITH {TAXI_LEGS}, years AS ({_YEARS_SQL}),
ordered AS (SELECT through_year, lag(through_year) OVER (ORDER BY through_year) AS prev_year FROM years),
cum AS (
  SELECT y.through_year, l.airport, sum(minutes) / count(*) AS avg_minutes
  FROM legs l JOIN years y ON l.file_year <= y.through_year GROUP BY y.through_year, l.airport),
new AS (SELECT file_year, airport, count(*) AS n FROM legs GROUP BY file_year, airport)
SELECT c.through_year, c.airport, c.avg_minutes, coalesce(n.n, 0) AS n_new_obs
FROM cum c JOIN ordered o ON o.through_year = c.through_year
JOIN cum p ON p.through_year = o.prev_year AND p.airport = c.airport
LEFT JOIN new n ON n.file_year = c.through_year AND n.airport = c.airport
WHERE c.avg_minutes = p.avg_minutes"""
