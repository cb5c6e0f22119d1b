"""Yearly totals kept in a store, from which the goal questions are answered for any span of years.

The store holds sums and counts for each file year and key, one partition a
year. A year that is delivered again replaces its own partition and nothing
else, and no answer reads a flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.fields import cancelled_flag, file_year, not_header, on_time_flag, parse_decimal, parse_int
from contrail.functions.sqltext import CANCELLED_FLIGHTS, COUNTED_FLIGHTS, FILE_YEAR, NOT_HEADER, TAXI_LEGS
from contrail.operators.ranking import HIGHEST, extremes
from contrail.schema import REASON_CODES

TOTALS_SCHEMA = "question string, key string, n long, total double, file_year int"
#: Rows of this question only show that a year has flights.
PRESENT = "present"


def yearly_totals(flights: DataFrame) -> DataFrame:
    """For each file year, question and key: how many flights or legs count, and the sum of what is averaged.

    A flight gives up to five contributions, so one scan and one aggregate do.
    """
    arr, dep = parse_int("ArrDelay"), parse_int("DepDelay")

    def part(question: str, key: Column, total: Column, counts: Column) -> Column:
        return F.when(counts & key.isNotNull(), F.struct(F.lit(question).alias("question"), key.alias("key"), total.cast("double").alias("total")))

    minutes = lambda c: parse_decimal(c)
    parts = F.array_compact(F.array(
        part("on_time", F.col("UniqueCarrier"), on_time_flag(arr, dep), arr.isNotNull() & dep.isNotNull()),
        part("taxi", F.col("Origin"), minutes("TaxiOut"), minutes("TaxiOut").isNotNull()),
        part("taxi", F.col("Dest"), minutes("TaxiIn"), minutes("TaxiIn").isNotNull()),
        part("cancellation", F.col("CancellationCode"), F.lit(1), (cancelled_flag() == 1) & F.col("CancellationCode").isin(list(REASON_CODES))),
        part(PRESENT, F.lit(""), F.lit(1), F.lit(True)),
    ))
    rows = flights.where(not_header()).select(file_year().alias("file_year"), F.inline(parts)).where("file_year IS NOT NULL")
    return rows.groupBy("file_year", "question", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total")).select("question", "key", "n", "total", "file_year")


def store_yearly_totals(flights: DataFrame, store: str) -> None:
    """Put the totals of all file years found in ``flights`` into the store; each replaces that year's earlier totals."""
    totals = yearly_totals(flights).repartition("file_year")
    totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_year").parquet(store)


def answers_by_span(spark: SparkSession, store: str, k: int = 3, min_legs: int = 25) -> DataFrame:
    """The goal questions for every span from one stored year to another: carriers, taxi times, cancellation reasons.

    Each year's totals are matched with the spans that cover it. There are a
    few hundred spans for two decades, whatever the number of flights.
    """
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(store)
    years = sorted(r[0] for r in totals.where(F.col("question") == PRESENT).select("file_year").collect())
    spans = [(year, first, last) for first in years for last in years if first <= last for year in years if first <= year <= last]
    covering = spark.createDataFrame(spans, "file_year int, first_year int, last_year int")
    span = ["first_year", "last_year"]
    summed = totals.where(F.col("question") != PRESENT).join(covering, "file_year").groupBy(*span, "question", "key").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    counts = F.col("question") == "cancellation"
    valued = summed.where((F.col("question") != "taxi") | (F.col("n") >= min_legs))
    valued = valued.withColumn("value", F.when(counts, F.col("n").cast("double")).otherwise(F.col("total") / F.col("n")))
    ranked = extremes(valued, "key", "value", k, [*span, "question"], ("n",))
    return ranked.where(~counts | ((F.col("side") == HIGHEST) & (F.col("rank") == 1))).select(*span, "question", "side", "rank", "key", "value", "n")


YEAR_SPANS_SQL = f"""
WITH {COUNTED_FLIGHTS}, {TAXI_LEGS}, {CANCELLED_FLIGHTS},
y AS (SELECT DISTINCT {FILE_YEAR} AS year FROM flights WHERE {NOT_HEADER}),
s AS (SELECT a.year AS first_year, b.year AS last_year FROM y a JOIN y b ON a.year <= b.year),
t AS (
  SELECT file_year, 'on_time' AS question, UniqueCarrier AS key, count(*) AS n, sum(on_time) AS total FROM counted WHERE UniqueCarrier IS NOT NULL GROUP BY ALL
  UNION ALL SELECT file_year, 'taxi', airport, count(*), sum(minutes) FROM legs GROUP BY ALL
  UNION ALL SELECT file_year, 'cancellation', code, count(*), NULL FROM cancelled WHERE code IN ('A', 'B', 'C', 'D') GROUP BY ALL),
m AS (
  SELECT first_year, last_year, question, key, CAST(sum(n) AS BIGINT) AS n,
         CASE question WHEN 'cancellation' THEN CAST(sum(n) AS DOUBLE) ELSE sum(total) / sum(n) END AS value
  FROM t JOIN s ON file_year BETWEEN first_year AND last_year GROUP BY first_year, last_year, question, key HAVING question <> 'taxi' OR sum(n) >= 25)
SELECT first_year, last_year, question, side, rank, key, value, n FROM (
  SELECT *, 'highest' AS side, row_number() OVER (PARTITION BY first_year, last_year, question ORDER BY value DESC, key) AS rank FROM m
  UNION ALL
  SELECT *, 'lowest', row_number() OVER (PARTITION BY first_year, last_year, question ORDER BY value, key) FROM m WHERE question <> 'cancellation')
WHERE rank <= CASE question WHEN 'cancellation' THEN 1 ELSE 3 END"""
