"""Cancellations: how many flights were cancelled, and for which recorded reason.

A flight is cancelled when its Cancelled field is 'NA' or a valid integer
other than 0; a malformed flag leaves the row out. Codes are kept verbatim, so
'NA', '' and 'A'..'D' are separate buckets, and a null code counts as ''.
Counts aggregate in two phases; the code domain is a handful of values, so
the final aggregate is tiny whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import cancellation_code, cancelled_flag, file_year, not_header, parse_int
from contrail.functions.sqltext import CANCELLED, CANCELLED_FLIGHTS, NOT_HEADER, FILE_YEAR, int_of
from contrail.operators.ranking import label_codes, rank_desc
from contrail.schema import REASON_CODES


def cancelled_flights(flights: DataFrame) -> DataFrame:
    """Non-header cancelled rows, with ``code`` (null read as '')."""
    return flights.where(not_header() & (cancelled_flag() == 1)).withColumn("code", cancellation_code())


def cancellation_counts(flights: DataFrame) -> DataFrame:
    return cancelled_flights(flights).groupBy("code").agg(F.count(F.lit(1)).alias("n_flights"))


def cancellation_code_ranking(flights: DataFrame) -> DataFrame:
    return rank_desc(cancellation_counts(flights), "code", "n_flights").select("rank", "code", "n_flights")


def top_cancellation_reason(flights: DataFrame, reasons: DataFrame) -> DataFrame:
    """The most frequent of the four reason codes, with its description; no row when none occurs."""
    counts = cancellation_counts(flights).where(F.col("code").isin(list(REASON_CODES)))
    top = counts.orderBy(F.col("n_flights").desc(), F.col("code").asc()).limit(1)
    labels = reasons.select("code", "description")
    return top.join(labels, "code", "left").select("code", "description", "n_flights")


def cancellation_counts_labelled(flights: DataFrame, reasons: DataFrame) -> DataFrame:
    labelled = label_codes(cancellation_counts(flights), reasons, "code", "code", "description")
    return labelled.select("code", "n_flights", "description")


def cancellation_codes_by_year(flights: DataFrame) -> DataFrame:
    per = (
        cancelled_flights(flights)
        .groupBy(file_year().alias("file_year"), "code")
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )
    totals = per.groupBy("file_year").agg(F.sum("n_flights").alias("_year_total"))
    return (
        per.join(totals, "file_year")
        .withColumn("share", F.col("n_flights") / F.col("_year_total"))
        .drop("_year_total")
    )


def cancellation_codes_by_carrier(flights: DataFrame) -> DataFrame:
    return (
        cancelled_flights(flights)
        .where(F.col("UniqueCarrier").isNotNull())
        .groupBy(F.col("UniqueCarrier").alias("carrier"), "code")
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )


def _rate(df: DataFrame, keys: list) -> DataFrame:
    flag = cancelled_flag()
    return (
        df.where(flag.isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_flights"), F.sum(flag).cast("long").alias("n_cancelled"))
        .withColumn("rate", F.col("n_cancelled") / F.col("n_flights"))
    )


def cancellation_rate_by_carrier(flights: DataFrame) -> DataFrame:
    src = flights.where(not_header() & F.col("UniqueCarrier").isNotNull())
    return _rate(src, [F.col("UniqueCarrier").alias("carrier")])


def monthly_cancellation_rate(flights: DataFrame) -> DataFrame:
    src = (
        flights.where(not_header())
        .withColumn("_yr", parse_int("Year"))
        .withColumn("_mo", parse_int("Month"))
        .where(F.col("_yr").isNotNull() & F.col("_mo").between(1, 12))
    )
    return _rate(src, [F.col("_yr").alias("year"), F.col("_mo").alias("month")])


CANCELLATION_COUNTS_SQL = f"WITH {CANCELLED_FLIGHTS} SELECT code, count(*) AS n_flights FROM cancelled GROUP BY code"

CANCELLATION_CODE_RANKING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, code) AS BIGINT) AS rank, code, n_flights "
    f"FROM ({CANCELLATION_COUNTS_SQL})"
)

TOP_CANCELLATION_REASON_SQL = f"""
SELECT c.code, r.description, c.n_flights FROM ({CANCELLATION_COUNTS_SQL}) c
LEFT JOIN cancel_reasons r ON r.code = c.code
WHERE c.code IN ('A', 'B', 'C', 'D') ORDER BY c.n_flights DESC, c.code LIMIT 1"""

CANCELLATION_COUNTS_LABELLED_SQL = f"""
SELECT c.code, c.n_flights, r.description FROM ({CANCELLATION_COUNTS_SQL}) c
LEFT JOIN cancel_reasons r ON r.code = c.code"""

CANCELLATION_CODES_BY_YEAR_SQL = f"""
WITH {CANCELLED_FLIGHTS}
SELECT file_year, code, count(*) AS n_flights,
       count(*) / sum(count(*)) OVER (PARTITION BY file_year) AS share
FROM cancelled GROUP BY file_year, code"""

CANCELLATION_CODES_BY_CARRIER_SQL = f"""
WITH {CANCELLED_FLIGHTS}
SELECT UniqueCarrier AS carrier, code, count(*) AS n_flights
FROM cancelled WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier, code"""

CANCELLATION_RATE_BY_CARRIER_SQL = f"""
SELECT UniqueCarrier AS carrier, count(*) AS n_flights, CAST(sum(c) AS BIGINT) AS n_cancelled, sum(c) / count(*) AS rate
FROM (SELECT UniqueCarrier, {CANCELLED} AS c FROM flights WHERE {NOT_HEADER})
WHERE c IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier"""

MONTHLY_CANCELLATION_RATE_SQL = f"""
SELECT yr AS year, mo AS month, count(*) AS n_flights, CAST(sum(c) AS BIGINT) AS n_cancelled, sum(c) / count(*) AS rate
FROM (SELECT {int_of('Year')} AS yr, {int_of('Month')} AS mo, {CANCELLED} AS c FROM flights WHERE {NOT_HEADER})
WHERE c IS NOT NULL AND yr IS NOT NULL AND mo BETWEEN 1 AND 12 GROUP BY yr, mo"""

CANCELLATION_PROGRESSIVE_YEARS_SQL = f"""
WITH {CANCELLED_FLIGHTS},
years AS (SELECT DISTINCT {FILE_YEAR} AS through_year FROM flights WHERE {NOT_HEADER} AND {FILE_YEAR} IS NOT NULL),
cum AS (SELECT y.through_year, c.code, count(*) AS n_flights FROM cancelled c JOIN years y ON c.file_year <= y.through_year
        GROUP BY y.through_year, c.code)
SELECT through_year, CAST(row_number() OVER (PARTITION BY through_year ORDER BY n_flights DESC, code) AS BIGINT) AS rank,
       code, n_flights FROM cum"""
