"""Approximate per-group statistics with stated error, computed with mergeable sketches.

``percentile_approx`` (a Greenwald-Khanna quantile summary) and
``approx_count_distinct`` (HyperLogLog++) both aggregate in two phases: each
task builds a summary of bounded size per group and only summaries cross the
shuffle, so a carrier flying a third of all flights costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import not_header, parse_int

# Rank error of percentile_approx is 1 / accuracy: 10,000 gives 0.0001, well inside 0.01.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01


def carrier_delay_quantiles(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per carrier: exact count and approximate 50th, 90th and 99th percentile departure delay."""
    src = (
        flights.where(not_header() & F.col("UniqueCarrier").isNotNull())
        .select(F.col("UniqueCarrier").alias("carrier"), parse_int("DepDelay").alias("dep"))
        .where(F.col("dep").isNotNull())
    )
    q = F.percentile_approx("dep", [0.5, 0.9, 0.99], accuracy)
    return (
        src.groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "carrier",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def distinct_tails_per_carrier(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per carrier: approximate distinct tail numbers and the exact number of rows carrying one."""
    src = flights.where(
        not_header() & F.col("UniqueCarrier").isNotNull() & F.col("TailNum").isNotNull() & (F.col("TailNum") != "NA")
    )
    return src.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(
        F.approx_count_distinct("TailNum", rsd).alias("est_tails"), F.count(F.lit(1)).alias("n_rows")
    )
