"""Several flight measures from one scan.

Each flight contributes (measure, key, numerator, denominator) tuples, one
per measure it counts for: its carrier's on-time flag, its origin's and
destination's on-time flags, its taxi legs at each airport and for its
carrier, its cancellation code, its carrier's cancellation flag. The tuples
are generated inside the scan with ``inline(array(struct, ...))`` and reduced
by one two-phase aggregate on (measure, key), so however many measures are
asked for, the flights are read once and only per-key partial sums cross the
shuffle. Ratios are computed from the summed parts; counts are the summed
numerators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import cancellation_code, cancelled_flag, not_header, on_time_flag, parse_decimal, parse_int
from contrail.operators.ranking import rank_desc

# Measures whose value is the summed numerator (a count) rather than numerator / denominator.
COUNT_MEASURES = frozenset({"cancel"})


def _part(measure: str, key: Column, num: Column, den: Column, counts: Column) -> Column:
    """One contribution; rows where ``counts`` is false contribute nothing."""
    keep = F.coalesce(counts, F.lit(False)) & key.isNotNull()
    return F.struct(
        F.lit(measure).alias("measure"),
        F.when(keep, key).alias("key"),
        num.cast("double").alias("num"),
        F.lit(1).cast("long").alias("den"),
    )


def flight_contributions(flights: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(measure, key, num, den) rows for the requested measures, from one pass over the flights.

    Each field is parsed once in a projection; the generator only combines
    the parsed columns, so asking for more measures adds little per row.
    """
    parsed = flights.where(not_header()).select(
        F.col("UniqueCarrier").alias("_carrier"),
        F.col("Origin").alias("_origin"),
        F.col("Dest").alias("_dest"),
        cancellation_code().alias("_code"),
        parse_int("ArrDelay").alias("_arr"),
        parse_int("DepDelay").alias("_dep"),
        parse_decimal("TaxiOut").alias("_taxi_out"),
        parse_decimal("TaxiIn").alias("_taxi_in"),
        cancelled_flag().alias("_flag"),
    )
    arr, dep = F.col("_arr"), F.col("_dep")
    counted = arr.isNotNull() & dep.isNotNull()
    on_time = on_time_flag(arr, dep)
    taxi_out, taxi_in, flag = F.col("_taxi_out"), F.col("_taxi_in"), F.col("_flag")
    carrier, origin, dest = F.col("_carrier"), F.col("_origin"), F.col("_dest")
    parts = {
        "ontime": [_part("ontime", carrier, on_time, F.lit(1), counted)],
        "origin_ontime": [_part("origin_ontime", origin, on_time, F.lit(1), counted)],
        "dest_ontime": [_part("dest_ontime", dest, on_time, F.lit(1), counted)],
        "taxi": [
            _part("taxi", origin, taxi_out, F.lit(1), taxi_out.isNotNull()),
            _part("taxi", dest, taxi_in, F.lit(1), taxi_in.isNotNull()),
        ],
        "carrier_taxi": [
            _part("carrier_taxi", carrier, taxi_out, F.lit(1), taxi_out.isNotNull()),
            _part("carrier_taxi", carrier, taxi_in, F.lit(1), taxi_in.isNotNull()),
        ],
        "cancel": [_part("cancel", F.col("_code"), F.lit(1), F.lit(1), flag == 1)],
        "carrier_cancel_rate": [_part("carrier_cancel_rate", carrier, flag, F.lit(1), flag.isNotNull())],
    }
    wanted = [p for m in measures for p in parts[m]]
    return parsed.select(F.inline(F.array(*wanted))).where(F.col("key").isNotNull())


def flight_measures(flights: DataFrame, measures: Sequence[str]) -> DataFrame:
    """(measure, rank, key, value) for the requested flight measures, ranked within each measure."""
    totals = (
        flight_contributions(flights, measures)
        .groupBy("measure", "key")
        .agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
    )
    value = F.when(F.col("measure").isin(list(COUNT_MEASURES)), F.col("num")).otherwise(F.col("num") / F.col("den"))
    ranked = rank_desc(totals.withColumn("value", value.cast("double")), "key", "value", ["measure"])
    return ranked.select("measure", "rank", "key", "value")
