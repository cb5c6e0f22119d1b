"""Ordering metric tables: full rankings, top and bottom k, and a skew-safe global rank.

Two ranking strategies, chosen by the size of what is ranked:

- ``rank_small`` ranks an aggregated table whose size is bounded by a small
  domain (carriers, airports, cancellation codes, years). A window without a
  partition moves it to one task, which is cheap because the domain is tiny
  however large the input was.
- ``sequential_rank`` ranks tables that grow with the data (word counts,
  metric lines). It range-partitions and sorts across the cluster, counts
  rows per output partition, and turns those counts into offsets, so no task
  ever holds more than one sorted partition, even when one group holds a
  third of all rows.

Ties are always broken by key ascending in code-point order, which is the
binary order Spark uses for strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIGHEST = "highest"
LOWEST = "lowest"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_small(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """``row_number`` as BIGINT over a table bounded by a small key domain."""
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def rank_desc(df: DataFrame, key: str, value: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank 1 for the largest value, ties by key ascending."""
    return rank_small(df, [F.col(value).desc(), F.col(key).asc()], partition_by)


def extremes(
    df: DataFrame,
    key: str,
    value: str,
    k: int = 3,
    partition_by: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> DataFrame:
    """The k largest (side 'highest') and k smallest (side 'lowest') values, ranked 1..k.

    A ``row_number <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so each task forwards at most k rows per group whatever the
    group size.
    """
    parts = list(partition_by)

    def side(name: str, order: Column) -> DataFrame:
        w = (Window.partitionBy(*parts) if parts else Window).orderBy(order, F.col(key).asc())
        return (
            df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*parts, F.lit(name).alias("side"), F.col("rank").cast("long").alias("rank"), key, *extra, value)
        )

    return side(HIGHEST, F.col(value).desc()).unionByName(side(LOWEST, F.col(value).asc()))


def sequential_rank(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "rank",
    tiebreak: Column | None = None,
) -> DataFrame:
    """Gap-free ``row_number`` within ``partition_by`` (or globally), computed without a single-task window.

    The table is sorted once across the cluster and checkpointed so the sort
    is not repeated; each output partition then contributes a (partition,
    group) count, and a running sum of those counts gives every row its offset.
    The offsets table has at most one row per partition and group boundary.

    Range partitioning cannot split rows with equal sort keys, so when many
    rows may tie exactly (the same metric line delivered again and again),
    ``tiebreak`` adds a last sort key, such as a hash of each row's identity,
    that spreads them over partitions.
    """
    from contrail.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    parts = list(partition_by)
    sort_order = [F.col(p).asc() for p in parts] + list(order) + ([tiebreak] if tiebreak is not None else [])
    sorted_df = (
        df.orderBy(*sort_order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.checkpoint(eager=True)
    stats = sorted_df.groupBy("_part", *parts).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*parts) if parts else Window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if not parts:
        # One row per output partition: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    return (
        sorted_df.join(offsets, ["_part", *parts])
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_row", "_first", "_offset")
    )


def sort_metric_desc(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """A metric table in display order: largest value first, ties by key."""
    return df.orderBy(F.col(value).desc(), F.col(key).asc())


def min_support(df: DataFrame, count_col: str = "n_obs", min_obs: int = 25) -> DataFrame:
    """Keep groups with at least ``min_obs`` observations: a HAVING on an aggregated table."""
    return df.where(F.col(count_col) >= min_obs)


def label_codes(metric: DataFrame, labels: DataFrame, key: str, code_col: str = "code", label_col: str = "label") -> DataFrame:
    """Attach readable names to the codes of an aggregated table; unknown codes get a null label.

    The join runs after aggregation (one row per code), so its cost does not
    grow with the flights, and Spark chooses its strategy from measured sizes.
    """
    names = labels.select(F.col(code_col).alias(key), F.col(label_col))
    return metric.join(names, key, "left")
