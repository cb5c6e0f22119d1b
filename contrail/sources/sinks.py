"""Writing results as headerless ``key<TAB>value`` text, in rank order.

Writers use Spark's default save mode, which refuses an existing output
folder, so a job never silently replaces an earlier result. Rows are sorted
by a range-partitioned sort before the write: part files come out in order,
and each part is written by its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.metrics import float_text


def tsv_line(key: Column, value: Column) -> Column:
    return F.concat(F.coalesce(key, F.lit("")), F.lit("\t"), value.cast("string"))


def write_ranked_tsv(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    rank: str = "rank",
    legacy_float: bool = False,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write ``key<TAB>value`` lines sorted by ``rank``; fails if ``path`` exists.

    ``legacy_float`` renders numbers as single-precision text. With
    ``partition_by``, one sub-folder per value (``through_year=1995/``) holds
    that slice's ranked lines.
    """
    v = float_text(F.col(value)) if legacy_float else F.col(value)
    lines = df.select(*partition_by, F.col(rank), tsv_line(F.col(key), v).alias("value"))
    ordered = lines.orderBy(*[F.col(p) for p in partition_by], F.col(rank)).drop(rank)
    writer = ordered.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_lines(df: DataFrame, path: str, column: str = "text", order: tuple[str, ...] = ()) -> None:
    """Write one text column as lines (optionally ordered); fails if ``path`` exists."""
    out = df.orderBy(*order) if order else df
    out.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
