"""Exact deduplication against everything seen before, through a stored index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by the
text's digest. A batch of documents is reduced to digests, those the index
lacks are found by a sort-merge anti-join that reads the index without
shuffling it, and only they are appended. Texts themselves are read once and
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import SPACES, attach_groups, stored


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with every run of white space read as one space; a null text counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256)


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """The session's name for the index stored at ``path``; an empty index is declared where there is none.

    ``buckets`` belongs to the stored layout and must stay the same over the
    index's life. Choose it so that a bucket of the full index fits a task.
    """
    name = f"text_digests_{spark.sql('SELECT sha2(:path, 256)', {'path': path}).first()[0][:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(
    docs: DataFrame, index: str, batch: str, text: str = "text", key: str = "doc_id", buckets: int = 64, row: str | None = None
) -> DataFrame:
    """Which rows of ``docs`` stay, given the texts already in ``index``; new texts are appended to it.

    Returns one row per document: its id, ``keep_id`` (the id that holds this
    text in the index), ``group_size`` (rows of this batch with the text),
    ``kept`` and ``text_sha256``. Of equal texts the row with the smallest id
    stays, unless an earlier batch brought the text. Rows that share both id
    and text count as one row delivered again and stay or go together; a null
    id stays only where no other row has the text. With ``row``, the name of a
    column of unique numbers, exactly one row of each text stays, and that
    column is returned as well.

    ``batch`` names the delivery. Running a batch again, after a failure for
    instance, gives the same answer and appends nothing twice.
    """
    spark = docs.sparkSession
    own = [row] if row else []
    digests = stored(docs.select(F.col(key).cast("long").alias(key), text_digest(text).alias("text_sha256"), *own), "digests")
    # Of equal ids the smallest row number stays; a null id comes last.
    staying = [F.min(F.struct(F.col(key).isNull(), key, row))[row].alias("_staying")] if row else []
    groups = stored(
        digests.groupBy("text_sha256").agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("group_size"), *staying), "digest-groups"
    )
    unseen = groups.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    unseen = unseen.select("text_sha256", F.col("_first").alias("keep_id"), F.lit(batch).alias("batch"))
    unseen.repartition(buckets, "text_sha256").write.insertInto(index)
    known = groups.drop("_first").join(spark.table(index).hint("merge"), "text_sha256")
    rows = attach_groups(digests, known, "text_sha256", "group_size")
    kept = (F.col("batch") == batch) & (F.col(row) == F.col("_staying") if row else F.col(key).eqNullSafe(F.col("keep_id")))
    return rows.select(key, "keep_id", "group_size", kept.alias("kept"), "text_sha256", *own)
