"""Text collections as lines: plain or compressed files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``text``, with the file it came from.

    Line breaks are LF, CR or CRLF; ``.gz`` and ``.bz2`` files are decompressed by extension.
    """
    return spark.read.text(path).select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("path"))
