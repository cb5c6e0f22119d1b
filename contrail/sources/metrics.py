"""Metric output files: ``key<TAB>number`` lines written by earlier runs.

A line is valid when it holds a tab and the text between the first and
second tab (or the line end), trimmed of spaces, is a finite number, exponent
form allowed. The key is everything before the first tab, verbatim. Results
are rendered back with the legacy single-precision text (``317868.0``,
``1.6777216E7``), which is exactly Spark's FLOAT-to-STRING cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.fields import parse_number


def _value_field(line: Column) -> Column:
    return F.get(F.split(line, "\t", -1), 1)


def _key_field(line: Column) -> Column:
    return F.substring_index(line, "\t", 1)


def with_metric_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``key``, ``value`` (null when the line is invalid) and ``folder`` (path without its last segment)."""
    line = F.col(line_col)
    has_tab = F.instr(line, "\t") > 0
    out = lines.withColumn("key", _key_field(line)).withColumn(
        "value", F.when(has_tab, parse_number(_value_field(line)))
    )
    if "path" in lines.columns:
        out = out.withColumn("folder", F.regexp_replace(F.col("path"), "/[^/]*$", ""))
    return out


def _line_keys(lines: DataFrame) -> list[str]:
    # Line tables carry (path, offset); lines read straight from files carry only the path.
    return [c for c in ("path", "offset") if c in lines.columns]


def parse_metric_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as (path, offset, key, value)."""
    return with_metric_fields(lines).where(F.col("value").isNotNull()).select(*_line_keys(lines), "key", "value")


def invalid_metric_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not key<TAB>number, with path and offset, for quarantine."""
    return with_metric_fields(lines).where(F.col("value").isNull()).select(*_line_keys(lines), "line")


def float_text(value: Column) -> Column:
    """The number rounded to single precision, in the shortest text that reads back to it.

    Some Java versions write more digits than needed once a number takes an
    exponent, so there the fewest digits that give the same number are sought.
    """
    number = value.cast("float")
    forms = [F.regexp_replace(F.format_string(f"%.{n}E", number), r"E(-?)\+?0*(\d)", "E$1$2") for n in range(1, 9)]
    shortest = F.coalesce(*(F.when(text.try_cast("float") == number, text) for text in forms), number.cast("string"))
    size = F.abs(number)
    return F.when(((size >= 1e7) | ((size < 1e-3) & (size > 0))) & (size < float("inf")), shortest).otherwise(number.cast("string"))


def render_metric_lines(lines: DataFrame) -> DataFrame:
    """Valid lines re-rendered as ``key<TAB>value`` with single-precision numbers."""
    parsed = parse_metric_lines(lines)
    text = F.concat(F.col("key"), F.lit("\t"), float_text(F.col("value"))).alias("text")
    return parsed.select(*_line_keys(lines), text)


def read_metric_files(spark: SparkSession, path: str) -> DataFrame:
    """Metric text files under ``path`` (searched recursively) as (path, line); each file's folder names the run."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
