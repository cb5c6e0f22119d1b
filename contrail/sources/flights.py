"""Reading flight records: yearly text files, raw line tables and the stored flight table.

Yearly files are read by position with an explicit 29-field text layout. A
comma always separates fields (quotes mean nothing), an empty field stays ''
and a short line leaves its trailing fields null, exactly as delivered. The
text source decompresses ``.bz2``/``.gz`` files by extension, and bzip2 files
stay splittable, so one large yearly file still fans out over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.fields import file_year, not_header
from contrail.schema import FLIGHT_FIELDS, RAW_FLIGHTS_SCHEMA


def split_record(line: Column, n_fields: int = len(FLIGHT_FIELDS)) -> list[Column]:
    """The first ``n_fields`` comma-separated fields of a line; missing trailing fields are null."""
    parts = F.split(line, ",", -1)
    return [F.get(parts, i).alias(FLIGHT_FIELDS[i]) for i in range(n_fields)]


def read_flight_files(spark: SparkSession, paths: str | Sequence[str], names: str | None = None) -> DataFrame:
    """Yearly flight files (plain or compressed) as the raw flight table, blank lines skipped.

    With ``names``, only files whose name matches that pattern are read.

    ``source_file`` is the file name and ``ingested_at`` the file's modification
    time (as wall-clock time in the session time zone), taken from the scan's file metadata, so no row leaves the JVM.
    """
    raw = spark.read.text(list(paths) if not isinstance(paths, str) else paths, pathGlobFilter=names)
    # Blank lines carry no record; they are skipped rather than treated as malformed rows.
    return raw.where(F.col("value") != "").select(
        *split_record(F.col("value")),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ingested_at"),
    )


def year_range_pattern(first: int, last: int, suffix: str = ".csv*") -> str:
    """A pattern for the names of the yearly files from ``first`` to ``last``: the number right before '.csv' decides."""
    years = ",".join(str(y) for y in range(first, last + 1)) or "-"
    return f"{{,*[^0-9]}}{{{years}}}{suffix}"


def read_flight_years(spark: SparkSession, directory: str, first: int, last: int) -> DataFrame:
    """Only the yearly files of the chosen range; other files are skipped, and a year without a file is not an error."""
    return read_flight_files(spark, directory, year_range_pattern(first, last))


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The stored raw flight table (Parquet), with its declared all-text layout."""
    return spark.read.schema(RAW_FLIGHTS_SCHEMA).parquet(path)


def without_headers(flights: DataFrame) -> DataFrame:
    """Every row but header lines, whose Year field is exactly 'Year'."""
    return flights.where(not_header())


def flights_in_years(flights: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of the yearly files ``first``..``last``; the file decides, not the Year field."""
    fy = file_year()
    return without_headers(flights).where(fy.between(first, last))


def stored_years(flights: DataFrame, first: int, last: int) -> DataFrame:
    """The stored rows of the yearly files ``first``..``last``.

    The names of these files are looked up first, which reads one column, so
    that the scan can skip parts of the table that hold other files.
    """
    names = [r[0] for r in flights.select("source_file").distinct().where(file_year().between(first, last)).toLocalIterator()]
    return flights.where(F.col("source_file").isin(names)) if names else flights.limit(0)
