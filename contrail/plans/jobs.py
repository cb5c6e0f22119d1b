"""End-to-end jobs: read yearly files or tables, compute, and write results that later runs can read.

Each job is a function of paths, so it runs the same from the command line,
a scheduler or a notebook. Output folders are never overwritten by accident:
text results use Spark's default "error if exists" mode, and the partitioned
flight store replaces only the year partitions a run rewrites.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.fields import file_year, not_header
from contrail.operators import cancellations, corrections, ontime, quality, taxi, words
from contrail.operators.goals import goal_report
from contrail.operators.metrics import metric_file_sort
from contrail.operators.ranking import rank_desc
from contrail.operators.records import first_malformed_field, malformed_flights, typed_flights_with_year
from contrail.schema import RAW_FLIGHTS_SCHEMA, TYPED_FLIGHTS_SCHEMA
from contrail.session import committed_children
from contrail.sources.flights import flights_in_years, read_flight_files
from contrail.sources.lines import (
    line_ledger,
    malformed_delay_lines,
    parse_flight_lines,
    quarantined_flight_lines,
    raw_lines_on_time_ranking,
    read_raw_lines,
)
from contrail.sources.metrics import invalid_metric_lines, render_metric_lines
from contrail.sources.sinks import write_lines, write_ranked_tsv
from contrail.sources.text import read_text_lines


def _ranked(fn: Callable[[DataFrame], DataFrame], key: str, value: str) -> Callable[[DataFrame], DataFrame]:
    def ranked(table: DataFrame) -> DataFrame:
        return rank_desc(fn(table), key, value)

    ranked.__name__ = f"ranked_{fn.__name__}"
    return ranked


# Ranked measures by name: (function of a table, key column, value column, input kind).
MEASURES: dict[str, tuple[Callable[[DataFrame], DataFrame], str, str, str]] = {
    "ontime": (ontime.ontime_carrier_ranking, "carrier", "probability", "flights"),
    "taxi": (taxi.taxi_airport_ranking, "airport", "avg_minutes", "flights"),
    "cancel": (cancellations.cancellation_code_ranking, "code", "n_flights", "flights"),
    "words": (words.ranked_word_count, "word", "n", "text"),
    "origin_ontime": (_ranked(ontime.origin_on_time_probability, "origin", "probability"), "origin", "probability", "flights"),
    "dest_ontime": (_ranked(ontime.dest_on_time_probability, "dest", "probability"), "dest", "probability", "flights"),
    "carrier_taxi": (_ranked(taxi.carrier_taxi_time, "carrier", "avg_minutes"), "carrier", "avg_minutes", "flights"),
    "carrier_cancel_rate": (
        _ranked(cancellations.cancellation_rate_by_carrier, "carrier", "rate"), "carrier", "rate", "flights"
    ),
}

# The record fields each flight measure reads; a malformed value in one of them sets the row aside.
MEASURE_FIELDS = {
    "ontime": ("ArrDelay", "DepDelay"),
    "taxi": ("TaxiIn", "TaxiOut"),
    "cancel": ("Cancelled",),
    "origin_ontime": ("ArrDelay", "DepDelay"),
    "dest_ontime": ("ArrDelay", "DepDelay"),
    "carrier_taxi": ("TaxiIn", "TaxiOut"),
    "carrier_cancel_rate": ("Cancelled",),
}


def measure_quarantine(flights: DataFrame, measure: str) -> DataFrame:
    """Non-header rows whose fields used by ``measure`` are neither 'NA' nor valid, with the first bad field."""
    reason = first_malformed_field(MEASURE_FIELDS[measure])
    return flights.where(not_header()).withColumn("reason", reason).where(F.col("reason").isNotNull())


def ranked_measure(table: DataFrame, measure: str) -> DataFrame:
    """The named measure as (rank, key, value), largest value first."""
    fn, key, value, _ = MEASURES[measure]
    return fn(table).select("rank", F.col(key).alias("key"), F.col(value).cast("double").alias("value"))


def read_measure_input(spark: SparkSession, measure: str, path: str) -> DataFrame:
    """Yearly flight files for flight measures; any text files, one row per line, for words."""
    kind = MEASURES[measure][3]
    if kind == "text":
        return read_text_lines(spark, path)
    return read_flight_files(spark, path)


def run_ranked_job(
    spark: SparkSession,
    measure: str,
    input_path: str,
    output_path: str,
    legacy_float: bool = False,
    quarantine_path: str | None = None,
) -> dict:
    """Compute a measure from raw files and write ``key<TAB>value`` lines in rank order.

    Rows whose fields used by the measure are malformed are left out of the
    result; they are written to ``quarantine_path`` (when given) and counted
    in the returned report.
    """
    table = read_measure_input(spark, measure, input_path)
    fn, key, value, _ = MEASURES[measure]
    write_ranked_tsv(fn(table), output_path, key, value, legacy_float=legacy_float)
    report = {"measure": measure, "output": output_path}
    if MEASURES[measure][3] == "flights":
        bad = measure_quarantine(table, measure)
        if quarantine_path:
            bad.write.mode("errorifexists").parquet(quarantine_path)
            report["quarantined_rows"] = spark.read.parquet(quarantine_path).count()
        else:
            report["quarantined_rows"] = bad.count()
    return report


def run_progressive_job(
    spark: SparkSession, measure: str, flights: DataFrame, output_root: str, years: list[int] | None = None
) -> list[dict]:
    """One ranked folder per through-year, each computed on those years alone and timed.

    This is the per-prefix form used to measure how run time grows with the
    data; the single-pass tables in ``contrail.operators.progressive`` give the
    same numbers for all prefixes in one job. A re-run after a failure skips
    the prefixes whose folders were completely written, keeps the times
    recorded for them and redoes the rest. An output folder belongs to one
    measure; another one is refused.
    """
    owners = committed_children(spark, output_root, "_measure-")
    if owners and owners != [f"_measure-{measure}"]:
        raise ValueError(f"{output_root} holds another measure: {owners[0].removeprefix('_measure-')}")
    schema = "through_year int, seconds double"
    if not owners:
        spark.createDataFrame([], schema).write.json(f"{output_root}/_measure-{measure}")
    timed = committed_children(spark, output_root, "_timing-")
    earlier = {}
    if timed:
        rows = spark.read.schema(schema).json([f"{output_root}/{name}/part-*" for name in timed]).collect()
        earlier = {r.through_year: r.seconds for r in rows}
    if years is None:
        from contrail.operators.progressive import file_years

        years = sorted(r.file_year for r in file_years(flights).collect())
    done = set(committed_children(spark, output_root, "through_year="))
    timings = []
    for through in years:
        if f"through_year={through}" in done:
            timings.append({"through_year": through, "seconds": earlier.get(through)})
            continue
        start = time.perf_counter()
        prefix = flights_in_years(flights, years[0], through)
        fn, key, value, _ = MEASURES[measure]
        write_ranked_tsv(fn(prefix), f"{output_root}/through_year={through}", key, value)
        seconds = round(time.perf_counter() - start, 3)
        spark.createDataFrame([(through, seconds)], schema).write.mode("overwrite").json(f"{output_root}/_timing-{through}")
        timings.append({"through_year": through, "seconds": seconds})
    return timings


def write_year_partitioned(flights: DataFrame, path: str, quarantine_path: str | None = None) -> None:
    """Typed flights written as a table partitioned by file year.

    Dynamic partition overwrite replaces exactly the years present in this run,
    so re-running a year replaces its partition instead of adding a copy.
    Malformed rows are not written to the table; with ``quarantine_path`` they
    go there, partitioned the same way and replaced the same way, also where a
    year has none any more; ``read_quarantined`` reads them.

    Rows are first brought together by year, and a busy year is divided into
    several parts, so the number of files follows the data and not the number
    of tasks times that of years.
    """
    (
        typed_flights_with_year(flights)
        .hint("rebalance", "file_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_year")
        .parquet(path)
    )
    if quarantine_path:
        checked = flights.where(not_header()).select(file_year().alias("file_year"))
        _replace_quarantined(malformed_flights(flights).withColumn("file_year", file_year()), checked, quarantine_path)


def _replace_quarantined(bad: DataFrame, checked: DataFrame, path: str) -> None:
    """Replace the quarantined rows of every partition that ``checked`` names in its only column.

    Dynamic overwrite leaves partitions alone for which it gets no row. One
    that has become clean therefore gets a single row without a ``reason``,
    which takes the place of its earlier rows.
    """
    (part,) = checked.columns
    still_bad = bad.select(F.col(part).alias("_bad")).distinct()
    clean = checked.distinct().join(still_bad, F.col(part).eqNullSafe(F.col("_bad")), "left_anti")
    try:
        earlier = bad.sparkSession.read.schema(bad.schema).parquet(path).where(F.col("reason").isNotNull())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        held = earlier.select(F.col(part).alias("_held")).distinct()
        clean = clean.join(held, F.col(part).eqNullSafe(F.col("_held")), "left_semi")
    rows = bad.unionByName(clean, allowMissingColumns=True)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The rows now in quarantine, without the marks of partitions that have become clean."""
    return spark.read.parquet(path).where(F.col("reason").isNotNull())


def read_year_partitioned(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The partitioned flight store; a year range prunes whole partitions before any file is opened."""
    schema = T.StructType(TYPED_FLIGHTS_SCHEMA.fields + [T.StructField("file_year", T.IntegerType())])
    df = spark.read.schema(schema).parquet(path)
    if first is not None:
        df = df.where(F.col("file_year") >= first)
    if last is not None:
        df = df.where(F.col("file_year") <= last)
    return df


def store_raw_years(flights: DataFrame, path: str) -> None:
    """Flight rows as delivered, partitioned by file year; storing a year again replaces it."""
    by_year = flights.withColumn("file_year", file_year()).hint("rebalance", "file_year")
    by_year.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_year").parquet(path)


def report_on_years(spark: SparkSession, store: str, first: int, last: int, output: str) -> DataFrame:
    """Write the report on carriers, taxi times and cancellations for some years; only their partitions are read."""
    schema = T.StructType([*RAW_FLIGHTS_SCHEMA, T.StructField("file_year", T.IntegerType())])
    chosen = spark.read.schema(schema).parquet(store).where(F.col("file_year").between(first, last))
    report = goal_report(chosen)
    report.write.mode("errorifexists").parquet(output)
    return spark.read.schema(report.schema).parquet(output)


def write_line_ledger(lines: DataFrame, path: str) -> DataFrame:
    """Write what became of every line, by outcome: ``outcome=malformed`` is the quarantine. Returns the ledger."""
    line_ledger(lines).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return lines.sparkSession.read.schema("path string, offset long, line string, outcome string").parquet(path)


def deduplicate_to(flights: DataFrame, path: str) -> dict:
    """Write the deduplicated flight rows and report how many copies were removed."""
    deduped = quality.deduplicated_flights(flights)
    deduped.write.mode("errorifexists").parquet(path)
    written = flights.sparkSession.read.parquet(path).count()
    total = flights.where(F.col("Year") != "Year").count()
    return {"rows_in": total, "rows_out": written, "copies_removed": total - written}


def upsert_corrections(spark: SparkSession, updates: DataFrame, table_root: str) -> str:
    """Merge typed rows into the current-record table by identity, writing a new version.

    Versions are folders ``version=N``; readers take the highest one that was
    completely written, so a version left half-written by a failure is never
    read, and the next run writes over it. Merging the same rows again yields
    the same records, so a re-run changes nothing.
    """
    latest = latest_version(spark, table_root)
    if latest is None:
        merged = corrections.current_records(updates)
        version = 0
    else:
        existing = spark.read.parquet(f"{table_root}/version={latest}")
        merged = corrections.merge_corrections(existing, updates)
        version = latest + 1
    target = f"{table_root}/version={version}"
    merged.write.mode("overwrite").parquet(target)
    return target


def latest_version(spark: SparkSession, table_root: str) -> int | None:
    """The highest completely written ``version=N`` under ``table_root``, or None."""
    versions = [int(name.split("=", 1)[1]) for name in committed_children(spark, table_root, "version=")]
    return max(versions) if versions else None


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> dict:
    """Parse raw lines into the typed table (partitioned by year) and quarantine the malformed ones.

    Both outputs are also partitioned by the folder the lines came from
    (``source_dir``) and written with dynamic partition overwrite, so
    ingesting the same folder again replaces its rows instead of adding them,
    while other folders' rows stay.
    """
    from contrail.sources.lines import line_counts

    source_dir = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    parsed = parse_flight_lines(lines).withColumn("source_dir", source_dir)
    bad = quarantined_flight_lines(lines).withColumn("source_dir", source_dir)
    parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_dir", "Year").parquet(table_path)
    _replace_quarantined(bad, lines.select(source_dir.alias("source_dir")), quarantine_path)
    return {r.status: r.n_lines for r in line_counts(lines).collect()}


def raw_lines_ranking_job(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str | None = None) -> dict:
    """The on-time ranking from raw text files (plain or compressed), written as carrier<TAB>probability.

    Lines with a malformed delay are written to ``quarantine_path`` (with the
    file they came from) when given, and counted.
    """
    lines = read_raw_lines(spark, input_path)
    write_ranked_tsv(raw_lines_on_time_ranking(lines), output_path, "carrier", "probability")
    bad = malformed_delay_lines(lines)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)
        return {"quarantined_lines": spark.read.parquet(quarantine_path).count()}
    return {"quarantined_lines": bad.count()}


def render_metrics_job(lines: DataFrame, output_path: str) -> dict:
    """Write valid metric lines back as text with single-precision numbers; refuses an existing folder.

    Line tables are written in (path, offset) order; lines read straight from
    files keep their input order, each task writing its own part in sequence.
    """
    rendered = render_metric_lines(lines)
    order = ("path", "offset") if "offset" in lines.columns else ()
    write_lines(rendered, output_path, "text", order=order)
    return {"lines": lines.sparkSession.read.text(output_path).count()}


def folder_label(folder: Column) -> Column:
    """A folder's path as one folder name; one too long for that becomes a digest of it and its last 40 characters."""
    short = F.concat(F.substring(F.sha2(folder, 256), 1, 32), F.lit("-"), F.right(folder, F.lit(40)))
    return F.when(F.octet_length(F.url_encode(folder)) <= 240, folder).otherwise(short)


def metric_sort_job(spark: SparkSession, lines: DataFrame, output_root: str, quarantine_path: str | None = None) -> dict:
    """Re-sort metric output folders: one sorted ``key<TAB>value`` folder per input folder.

    Values are rendered as single-precision text, as the original outputs
    were. Output goes to ``output_root/folder=<escaped folder>/``, with long
    paths shortened by ``folder_label``; invalid lines go to
    ``quarantine_path`` when given, and are counted.
    """
    ranked = metric_file_sort(lines).withColumn("folder", folder_label(F.col("folder")))
    write_ranked_tsv(ranked, output_root, "key", "value", legacy_float=True, partition_by=("folder",))
    bad = invalid_metric_lines(lines)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)
    return {"invalid_lines": bad.count()}


def main(argv: list[str] | None = None) -> None:
    """``python -m contrail.plans.jobs <measure> <input> <output>``: rank a measure and write it."""
    import argparse

    from contrail.session import build_session

    parser = argparse.ArgumentParser(description="Rank a flight or text measure and write key<TAB>value lines.")
    parser.add_argument("measure", choices=sorted(MEASURES))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--legacy-float", action="store_true", help="render values as single-precision text")
    args = parser.parse_args(argv)
    spark = build_session()
    print(json.dumps(run_ranked_job(spark, args.measure, args.input, args.output, args.legacy_float)))


if __name__ == "__main__":
    main()
