"""Keeping measures current while flight rows, raw lines or documents keep arriving.

Every stream here follows one pattern:

- the source is a folder that files land in, read with Structured Streaming;
- progress (which files were read) and aggregation state live in a
  checkpoint folder on shared storage, so a restarted query resumes exactly
  where it stopped;
- each micro-batch's output is written with ``foreachBatch`` to its own
  ``batch_id=N`` folder in overwrite mode, so a batch replayed after a crash
  replaces its earlier attempt instead of adding to it (exactly once);
- the current result is the latest row per key across those folders.

Aggregations run in update mode: a micro-batch emits only the keys it
changed. The daily on-time stream keeps no state: its batches write their own
counts, which the result sums up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.fields import flight_date
from contrail.functions.sqltext import COUNTED_FLIGHTS, date_of
from contrail.operators.cancellations import cancellation_counts
from contrail.operators.ontime import carrier_on_time_probability, counted_flights
from contrail.operators.revisions import delivered_delays, latest_deliveries, on_time_of_latest
from contrail.operators.taxi import airport_taxi_average
from contrail.operators.words import word_count
from contrail.plans.tables import DOCUMENTS_SCHEMA, LINES_SCHEMA
from contrail.schema import RAW_FLIGHTS_SCHEMA
from contrail.session import tune_session
from contrail.sources.lines import parse_flight_lines, quarantined_flight_lines

# Files that one micro-batch reads at most, so that a long backlog takes neither one huge batch nor one batch a file.
FILES_PER_BATCH = 1000

# A day stays open for late rows until midnight at the start of flight_date + 8 days.
DAY_CLOSES_AFTER_DAYS = 8


def read_landing(spark: SparkSession, folder: str, schema, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files landing in ``folder`` (or its subfolders) as a stream, oldest first, a few files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _batch_writer(output: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def start_changes_stream(
    result: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = "update",
    every_seconds: int | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch's changed rows to ``output/batch_id=N``.

    Without ``every_seconds`` the query processes what has landed and stops;
    with it, the query keeps running and looks for new files at that interval.
    """
    writer = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(output, transform))
    )
    if every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current result: for each key, the row written by the latest batch.

    ``max_by`` is an aggregate, so this reduces per task before the shuffle.
    """
    changes = spark.read.parquet(output)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def on_time_by_carrier_stream(flights: DataFrame) -> DataFrame:
    return carrier_on_time_probability(flights)


def taxi_by_airport_stream(flights: DataFrame) -> DataFrame:
    return airport_taxi_average(flights).select("airport", "total_minutes", "n_obs", "avg_minutes")


def cancellation_counts_stream(flights: DataFrame) -> DataFrame:
    return cancellation_counts(flights)


STREAM_MEASURES = {
    "ontime": (on_time_by_carrier_stream, ["carrier"], ["n_on_time", "n_flights", "probability"]),
    "taxi": (taxi_by_airport_stream, ["airport"], ["total_minutes", "n_obs", "avg_minutes"]),
    "cancel": (cancellation_counts_stream, ["code"], ["n_flights"]),
}


def run_flight_measure_stream(
    spark: SparkSession, measure: str, landing: str, root: str, every_seconds: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process every flight file that has landed (resuming from ``root``), then return the current result.

    With ``every_seconds`` the query runs until stopped, and the current
    result can be read at any time with ``current_result``.
    """
    fn, keys, values = STREAM_MEASURES[measure]
    stream = read_landing(spark, landing, RAW_FLIGHTS_SCHEMA, files_per_batch)
    query = start_changes_stream(fn(stream), f"{root}/changes", f"{root}/checkpoint", every_seconds=every_seconds)
    run_to_completion(query)
    return current_result(spark, measure, root)


def current_result(spark: SparkSession, measure: str, root: str) -> DataFrame:
    """The latest value per key written so far by a flight measure stream under ``root``."""
    _, keys, values = STREAM_MEASURES[measure]
    return latest_rows(spark, f"{root}/changes", keys, values)


def run_word_count_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Word counts over every landed document file; state is per distinct word."""
    stream = read_landing(spark, landing, DOCUMENTS_SCHEMA, files_per_batch)
    query = start_changes_stream(word_count(stream), f"{root}/changes", f"{root}/checkpoint")
    run_to_completion(query)
    return latest_rows(spark, f"{root}/changes", ["word"], ["n"])


def timely_and_late(flights: DataFrame) -> DataFrame:
    """Counted flights with ``flight_date`` and whether the row was stored after its day had closed."""
    dated = counted_flights(flights).withColumn("flight_date", flight_date()).where(F.col("flight_date").isNotNull())
    # Late: stored on or after the day flight_date + 8 days starts, i.e. on that date or later.
    late = F.to_date(F.col("ingested_at")) >= F.date_add(F.col("flight_date"), DAY_CLOSES_AFTER_DAYS)
    return dated.withColumn("is_late", late)


def _per_day(batch: DataFrame) -> DataFrame:
    """Counts of one batch per flight date, carrier and lateness."""
    return batch.groupBy("flight_date", "carrier", "is_late").agg(
        F.sum("on_time").cast("long").alias("n_on_time"), F.count(F.lit(1)).alias("n_flights")
    )


def run_daily_on_time_stream(
    spark: SparkSession, landing: str, root: str, files_per_batch: int = FILES_PER_BATCH
) -> tuple[DataFrame, DataFrame]:
    """Daily on-time probability per carrier, and the number of late rows per flight date.

    Whether a row is late depends on that row alone, so files may land in any
    order. Each batch writes its own counts and the result sums them up: no
    state is kept between batches, and no watermark can drop a timely row.
    """
    rows = timely_and_late(read_landing(spark, landing, RAW_FLIGHTS_SCHEMA, files_per_batch))
    rows = rows.select("flight_date", F.col("UniqueCarrier").alias("carrier"), "is_late", "on_time")
    run_to_completion(start_changes_stream(rows, f"{root}/daily", f"{root}/checkpoint-daily", mode="append", transform=_per_day))
    counts = spark.read.parquet(f"{root}/daily")
    result = (
        counts.where(~F.col("is_late") & F.col("carrier").isNotNull())
        .groupBy("flight_date", "carrier")
        .agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_flights").alias("n_flights"))
        .withColumn("probability", F.col("n_on_time") / F.col("n_flights"))
    )
    return result, counts.where("is_late").groupBy("flight_date").agg(F.sum("n_flights").alias("n_late"))


def run_current_on_time_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """On-time probability per carrier in which a flight delivered again replaces its earlier delivery.

    Each batch writes the delivery that counts of each of its flights. Which
    one counts does not depend on the order of arrival, so batches merge by
    the same rule, and a replayed batch changes nothing.
    """
    tune_session(spark)  # reading every key field as a number makes methods that the JVM would not compile
    rows = delivered_delays(read_landing(spark, landing, RAW_FLIGHTS_SCHEMA, files_per_batch))
    run_to_completion(start_changes_stream(rows, f"{root}/latest", f"{root}/checkpoint", mode="append", transform=latest_deliveries))
    return current_on_time(spark, root)


def current_on_time(spark: SparkSession, root: str) -> DataFrame:
    """What ``run_current_on_time_stream`` has found so far under ``root``."""
    return on_time_of_latest(latest_deliveries(spark.read.parquet(f"{root}/latest")))


def run_line_ingest_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append parsed lines to the typed table and malformed ones to the quarantine, batch by batch.

    Each batch writes both outputs under its own ``batch_id`` folder, so a
    replayed batch overwrites itself and no line is written twice.
    """
    lines = read_landing(spark, landing, LINES_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parse_flight_lines(batch).write.mode("overwrite").parquet(f"{root}/table/batch_id={batch_id}")
        quarantined_flight_lines(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    query = (
        lines.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return spark.read.parquet(f"{root}/table").drop("batch_id")


DAILY_ON_TIME_SQL = f"""
WITH {COUNTED_FLIGHTS}
SELECT fd AS flight_date, UniqueCarrier AS carrier, CAST(sum(on_time) AS BIGINT) AS n_on_time, count(*) AS n_flights,
       sum(on_time) / count(*) AS probability
FROM (SELECT *, {date_of('Year', 'Month', 'DayofMonth')} AS fd FROM counted) c
WHERE fd IS NOT NULL AND UniqueCarrier IS NOT NULL AND ingested_at < CAST(fd + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY fd, UniqueCarrier"""
