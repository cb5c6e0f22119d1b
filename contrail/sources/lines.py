"""Raw yearly-file lines, as a line reader delivers them, parsed into flight records.

Each line splits on every comma (quotes mean nothing). Empty lines and header
lines (first field ``Year``) are skipped wherever they occur, so files with
and without a leading header mix freely. A line is kept when it has exactly
29 fields and every numeric field is 'NA' or valid; otherwise it goes to the
quarantine with its path, offset and the reason. Parsing is one projection
per line: no shuffle, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.fields import cast_checked_field, field_is_valid, parse_int, typed_once
from contrail.schema import FLIGHT_FIELDS, NUMERIC_FIELDS

N_FIELDS = len(FLIGHT_FIELDS)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` (searched recursively, plain or compressed) as (path, line).

    Lines read this way carry only their file; ``read_lines_with_offsets`` also tells where each begins.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as (path, offset, line), ``offset`` being the line's first byte in the uncompressed file.

    Lines end at a line feed, a carriage return or both in this order. Large
    files are read in blocks by many tasks. The blocks' sizes are summed up
    first, one row a block; lines are then counted within their block only.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    read = raw.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), "value", F.endswith("value", F.lit("\r")).alias("_crlf"),
    )
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy("path", "_block").agg(F.sum(F.octet_length("value") + 1).alias("_bytes"))
    blocks = blocks.select("path", "_block", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_before"))
    body = F.when(F.col("_crlf"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    parts = read.withColumn("_parts", F.split(body, "\r", -1))
    lines = parts.select("path", "_block", "_row", "_crlf", F.size("_parts").alias("_n"), F.posexplode("_parts").alias("_at", "line"))
    ending = F.when(F.col("_crlf") & (F.col("_at") == F.col("_n") - 1), 2).otherwise(1)
    above = Window.partitionBy("path", "_block").orderBy("_row", "_at").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(F.octet_length("line") + ending).over(above), F.lit(0))
    placed = lines.withColumn("_inside", inside).join(blocks, ["path", "_block"])
    return placed.select("path", (F.col("_before") + F.col("_inside")).alias("offset"), "line")


def _split(lines: DataFrame) -> DataFrame:
    """The lines with their fields; each line is split once, however many checks look at its fields."""
    parts = F.split(F.col("line"), ",", -1).alias("_parts")
    out = typed_once(lines, *[F.col(c) for c in lines.columns], parts).withColumn("_n", F.size("_parts"))
    return out.withColumns({f: F.get(F.col("_parts"), i) for i, f in enumerate(FLIGHT_FIELDS)})


def _is_skipped() -> F.Column:
    return (F.col("line") == "") | (F.get(F.col("_parts"), 0) == "Year")


def _reason() -> F.Column:
    bad_field = F.coalesce(*[F.when(~field_is_valid(f), F.lit(f)) for f in NUMERIC_FIELDS])
    return F.when(F.col("_n") != N_FIELDS, F.format_string("field_count=%d", F.col("_n"))).otherwise(bad_field)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` ('skipped', 'kept' or 'quarantined') and ``reason``."""
    split = _split(lines)
    reason = _reason()
    return split.withColumn(
        "status",
        F.when(_is_skipped(), F.lit("skipped")).when(reason.isNull(), F.lit("kept")).otherwise(F.lit("quarantined")),
    ).withColumn("reason", F.when(~_is_skipped(), reason))


def line_ledger(lines: DataFrame) -> DataFrame:
    """Every line with what becomes of it: 'blank', 'header', 'kept' or 'malformed'."""
    outcome = (
        F.when(F.col("line") == "", "blank")
        .when(F.get(F.col("_parts"), 0) == "Year", "header")
        .when(_reason().isNull(), "kept")
        .otherwise("malformed")
    )
    return _split(lines).select("path", "offset", "line", outcome.alias("outcome"))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Kept lines as typed flight records with their path and offset."""
    split = _split(lines).where(~_is_skipped()).where(_reason().isNull())
    keys = [c for c in ("path", "offset") if c in lines.columns]
    # Kept lines passed every field check, so a plain cast types them.
    typed = [cast_checked_field(f).alias(f) if f in NUMERIC_FIELDS else F.col(f) for f in FLIGHT_FIELDS]
    return split.select(*keys, *typed)


def quarantined_flight_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with path, offset and the reason (field count or first bad field)."""
    keys = [c for c in ("path", "offset") if c in lines.columns]
    return (
        _split(lines)
        .where(~_is_skipped())
        .withColumn("reason", _reason())
        .where(F.col("reason").isNotNull())
        .select(*keys, "line", "reason")
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """How many lines were kept, skipped and quarantined."""
    return classify_lines(lines).groupBy("status").agg(F.count(F.lit(1)).alias("n_lines"))


def delay_lines(lines: DataFrame) -> DataFrame:
    """Lines that count for the on-time ranking: at least 16 fields, both delays valid.

    Only the fields the ranking reads are checked, as in the original job.
    """
    parts = F.split(F.col("line"), ",", -1)
    src = lines.select(
        parts.alias("_p"),
        F.col("line"),
    ).where((F.col("line") != "") & ~F.get(F.col("_p"), 0).eqNullSafe("Year"))
    return (
        src.where(F.size("_p") >= 16)
        .select(
            F.get(F.col("_p"), 8).alias("carrier"),
            parse_int(F.get(F.col("_p"), 14)).alias("arr"),
            parse_int(F.get(F.col("_p"), 15)).alias("dep"),
        )
        .where(F.col("arr").isNotNull() & F.col("dep").isNotNull())
    )


def malformed_delay_lines(lines: DataFrame) -> DataFrame:
    """Non-empty, non-header lines the on-time ranking cannot use, with the reason."""
    parts = F.split(F.col("line"), ",", -1)
    keys = [c for c in ("path", "offset") if c in lines.columns]
    arr, dep = F.get(parts, 14), F.get(parts, 15)
    reason = (
        F.when(F.size(parts) < 16, F.format_string("field_count=%d", F.size(parts)))
        .when(parse_int(arr).isNull() & (arr != "NA"), F.lit("ArrDelay"))
        .when(parse_int(dep).isNull() & (dep != "NA"), F.lit("DepDelay"))
    )
    return (
        lines.where((F.col("line") != "") & ~F.get(parts, 0).eqNullSafe("Year"))
        .select(*keys, "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def raw_lines_on_time_ranking(lines: DataFrame) -> DataFrame:
    """Carriers ranked by on-time probability straight from raw file lines."""
    from contrail.operators.ranking import rank_desc

    counted = delay_lines(lines).where(F.col("carrier").isNotNull())
    probs = (
        counted.groupBy("carrier")
        .agg(
            F.count_if((F.col("arr") <= 15) & (F.col("dep") <= 15)).alias("n_on_time"),
            F.count(F.lit(1)).alias("n_flights"),
        )
        .withColumn("probability", F.col("n_on_time") / F.col("n_flights"))
    )
    return rank_desc(probs, "carrier", "probability").select("rank", "carrier", "n_on_time", "n_flights", "probability")


def _fields_sql() -> str:
    return ", ".join(f"p[{i + 1}] AS {f}" for i, f in enumerate(FLIGHT_FIELDS))


def _ingest_sql() -> str:
    from contrail.operators.records import _typed_sql, _valid_sql

    typed = ", ".join(_typed_sql(f) for f in FLIGHT_FIELDS)
    valid = " AND ".join(_valid_sql(f) for f in NUMERIC_FIELDS)
    return f"""
SELECT path, "offset", {typed} FROM (
  SELECT path, "offset", line, len(p) AS n, {_fields_sql()}
  FROM (SELECT *, string_split(line, ',') AS p FROM flight_lines))
WHERE line <> '' AND Year IS DISTINCT FROM 'Year' AND n = 29 AND {valid}"""


FLIGHT_LINES_INGEST_SQL = _ingest_sql()

RAW_LINES_ON_TIME_RANKING_SQL = """
WITH c AS (
  SELECT p[9] AS carrier,
         CASE WHEN regexp_full_match(trim(p[15], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[15], ' ') AS INTEGER) END AS arr,
         CASE WHEN regexp_full_match(trim(p[16], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[16], ' ') AS INTEGER) END AS dep
  FROM (SELECT *, string_split(line, ',') AS p FROM flight_lines)
  WHERE line <> '' AND p[1] <> 'Year' AND len(p) >= 16),
r AS (SELECT carrier, count_if(arr <= 15 AND dep <= 15) AS n_on_time, count(*) AS n_flights,
             count_if(arr <= 15 AND dep <= 15) / count(*) AS probability
      FROM c WHERE arr IS NOT NULL AND dep IS NOT NULL AND carrier IS NOT NULL GROUP BY carrier)
SELECT CAST(row_number() OVER (ORDER BY probability DESC, carrier) AS BIGINT) AS rank, carrier, n_on_time, n_flights,
       probability FROM r"""
