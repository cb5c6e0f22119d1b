"""Re-sorting and summarising metric output folders of ``key<TAB>number`` lines.

A folder is a line's path without its last segment; each folder is one
earlier result. Folders can be very uneven (one may hold most lines), so the
full per-folder sort uses the distributed ``sequential_rank`` and the top and
bottom three use a group-limited window that trims each task's share to three
rows per folder before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.sqltext import number_of
from contrail.operators.ranking import extremes, sequential_rank
from contrail.sources.metrics import with_metric_fields


def valid_metric_entries(lines: DataFrame) -> DataFrame:
    return with_metric_fields(lines).where(F.col("value").isNotNull())


def metric_file_sort(lines: DataFrame) -> DataFrame:
    """Valid lines ranked within their folder: largest value first, ties by key."""
    # A last sort key unique to each line spreads repeated identical lines over partitions:
    # the line's (path, offset) when known, else its position in the scan.
    if "offset" in lines.columns:
        line_id = F.xxhash64("path", "offset")
    else:
        line_id = F.monotonically_increasing_id()
    entries = valid_metric_entries(lines).select("folder", "key", "value", line_id.alias("_line_hash"))
    ranked = sequential_rank(
        entries,
        [F.col("value").desc(), F.col("key").asc()],
        partition_by=["folder"],
        tiebreak=F.col("_line_hash"),
    )
    return ranked.select("folder", "rank", "key", "value")


def metric_file_extremes(lines: DataFrame, k: int = 3) -> DataFrame:
    entries = valid_metric_entries(lines).select("folder", "key", "value")
    return extremes(entries, "key", "value", k, partition_by=["folder"]).select(
        "folder", "side", "rank", "key", "value"
    )


_PARSED = f"""
parsed AS (
  SELECT path, "offset", regexp_replace(path, '/[^/]*$', '') AS folder, split_part(line, chr(9), 1) AS key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN {number_of("string_split(line, chr(9))[2]")} END AS value
  FROM metric_lines),
valid AS (SELECT path, "offset", folder, key, value FROM parsed WHERE value IS NOT NULL)"""

METRIC_LINES_PARSE_SQL = f'WITH {_PARSED} SELECT path, "offset", key, value FROM valid'

METRIC_FILE_SORT_SQL = f"""
WITH {_PARSED}
SELECT folder, CAST(row_number() OVER (PARTITION BY folder ORDER BY value DESC, key) AS BIGINT) AS rank, key, value
FROM valid"""

METRIC_FILE_EXTREMES_SQL = f"""
WITH {_PARSED}
SELECT * FROM (
  SELECT folder, 'highest' AS side,
         CAST(row_number() OVER (PARTITION BY folder ORDER BY value DESC, key) AS BIGINT) AS rank, key, value FROM valid
  UNION ALL
  SELECT folder, 'lowest', CAST(row_number() OVER (PARTITION BY folder ORDER BY value ASC, key) AS BIGINT), key, value
  FROM valid
) WHERE rank <= 3"""
