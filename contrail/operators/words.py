"""Word counts over text collections.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed; vertical tab, no-break and other Unicode
spaces belong to tokens. Case and punctuation are kept, with no normalisation.

Exact counts are a split-explode-count plan that aggregates in two phases.
The frequent-word report shuffles no words at all: each task keeps a bounded
sketch of its most frequent tokens, and only the sketches are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.ranking import sequential_rank

# The five characters that separate tokens: space, tab, line feed, carriage return, form feed.
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"


def pieces(text: Column) -> Column:
    """The text split at every run of separators; null text gives null (no pieces).

    Leading or trailing separators leave an empty piece, which callers drop.
    """
    return F.split(text, TOKEN_SEPARATORS, -1)


def words(docs: DataFrame, text: str = "text", *carry: str) -> DataFrame:
    """One row per token occurrence, ``carry`` columns alongside.

    Empty pieces are dropped after the explode, in generated code, rather than
    with an array lambda, which Spark evaluates outside code generation.
    """
    return docs.select(*carry, F.explode(pieces(F.col(text))).alias("word")).where(F.col("word") != "")


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    return words(docs, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_language(docs: DataFrame) -> DataFrame:
    return words(docs, "text", "lang").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))


def ranked_word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Word counts ranked by frequency (ties by word), ranks 1..n without gaps.

    The vocabulary grows with the data, so the rank is computed by a
    distributed sort with per-partition offsets, never in a single task.
    """
    counts = word_count(docs, text)
    ranked = sequential_rank(counts, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "n")


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line of each document: LF, CR or CRLF ends a line; a final terminator adds no line."""
    parts = F.split(F.col("text"), r"\r\n|\r|\n", -1)
    trailing = F.col("text").rlike(r"[\r\n]\z")
    lines = F.when(trailing, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(lines).alias("pos", "line")
    ).select("doc_id", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def top_words(docs: DataFrame, min_share: float = 0.005, error: float = 0.001, text: str = "text") -> DataFrame:
    """Words with at least ``min_share`` of all tokens, with estimated counts.

    One pass: each task keeps a sketch of frequent items, the sketches are
    merged, and nothing else crosses the shuffle. The sketch tracks a hundred words
    for every ``1 / error``, so an estimate is off by far less than an
    ``error`` share of all tokens.
    """
    most, tracked = int(1 / min_share) + 50, int(100 / error)
    found = words(docs, text).agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    listed = found.select(F.explode("top").alias("w"), "total").select(F.col("w.item").alias("word"), F.col("w.count").alias("est_n"), "total")
    return listed.where(F.col("est_n") >= min_share * F.col("total")).select("word", "est_n")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word"""

WORD_COUNT_BY_LANGUAGE_SQL = r"""
SELECT lang, word, count(*) AS n FROM (
  SELECT lang, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY lang, word"""

RANKED_WORD_COUNT_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS rank, word, n FROM ({WORD_COUNT_SQL})"
)

TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, n AS est_n FROM c WHERE n >= 0.005 * (SELECT sum(n) FROM c)"""

DOCUMENT_LINES_SQL = r"""
WITH s AS (
  SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts, regexp_matches(text, '[\r\n]$') AS ends_nl
  FROM documents WHERE text IS NOT NULL),
t AS (SELECT doc_id, CASE WHEN ends_nl THEN parts[1:len(parts) - 1] ELSE parts END AS lines FROM s)
SELECT doc_id, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS line FROM t"""
