"""Shuffled shards whose order can be computed instead of stored.

Every row gets a global row number, and a keyed permutation of those numbers
gives its place in the shuffle; shard and slot are that place divided by the
number of shards. The permutation is a Feistel network over a grid of just
over ``n`` cells; a number that lands outside the table is sent through again
until it falls inside (cycle walking), so it stays one-to-one. The same seed
gives the same shuffle, and no row's place depends on how Spark ran.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.ranking import sequential_rank

ROUNDS = 6


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of each row number from 0 to ``n - 1`` in a shuffle of them all."""
    if n < 2:
        return number
    high = isqrt(n - 1) + 1
    low = -(-n // high)

    def once(x: Column) -> Column:
        cell = F.struct(F.floor(x / low).cast("long").alias("a"), (x % low).alias("b"))

        def round_of(cell: Column, i: Column) -> Column:
            a, b = cell["a"], cell["b"]
            mixed = F.when(i % 2 == 0, F.pmod(a + F.xxhash64(b, i, F.lit(seed)) % high, F.lit(high))).otherwise(a)
            other = F.when(i % 2 == 1, F.pmod(b + F.xxhash64(a, i, F.lit(seed)) % low, F.lit(low))).otherwise(b)
            return F.struct(mixed.alias("a"), other.alias("b"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), cell, round_of, lambda c: c["a"] * low + c["b"])

    # A walk meets each of the few cells outside the table at most once.
    outside = high * low - n
    place = once(number)
    if outside:
        walk = F.sequence(F.lit(1), F.lit(min(outside, 64)))
        again = F.aggregate(walk, place, lambda x, _: F.when(x >= n, once(x)).otherwise(x))
        place = F.when(place >= n, again).otherwise(place)
    return place


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with its ``shard`` and ``slot``; shard sizes differ by one row at most.

    Also returned: ``size`` (bytes of the text plus one), ``text_crc32`` and
    ``place`` in the whole shuffle. Rows are numbered by id, then by text
    checksum and size; rows equal in all three, such as a row delivered again,
    are interchangeable. Null ids come first and a null text counts as empty.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.monotonically_increasing_id().alias("_tie"),
    )
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_crc32").asc(), F.col("size").asc()]
    numbered = sequential_rank(rows, order, name="_number", tiebreak=F.col("_tie"))
    place = permuted(F.col("_number") - 1, docs.count(), seed)
    placed = numbered.select("doc_id", "size", "text_crc32", place.cast("long").alias("place"))
    return placed.withColumns({"shard": (F.col("place") % shards).cast("int"), "slot": F.floor(F.col("place") / shards).cast("long")})
