"""Mixing sources to target weights, without sorting any document.

Each document has a fixed place on a hash line. Sizes are summed by source and
hash bucket; the running sum finds the bucket in which a source reaches its
budget, and only that bucket is divided again. What remains is one hash
threshold per source, and taking documents is a filter. A larger budget takes
a superset of what a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.common import NOT_SPACES, numbered, stored

#: The hash line has 60 bits, divided 12 at a time.
BITS, STEP = 60, 12
#: Up to so many sources, their thresholds are broadcast.
FEW_SOURCES = 100_000


def shares(sizes: dict[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Each source's part of the total size by repeating ``weights``, none above ``most`` times its own size.

    Sources go by code point, null last. What a source cannot take is shared
    among the others by weight, until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    free = [s for s in names if sizes[s]]
    targets.update((s, 0.0) for s in names if not sizes[s])
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        for s in full or free:
            targets[s] = float(most * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        free = [s for s in free if s not in targets]
    return targets


def mixture(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0,
    text: str = "text", key: str = "doc_id", source: str = "source", row: str | None = None,
) -> DataFrame:
    """How often the mix takes each document: ``copies`` from 0 to ``most``.

    Returns one row per document: id, ``source``, ``size`` in words,
    ``source_size``, the source's ``target`` and ``copies``. A document is
    taken as often as its source's target holds the source whole, and once
    more if its hash lies below the source's threshold. A null text has no
    words. Rows repeated with the same id and text are taken alike. With
    ``row``, that column is returned as well. One number per source passes
    through the driver.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    own = [F.col(row).alias("_row")] if row else []
    rows = docs.select(
        *own, F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.regexp_count(content, F.lit(NOT_SPACES)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(key), F.crc32(content.cast("binary")), F.lit(seed)), 64 - BITS).alias("place"),
    )
    rows = stored(rows, "mix-sizes")
    sizes = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).toLocalIterator()}
    targets = shares(sizes, weights, most)
    whole = {s: min(most, int(targets[s] // n)) if n else 0 for s, n in sizes.items()}
    rest = {s: targets[s] - whole[s] * n for s, n in sizes.items()}
    edges = _thresholds(rows, {s: x for s, x in rest.items() if x > 0})
    fields = "source string, source_size long, target double, _whole int, _edge long"
    table = spark.createDataFrame([(s, n, targets[s], whole[s], edges.get(s, 0)) for s, n in sizes.items()], fields)
    if len(sizes) <= FEW_SOURCES:
        table = F.broadcast(table)
    joined = rows.alias("r").join(table.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    copies = F.col("_whole") + (F.col("place") < F.col("_edge")).cast("int")
    return joined.select("doc_id", "r.source", "size", "source_size", "target", copies.alias("copies"), *(F.col("_row").alias(row) for _ in own))


def _thresholds(rows: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For each source, the hash below which its documents sum up to the budget as nearly as can be."""
    spark = rows.sparkSession
    kind = T.StructType.fromDDL("source string, _prefix long, _left double")
    edges: dict[str | None, int] = {}
    search = {s: (0, left) for s, left in budgets.items()}
    for shift in range(BITS - STEP, -1, -STEP):
        if not search:
            break
        now = spark.createDataFrame([(s, prefix, left) for s, (prefix, left) in search.items()], kind)
        now = F.broadcast(now) if len(search) <= FEW_SOURCES else now
        inside = rows.alias("r").join(
            now.alias("n"),
            F.col("r.source").eqNullSafe(F.col("n.source")) & (F.shiftright("place", shift + STEP) == F.col("_prefix")),
        )
        buckets = inside.groupBy("r.source", F.shiftright("place", shift).alias("_bucket")).agg(
            F.sum("size").alias("_size"), F.first("_left").alias("_left"),
            F.min("place").alias("_low"), F.max("place").alias("_high"),
        )
        # At most 2**STEP buckets for a source, however many documents it has.
        line = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        summed = buckets.withColumn("_sum", F.sum("_size").over(line))
        crossed = summed.where(F.col("_sum") >= F.col("_left")).groupBy("source").agg(
            F.min(F.struct("_bucket", "_size", "_sum", "_left", "_low", "_high")).alias("b")
        )
        search = {}
        for name, b in crossed.toLocalIterator():
            left = b["_left"] - (b["_sum"] - b["_size"])
            if b["_low"] == b["_high"] or shift == 0:
                edges[name] = b["_low"] + int(left * 2 >= b["_size"])
            else:
                search[name] = (b["_bucket"], left)
    return edges


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it; ids may repeat."""
    rows = numbered(docs)
    plan = mixture(rows, weights, most, seed, row="_row").where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return rows.join(plan, "_row").withColumn("_repeat", repeats).select(*docs.columns)
