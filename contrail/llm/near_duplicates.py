"""Near-duplicate documents: a Jaccard join on word shingles through a MinHash LSH forest.

Each distinct text gets a MinHash signature, cut into one label for each tree.
A tree is its labels in sorted order, which makes it a prefix trie: texts whose
labels begin alike lie side by side and form a node. The join first compares
texts whose whole labels match, as close copies do. The links found there show
how similar linked texts are in this corpus. From that the matched prefix is
shortened, one value at a time, until the expected share of links that meet in
some tree reaches the target recall. Every match is verified on the full
shingle sets, and verified links join texts into classes.

A group of thousands of near copies shares its nodes as a whole. Its members
are first compared with a leader, which puts most of them into one class. What
then still shares a node but no class is compared pair by pair. Large nodes are
split into blocks for this: a task compares two blocks and returns only the
links that join classes. Texts equal in all their words are reduced to one
before the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from contrail.llm.common import attach_groups, in_pieces, list_column, stored, tidied

TREES, DEPTH = 16, 8
LABEL = 1 + 2 * DEPTH
#: A block holds about so many shingles at most. Groups of more than SPREAD texts are cut into up to BLOCKS blocks even below that.
BLOCK_SHINGLES, SPREAD, BLOCKS = 1 << 19, 512, 16
#: Up to so many document ids are broadcast.
FEW_IDS = 1_000_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def meeting_chance(similarity: float, length: int) -> float:
    """How likely two texts share a prefix of ``length`` values in at least one tree."""
    return 1 - (1 - similarity**length) ** TREES


def shortened(links: dict[float, int], threshold: float, recall: float) -> int:
    """The longest prefix that is expected to find the share ``recall`` of all links.

    ``links`` counts by similarity the links that whole labels found. Each
    stands for those of its kind that whole labels miss. One more link right at
    ``threshold`` is always reckoned with, so few findings never end the search
    early.
    """
    all_links = {s: n / meeting_chance(s, DEPTH) for s, n in links.items()}
    all_links[threshold] = all_links.get(threshold, 0) + 1
    length = DEPTH
    while length > 1 and sum(n * meeting_chance(s, length) for s, n in all_links.items()) < recall * sum(all_links.values()):
        length -= 1
    return length


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(texts: list[str | None], size: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Of each text the digest of its words, and of all texts the shingle hashes with the number of each text.

    Words are runs of letters and digits in lower case. A text of fewer than
    ``size`` words has one shingle of them all; one without words has none.
    """
    words = [WORD.findall((x or "").lower().encode()) for x in texts]
    digests = [xxh3_128_digest(b" ".join(w)) for w in words]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    hashed = np.fromiter((xxh3_64_intdigest(x) for w in words for x in (w if len(w) >= size or not w else w + [b""] * (size - len(w)))), np.uint64)
    taken = np.where(counts > 0, np.maximum(counts, size), 0)
    if len(hashed) < size:
        return digests, np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    n = len(hashed) - size + 1
    joined = np.zeros(n, np.uint64)
    for i in range(size):
        joined = _mixed(joined + hashed[i : i + n])
    inside = np.ones(len(hashed), bool)
    for end in np.cumsum(taken)[taken > 0]:
        inside[end - size + 1 : end] = False
    return digests, joined[inside[:n]], np.maximum(taken - size + 1, 0)


def _signatures(docs: DataFrame, size: int, text: str, key: str) -> DataFrame:
    """Per document the digest of its words and its labels in all trees, one after the other; no labels without a word.

    A label is the tree's number in one byte and two bytes of each of DEPTH minima.
    """
    rng = np.random.default_rng(7)
    factors = (rng.integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, text, 1 << 21):
            digests, hashes, counts = shingles(batch.column(text).to_pylist(), size)
            full = counts > 0
            starts = (np.cumsum(counts) - counts)[full]
            minima = np.zeros((len(starts), TREES * DEPTH), np.uint16)
            for i, factor in enumerate(factors if len(starts) else []):
                minima[:, i] = np.minimum.reduceat((hashes * factor) >> np.uint64(16), starts) & np.uint64(0xFFFF)
            labels = np.zeros((len(starts), TREES, LABEL), np.uint8)
            labels[:, :, 0] = np.arange(TREES)
            labels[:, :, 1:] = minima.view(np.uint8).reshape(-1, TREES, 2 * DEPTH)
            of_rows = iter(labels)
            signatures = pa.array([next(of_rows).tobytes() if x else None for x in full], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(digests, pa.binary()), signatures], names=["id", "words", "signature"])

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(tidied(run), "id long, words binary, signature binary")


def _node(length: int) -> Column:
    """The trie node of a label at a depth of ``length`` values."""
    return F.xxhash64(F.substring("label", 1, 1 + 2 * length))


def _forest(signed: DataFrame, shortest: int) -> DataFrame:
    """The sorted labels (label, id) of all trees, without texts that are alone in their node at the depth ``shortest``."""
    place = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    labels = signed.where("signature IS NOT NULL").select("id", "signature", place)
    labels = labels.select("id", F.expr(f"substring(signature, tree * {LABEL} + 1, {LABEL})").alias("label")).withColumn("node", _node(shortest))
    shared = stored(labels.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-nodes")
    together = attach_groups(labels, shared, "node", "n").select("label", "id")
    return stored(together.repartitionByRange("label", "id").sortWithinPartitions("label", "id"), "forest")


def _sets(docs: DataFrame, size: int, text: str, key: str) -> DataFrame:
    """The distinct shingle hashes of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, text, 1 << 21):
            _, hashes, counts = shingles(batch.column(text).to_pylist(), size)
            sets = [np.unique(x).view(np.int64) for x in np.split(hashes, np.cumsum(counts)[:-1])]
            sizes = pa.array([len(x) for x in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(key), list_column(sets, pa.int64()), sizes], names=["id", "set", "size"])

    return docs.select(key, text).mapInArrow(tidied(run), "id long, set array<long>, size long")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets are as similar as ``threshold`` or more, with their ``similarity``."""
    left = sets.select(F.col("id").alias("a"), F.col("set").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("set").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("_common", common)
    both = both.withColumn("_all", F.size("_a") + F.size("_b") - F.col("_common"))
    return both.where(F.col("_common") >= threshold * F.col("_all")).select("a", "b", (F.col("_common") / F.col("_all")).alias("similarity"))


def similar_rows(
    flat: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """For each set marked in ``left``, those marked in ``right`` that are as similar as ``threshold`` or more.

    ``flat`` holds the sets one after the other. A pair comes once, also where
    both sets are in both parts. With ``labels``, only sets of different labels
    are compared. Values that several sets hold become bits, so a comparison
    counts the bits that two rows share.
    """
    _, column, holders = np.unique(flat, return_inverse=True, return_counts=True)
    place = np.where(holders > 1, np.cumsum(holders > 1) - 1, -1)[column]
    width = -(-int((holders > 1).sum()) // 64) * 64
    bits = np.zeros((len(sizes), width // 64), np.uint64)
    for i, own in enumerate(np.split(place, np.cumsum(sizes)[:-1])):
        line = np.zeros(width, bool)
        line[own[own >= 0]] = True
        bits[i] = np.packbits(line).view(np.uint64)
    at = np.arange(len(sizes))
    for i in np.flatnonzero(left):
        others = np.flatnonzero(right & (~(left & right) | (at > i)) & (True if labels is None else labels != labels[i]))
        common = np.bitwise_count(bits[others] & bits[i]).sum(1, dtype=np.int64)
        yield int(i), others[common >= threshold * (sizes[others] + sizes[i] - common)]


def _joining(matches: Iterator[tuple[int, np.ndarray]], labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Of all matches, as few as join the same labels."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.get(x, x)) != x:
            above[x] = x = above.get(y, y)
        return x

    for i, others in matches:
        for j in others[np.unique(labels[others], return_index=True)[1]].tolist():
            x, y = top(int(labels[i])), top(int(labels[j]))
            if x != y:
                above[x] = y
                yield i, j


def _in_blocks(members: DataFrame, sets: DataFrame, threshold: float, count: bool) -> DataFrame:
    """Compare all members of each bucket in blocks that fit a task.

    ``members`` has bucket, id, label and ``settled``; settled members of a
    bucket are not compared with each other. With ``count``, returned are (a,
    b) where b is the number of similar texts that a task found for a; else
    links (a, b) that join all labels with similar members.
    """
    blocks = lambda n, size: F.greatest(F.ceil(size / BLOCK_SHINGLES), F.least(F.lit(BLOCKS), F.ceil(n / SPREAD)))
    of = lambda what, which: F.coalesce(F.sum(F.when(which, what)), F.lit(0))
    settled, one = F.col("settled"), F.lit(1)
    groups = members.join(sets.select("id", "size"), "id").groupBy("bucket").agg(
        F.count(one).alias("n"), F.sum("size").alias("size"),
        blocks(of(one, settled), of(F.col("size"), settled)).alias("before"), blocks(of(one, ~settled), of(F.col("size"), ~settled)).alias("after"),
    )
    groups = stored(groups.where("n > 1"), "block-groups")
    packs = max(1024, (groups.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES)
    rows = attach_groups(members, groups.drop("size"), "bucket", "n")
    own = F.when(settled, F.pmod(F.xxhash64("id"), "before")).otherwise(F.col("before") + F.pmod(F.xxhash64("id"), "after"))
    rows = rows.where("after > 0").withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.when(settled, F.col("before")).otherwise(F.lit(0)), F.expr("before + after - 1"))))
    rows = rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    pack = F.when(F.expr("before + after = 1"), F.pmod(F.xxhash64("bucket"), F.lit(packs))).otherwise(F.xxhash64("bucket", "low", "high"))
    rows = rows.select(pack.alias("pack"), "bucket", "low", "high", "own", "id", "label").join(sets.select("id", "set"), "id")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("bucket", "low", "high")]).combine_chunks()
        bucket, low, high, own, ids, labels = (table[c].to_numpy() for c in ("bucket", "low", "high", "own", "id", "label"))
        changes = (np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(ids)]
        a, b = [], []
        for start, end in zip(edges, edges[1:], strict=False):
            here = slice(start, end)
            lists = table["set"].slice(start, end - start).combine_chunks()
            flat, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
            left, right = own[here] == low[here], own[here] == high[here]
            matches = similar_rows(flat, sizes, left, right, None if count else labels[here], threshold)
            if count:
                links = np.zeros(end - start, np.int64)
                for i, others in matches:
                    links[i] += len(others)
                    links[others] += 1
                a.append(ids[here][links > 0])
                b.append(links[links > 0])
            else:
                pairs = np.array(list(_joining(matches, labels[here])), np.int64).reshape(-1, 2)
                a.append(ids[here][pairs[:, 0]])
                b.append(ids[here][pairs[:, 1]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return rows.groupBy("pack").applyInArrow(run, "a long, b long")


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (id, label) after joining the classes that ``links`` (a, b) connect; labels are the smallest ids.

    Each pass hangs every class below its smallest neighbour, follows those
    steps to their end and drops links that have become internal. That at
    least halves the classes still to be joined.
    """
    ends = classes.select(F.col("id").alias("a"), F.col("label").alias("x")), classes.select(F.col("id").alias("b"), F.col("label").alias("y"))
    edges = links.join(ends[0], "a").join(ends[1], "b").where("x != y").select("x", "y")
    edges = stored(edges.union(edges.select("y", "x")).distinct(), "class-links")
    while not edges.isEmpty():
        above = stored(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("up")), "class-steps")
        while True:
            further = above.select(F.col("x").alias("up"), F.col("up").alias("_next"))
            above = stored(above.join(further, "up").select("x", F.col("_next").alias("up"), (F.col("_next") != F.col("up")).alias("_moved")), "class-steps")
            if above.where("_moved").isEmpty():
                break
        classes = stored(
            classes.join(above.select(F.col("x").alias("label"), "up"), "label", "left").select("id", F.coalesce("up", "label").alias("label")), "classes"
        )
        to_x, to_y = above.select("x", F.col("up").alias("_x")), above.select(F.col("x").alias("y"), F.col("up").alias("_y"))
        edges = stored(edges.join(to_x, "x").join(to_y, "y").where("_x != _y").select(F.col("_x").alias("x"), F.col("_y").alias("y")).distinct(), "class-links")
    return classes


def _unsettled(forest: DataFrame, classes: DataFrame, length: int) -> DataFrame:
    """The members of all nodes that hold several classes: bucket, id, label, and the node's leader with its label."""
    labelled = forest.select(_node(length).alias("bucket"), "id").join(classes, "id")
    groups = labelled.groupBy("bucket").agg(
        F.min(F.struct("id", "label")).alias("leader"), F.min("label").alias("_low"), F.max("label").alias("_high"), F.count(F.lit(1)).alias("n")
    )
    groups = groups.where("_low < _high").select("bucket", "n", F.col("leader.id").alias("lead"), F.col("leader.label").alias("lead_label"))
    return attach_groups(labelled, stored(groups, "nodes"), "bucket", "n")


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.9995, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row per document with its class of near duplicates.

    Returned are the id, ``class_id`` (the smallest id of the class),
    ``links`` (other texts to which the join verified a similarity of
    ``threshold`` or more on shingles of ``size`` words) and ``copies`` (rows
    whose words are all the same). Chains of links make one class, and all
    pairs of different texts in a class are compared for ``links``. ``recall``
    is the share of all links that the forest is expected to find. Texts
    without a word are copies of each other and have no links; null texts count
    as empty. Rows that repeat an id are taken as one document if their words
    are the same.
    """
    signed = stored(_signatures(docs, size, text, key), "signatures")
    texts = stored(signed.groupBy("words").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "distinct-texts")
    of_reps = signed.join(texts.select(F.col("rep").alias("id"), "words"), ["id", "words"]).dropDuplicates(["id"])
    forest = _forest(of_reps, shortened({}, threshold, recall))
    ids = stored(forest.select("id").distinct(), "candidates")
    chosen = F.broadcast(ids) if ids.count() <= FEW_IDS else ids
    candidates = docs.select(F.col(key).cast("long").alias("id"), text).join(chosen, "id").dropDuplicates(["id"])
    sets = stored(_sets(candidates, size, text, "id"), "shingle-sets")
    classes = ids.select("id", F.col("id").alias("label"))
    pairs = _unsettled(forest, classes, DEPTH).where("id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_verified(pairs, sets, threshold), "links")
    classes = merge_classes(classes, links.select("a", "b"))
    # At most a hundred rows.
    found = links.groupBy(F.greatest(F.lit(threshold), F.floor(F.col("similarity") * 100) / 100).alias("similarity")).count().collect()
    length = shortened({r["similarity"]: r["count"] for r in found}, threshold, recall)
    inside = _unsettled(forest, classes, length).select("bucket", "id", "label", (F.col("label") == F.col("lead_label")).alias("settled"))
    classes = merge_classes(classes, stored(_in_blocks(inside, sets, threshold, count=False), "links"))
    inside = classes.select(F.col("label").alias("bucket"), "id", "label", F.lit(False).alias("settled"))
    ends = _in_blocks(inside, sets, threshold, count=True).groupBy(F.col("a").alias("rep")).agg(F.sum("b").alias("links"))
    classed = texts.join(classes.withColumnRenamed("id", "rep"), "rep", "left").join(ends, "rep", "left")
    classed = classed.select("words", "copies", F.coalesce("label", "rep").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    rows = attach_groups(signed.select("id", "words"), stored(classed, "text-classes"), "words", "copies")
    return rows.select(F.col("id").alias(key), "class_id", "links", "copies")
