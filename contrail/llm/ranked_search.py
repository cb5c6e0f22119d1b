"""The best documents for each of a set of texts, found exactly by a search of two trees.

A document is a vector with one coordinate for each term of the query texts
(called items), a saturating count of the term normalised by the document's
length. An item weighs its terms by their rarity. Both sides are put in a tree
whose nodes keep the largest value of every coordinate below them, so the
product of two nodes is never less than the score of any item and document
under them. Where that bound is below the weakest score that any of the items
still needs, the whole batch of pairs is passed over. What is left is scored
exactly, so the result is that of comparing everything.

Tasks search the documents that they hold and keep the best of each item;
these short lists are then merged. All arithmetic but the rarity is on whole
numbers, so results do not depend on how documents are divided among tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import in_pieces, stored

#: Runs of letters and digits; every character beyond ASCII counts as a letter.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: How strongly a document's length tempers its counts, in percent.
LENGTH_PERCENT = 75
#: Children of a node among the items and among the documents.
ITEMS, DOCUMENTS = 8, 16
#: Items are searched in blocks of about so many bytes of text, each in one pass over the documents.
BLOCK_BYTES = 1 << 24


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text; only the letters A to Z are lower-cased. A null text has none."""
    return TERM.findall((text or "").encode().lower())


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all spans that begin at ``starts`` and have ``counts`` numbers each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) + np.repeat(starts - ends + counts, counts)


@dataclass
class Level:
    """Sparse vectors one after the other: where each begins, its length, its terms and their values."""

    starts: np.ndarray
    counts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def products(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The product of ``weights`` with each of ``rows``."""
        if len(rows) * 2 > len(self.starts):
            return np.add.reduceat(weights[self.terms] * self.values, self.starts)[rows]
        counts = self.counts[rows]
        at = _spans(self.starts[rows], counts)
        return np.add.reduceat(weights[self.terms[at]] * self.values[at], np.cumsum(counts) - counts)

    def picked(self, rows: np.ndarray) -> Level:
        counts = self.counts[rows]
        at = _spans(self.starts[rows], counts)
        return Level(np.cumsum(counts) - counts, counts, self.terms[at], self.values[at])

    def above(self, children: int, width: int) -> Level:
        """The next level of the tree: the largest value of each term among so many neighbours."""
        node = np.repeat(np.arange(len(self.starts)) // children, self.counts)
        cell = node * width + self.terms
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        node, terms = np.divmod(cell[first], width)
        counts = np.bincount(node)
        return Level(np.cumsum(counts) - counts, counts, terms, np.maximum.reduceat(self.values[order], first))


def tree(vectors: Level, children: int, width: int, top: int) -> list[Level]:
    """Levels from the vectors up to one of at most ``top`` nodes."""
    levels = [vectors]
    while len(levels[-1].starts) > top:
        levels.append(levels[-1].above(children, width))
    return levels


def alike_together(vectors: Level, weights: np.ndarray) -> np.ndarray:
    """An order that puts vectors with the same heaviest term side by side, so that nodes stay narrow."""
    heavy = weights[vectors.terms] * vectors.values
    most = np.maximum.reduceat(heavy, vectors.starts)
    owner = np.repeat(np.arange(len(most)), vectors.counts)
    at = np.flatnonzero(heavy == most[owner])
    leading = np.zeros(len(most), np.int64)
    leading[owner[at]] = vectors.terms[at]
    return np.lexsort((most, leading))


class Search:
    """The best documents met so far for each item."""

    def __init__(self, items: list[Level], width: int, k: int) -> None:
        self._items, self._k, self._width = items, k, width
        n = len(items[0].starts)
        self.weakest = np.ones(n, np.int64)  # what a document must score to be of use
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(n)]
        self.scored = 0

    def add(self, ids: np.ndarray, documents: Level, weights: np.ndarray) -> None:
        """Search one batch of documents, each with at least one term."""
        order = alike_together(documents, weights)
        self._ids, self._docs = ids[order], tree(documents.picked(order), DOCUMENTS, self._width, DOCUMENTS)
        if len(self._docs) == 1:
            self._docs.append(self._docs[0].above(DOCUMENTS, self._width))
        top, depth = len(self._items) - 1, len(self._docs) - 1
        for i in range(len(self._items[top].starts)):
            self._visit(top, i, depth, np.arange(len(self._docs[depth].starts)))

    def _visit(self, level: int, i: int, depth: int, nodes: np.ndarray) -> None:
        """Go on below a node of items and the nodes of documents that may matter to it."""
        own = self._items[level]
        here = slice(own.starts[i], own.starts[i] + own.counts[i])
        weights = np.zeros(self._width, np.int64)
        weights[own.terms[here]] = own.values[here]
        bounds = self._docs[depth].products(nodes, weights)
        below = slice(i * ITEMS**level, (i + 1) * ITEMS**level)
        use = bounds >= self.weakest[below].min()
        nodes, bounds = nodes[use], bounds[use]
        if not len(nodes):
            return
        if level == 0 and depth == 1:
            self._score(i, nodes, bounds, weights)
            return
        if depth > 1:
            depth -= 1
            nodes = self._below(nodes, depth)
        children = [i] if level == 0 else range(i * ITEMS, min((i + 1) * ITEMS, len(self._items[level - 1].starts)))
        for child in children:
            self._visit(max(level - 1, 0), child, depth, nodes)

    def _below(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        children = (nodes[:, None] * DOCUMENTS + np.arange(DOCUMENTS)).ravel()
        return children[children < len(self._docs[depth].starts)]

    def _score(self, i: int, nodes: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> None:
        """Score documents exactly, the most promising first, until no other can reach the item's list."""
        order = np.argsort(-bounds)
        for start in range(0, len(order), 8):
            some = order[start : start + 8]
            if bounds[some[0]] < self.weakest[i]:
                break
            rows = self._below(nodes[some], 0)
            scores = self._docs[0].products(rows, weights)
            self.scored += len(rows)
            use = scores >= self.weakest[i]
            found, ids = np.concatenate([self.best[i][0], scores[use]]), np.concatenate([self.best[i][1], self._ids[rows[use]]])
            kept = np.lexsort((ids, -found))[: self._k]
            self.best[i] = found[kept], ids[kept]
            if len(kept) == self._k:
                self.weakest[i] = found[kept[-1]]


def _vectors(rows: list[dict[int, int]]) -> Level:
    counts = np.array([len(row) for row in rows], np.int64)
    terms, values = (np.array([x for row in rows for x in part(row)], np.int64) for part in (dict.keys, dict.values))
    return Level(np.cumsum(counts) - counts, counts, terms, values)


def _counted(docs: DataFrame, vocabulary: dict[bytes, int], text: str, key: str) -> DataFrame:
    """Each document's number of terms, and how often it holds those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, text, 1 << 22):
            lengths, terms, counts, ends = [], [], [], [0]
            for x in batch.column(text).to_pylist():
                found = terms_of(x)
                lengths.append(len(found))
                for term, n in Counter(found).items():
                    if (number := vocabulary.get(term)) is not None:
                        terms.append(number)
                        counts.append(n)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(lengths, pa.int64()), *lists], names=["id", "length", "terms", "counts"])

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(run, "id long, length long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, items: list[tuple[object, str]], k: int, text: str, key: str) -> tuple[DataFrame, list]:
    """The best ``k`` documents for each of a block of items, as (item's number, id, score), and the items' ids by number."""
    spark = docs.sparkSession
    wanted: dict[object, Counter] = {}
    for item, x in items:
        wanted.setdefault(item, Counter()).update(terms_of(x))
    wanted = {item: terms for item, terms in wanted.items() if terms}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    if not vocabulary:
        return spark.createDataFrame([], "item int, id long, score long"), []
    counted = stored(_counted(docs, vocabulary, text, key), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row for each term of the items
    holding[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    vectors = _vectors([{vocabulary[t]: n * int(weights[vocabulary[t]]) for t, n in terms.items()} for terms in wanted.values()])
    order = alike_together(vectors, np.ones(len(weights), np.int64))
    names = [list(wanted)[i] for i in order.tolist()]
    levels, width = tree(vectors.picked(order), ITEMS, len(vocabulary), 1), len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(levels, width, k)
        for batch in batches:
            lists, length = batch.column("terms"), batch.column("length").to_numpy()
            if not len(lists.flatten()):
                continue
            counts = lists.value_lengths().to_numpy().astype(np.int64)
            times = batch.column("counts").flatten().to_numpy().astype(np.int64)
            norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * n_docs // n_terms
            values = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, counts))
            some = counts > 0
            counts = counts[some]
            terms = lists.flatten().to_numpy().astype(np.int64)
            search.add(batch.column("id").to_numpy()[some], Level(np.cumsum(counts) - counts, counts, terms, values), weights)
        sizes = [len(ids) for _, ids in search.best]
        item = np.repeat(np.arange(len(sizes)), sizes)
        scores, ids = (np.concatenate([x[part] for x in search.best]) for part in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids), pa.array(scores)], names=["item", "id", "score"])

    return counted.where("id IS NOT NULL").mapInArrow(run, "item int, id long, score long"), names


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id", item: str = "item_id"
) -> DataFrame:
    """For each item its ``k`` highest-scoring documents: the item's id, ``rank`` from 1, the document's id and ``score``.

    Only documents that share a term of some weight are returned, so an item
    may have fewer. Equal scores go by ascending document id. Repeated rows of
    ``items`` count once, and rows with the same id but other texts make one
    item. Documents without an id count in all statistics but are never
    returned; two documents with the same id are both ranked. Both tables hold
    their text in the column ``text``.
    """
    asked = items.select(F.col(item).alias("item"), F.col(text).alias("text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    kind = items.schema[item].dataType.simpleString()
    results = []
    for block in range(blocks):
        inside = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text")
        found, names = _search_block(docs, [tuple(row) for row in inside.toLocalIterator()], k, text, key)
        named = docs.sparkSession.createDataFrame(list(enumerate(names)), f"item int, `{item}` {kind}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(named), "item").select(item, "rank", F.col("id").alias(key), "score"))
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole
