"""Ranked search, the Merkle manifest and fingerprints against plain versions on small built rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import fingerprints, merkle, quality, ranked_search

WORDS = "the of and river house Garden window été stone bread market x1 winter 日本 summer people morning letter table water light".split()


def _best(docs, items, k):
    """Every document scored for every item in plain Python."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 25 + 75 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms(text) if c[t])
            if score and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_equals_scoring_everything(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(f"{w}{rng.choice(['', rng.randrange(30)])}" for w in rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=n))
    docs = [(i, text(rng.choice((1, 5, 40, 300)))) for i in range(900)]
    docs += [(2000 - i, docs[7][1]) for i in range(60)]  # copies tie and go by id
    docs += [(3000, None), (3001, ""), (3002, "., !"), (None, docs[7][1]), (3003, "river " * 30_000)]
    items = [(i, text(12)) for i in range(40)] + [(40, docs[7][1]), (41, None), (42, "?"), (43, "nowhere"), (None, "river river")]
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + items[:3], "item_id long, text string")
    for parts in (1, 5):
        got = ranked_search.ranked_documents(table.repartition(parts), asked, 5).collect()
        assert {tuple(r) for r in got} == _best(docs, items, 5) and len(got) == len(set(got))
    assert ranked_search.ranked_documents(table.limit(0), asked).isEmpty() and ranked_search.ranked_documents(table, asked.limit(0)).isEmpty()


def test_search_in_blocks_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(WORDS[i % 9 : i % 9 + 5])) for i in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(f"q{i}", WORDS[i]) for i in range(12)], "item_id string, text string")
    whole = {tuple(r) for r in ranked_search.ranked_documents(docs, items).collect()}
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 30)
    assert {tuple(r) for r in ranked_search.ranked_documents(docs, items).collect()} == whole


def test_bounds_pass_over_most_documents():
    """Documents about one subject each; an item needs only those about its own."""
    rng, n = np.random.default_rng(0), 4000
    subject = np.sort(rng.integers(0, 50, n))
    terms = np.concatenate([[s, 50 + int(rng.integers(0, 5))] for s in subject])
    docs = ranked_search.Level(np.arange(n) * 2, np.full(n, 2), terms, rng.integers(1, 1000, 2 * n))
    items = ranked_search.tree(ranked_search.Level(np.arange(3) * 2, np.full(3, 2), np.array([4, 50, 20, 51, 33, 52]), np.array([900, 1] * 3)), 8, 55, 1)
    search = ranked_search.Search(items, 55, 10)
    search.add(np.arange(n), docs, np.ones(55, np.int64))
    assert all(len(ids) == 10 for _, ids in search.best) and search.scored < n


def _tree(leaves):
    beside, own, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, at in enumerate(own):
            run = runs[at // 16]
            beside[leaf].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        own, nodes = [at // 16 for at in own], [sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("low_levels", [1, 3])
def test_manifest_equals_one_plain_tree(spark, monkeypatch, low_levels):
    monkeypatch.setattr(merkle, "LOW_LEVELS", low_levels)
    monkeypatch.setattr(merkle, "BLOCK", 16**low_levels)
    sizes = {None: 1, "": 17, "é": 600, "z": 16, **{f"s{i:02}": i + 1 for i in range(20)}}
    rows = [(i, source, f"{i} {source}") for source, n in sizes.items() for i in range(n)] + [(None, "z", "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, note string").repartition(3)
    got = merkle.manifest(docs.withColumn("leaf", merkle.leaf_digest("doc_id", "note")))
    got = {(r.source, r.doc_id): r for r in got.withColumn("root_again", merkle.folded("leaf", "siblings")).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in groups:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: -1 if r[0] is None else r[0])
        trees.append((mine, *_tree([sha256((field(i) + field(note)).encode()).hexdigest() for i, _, note in mine])))
    root, upper = _tree([top for _, top, _ in trees])
    assert len(got) == len(rows)
    for (mine, top, beside), above in zip(trees, upper, strict=True):
        for row, own in zip(mine, beside, strict=True):
            r = got[row[1], row[0]]
            assert (r.subroot, r.root, r.root_again, r.note) == (top, root, root, row[2])
            assert [tuple(x) for x in r.siblings] == own + above
    assert merkle.manifest(docs.limit(0).withColumn("leaf", F.col("note"))).isEmpty()


def test_fingerprints_notice_edits_and_moved_text(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmno", k=5))
    base = [word() for _ in range(600)]
    texts = {
        "same": base, "few edits": [w if i % 100 else word() for i, w in enumerate(base)], "half": base[:300] + [word() for _ in range(300)],
        "shuffled": rng.sample(base, 600), "other": [word() for _ in range(600)],
    }
    rows = [("base", " ".join(base))] + [(k, " ".join(v)) for k, v in texts.items()]
    made = spark.createDataFrame(rows, "name string, text string").withColumn("f", fingerprints.fingerprint("text"))
    origin = made.where("name = 'base'").select(F.col("f").alias("g"))
    like = {r.name: r.l for r in made.crossJoin(origin).select("name", fingerprints.likeness("f", "g").alias("l")).collect()}
    assert like["same"] == 1 and like["few edits"] > 0.6 and like["other"] == 0
    assert like["few edits"] > like["half"] > like["other"] and like["shuffled"] < like["few edits"] - 0.2


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "a", "abcd", "日本語", "ab" * 5000, "x" * 30_000, "line of text\n" * 900, "".join(map(chr, range(32, 20_000)))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.f for r in docs.select("doc_id", fingerprints.as_text(fingerprints.fingerprint("text")).alias("f")).collect()}
    assert all(re.fullmatch("[0-9a-f]{256}", f) for f in got.values())
    assert [got[i] for i in range(9)] == [got[i + 9] for i in range(9)]
    assert got[0] == got[1] and len(set(got.values())) == 8


def test_quality_scores_equal_a_plain_loop_in_any_order():
    rng = np.random.default_rng(3)
    net = quality.Network(*(rng.normal(0, 0.3, s).astype(np.float32) for s in ((5, 256, 4), 4, 8, 1)))
    texts = [rng.integers(32, 127, n).astype(np.uint8).tobytes() for n in (0, 1, 251, 252, 256, 700, 3000)]

    def alone(text):
        padded = text + bytes(2 * quality.BLOCK)
        blocks = (len(text) + 4) // quality.BLOCK + 1
        highest = []
        for block in range(blocks):
            places = range(block * quality.BLOCK, (block + 1) * quality.BLOCK - (4 if block == blocks - 1 else 0))
            highest.append(np.max([sum(net.filters[o][padded[i + o]] for o in range(5)) for i in places], axis=0))
        chunks = np.tanh([np.maximum(a, b) + net.bias for a, b in zip(highest, [*highest[1:], highest[-1]], strict=True)])
        return 1 / (1 + np.exp(-(np.concatenate([chunks.mean(0), chunks.max(0)]) @ net.combine + net.offset[0])))

    assert quality.probabilities(net, texts) == pytest.approx([alone(t) for t in texts], abs=1e-5)
    assert quality.probabilities(net, texts[::-1])[::-1] == pytest.approx(quality.probabilities(net, texts), abs=1e-7)
