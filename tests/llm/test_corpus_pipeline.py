"""Each stage of the corpus pipeline on small tables with repeated, null and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

WORDS = "the river house garden window stone bread market winter summer people morning letter table water light".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"


def _table(spark, rows, path):
    """Made-up documents, written as a stage would find them, with a column whose name operators use as well."""
    table = spark.createDataFrame([(i, t, "en", s, len(t or ""), 7) for i, t, s in rows], SCHEMA)
    table.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def _text(rng, n=40):
    return " ".join(rng.choices(WORDS, k=n))


def test_exactly_one_row_of_each_text_stays(spark, tmp_path):
    rows = [(1, "a b", "x"), (1, "a  b", "x"), (1, "alone", "x"), (2, "a b", "x"), (3, "twice", None), (3, "twice", None), (None, "a b", "x"), (None, None, "x"), (4, "", "y")]
    docs = _table(spark, rows, str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, " ".join((r.text or "").split())) for r in kept.collect()) == Counter([(1, "a b"), (1, "alone"), (3, "twice"), (4, "")])
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), "").isEmpty()


def test_one_row_of_each_near_copy_stays_though_ids_repeat(spark, tmp_path):
    rng = random.Random(3)
    long = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(200)) for _ in range(4)]
    rows = [(1, long[0], "x"), (1, long[1], "x"), (2, long[0] + " more", "x"), (2, long[2], "x"), (None, long[2] + " end", "x"), (5, long[3], "x"), (5, long[3], "x")]
    kept = corpus_pipeline.drop_near_copies(spark, _table(spark, rows, str(tmp_path / "docs")), "").collect()
    assert sorted(next(i for i, t in enumerate(long) if r.text.startswith(t)) for r in kept) == [0, 1, 2, 3]


def test_mix_takes_each_row_by_its_own_count(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i % 50, _text(rng, 10 + i % 30), f"s{i % 3}") for i in range(600)]
    docs = _table(spark, rows, str(tmp_path / "docs"))
    taken = corpus_pipeline.mix_sources(spark, docs, "")
    assert taken.columns == docs.columns
    times = Counter(r.text for r in taken.collect())
    assert max(times.values()) <= 3
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += times[text] * len(text.split())
    total = sum(len(t.split()) for _, t, _ in rows)
    assert [sizes[s] / total for s in ("s0", "s1", "s2")] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)


def test_stages_follow_one_another(spark, tmp_path):
    """Documents with a made-up mild insult go, copies go, and what stays is encoded."""
    rng = random.Random(6)
    rows = [(i, _text(rng) + (" nitwit" if i % 4 == 0 else ""), f"s{i % 2}") for i in range(400)]
    rows += [(1000 + i, t, s) for i, t, s in rows[:100]] + [(None, None, None), (7, "", "s1")]
    _table(spark, rows, str(tmp_path / "documents.parquet"))
    labels = [(i, int("nitwit" in (t or ""))) for i, t, _ in rows if i is not None and i != 7]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = corpus_pipeline.drop_toxic(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert not docs.where("text LIKE '%nitwit%'").count() and docs.where("text IS NOT NULL AND text != ''").count() == 375
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "source", "lang", "tokens"]
    assert {r.doc_id for r in encoded.collect()} <= {i for i, t, _ in rows if "nitwit" not in (t or "")}
    assert encoded.select("doc_id").distinct().count() > 150
