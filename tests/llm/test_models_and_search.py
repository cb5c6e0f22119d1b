"""Tokens, quality, near duplicates and vector search against exact versions on small built rows."""

from __future__ import annotations

import random
import re
from array import array

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import near_duplicates, neighbours, quality, sentencepiece, token_counts
from contrail.llm.queries import tokenizer_file

ODD = [None, "", " ", "   a", "a  b  ", "\n\n\tx\n", "日本語 テスト 😀", "a" * 3000, " " * 700 + "x", "thé ﬁn 3.14!", "the house " * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate([*ODD, *ODD])], "doc_id long, text string, id long")


def test_sentencepiece_equals_the_model_and_restores_texts(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    own, codec = SentencePieceProcessor(model_proto=model), sentencepiece.Codec(model)
    rng = random.Random(5)
    mixed = ["".join(rng.choices("aehinrstTé,. \n0", k=rng.randrange(60))) for _ in range(500)]
    for text, ids in zip(mixed, codec.encode(mixed), strict=True):
        assert array("i", ids).tolist() == own.encode(text)
    rows = sentencepiece.decode(sentencepiece.encode(odd, model), model).collect()
    assert len(rows) == len(ODD) * 2
    for r in rows:
        assert r.tokens == own.encode(r.text or "")
        assert r.decoded == (r.text or "")
    assert sentencepiece.encode(odd.limit(0), model).count() == 0


def test_whole_columns_are_decoded_like_single_rows():
    codec = sentencepiece.Codec(tokenizer_file("piece_bpe_32k.model"))
    rows = [array("i", x).tolist() for x in codec.encode(["the house", "", "日本 😀 é", "  two  "])]
    # The last row is made up for the test: it ends in the middle of a letter.
    rows += [None, rows[0], array("i", codec.encode(["𝄞"])[0]).tolist()[:-1]]
    lists = pa.array(rows, pa.list_(pa.int32()))
    for part in (lists, lists[:5], lists[1:6], lists[:0]):
        assert codec.decode_all(part).to_pylist() == [codec.decode(x or ()) for x in part.to_pylist()]


def test_section_tokens_sum_up_to_the_document(spark, odd):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = token_counts.section_tokens(odd, ranks).collect()
    for i, text in enumerate(ODD):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.tokens for r in mine) == len(token_counts.token_ends(text or "", ranks))
        assert "".join((text or "")[r.start : r.end] for r in mine) == (text or "")


def test_white_space_of_any_length_is_encoded_alike(monkeypatch):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert len(token_counts.token_ends(" " * 1_000_000 + "a", ranks)) > 0
    texts = ["a" + " " * 700 + "b  c", "x" + " \n" * 300 + "y", "  " * 200, "a\t\t\t\t\t\tb  ", " " * 60 + "\x1cq"]
    whole = [token_counts.token_ends(x, ranks).tolist() for x in texts]
    monkeypatch.setattr(token_counts, "LONG_BLANK", re.compile(token_counts.LONG_BLANK.pattern.replace("50000", "5")))
    assert [token_counts.token_ends(x, ranks).tolist() for x in texts] == whole


def test_tokens_over_a_boundary_follow_the_rule():
    ends, bounds = np.array([2, 7, 8]), np.array([3, 8])
    assert token_counts.allocate(ends, bounds, "first")[0].tolist() == [2, 1]
    assert token_counts.allocate(ends, bounds, "last")[0].tolist() == [1, 2]
    assert token_counts.allocate(ends, bounds, "most")[0].tolist() == [1, 2]
    assert token_counts.allocate(ends, bounds)[1].tolist() == [1, 0]


def test_quality_is_learned_from_bytes(spark, odd):
    """Clean sentences against made-up symbol noise; the last third is held out."""
    rng = random.Random(2)
    words = "river house garden window stone bread market winter summer people".split()
    rows = [(i, " ".join(w + ("%$#" if i % 3 == 0 else "") for w in rng.choices(words, k=60)), int(i % 3 != 0)) for i in range(450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = quality.fit_quality(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs.select("doc_id", "text"), net).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(good) for i, _, good in rows[300:]]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, net).collect())
    late = " ".join(words * 300)
    one, two = quality.probabilities(net, [late.encode(), (late + " river%$# house%$#" * 400).encode()])
    assert one > two


def test_prefixes_shorten_as_far_as_the_links_ask_for():
    close, mixed = {0.98: 100_000}, {0.98: 1000, 0.8: 1000}
    lengths = [near_duplicates.shortened(links, 0.8, 0.9995) for links in (close, mixed, {})]
    assert lengths == sorted(lengths, reverse=True) and lengths[0] == near_duplicates.DEPTH and lengths[1] < lengths[0]
    assert near_duplicates.meeting_chance(0.8, lengths[2]) >= 0.9995


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts: list[str | None] = [None, "", "one two", "One, two!", "x"]
    for size in [2, 3, 40]:
        base = [word() for _ in range(150)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(100)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}

    def shingles(text):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert got == dict(enumerate(label))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def _template_pages(rng, pages, changed):
    """Made-up pages of one template, each with its own words in a random part of it."""
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base = [word() for _ in range(200)]
    return [" ".join(base[:at] + [word() for _ in range(changed)] + base[at + changed :]) for at in (rng.randrange(200 - changed) for _ in range(pages))]


def test_links_count_every_similar_text_of_a_class(spark):
    texts = _template_pages(random.Random(6), 150, 12)
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    assert {r.doc_id: r.links for r in rows} == {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}


def test_close_pairs_among_many_pages_of_one_template_are_found(spark):
    """Any two made-up pages are 0.74 similar; each has one partner at 0.81, with which it shares nine more words."""
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    head, tail, texts = words(80), words(95), []
    for _ in range(300):
        shared = words(9)
        texts += [" ".join(head + shared + words(16) + tail) for _ in range(2)]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    label = {r.doc_id: r.class_id for r in rows}
    assert sum(label[i] != label[i + 1] for i in range(0, len(texts), 2)) <= 1


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(0)
    v = rng.normal(size=(3000, 16)).round(3)
    v[100:160] = v[100]  # copies tie and go by id
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0] * 3), (None, [9.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in sorted(neighbours.nearest_by_product(table, table.where("vec_id % 20 = 0")).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        products = v @ v[q]
        products[q] = -np.inf
        best = np.lexsort((np.arange(3000), -products.round(9)))[:20]
        hits += len({i for i, _ in got} & set(best.tolist()))
        assert [s for _, s in got] == pytest.approx([products[i] for i, _ in got]) and len(got) == 20
    assert hits / len(found) / 20 >= 0.9
    assert [i for i, _ in found[100]][:3] == [101, 102, 103]
    assert neighbours.nearest_by_product(table.limit(0), table).count() == 0
