"""Toxicity: restored spellings, held-out accuracy on built rows, and odd rows."""

from __future__ import annotations

import random
import re

import pytest

from contrail.llm import toxicity

WORDS = "the river house garden window stone bread market winter summer people morning letter table water light".split()


@pytest.fixture(scope="module")
def made(spark):
    """Made-up sentences; toxic ones hold a mild insult, some of them in disguise."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(WORDS, k=40)
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["nitwit", "n1tw1t", "n i t w i t"] if i % 8 == 0 else ["nitwit"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame(labels[:400], "doc_id long, toxic int")
    model = toxicity.character_model(docs)
    return docs, dict(labels), model, toxicity.fit_lexicon(docs, labelled, model)


def test_disguised_words_are_restored(made):
    restorer = toxicity.Restorer(made[2])
    for disguised in ["n1tw1t", "n i t w i t", "n.i.t.w.i.t", "niiiitwit", "N1TW1T!!"]:
        assert restorer.text(disguised) == "nitwit"
    assert restorer.text("The house, 2021.").split() == ["the", "house"]


def test_restored_spelling_is_the_likeliest_of_all(made):
    """Every way to read a span, scored one by one."""
    model, rng = made[2], random.Random(9)
    restorer, code = toxicity.Restorer(model), {c: i for i, c in enumerate(toxicity.LETTERS, 1)}

    def score(letters, cost):
        path = [toxicity.EDGE] * 2 + [code[c] for c in letters] + [toxicity.EDGE]
        return cost + sum(float(model[a][b][c]) for a, b, c in zip(path, path[1:], path[2:]))

    for _ in range(200):
        span = "".join(c * rng.choice((1, 1, 2, 3)) for c in rng.choice(WORDS))
        ways = [("", 0.0)]
        for run in re.finditer(r"(.)\1*", span):
            n = len(run[0])
            choices = [(run[1], toxicity.DOUBLED_TO_ONE if n == 2 else 0.0)] + [(run[1] * 2, 0.0)] * (n > 1)
            ways = [(text + piece, cost + more) for text, cost in ways for piece, more in choices]
        best = max(score(*way) for way in ways)
        assert max(score(*way) for way in ways if way[0] == restorer.restore(span)) == pytest.approx(best)
        assert restorer.restore(span) == restorer.spellings(span, 1)[0]


def test_insults_hidden_among_short_words_doubled_letters_and_punctuation_are_scored(spark, made):
    """The disguised words are made up for the test."""
    _, _, model, lexicon = made
    hidden = ["the a n i t w i t", "t h e n i t w i t", "n  i  t  w  i  t", "t h e  n i t w i t", "nittwit", "niitwit", "nit.wit", "ni-twit"]
    docs = spark.createDataFrame([(i, f"house {x} river") for i, x in enumerate([*hidden, "w i n t e r", "summer letter"])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model, lexicon).collect()}
    assert [scores[i] >= 0.5 for i in range(10)] == [True] * 8 + [False] * 2


def test_rows_held_out_are_told_apart(made):
    docs, labels, model, lexicon = made
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model, lexicon).collect()}
    assert len(scores) == 600
    assert all((scores[i] >= 0.5) == bool(labels[i]) for i in range(400, 600))


def test_odd_rows_have_a_low_score_and_keep_their_columns(spark, made):
    _, _, model, lexicon = made
    odd = spark.createDataFrame(
        [(None, None, 1), (1, "", 2), (1, "", 2), (2, " \n\t", None), (3, "house " * 50_000 + "nitwit", 4)],
        "doc_id long, text string, triple int",
    )
    got = toxicity.score_toxicity(odd, model, lexicon).collect()
    assert sorted(r.score >= 0.5 for r in got) == [False] * 4 + [True]
    assert sorted(r.triple or 0 for r in got) == [0, 1, 2, 2, 4]


def test_tables_without_rows_or_toxic_examples(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.character_model(docs)
    lexicon = toxicity.fit_lexicon(docs, labels, model)
    assert toxicity.score_toxicity(docs, model, lexicon).count() == 0
    assert lexicon.weights == {}
