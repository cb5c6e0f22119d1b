"""Digest index, sharding, mixing and tool calls against plain Python versions on small built rows."""

from __future__ import annotations

import hashlib
import json
import re

import pytest

from contrail.llm import digest_index, mixing, sharding, tool_calls
from contrail.session import scratch_path

ODD = [(1, "a  b", "x"), (2, "a b", "x"), (3, "a\tb", None), (4, None, "y"), (5, "", "y"), (5, "", "y"), (None, "a b", "x"), (7, "w " * 50_000, "z")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string")


def test_digests_find_copies_within_and_across_batches(spark, odd):
    index = digest_index.open_index(spark, scratch_path(spark, "index"), buckets=4)
    digest = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    for _ in range(2):  # a batch that is run again changes nothing
        got = digest_index.deduplicate(odd, index, "one", buckets=4).collect()
        assert sorted((r.text_sha256, r.keep_id, r.group_size) for r in got) == sorted(
            (digest(t), min(i for i, u, _ in ODD if i and digest(u) == digest(t)), sum(digest(u) == digest(t) for _, u, _ in ODD)) for _, t, _ in ODD
        )
        assert sorted(r.doc_id for r in got if r.kept) == [1, 4, 7]
    later = spark.createDataFrame([(0, "a b"), (9, "new")], "doc_id long, text string")
    assert {r.doc_id: (r.keep_id, r.kept) for r in digest_index.deduplicate(later, index, "two", buckets=4).collect()} == {0: (1, False), 9: (9, True)}


def test_every_row_gets_its_own_slot(spark, odd):
    for docs, shards in [(odd, 3), (spark.range(1000).selectExpr("id AS doc_id", "'t' AS text"), 16), (odd.limit(0), 4), (odd.limit(1), 4)]:
        rows = sharding.shuffled_shards(docs, shards, seed=5).collect()
        assert len(rows) == docs.count()
        assert sorted(r.slot * shards + r.shard for r in rows) == list(range(len(rows)))
    again = {(r.doc_id, r.place) for r in sharding.shuffled_shards(spark.range(1000).repartition(7).selectExpr("id AS doc_id", "'t' AS text"), 16, seed=5).collect()}
    first = {(r.doc_id, r.place) for r in sharding.shuffled_shards(spark.range(1000).selectExpr("id AS doc_id", "'t' AS text"), 16, seed=5).collect()}
    assert first == again
    assert sum(i == p for i, p in first) < 10


def test_shares_stop_at_the_limit():
    got = mixing.shares({"a": 10, "b": 1000, None: 100, "c": 0}, (5, 2, 1), 3)
    assert got["a"] == 30 and got["c"] == 0
    assert sum(got.values()) == pytest.approx(1110)
    assert got[None] == 300
    assert mixing.shares({}, (1,), 3) == {}


def test_mix_comes_near_its_targets(spark, odd):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', cast(id % 20 + 1 AS int)) AS text", "concat('s', least(id % 9, 3)) AS source")
    rows = mixing.mixture(docs).collect()
    assert len(rows) == 4000
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, abs=21)
    assert sorted(mixing.mixture(docs).collect()) == sorted(rows)
    assert len(mixing.mixture(odd).collect()) == len(ODD)
    assert mixing.mixture(odd.limit(0)).count() == 0
    taken = {(r.doc_id): r.copies for r in rows}
    counts = {r.doc_id: r["count"] for r in mixing.mixed(docs).groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in taken.items() if n}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """The calls are made up for the test."""
    calls = [
        (1, 1, "c", "add", '{"y": 2, "x": {"b": 1, "a": 2}}', "b"), (1, 2, "b", "add", '{"x":{},"y":1}', "a"), (1, 3, "a", "add", '{"x":{},"y":1}', None),
        (1, 4, "d", "add", '{"x":{}}', None), (1, 5, "e", "add", '{"x":{},"y":"2"}', None), (1, 6, "f", "none", "{}", None), (1, 7, "g", "add", "[1", None),
        (2, 1, "a", "add", '{"x":{},"y":1}', "b"), (2, 2, "b", "add", '{"x":{},"y":1}', "a"), (2, 3, None, "add", "{}", None), (3, 1, "a", "add", '{"x":{},"y":1}', None),
    ]
    results = [(1, 9, x, f"r{x}") for x in "abcdefg"] + [(2, 9, "a", "r"), (2, 9, "b", "r"), (2, 9, "z", None)]
    made = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", "x", "object", True), ("add", "y", "number", True)], "name string, parameter string, type string, required boolean"),
    )
    got = {(r.conv_id, r.call_id): r for r in made.collect()}
    assert [got[1, x].step for x in "abc"] == [0, 1, 2]
    assert got[1, "c"].exchange == '{"arguments":{"x":{"a":2,"b":1},"y":2},"id":"c","name":"add","result":"rc"}'
    assert all(json.loads(r.exchange) is not None for r in got.values())
    assert {k: r.problem for k, r in got.items() if r.problem} == {
        (1, "d"): "missing argument", (1, "e"): "argument of a wrong type", (1, "f"): "unknown tool", (1, "g"): "arguments are no JSON object",
        (2, "a"): "circular chain", (2, "b"): "circular chain", (2, None): "no identifier", (2, "z"): "result without a call", (3, "a"): "call without a result",
    }


def test_every_use_of_a_repeated_identifier_is_returned(spark):
    """The calls are made up for the test; identifiers start again at each turn, and the second result is lost."""
    calls = [(1, t, "call_0", "add", f'{{"x":{t}}}', "call_0" if t > 1 else None) for t in (1, 3, 5)]
    made = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame([(1, 2, "call_0", "r1"), (1, 6, "call_0", "r5")], "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", "x", "number", True)], "name string, parameter string, type string, required boolean"),
    )
    again = "identifier used again"
    assert sorted(((r.call_turn, r.result_turn, r.step, r.problem) for r in made.collect()), key=lambda r: r[0]) == [
        (1, 2, 0, again), (3, None, 1, f"{again}; call without a result"), (5, 6, 2, again),
    ]
    assert {json.loads(r.exchange)["arguments"]["x"] for r in made.collect()} == {1, 3, 5}
