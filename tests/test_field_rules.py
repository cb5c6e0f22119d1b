"""The field validators agree with a plain statement of each rule on random text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.fields import cancelled_flag, parse_decimal, parse_int, parse_number

ALPHABET = "0123456789+-.eE \t\nNAaxX,_"
TEXT = st.lists(st.text(alphabet=ALPHABET, max_size=14) | st.integers(-(2**40), 2**40).map(str), min_size=50, max_size=200)


def _int_rule(s: str):
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None
    return None


def _decimal_rule(s: str, exponent: bool = False):
    t = s.strip(" ")
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?" + (r"([eE][+-]?[0-9]+)?" if exponent else "")
    if re.fullmatch(pattern, t):
        v = float(t)
        return v if math.isfinite(v) else None
    return None


def _values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


@settings(max_examples=6, deadline=None)
@given(TEXT)
def test_integer_rule(spark, texts):
    assert _values(spark, texts, parse_int) == [_int_rule(t) for t in texts]


@settings(max_examples=6, deadline=None)
@given(TEXT)
def test_decimal_rule(spark, texts):
    assert _values(spark, texts, parse_decimal) == [_decimal_rule(t) for t in texts]


@settings(max_examples=6, deadline=None)
@given(TEXT)
def test_metric_number_rule(spark, texts):
    assert _values(spark, texts, parse_number) == [_decimal_rule(t, exponent=True) for t in texts]


@settings(max_examples=4, deadline=None)
@given(TEXT)
def test_cancelled_rule(spark, texts):
    def rule(s):
        if s == "NA":
            return 1
        v = _int_rule(s)
        return None if v is None else int(v != 0)

    texts = texts + ["NA", " NA", "0", "00", "+0", "-1", "1.0", ""]
    assert _values(spark, texts, cancelled_flag) == [rule(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-3, 3), st.sampled_from(["a", "b", "", "a b"])), min_size=1, max_size=120),
    st.integers(1, 9),
)
def test_sequential_rank_equals_a_window_rank(spark, rows, n_parts):
    from pyspark.sql import Window

    from contrail.operators.ranking import sequential_rank

    df = spark.createDataFrame(rows, "g int, v int, k string").repartition(n_parts)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = sequential_rank(df, order, partition_by=["g"]).collect()
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long")).collect()
    # Rows equal in (g, v, k) may swap ranks, so compare the rank sets of each distinct row.
    def ranks(rs):
        out = {}
        for r in rs:
            out.setdefault((r.g, r.v, r.k), []).append(r.rank)
        return {key: sorted(v) for key, v in out.items()}

    assert ranks(got) == ranks(want)
