"""The word split rule: fixed edge cases and a property check against a
plain-Python reading of JVM ``String.split`` on white-space runs."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions.python_text import split_text
from rivulet.functions.text import is_blocked, tokenize

CASES = [
    ("a \n b", ["a", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    (" ", []),
    ("", [""]),
    ("a b", ["a b"]),
    ("\t\x0b\f\r\n", []),
    ("  two  words  ", ["", "two", "words"]),
    ("x\x0by", ["x", "y"]),
    ("tail\u0085", ["tail\u0085"]),
    (None, []),
]


def jvm_split(text):
    """``String.split("[ \\t\\n\\x0B\\f\\r]+")`` as the JVM defines it."""
    if text is None:
        return []
    parts = re.split(r"[ \t\n\x0b\f\r]+", text)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


@pytest.mark.parametrize("text,expected", CASES)
def test_python_split(text, expected):
    assert split_text(text) == expected
    assert jvm_split(text) == expected


def test_spark_split_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.tokens for r in df.select("i", tokenize("t").alias("tokens")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert (got[i] or []) == expected, CASES[i]


alphabet = st.sampled_from(["a", "b", " ", "\t", "\n", "\x0b", "\f", "\r", " ", "é", "sb", "."])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(alphabet, max_size=12).map("".join), min_size=1, max_size=40))
def test_spark_split_matches_jvm_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.tokens or []) for r in df.select("i", tokenize("t").alias("tokens")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == jvm_split(t) == split_text(t)


def test_blocklist_is_exact_and_keeps_null(spark):
    df = spark.createDataFrame([("sb",), ("SB",), ("sb.",), (" sb",), ("cnm",), ("fuck",), (None,)],
                               "w string")
    kept = [r.w for r in df.filter(~is_blocked(F.col("w"))).collect()]
    assert sorted(kept, key=str) == sorted(["SB", "sb.", " sb", None], key=str)
