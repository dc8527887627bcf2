"""Hand-worked cases for the anonymization semantics: repeats, short rows,
exact (not substring) coverage, array keys, ties, and argument checks."""

from __future__ import annotations

import pytest

from tracemask.operators import anonymize, anonymize_lines, combination_volume, itemset_support
from tracemask.functions import split_items

CASES = [
    # name, m, k, mode, input lines, picks (item, gain), output lines
    ("basic", 2, 2, "occurrences",
     ["x1, x2, x3", "x3, x2, x1", "x1, x4, x2", "x3, x4", "x5, x1", "x2, x5", "x4"],
     [("x4", 3), ("x5", 2)],
     ["x1, x2, x3", "x3, x2, x1", "x1, x2", "x3", "x1", "x2", ""]),
    ("singles", 1, 2, "occurrences", ["x1, x2", "x1"], [("x2", 1)], ["x1", "x1"]),
    ("triples", 3, 2, "occurrences", ["x1, x2, x3", "x3, x1, x2", "x1, x2, x3, x4"], [("x4", 3)],
     ["x1, x2, x3", "x3, x1, x2", "x1, x2, x3"]),
    ("repeat", 2, 2, "occurrences", ["x1, x2, x1"], [("x1", 2)], ["x2"]),
    ("one row reaches k", 2, 2, "occurrences", ["x1, x1, x1, x2, x2, x2"], [], ["x1, x1, x1, x2, x2, x2"]),
    ("distinct support", 2, 2, "distinct", ["x1, x1, x1, x2, x2, x2"], [("x1", 1)], ["x2, x2, x2"]),
    ("short row", 2, 2, "occurrences", ["x1, x2", "x1, x2", "x9"], [], ["x1, x2", "x1, x2", "x9"]),
    ("prefix", 2, 2, "occurrences", ["x1, x2", "x1, x3", "x10, x4"], [("x1", 2), ("x10", 1)], ["x2", "x3", "x4"]),
    ("key collision", 2, 2, "occurrences", ["x1, x2x3", "x1x2, x3"], [("x1", 1), ("x1x2", 1)], ["x2x3", "x3"]),
    ("no prefix letter", 2, 2, "occurrences", ["a, b"], [("a", 1)], ["b"]),
    ("tie", 2, 2, "occurrences", ["x2, x10"], [("x10", 1)], ["x2"]),
    ("redundant pick", 2, 2, "occurrences",
     ["x1, x2", "x1, x3", "x1, x4", "x2, x5", "x3, x6", "x4, x7"],
     [("x1", 3), ("x2", 1), ("x3", 1), ("x4", 1)], ["", "", "", "x5", "x6", "x7"]),
    ("k is 1", 2, 1, "occurrences", ["x1, x2", ""], [], ["x1, x2", ""]),
    ("no rows", 2, 2, "occurrences", [], [], []),
]


@pytest.mark.parametrize("name,m,k,mode,lines,picks,expected", CASES, ids=[c[0] for c in CASES])
def test_golden_case(spark, name, m, k, mode, lines, picks, expected):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    result = anonymize_lines(df, m, k, mode=mode)
    got_picks = [(r["item"], r["gain"]) for r in result.picks.orderBy("step").collect()]
    assert got_picks == picks
    assert [r["step"] for r in result.picks.orderBy("step").collect()] == list(range(1, len(picks) + 1))
    got = dict((r["line_id"], r["value"]) for r in result.cleaned.collect())
    assert [got[i] for i in range(len(lines))] == expected


def test_basic_intermediate_counts(spark):
    lines = ["x1, x2, x3", "x3, x2, x1", "x1, x4, x2", "x3, x4", "x5, x1", "x2, x5", "x4"]
    df = spark.createDataFrame([(v,) for v in lines], "value string").select(split_items("value").alias("items"))
    support = {tuple(r["itemset"]): r["support"] for r in itemset_support(df, 2).collect()}
    assert sum(support.values()) == 12 and len(support) == 8
    assert support[("x1", "x2")] == 3 and support[("x1", "x3")] == 2 and support[("x2", "x3")] == 2
    assert sorted(s for s, c in support.items() if c == 1) == [
        ("x1", "x4"), ("x1", "x5"), ("x2", "x4"), ("x2", "x5"), ("x3", "x4")]


def test_parse_rules(spark):
    # A comma followed by U+3000 is not the separator; U+3000 and CR are stripped at the ends.
    df = spark.createDataFrame([(" x1, \tx2 , , x3,x4, ",), ("",), (" x5 ,\u3000x6\r",)], "value string")
    got = [r[0] for r in df.select(split_items("value")).collect()]
    assert got == [["x1", "x2", "x3,x4"], [], ["x5 ,\u3000x6"]]


def test_parse_splits_only_on_comma_space(spark):
    df = spark.createDataFrame([("x5 , x6\u3000, x7",)], "value string")
    assert df.select(split_items("value")).collect()[0][0] == ["x5", "x6", "x7"]


def test_volume(spark):
    df = spark.createDataFrame([([f"p{i}" for i in range(150)],), (["a", "b"],)], "items array<string>")
    rows = {r["n_items"]: r for r in combination_volume(df, 5).collect()}
    assert rows[150]["per_line"] == 591_600_030 and rows[150]["combinations"] == 591_600_030
    assert rows[2]["per_line"] == 0


@pytest.mark.parametrize("m,k", [(0, 2), (-1, 2), (2, 0)])
def test_bad_parameters(spark, m, k):
    df = spark.createDataFrame([(["x1", "x2"],)], "items array<string>")
    with pytest.raises(ValueError):
        anonymize(df, m, k)


def test_nulls_pass_through(spark):
    rows = [(1, ["a", None, "b"]), (2, None), (3, []), (4, ["a", "b"])]
    df = spark.createDataFrame(rows, "id bigint, items array<string>")
    result = anonymize(df, 2, 3)
    picks = [r["item"] for r in result.picks.orderBy("step").collect()]
    assert picks == ["a"]
    got = {r["id"]: r["items"] for r in result.cleaned.collect()}
    assert got == {1: [None, "b"], 2: None, 3: [], 4: ["b"]}
