"""Items and keys of any content: nothing merges, nothing is mixed up."""

from __future__ import annotations

import pytest

from tracemask.operators.cover import CoverDidNotFinish, greedy_hitting_set
from tracemask.operators.itemsets import itemset_support
from tracemask.operators.suppress import suppress_items


def test_items_with_control_characters_stay_apart(spark):
    rare = spark.createDataFrame([(["a\x1fb", "c"],), (["a", "b\x1fc"],)], "itemset array<string>")
    assert [x["item"] for x in greedy_hitting_set(rare).orderBy("step").collect()] == ["a", "a\x1fb"]


def test_round_limit_holds_for_small_input(spark):
    rare = spark.createDataFrame([(["a", "b"],)], "itemset array<string>")
    with pytest.raises(CoverDidNotFinish):
        greedy_hitting_set(rare, max_rounds=0)


def test_suppression_needs_no_row_key(spark):
    rows = spark.createDataFrame([(None, ["a", "b"]), (1, ["b", "c"]), (1, ["a", "d", "d"])], "id int, items array<string>")
    picks = spark.createDataFrame([("a",)], "item string")
    cleaned = suppress_items(rows, picks).collect()
    assert sorted(x["items"] for x in cleaned) == [["b"], ["b", "c"], ["d", "d"]]


def test_long_row_of_few_items(spark):
    rows = spark.createDataFrame([([f"x{i % 6}" for i in range(25_000)],)], "items array<string>")
    support = itemset_support(rows, 5, distinct=True).collect()
    assert len(support) == 6 and {r["support"] for r in support} == {1}


def test_rows_longer_than_a_block(spark):
    rows = spark.createDataFrame([([f"x{i}" for i in range(200)] + ["x0"],)], "items array<string>")
    support = {tuple(r["itemset"]): r["support"] for r in itemset_support(rows, 2).collect()}
    assert len(support) == 200 * 199 // 2 + 1
    assert support["x0", "x0"] == 1 and support["x0", "x7"] == 2 and support["x198", "x199"] == 1
