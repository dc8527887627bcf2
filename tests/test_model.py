"""Seeded random cases against a plain-Python model, and laws of the result:
no rare itemset survives, rows are kept, outputs are subsequences of their
inputs, a second run picks nothing, and partitioning does not matter."""

from __future__ import annotations

import random

import pytest

from tests.helpers import model_anonymize
from tracemask.operators import anonymize, itemset_support, rare_itemsets, suppress_items
from tracemask.operators.cover import greedy_hitting_set
from tracemask.session import checkpoint


def _random_rows(seed: int, n_rows: int, vocab: int, max_len: int):
    rng = random.Random(seed)
    # Item names share prefixes (x1, x10, x11) on purpose.
    names = [f"x{i}" for i in range(1, vocab + 1)]
    rows = []
    for _ in range(n_rows):
        r = rng.random()
        if r < 0.05:
            rows.append(None)
        elif r < 0.1:
            rows.append([])
        else:
            length = rng.randint(1, max_len)
            row = [rng.choice(names[: max(2, vocab // 3)]) if rng.random() < 0.5 else rng.choice(names)
                   for _ in range(length)]
            if rng.random() < 0.1:
                row.insert(rng.randint(0, len(row)), None)
            rows.append(row)
    return rows


@pytest.mark.parametrize("seed,m,k,mode", [
    (1, 2, 3, "occurrences"), (2, 2, 5, "occurrences"), (3, 3, 3, "occurrences"),
    (4, 1, 3, "occurrences"), (5, 2, 4, "distinct"), (6, 2, 4, "up_to_m"),
])
def test_matches_model(spark, seed, m, k, mode):
    rows = _random_rows(seed, 60, 14, 7)
    df = spark.createDataFrame(list(enumerate(rows)), "id bigint, items array<string>")
    result = anonymize(df, m, k, mode=mode)
    want_picks, want_rows, want_rare = model_anonymize(rows, m, k, mode)
    got_picks = [(r["step"], r["item"], r["gain"]) for r in result.picks.orderBy("step").collect()]
    assert got_picks == want_picks
    got = {r["id"]: r["items"] for r in result.cleaned.collect()}
    assert [got[i] for i in range(len(rows))] == want_rows
    assert sorted(tuple(r["itemset"]) for r in result.rare.collect()) == want_rare


def test_many_rounds_match_model(spark):
    rows = _random_rows(11, 120, 30, 6)
    df = spark.createDataFrame([(r,) for r in rows], "items array<string>")
    rare = checkpoint(rare_itemsets(itemset_support(df, 2), 3))
    want, _, _ = model_anonymize(rows, 2, 3)
    assert [(r["step"], r["item"], r["gain"]) for r in greedy_hitting_set(rare).orderBy("step").collect()] == want


def test_laws(spark):
    rows = _random_rows(21, 200, 25, 8)
    df = spark.createDataFrame(list(enumerate(rows)), "id bigint, items array<string>")
    result = anonymize(df, 2, 4)
    cleaned = result.cleaned
    assert cleaned.count() == len(rows)
    # No rare itemset left.
    assert rare_itemsets(itemset_support(cleaned, 2), 4).count() == 0
    # Each output row is a subsequence of its input row.
    got = {r["id"]: r["items"] for r in cleaned.collect()}
    for i, row in enumerate(rows):
        out = got[i]
        if row is None:
            assert out is None
            continue
        it = iter(row)
        assert all(any(x == y for y in it) for x in out)
    # Gains never increase; a second run picks nothing.
    gains = [r["gain"] for r in result.picks.orderBy("step").collect()]
    assert gains == sorted(gains, reverse=True)
    assert anonymize(cleaned, 2, 4).picks.count() == 0


def test_partitioning_does_not_matter(spark):
    rows = _random_rows(31, 150, 20, 6)
    df = spark.createDataFrame(list(enumerate(rows)), "id bigint, items array<string>")
    a = anonymize(df.repartition(1), 2, 3).picks.orderBy("step").collect()
    b = anonymize(df.repartition(7), 2, 3).picks.orderBy("step").collect()
    assert a == b


def test_suppression_keeps_order_nulls_and_repeats(spark):
    rows = _random_rows(41, 80, 12, 6)
    df = spark.createDataFrame(list(enumerate(rows)), "id bigint, items array<string>")
    picks = ["x1", "x3", "x10"]
    want = {i: None if r is None else [x for x in r if x is None or x not in picks] for i, r in enumerate(rows)}
    assert {r["id"]: r["items"] for r in suppress_items(df, picks).collect()} == want


def test_km_output_has_no_rare_sets(spark, data_root):
    from tracemask.plans.table import residual_km_sets

    assert residual_km_sets(spark, str(data_root / "sf0.001")).count() == 0


def test_visit_tables_match_built_trajectories(spark):
    from pyspark.sql import functions as F

    from tracemask.operators import anonymize_visits

    rng = random.Random(51)
    visits = []
    for vid in range(400):
        user, day = rng.randint(1, 12), rng.randint(1, 3)
        item = None if rng.random() < 0.05 else f"x{rng.choice([1, 1, 1, 2, 3, 10, 11, 12, 20, 21, 30])}"
        row = (vid, user, day, rng.randint(0, 50), item)
        visits.append(row)
        if rng.random() < 0.1:
            visits.append(row)  # a repeated delivery of the same visit
    df = spark.createDataFrame(visits, "visit_id bigint, user_id bigint, day int, ts int, item string")
    result = anonymize_visits(df, 2, 4, keys=["user_id", "day"], order=["ts", "visit_id"], visit_id="visit_id")
    seen = {}
    for vid, user, day, ts, item in visits:
        if item is not None:
            seen[vid] = (user, day, ts, item)
    trajectories = {}
    for vid, (user, day, ts, item) in sorted(seen.items(), key=lambda kv: (kv[1][2], kv[0])):
        trajectories.setdefault((user, day), []).append(item)
    keys = sorted(trajectories)
    want_picks, want_rows, _ = model_anonymize([trajectories[k] for k in keys], 2, 4)
    got_picks = [(r["step"], r["item"], r["gain"]) for r in result.picks.orderBy("step").collect()]
    assert got_picks == want_picks
    got = {(r["user_id"], r["day"]): r["items"] for r in result.cleaned.collect()}
    assert [got[k] for k in keys] == want_rows
    # Groups holding only visits without an item come out empty.
    assert all(got[k] == [] for k in set(got) - set(keys))
    assert result.cleaned.where(F.col("items").isNull()).count() == 0


def test_groups_without_rare_itemsets(spark):
    from tracemask.operators import anonymize_by_group

    rows = [(1, "a", ["x1", "x2"]), (2, "a", ["x1", "x2"]), (3, "b", ["x3"])]
    df = spark.createDataFrame(rows, "id bigint, batch string, items array<string>")
    result = anonymize_by_group(df, 2, 2, group="batch")
    assert result.picks.count() == 0
    assert {r["id"]: r["items"] for r in result.cleaned.collect()} == {1: ["x1", "x2"], 2: ["x1", "x2"], 3: ["x3"]}
