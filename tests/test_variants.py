"""The anonymization variants on small made-up tables, against plain-Python models."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import parse_line
from tracemask.operators.cover import drop_spare_picks, greedy_hitting_set
from tracemask.operators.routes import explode_routes
from tracemask.operators.suppress import replace_items
from tracemask.plans import batches, checkins, table, variants
from tracemask.sources.merge import read_published
from tracemask.sources.text import scan_input_folder
from tracemask.streaming import jobs


def greedy(sets, cost=None):
    """One pick at a time by gain over cost, ties to the smaller item."""
    left, picks = list(sets), []
    while left:
        gains = Counter(x for s in left for x in s)
        item = min(gains, key=lambda x: (-Fraction(gains[x], cost[x] if cost else 1), x))
        picks.append((item, gains[item]))
        left = [s for s in left if item not in s]
    return picks


def rare(found, k=5):
    return [s for s, n in Counter(found).items() if n < k]


def pairs(row):
    return [tuple(sorted(p)) for p in combinations(row, 2)]


def sets_up_to_two(row):
    distinct = sorted(set(row) - {None})
    return [(x,) for x in distinct] + list(combinations(distinct, 2))


def routes(row):
    return set(combinations(row, 2))


def without(rows, picks):
    return [[x for x in row if x not in picks] for row in rows]


def make_rows(seed, n=150, vocab=25, longest=7):
    rng = random.Random(seed)
    return [[f"x{min(rng.randint(1, vocab), rng.randint(1, vocab))}" for _ in range(rng.randint(0, longest))] for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    return make_rows(5)


@pytest.fixture(scope="module")
def line_dir(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("variant-lines")
    values = [(i, "abc"[i % 3], " , ".join(row) if i % 9 == 0 else ", ".join(row)) for i, row in enumerate(rows)]
    assert [parse_line(v) for _, _, v in values] == rows
    spark.createDataFrame(values, "line_id long, batch string, value string").write.parquet(f"{folder}/traj_lines.parquet")
    return str(folder)


def found_lines(df, n):
    found = {r["line_id"]: r["value"] for r in df.collect()}
    return [parse_line(found[i]) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_weighted_cover_matches_model(spark, seed):
    rows = make_rows(seed, 200, 40)
    cost = Counter(x for row in rows for x in row)
    sets = rare([p for row in rows for p in pairs(row)], 3)
    got = greedy_hitting_set(spark.createDataFrame([(list(s),) for s in sets], "itemset array<string>"),
                             costs=spark.createDataFrame(list(cost.items()), "item string, cost long"))
    assert [(r["item"], r["gain"]) for r in got.orderBy("step").collect()] == greedy(sets, cost)


@pytest.mark.parametrize("weighted", [False, True])
def test_cover_with_few_leaders_matches_model(spark, monkeypatch, weighted):
    """More items than lead a round, so that both ways of picking take part."""
    monkeypatch.setattr("tracemask.operators.cover.MOST_LEADERS", 6)
    rows = make_rows(8, 120, 60)
    sets = rare([p for row in rows for p in pairs(row)], 2)
    cost = Counter(x for row in rows for x in row) if weighted else None
    costs = spark.createDataFrame(list(cost.items()), "item string, cost long") if weighted else None
    got = greedy_hitting_set(spark.createDataFrame([(list(s),) for s in sets], "itemset array<string>"), costs=costs).orderBy("step").collect()
    assert [(r["item"], r["gain"]) for r in got] == greedy(sets, cost)
    assert [r["step"] for r in got] == list(range(1, len(got) + 1))


def test_many_items_that_share_few_itemsets_lead_one_round(spark):
    rng = random.Random(4)
    sets = sorted({tuple(sorted(rng.sample(range(3000), 2))) for _ in range(6000)})
    sets = [tuple(f"x{x}" for x in s) for s in sets]
    got = greedy_hitting_set(spark.createDataFrame([(sorted(s),) for s in sets], "itemset array<string>"), max_rounds=1).orderBy("step").collect()
    assert [(r["item"], r["gain"]) for r in got] == greedy(sets)


def test_leaders_are_cut_where_they_share_many_itemsets(spark, monkeypatch):
    monkeypatch.setattr("tracemask.operators.cover.SHARED_SETS", 150)
    monkeypatch.setattr("tracemask.operators.cover.LEADER_SETS", 20)
    rng = random.Random(6)
    sets = sorted({tuple(sorted(rng.sample("abcdefghijklmnopqrstuvwxyzABCDEF", rng.randint(1, 3)))) for _ in range(300)})
    got = greedy_hitting_set(spark.createDataFrame([(list(s),) for s in sets], "itemset array<string>")).orderBy("step").collect()
    assert [(r["item"], r["gain"]) for r in got] == greedy(sets)


def test_low_loss(spark, line_dir, rows):
    cost = Counter(x for row in rows for x in row)
    picks = {x for x, _ in greedy(rare([p for row in rows for p in pairs(row)]), cost)}
    assert found_lines(variants.anonymize_low_loss(spark, line_dir), len(rows)) == without(rows, picks)


def test_routes(spark, line_dir, rows):
    found = explode_routes(spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id long, items array<string>"), 3, keep=["id"])
    assert Counter((r["id"], *r["itemset"]) for r in found.collect()) == Counter((i, *c) for i, row in enumerate(rows) for c in set(combinations(row, 3)))
    cost = Counter(x for row in rows for x in row)
    picks = {x for x, _ in greedy(rare([p for row in rows for p in routes(row)]), cost)}
    assert found_lines(variants.anonymize_routes(spark, line_dir), len(rows)) == without(rows, picks)


def model_spare(sets, picks):
    kept = set(picks)
    for pick in reversed(picks):
        if all(kept & set(s) - {pick} for s in sets if pick in s):
            kept.discard(pick)
    return kept


@pytest.mark.parametrize("leaders", [2000, 5])
def test_without_spare_picks(spark, line_dir, rows, monkeypatch, leaders):
    monkeypatch.setattr("tracemask.operators.cover.MOST_LEADERS", leaders)
    sets = rare([p for row in rows for p in sets_up_to_two(row)])
    picks = [x for x, _ in greedy(sets)]
    kept = model_spare(sets, picks)
    assert found_lines(variants.anonymize_without_spare_picks(spark, line_dir), len(rows)) == without(rows, kept)


def test_spare_picks_of_longer_itemsets(spark, monkeypatch):
    monkeypatch.setattr("tracemask.operators.cover.MOST_LEADERS", 4)
    rng = random.Random(3)
    sets = list({tuple(sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 4)))) for _ in range(60)})
    picks = sorted({x for s in sets for x in s}, key=lambda x: rng.random())
    got = drop_spare_picks(spark.createDataFrame([(list(s),) for s in sets], "itemset array<string>"),
                           spark.createDataFrame([(i, x, 1) for i, x in enumerate(picks, 1)], "step long, item string, gain long"))
    assert {r["item"] for r in got.collect()} == model_spare(sets, picks)


def test_flow_distortion(spark, line_dir, rows):
    cost = Counter(x for row in rows for x in row)
    picks = {x for x, _ in greedy(rare([p for row in rows for p in pairs(row)]), cost)}
    before, after, false = Counter(), Counter(), Counter()
    for row in rows:
        before.update(zip(row, row[1:]))
        kept = [(i, x) for i, x in enumerate(row) if x not in picks]
        for (i, a), (j, b) in zip(kept, kept[1:]):
            after[a, b] += 1
            false[a, b] += j > i + 1
    got = {(r[0], r[1]): tuple(r[2:]) for r in variants.flow_distortion(spark, line_dir).collect()}
    assert got == {p: (before[p], after[p], false[p]) for p in before | after}


def test_picks_after_each_batch(spark, line_dir, rows):
    want = {}
    for n, name in enumerate("abc", 1):
        so_far = [row for i, row in enumerate(rows) if "abc"[i % 3] in "abc"[:n]]
        want |= {(name, step): pick for step, pick in enumerate(greedy(rare([p for row in so_far for p in pairs(row)])), 1)}
    got = batches.picks_after_each_batch(spark, line_dir).collect()
    assert {(r["batch"], r["step"]): (r["item"], r["gain"]) for r in got} == want and len(got) == len(want)


def test_batch_with_picks_is_left_as_it_is(spark, tmp_path):
    lines = spark.createDataFrame([(["x1", "x2"],)], "items array<string>")
    paths = str(tmp_path / "support"), str(tmp_path / "picks")
    for _ in range(2):
        batches.add_batch(lines, "w1", *paths)
    assert read_published(spark, paths[0], batches.SUPPORT).count() == 1
    assert [(r["step"], r["item"]) for r in read_published(spark, paths[1], batches.PICKS).collect()] == [(1, "x1")]


def test_by_category(spark, tmp_path, rows):
    # Made-up places: every third has no category, and the last rows hold a null, an odd item and a null array.
    category = {f"x{i}": None if i % 3 == 0 else ["cafe", "museum", "x1"][i % 2] for i in range(1, 24)}
    rows = rows + [["x1", None, "x24"], None, ["p9"]]
    spark.createDataFrame([(int(x[1:]), c) for x, c in category.items()], "poi_id long, category string").write.parquet(f"{tmp_path}/pois.parquet")
    spark.createDataFrame([(i, i, None, r, "survey_app") for i, r in enumerate(rows)],
                          "traj_id long, user_id long, day date, items array<string>, source string").write.parquet(f"{tmp_path}/trajectories.parquet")

    def picked(table):
        cost = Counter(x for row in table for x in row or [])
        return {x for x, _ in greedy(rare([s for row in table for s in sets_up_to_two(row or [])]), cost)}

    first = picked(rows)
    named = [row if row is None else [category.get(x) if x in first else x for x in row if x not in first or category.get(x)] for row in rows]
    second = picked(named)
    want = [row if row is None else [x for x in row if x not in second] for row in named]
    got = {r["traj_id"]: r["items"] for r in table.anonymize_by_category(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(rows))] == want


def test_replace_items(spark):
    df = spark.createDataFrame([(1, ["a", "b", None, "a"]), (2, None), (3, ["b"]), (4, ["d"])], "id long, items array<string>")
    mapping = spark.createDataFrame([("a", "A"), ("b", None), ("c", "C")], "item string, to string")
    assert {r["id"]: r["items"] for r in replace_items(df, mapping).collect()} == {1: ["A", None, "A"], 2: None, 3: [], 4: ["d"]}


@pytest.fixture(scope="module")
def visits(spark, tmp_path_factory):
    rng = random.Random(12)
    folder = tmp_path_factory.mktemp("persons")
    rows = [(i, rng.randint(1, 40), None if rng.random() < 0.05 else min(rng.randint(1, 20), rng.randint(1, 20)), rng.randint(0, 99)) for i in range(500)]
    delivered = rows + rng.sample(rows, 30)
    df = spark.createDataFrame(delivered, "visit_id long, user_id long, poi_id long, t long")
    df.withColumn("ts", F.timestamp_seconds("t")).write.parquet(f"{folder}/checkins.parquet")
    # Made-up policy list with a header-like, a blank and a padded line.
    saved = [("policy_sensitive_sites", 1, "x3\t9"), ("policy_sensitive_sites", 2, " x5 "), ("policy_sensitive_sites", 3, "  "), ("other", 1, "x1")]
    spark.createDataFrame(saved, "list_name string, line_no int, value string").write.parquet(f"{folder}/suppress_lists.parquet")
    histories = {}
    for i, user, poi, t in sorted(rows, key=lambda r: (r[3], r[0])):
        if poi is not None:
            histories.setdefault(user, []).append(f"x{poi}")
    return str(folder), histories


def test_persons(spark, visits):
    folder, histories = visits
    picks = {x for x, _ in greedy(rare([s for row in histories.values() for s in sets_up_to_two(row)]))}
    got = {r["user_id"]: r["items"] for r in checkins.anonymize_persons(spark, folder).collect()}
    assert got == {user: [x for x in row if x not in picks] for user, row in histories.items()}


def test_sensitive_inference(spark, visits):
    folder, histories = visits
    holders = Counter(x for row in histories.values() for x in set(row))
    both = Counter((q, s) for row in histories.values() for q in set(row) for s in {"x3", "x5"} & set(row) if q != s)
    leaks = [p for p, n in both.items() if 5 * n > holders[p[0]]]
    picks = {x for x, _ in greedy(leaks, Counter(x for row in histories.values() for x in row))}
    assert picks
    got = {r["user_id"]: r["items"] for r in checkins.limit_sensitive_inference(spark, folder).collect()}
    assert got == {user: [x for x in row if x not in picks] for user, row in histories.items()}


def test_folders_are_anonymized_once_when_they_land(spark, rows, tmp_path):
    source, cleaned, picks, progress = (str(tmp_path / name) for name in ("in", "cleaned", "picks", "progress"))
    landed = spark.createDataFrame([(i, "cab"[i % 3], ", ".join(row)) for i, row in enumerate(rows)], "line_id long, batch string, value string")
    landed = landed.union(spark.createDataFrame([(900, "d", "")], landed.schema))
    for names in (["c"], ["a", "d"], ["b"], []):
        if names:
            landed.where(F.col("batch").isin(names)).write.partitionBy("batch").mode("append").parquet(source)
        jobs.stream_anonymize_batches(spark, source, cleaned, picks, progress)
    want, lists = {900: ("d", "")}, {"d": []}
    for at, name in enumerate("cab"):
        own = {i: row for i, row in enumerate(rows) if i % 3 == at}
        lists[name] = greedy(rare([p for row in own.values() for p in pairs(row)]))
        gone = {x for x, _ in lists[name]}
        want |= {i: (name, ", ".join(x for x in row if x not in gone)) for i, row in own.items()}
    got = jobs.read_cleaned_batches(spark, cleaned).collect()
    assert {r["line_id"]: (r["batch"], r["value"]) for r in got} == want and len(got) == len(want)
    assert {r["batch"]: [(p["item"], p["gain"]) for p in r["picks"]] for r in jobs.read_batch_picks(spark, picks).collect()} == lists


def test_input_folder(spark, tmp_path):
    root = tmp_path / "in put+1%20"
    for name, text in {"a.txt": "x1, x2\n\n", "002/b.txt": " x3\t\nx3\n", "002/c.txt": "x3", "010/d e/f.txt": "x4\n"}.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
    got = Counter(tuple(r) for r in scan_input_folder(spark, str(root)).collect())
    assert got == Counter([("", "x1, x2"), ("", ""), ("002", " x3\t"), ("002", "x3"), ("002", "x3"), ("010/d e", "x4")])
