"""Laws of the jobs: resuming a stopped cover, cover progress, independent
batches, idempotent merges, and the parameter sweep against the model."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import model_anonymize
from tracemask.operators import anonymize, anonymize_lines, find_rare, resume_hitting_set
from tracemask.operators.cover import cover_progress
from tracemask.plans import lines as line_jobs
from tracemask.plans import table as table_jobs
from tracemask.plans.checkin_store import read_visits, run_batches
from tracemask.session import checkpoint, work_path


def _table(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001" / "trajectories.parquet"))


def test_resume_from_prefix_equals_full_run(spark, data_root):
    df = _table(spark, data_root)
    full = anonymize(df, 2, 5).picks.orderBy("step").collect()
    saved = spark.createDataFrame([(r["step"], r["item"]) for r in full[:3]], "pos bigint, item string")
    rare = checkpoint(find_rare(df, 2, 5))
    resumed = resume_hitting_set(rare, saved).orderBy("step").collect()
    assert [(r["step"], r["item"], r["gain"]) for r in resumed] == [(r["step"], r["item"], r["gain"]) for r in full]
    assert [r["resumed"] for r in resumed] == [True] * 3 + [False] * (len(full) - 3)


def test_progress_accounts_for_every_rare_itemset(spark, data_root):
    result = anonymize(_table(spark, data_root), 2, 5)
    rows = cover_progress(result.rare, result.picks).orderBy("step").collect()
    total = result.rare.count()
    assert sum(r["covered"] for r in rows) == total
    assert rows[-1]["remaining"] == 0
    left = total
    for r in rows:
        left -= r["covered"]
        assert r["remaining"] == left


def test_each_batch_depends_only_on_itself(spark, data_root):
    lines = spark.read.parquet(str(data_root / "sf0.001" / "traj_lines.parquet"))
    every = {r["line_id"]: r["value"] for r in line_jobs.anonymize_each_batch(spark, str(data_root / "sf0.001")).collect()}
    for batch in [r["batch"] for r in lines.select("batch").distinct().orderBy("batch").limit(2).collect()]:
        alone = anonymize_lines(lines.where(F.col("batch") == batch).select("line_id", "value"), 2, 5)
        for r in alone.cleaned.collect():
            assert every[r["line_id"]] == r["value"]


def test_upsert_is_idempotent_and_split_free(spark, data_root):
    checkins = spark.read.parquet(str(data_root / "sf0.001" / "checkins.parquet"))
    by_month = F.trunc(F.to_date("received_ts"), "month")
    one, two = work_path(spark, "visits-a"), work_path(spark, "visits-b")
    run_batches(spark, checkins, by_month, one)
    run_batches(spark, checkins, F.lit(1), two)
    first = sorted(read_visits(spark, one).collect())
    assert first == sorted(read_visits(spark, two).collect())
    # Replaying every check-in in other batches changes nothing.
    run_batches(spark, checkins, F.lit("replay"), one)
    assert sorted(read_visits(spark, one).collect()) == first
    assert len(first) == checkins.select("visit_id").distinct().count()


def test_parameter_sweep_matches_model(spark, data_root):
    df = _table(spark, data_root)
    rows = [r["items"] for r in df.select("items").collect()]
    got = {(r["m"], r["k"]): r for r in table_jobs.parameter_sweep(spark, str(data_root / "sf0.001")).collect()}
    before = sum(len([x for x in (row or []) if x is not None]) for row in rows)
    for m in (1, 2):
        for k in (2, 5, 10):
            picks, cleaned, rare = model_anonymize(rows, m, k)
            after = sum(len([x for x in (row or []) if x is not None]) for row in cleaned)
            emptied = sum(1 for a, b in zip(rows, cleaned)
                          if [x for x in (a or []) if x is not None] and not [x for x in (b or []) if x is not None])
            r = got[(m, k)]
            assert (r["rare"], r["picks"], r["items_before"], r["items_after"], r["emptied"]) == (
                len(rare), len(picks), before, after, emptied)


def test_km_report_counts_rare_sets(spark, data_root):
    from tracemask.operators import rare_sets_up_to_m

    report = table_jobs.km_anonymity_report(spark, str(data_root / "sf0.001")).collect()
    before = rare_sets_up_to_m(_table(spark, data_root), 2, 5).count()
    assert sum(r["sets_before"] for r in report) == before
    assert all(r["sets_after"] == 0 for r in report)
    assert all(1 <= r["support"] <= 4 and r["size"] in (1, 2) for r in report)


def test_distinct_flag_is_mode(spark, data_root):
    df = _table(spark, data_root)
    a = anonymize(df, 2, 5, distinct=True).picks.orderBy("step").collect()
    b = anonymize(df, 2, 5, mode="distinct").picks.orderBy("step").collect()
    assert a == b


def test_approximate_queries_within_bounds(spark, data_root):
    import math

    from tracemask.operators import itemset_support

    folder = str(data_root / "sf0.001")
    parsed = line_jobs.parsed_lines(spark, folder)
    exact = itemset_support(parsed, 2)
    est = line_jobs.approx_distinct_itemsets(spark, folder).collect()[0]
    assert abs(est["distinct_itemsets"] - exact.count()) <= 0.05 * exact.count()
    assert est["combinations"] == exact.agg(F.sum("support")).collect()[0][0]
    lengths = sorted(r[0] for r in parsed.select(F.size("items")).collect())
    n = len(lengths)
    for r in line_jobs.approx_length_quantiles(spark, folder).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r["n_items"]]
        assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.001 * n)
    assert max(r["n_items"] for r in line_jobs.approx_length_quantiles(spark, folder).collect()) == lengths[-1]
