"""Physical plans of the core steps: no Python evaluation, no Cartesian
products, and single, pruned scans."""

from __future__ import annotations

from tracemask.operators import anonymize_lines, itemset_support
from tracemask.operators.cover import _one_round
from tracemask.plans import lines as line_jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_support_plan(spark, data_root):
    df = itemset_support(line_jobs.parsed_lines(spark, str(data_root / "sf0.001")), 2)
    plan = _plan(df)
    assert not any(word in plan for word in FORBIDDEN)
    # Only the line text is read, and partial aggregation precedes the shuffle.
    assert "ReadSchema: struct<value:string>" in _formatted(spark, df)
    assert "partial_sum" in plan
    assert plan.count("FileScan") == 1


def test_greedy_rounds_stay_out_of_python(spark):
    state = spark.createDataFrame([("a", "b"), ("b", "c")], "item_0 string, item_1 string")
    plan = _plan(_one_round(state.coalesce(1), ["item_0", "item_1"]))
    assert not any(word in plan for word in FORBIDDEN)


def test_suppression_plan(spark, data_root):
    lines = spark.read.parquet(str(data_root / "sf0.001" / "traj_lines.parquet")).select("line_id", "value")
    plan = _plan(anonymize_lines(lines, 2, 5).cleaned)
    assert not any(word in plan for word in FORBIDDEN)
