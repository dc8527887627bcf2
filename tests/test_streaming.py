"""Streaming jobs over a landing folder: a restart after more files land
counts every line exactly once and matches the batch result."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tracemask.operators import itemset_support
from tracemask.functions import split_items
from tracemask.streaming.jobs import read_cleaned, read_support, stream_apply_suppressions, stream_itemset_support

FIRST = ["x1, x2, x3", "x2, x3", "", "x1, x1, x4"]
SECOND = ["x3, x4", "x1, x2", "x5"]


def _land(folder: Path, name: str, lines: list[str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_running_support_survives_restart(spark):
    root = Path(tempfile.mkdtemp(prefix="stream-support-"))
    src, table, ck = root / "landing", str(root / "support"), str(root / "ck")
    _land(src, "a.txt", FIRST)
    stream_itemset_support(spark, str(src), table, ck)
    _land(src, "b.txt", SECOND)
    stream_itemset_support(spark, str(src), table, ck)
    # A third run with nothing new changes nothing.
    stream_itemset_support(spark, str(src), table, ck)
    got = Counter({tuple(r["itemset"]): r["support"] for r in read_support(spark, table).collect()})
    lines = spark.createDataFrame([(v,) for v in FIRST + SECOND], "value string")
    want = Counter({tuple(r["itemset"]): r["support"]
                    for r in itemset_support(lines.select(split_items("value").alias("items")), 2).collect()})
    assert got == want


def test_continuous_suppression_writes_each_line_once(spark):
    root = Path(tempfile.mkdtemp(prefix="stream-clean-"))
    src, out, ck = root / "landing", str(root / "out"), str(root / "ck")
    schema = "line_id bigint, value string"
    first = spark.createDataFrame(list(enumerate(FIRST)), schema)
    second = spark.createDataFrame([(i + 10, v) for i, v in enumerate(SECOND)], schema)
    first.write.parquet(str(src / "w1"))
    stream_apply_suppressions(spark, str(src / "*"), out, ck, ["x1"], first.schema)
    second.write.parquet(str(src / "w2"))
    stream_apply_suppressions(spark, str(src / "*"), out, ck, ["x1"], first.schema)
    got = sorted((r["line_id"], r["value"]) for r in read_cleaned(spark, out).collect())
    want = sorted([(0, "x2, x3"), (1, "x2, x3"), (2, ""), (3, "x4"), (10, "x3, x4"), (11, "x2"), (12, "x5")])
    assert got == want
    assert read_cleaned(spark, out).where(F.col("line_id").isNull()).count() == 0
