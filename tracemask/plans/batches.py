"""The pick list of trajectory lines, kept current as batches of lines arrive.

Each batch is counted once, when it arrives: its itemset support is published
as a batch of the support table (see :mod:`tracemask.sources.merge`). The picks
for all lines so far follow from the sum, and are published under the batch's
name in turn. A restarted run goes on with the first batch without picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.operators.cover import greedy_hitting_set
from tracemask.operators.itemsets import itemset_support, rare_itemsets
from tracemask.plans.lines import K, M, parsed_lines
from tracemask.session import saved, work_path
from tracemask.sources.merge import is_published, publish, read_published

SUPPORT = "itemset array<string>, support bigint"
PICKS = "batch string, step bigint, item string, gain bigint"


def add_batch(lines: DataFrame, name: str, support_path: str, picks_path: str, m: int = M, k: int = K) -> None:
    """Count the batch ``name`` of parsed ``lines`` (``items``) and publish the
    picks for all lines so far; a batch that has picks is left as it is."""
    spark = lines.sparkSession
    if is_published(spark, picks_path, name):
        return
    publish(itemset_support(lines, m), support_path, name)
    support = (read_published(spark, support_path, SUPPORT)
               .groupBy("itemset").agg(F.sum("support").alias("support")))
    picks = greedy_hitting_set(saved(rare_itemsets(support, k), "rare-itemsets"))
    publish(picks.select(F.lit(name).alias("batch"), "step", "item", "gain"), picks_path, name)


def picks_after_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each weekly batch of lines, the items to suppress in all lines
    received so far: ``batch, step, item, gain``."""
    lines = saved(parsed_lines(spark, data_dir).select("batch", "items"), "parsed-lines")
    support, picks = work_path(spark, "batch-support"), work_path(spark, "batch-picks")
    for (name,) in sorted(lines.select("batch").distinct().collect()):
        add_batch(lines.where(F.col("batch") == name), name, support, picks)
    return read_published(spark, picks, PICKS)
