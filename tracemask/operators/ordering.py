"""Global ordering helpers that never move a whole table into one task.

A window with ``orderBy`` but no ``partitionBy`` funnels every row through a
single partition. These helpers number rows, or add running sums, with a
range-partitioned sort: each partition numbers its own rows, and a table with
one row per partition (its size is the partition count, not the data) supplies
the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemask.session import checkpoint, shuffle_partitions


def _partitions(df: DataFrame) -> int:
    return shuffle_partitions(df.sparkSession)


def number_rows(df: DataFrame, order: list[Column], name: str = "rank",
                *, running: dict[str, str] | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (ties broken arbitrarily).

    ``running`` maps output names to numeric columns whose running total in
    that order is added as well (inclusive of the current row).

    The order keys should be unique for a deterministic numbering.
    """
    running = running or {}
    ranged = df.repartitionByRange(_partitions(df), *order).withColumn("_pid", F.spark_partition_id())
    # Materialized once, so both uses below see the same range partitioning.
    ranged = checkpoint(ranged)
    within = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(within))
    for out, col in running.items():
        local = local.withColumn(f"_run_{out}", F.sum(col).over(
            within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(col).alias(f"_tot_{out}") for out, col in running.items()]
    per_part = ranged.groupBy("_pid").agg(*aggs)
    # One row per partition: a bounded table, so ordering it globally is cheap.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in running],
    )
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
    for o in running:
        out = out.withColumn(o, F.col(f"_off_{o}") + F.col(f"_run_{o}"))
    drop = ["_pid", "_local", "_off"] + [c for o in running for c in (f"_run_{o}", f"_off_{o}")]
    return out.drop(*drop)
