"""Jobs over saved suppression lists (``suppress_lists``: one raw text line
per row, in plain ``item`` or ranked ``item<TAB>degree`` form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.session import work_path
from tracemask.sources.tables import read_table
from tracemask.sources.text import saved_items, scan_lines, write_lines


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "suppress_lists")


def export_lists(lists: DataFrame, path: str) -> None:
    """Write each saved list as a text folder of its raw lines, in line order."""
    ordered = lists.repartition("list_name").sortWithinPartitions("list_name", "line_no")
    write_lines(ordered, path, partition_by=["list_name"])


def read_suppressed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved lists as text, read them back as lines, and return the
    distinct items of each list: ``list_name, item``."""
    path = work_path(spark, "saved-lists")
    export_lists(_lists(spark, data_dir), path)
    lines = scan_lines(spark, path, ["list_name"])
    return saved_items(lines).select("list_name", "item").distinct()


def union_suppression_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved lists combined: each distinct item with the lists naming it."""
    items = saved_items(_lists(spark, data_dir)).select("item", "list_name").distinct()
    return (items.groupBy("item")
            .agg(F.count(F.lit(1)).alias("n_lists"),
                 F.sort_array(F.collect_list("list_name")).alias("lists")))
