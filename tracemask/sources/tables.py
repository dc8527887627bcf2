"""Parquet tables: one folder or file per table name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> None:
    """Write Parquet, failing if the path already exists."""
    df.write.mode("errorifexists").parquet(path)


def write_rare_itemsets(rare: DataFrame, path: str) -> None:
    """Save rare itemsets (``itemset ARRAY<STRING>, support``) as Parquet;
    the array column keeps item boundaries. Fails if the path exists."""
    write_table(rare.select("itemset", "support"), path)
