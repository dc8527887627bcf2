"""Delete picked items from every row.

Every occurrence of a picked item is removed; the other elements, nulls and
repeats included, keep their order; an emptied array stays empty and a null
array stays null. This is not a set difference: ``array_except`` would also
drop repeats of the kept items.

What each row holds of a pick list or mapping of any length is found with one
join on the item, over the rows' elements and a 64-bit hash of their array, and
brought back by that hash. Rows need no key for that, only arrays that hold a
listed item pass through the grouping, and whole arrays are never shuffled. Should two
arrays have one hash, both get the entries of either, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_table(df: DataFrame, picks: DataFrame | list[str]) -> DataFrame:
    """The distinct non-null picks as a table: ``item``."""
    if not isinstance(picks, DataFrame):
        picks = df.sparkSession.createDataFrame([(p,) for p in picks], "item string")
    return picks.select("item").where(F.col("item").isNotNull()).distinct()


def suppress_items(df: DataFrame, picks: DataFrame | list[str], *, items: str = "items") -> DataFrame:
    """Remove every element equal to a pick from ``items``; all other columns
    and all rows are kept.

    ``picks`` is a DataFrame with an ``item`` column or a list of items.
    """
    found = with_found(df, pick_table(df, picks), F.collect_set("item"), items=items)
    kept = F.filter(items, lambda x: x.isNull() | ~F.array_contains("_found", x))
    return _where_found(found, kept, items, df.columns)


def replace_items(df: DataFrame, mapping: DataFrame, *, items: str = "items") -> DataFrame:
    """Replace every element equal to an ``item`` of ``mapping`` by its ``to``,
    or delete it where ``to`` is null.

    ``mapping`` has each item once. Other elements, nulls and all other columns
    stay as they are.
    """
    found = with_found(df, mapping, F.map_from_entries(F.collect_set(F.struct("item", "to"))), items=items)
    kept = F.filter(items, lambda x: x.isNull() | ~F.map_contains_key("_found", x) | F.try_element_at("_found", x).isNotNull())
    return _where_found(found, F.transform(kept, lambda x: F.coalesce(F.try_element_at("_found", x), x)), items, df.columns)


def with_found(df: DataFrame, listed: DataFrame, found: Column, *, items: str = "items") -> DataFrame:
    """Add ``_found``: the aggregate ``found`` over the rows of ``listed`` whose
    ``item`` occurs in the array ``items``, or null if there are none."""
    held = (df.select(F.xxhash64(items).alias("_key"), F.explode(items).alias("item"))
            .join(listed, "item").groupBy("_key").agg(found.alias("_found")))
    return df.withColumn("_key", F.xxhash64(items)).join(held, "_key", "left").drop("_key")


def _where_found(df: DataFrame, changed: Column, items: str, columns: list[str]) -> DataFrame:
    return df.withColumn(items, F.when(F.col("_found").isNull(), F.col(items)).otherwise(changed)).select(*columns)
