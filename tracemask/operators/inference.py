"""What one known item of a row reveals about another.

Someone who knows that a row holds item ``q`` can guess that it also holds a
sensitive item ``s``; the guess is right for the share of the rows with ``q``
that hold ``s``. A pair whose share is above a limit *leaks*. Deleting an item
everywhere leaves the share of all other pairs unchanged, so a set of items that
meets every leaking pair ends all leaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemask.session import shuffle_partitions


def leaking_pairs(held: DataFrame, sensitive: DataFrame, one_in: int, keys: list[str]) -> DataFrame:
    """Leaking pairs ``itemset, both, holders``; ``itemset`` is ``[q, s]``.

    ``held`` has the distinct ``keys, item`` of all rows and ``sensitive`` the
    distinct sensitive ``item``. A pair of different items leaks if more than one
    in ``one_in`` of the ``holders`` of ``q`` hold ``both``. Nulls add nothing.
    """
    held = held.where(F.col("item").isNotNull())
    marked = held.join(sensitive.select("item", F.lit(True).alias("_sensitive")), "item", "left")
    rows = marked.groupBy(*keys).agg(F.collect_list("item").alias("known"),
                                     F.collect_list(F.when(F.col("_sensitive"), F.col("item"))).alias("secret"))
    # A long row is dealt out by its sensitive items.
    pairs = (rows.select("known", F.explode("secret").alias("s")).repartition(shuffle_partitions(held.sparkSession))
             .select(F.explode("known").alias("q"), "s").where(F.col("q") != F.col("s")))
    both = pairs.groupBy("q", "s").agg(F.count(F.lit(1)).alias("both"))
    holders = held.groupBy(F.col("item").alias("q")).agg(F.count(F.lit(1)).alias("holders"))
    return (both.join(holders, "q").where(F.col("both") * F.lit(one_in) > F.col("holders"))
            .select(F.array("q", "s").alias("itemset"), "both", "holders"))
