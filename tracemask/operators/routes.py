"""Routes: the ordered counterpart of itemsets.

A *route* of a row is a list of ``m`` items that occur in this order, with any
others between them; an item may occur in it twice. A row holds each route once,
however often it can be read from it, so the support of a route is the number
of rows that hold it. Deleting an item everywhere creates no new route and
leaves the others' support unchanged, as with itemsets.

Each route is found once, at its earliest reading: after a choice at one place,
the next item is taken only where it first occurs behind that place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemask.functions.arrays import present_items
from tracemask.operators.itemsets import BLOCK, check_params, rare_itemsets
from tracemask.session import shuffle_partitions


def explode_routes(df: DataFrame, m: int, items: str = "items", keep: list[str] | None = None) -> DataFrame:
    """One row per distinct route of ``m`` items of each row: ``keep, itemset``.

    Null arrays and null elements add nothing, and rows with fewer than ``m``
    items have no routes. Long rows are cut into blocks of first items, which
    are spread over the cluster.
    """
    check_params(m)
    keep = list(keep or [])
    placed = F.transform(present_items(items), lambda x, i: F.struct(x.alias("item"), i.alias("pos")))
    # Each place with the place before it that holds the same item, or -1.
    before = F.transform("_sorted", lambda e, i: F.struct(
        e["pos"].alias("pos"), e["item"].alias("item"),
        F.when(F.get("_sorted", i - 1)["item"] == e["item"], F.get("_sorted", i - 1)["pos"]).otherwise(-1).alias("before")))
    frame = (df.select(*keep, F.sort_array(placed).alias("_sorted"))
             .select(*keep, F.sort_array(before).alias("_places"))
             .select(*keep, "_places", F.filter("_places", lambda e: e["before"] == -1).alias("_firsts"))
             .select(*keep, "_places", "_firsts", F.explode(F.sequence(F.lit(1), F.greatest(F.size("_firsts"), F.lit(1)), F.lit(BLOCK))).alias("_from"))
             .repartition(shuffle_partitions(df.sparkSession))
             .select(*keep, "_places", F.explode(F.slice("_firsts", F.col("_from"), BLOCK)).alias("_c0")))
    for j in range(1, m):
        last = F.col(f"_c{j - 1}")["pos"]
        nearest = F.filter("_places", lambda e: (e["pos"] > last) & (e["before"] <= last))
        frame = frame.select(*keep, "_places", *[f"_c{i}" for i in range(j)], F.explode(nearest).alias(f"_c{j}"))
    return frame.select(*keep, F.array(*[F.col(f"_c{i}")["item"] for i in range(m)]).alias("itemset"))


def rare_routes(df: DataFrame, m: int, k: int, items: str = "items") -> DataFrame:
    """Routes of ``m`` items that 1 to ``k - 1`` rows hold: ``itemset, support``."""
    held = explode_routes(df, m, items)
    return rare_itemsets(held.groupBy("itemset").agg(F.count(F.lit(1)).alias("support")), k)


def moves(df: DataFrame, items: str = "items", left_out: str | None = None) -> DataFrame:
    """Moves between neighbouring items, before and after deleting the items
    in the array ``left_out`` of each row (null: none).

    ``origin, destination, moves_before, moves_after, false_moves``: the false
    moves are those after deletion that have a deleted item between their ends.
    """
    gone = F.col(left_out) if left_out else F.lit(None).cast("array<string>")
    placed = F.transform(present_items(items), lambda x, i: F.struct(x.alias("item"), i.alias("pos")))
    kept = F.filter("_all", lambda e: F.col("_gone").isNull() | ~F.array_contains("_gone", e["item"]))

    def neighbours(c: str, after: bool):
        fewer = F.greatest(F.size(c) - 1, F.lit(0))
        return F.zip_with(F.slice(c, 1, fewer), F.slice(c, F.least(F.size(c) + 1, F.lit(2)), fewer), lambda a, b: F.struct(
            a["item"].alias("origin"), b["item"].alias("destination"), F.lit(after).alias("after"), (b["pos"] - a["pos"] > 1).alias("false")))

    found = (df.select(placed.alias("_all"), gone.alias("_gone")).withColumn("_kept", kept)
             .select(F.explode(F.concat(neighbours("_all", False), neighbours("_kept", True))).alias("move")).select("move.*"))
    return found.groupBy("origin", "destination").agg(
        F.count_if(~F.col("after")).alias("moves_before"), F.count_if("after").alias("moves_after"),
        F.count_if(F.col("after") & F.col("false")).alias("false_moves"))
