"""Itemset mining over item arrays.

An *m-itemset* of a row is the sorted list of the items at ``m`` distinct
positions of the row. Repeats count: ``[a, b, a]`` holds ``[a, b]`` twice and
``[a, a]`` once. The *support* of an itemset is its number of occurrences over
all rows, and an itemset is *rare* when its support is at least 1 and below a
threshold ``k``.

Support is counted from each row's bag (distinct items with counts) rather
than from raw positions: every multiset of ``m`` bag entries is emitted once
with a weight, the number of position choices that produce it, i.e. the
product of ``C(cnt, r)`` over its distinct items. A row in which one hot item
repeats a thousand times therefore yields a handful of rows instead of half a
million. The weighted rows are summed with a two-phase (partial, then final)
hash aggregate, so a hot itemset is combined map-side before the shuffle.

Every row is cut into blocks of first choices, which are spread over the
cluster before they are enumerated, so one long row never pins a task. The more
itemsets a first choice begins, the fewer choices a block holds.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemask.functions.arrays import bag_from_runs, binomial, present_items, sorted_runs
from tracemask.session import shuffle_partitions

Counting = Literal["occurrences", "distinct"]

# Most first choices that one block enumerates, and about how many itemsets.
BLOCK = 64
BLOCK_ITEMSETS = 1_000_000


def check_params(m: int, k: int | None = None) -> None:
    """Reject combination sizes below 1 and thresholds below 1."""
    if not isinstance(m, int) or m < 1:
        raise ValueError(f"m must be an integer >= 1, got {m!r}")
    if k is not None and (not isinstance(k, int) or k < 1):
        raise ValueError(f"k must be an integer >= 1, got {k!r}")


def with_bag(df: DataFrame, items: str = "items", *, distinct: bool = False,
             bag: str = "bag") -> DataFrame:
    """Add the row's bag: sorted distinct non-null items with counts,
    ``ARRAY<STRUCT<item, cnt BIGINT>>`` in ascending binary order.

    The sorted array and its run starts are separate projections, so the
    lambdas that read them see plain columns and the sort runs once per row;
    the whole step is linear in the row length after the sort.
    """
    sorted_col, starts_col = f"{bag}_sorted", f"{bag}_starts"
    return (df.withColumn(sorted_col, F.sort_array(present_items(items)))
            .withColumn(starts_col, sorted_runs(sorted_col))
            .withColumn(bag, bag_from_runs(sorted_col, starts_col, distinct=distinct))
            .drop(sorted_col, starts_col))


def bags_from_visits(visits: DataFrame, keys: list[str], item: str = "item", *,
                     distinct: bool = False, visit_id: str | None = None,
                     bag: str = "bag") -> DataFrame:
    """Bags of trajectories given as one row per visit, without building the
    trajectories: ``keys, bag``.

    Visits are first counted per trajectory and item, a partial aggregation
    that combines a hot trajectory's visits map-side, so the per-trajectory
    group that follows holds one entry per distinct item, never one per
    visit. With ``visit_id``, repeated deliveries of a visit count once.
    """
    counted = visits.where(F.col(item).isNotNull()).groupBy(*keys, F.col(item).alias("item"))
    cnt = F.count_distinct(visit_id) if visit_id else F.count(F.lit(1))
    counted = counted.agg(cnt.cast("bigint").alias("cnt"))
    if distinct:
        counted = counted.withColumn("cnt", F.lit(1).cast("bigint"))
    return counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("item", "cnt"))).alias(bag))


def support_from_bags(bags: DataFrame, m: int, *, bag: str = "bag", distinct: bool = False, up_to: bool = False) -> DataFrame:
    """Support of every occurring m-itemset from prepared bags; with ``up_to``,
    of every set of 1 to ``m`` items."""
    weighted = weighted_itemsets(bags, m, bag=bag, distinct=distinct, up_to=up_to)
    return weighted.groupBy("itemset").agg(F.sum("weight").cast("bigint").alias("support"))


def filter_min_length(df: DataFrame, m: int, items: str = "items") -> DataFrame:
    """Rows with at least ``m`` non-null items, the only ones that yield
    m-itemsets. Shorter rows still belong to any anonymized output."""
    check_params(m)
    return df.where(F.size(present_items(items)) >= m)


def _spread_blocks(frame: DataFrame, keep: list[str], m: int) -> DataFrame:
    """Cut each bag into blocks and deal them out: a block holds the bag from
    one of its entries on, and its first choices are its first ``_first`` entries."""
    n = F.size("_rest0")
    begun = F.lit(1.0)
    for i in range(1, m):
        begun = begun * (n + F.lit(i - 1)) / F.lit(i)
    first = F.greatest(F.least(F.lit(BLOCK_ITEMSETS) / F.greatest(begun, F.lit(1.0)), F.lit(BLOCK)), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)), F.col("_first"))
    return (frame.select(*keep, "_rest0", first.alias("_first"))
            .select(*keep, "_rest0", "_first", F.explode(starts).alias("_from"))
            .select(*keep, "_first", F.slice("_rest0", F.col("_from"), F.greatest(n - F.col("_from") + 1, F.lit(0))).alias("_rest0"))
            .repartition(shuffle_partitions(frame.sparkSession)))


def _explode_level(frame: DataFrame, keep: list[str], j: int, m: int, distinct: bool) -> DataFrame:
    """Choose the j-th bag entry of each tuple.

    Level j explodes ``_rest{j}``, the entries that may still be chosen,
    with their positions; the next level's candidates are a slice of it that
    starts at the chosen entry (repeats allowed) or just after it. The slice
    replaces the previous one, so every output row carries only what is left
    to choose from, never the whole bag.
    """
    chosen = [f"_e{i}" for i in range(j)] + [f"_t{i}" for i in range(j)]
    last = j + 1 == m
    rest = F.col(f"_rest{j}")
    if j == 0:
        # The first level explodes plain indices and reads the entry by
        # position: exploding the bag column itself would let the optimizer
        # push field accesses into the projections that build it.
        n = F.least(F.size(rest), F.col("_first"))
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        out = (frame.select(*keep, f"_rest{j}", F.explode(idx).alias(f"_p{j}"))
               .withColumn(f"_e{j}", F.get(rest, F.col(f"_p{j}")))
               .withColumn(f"_t{j}", F.lit(0).cast("bigint")))
    else:
        cols = [*keep, *chosen] + ([] if last else [f"_rest{j}"])
        if distinct:
            t = F.lit(0).cast("bigint")
        else:
            # Position 0 of a slice that starts at the previous choice is that same entry.
            t = F.when(F.col(f"_p{j}") == 0, F.col(f"_t{j - 1}") + 1).otherwise(F.lit(0).cast("bigint"))
        out = (frame.select(*cols, F.posexplode(f"_rest{j}").alias(f"_p{j}", f"_e{j}"))
               .withColumn(f"_t{j}", t))
    if not last:
        start = F.col(f"_p{j}") + F.lit(2 if distinct else 1)
        if distinct:
            # The empty entry (see weighted_itemsets) may be chosen again.
            start = start - F.col(f"_e{j}").isNull().cast("int")
        nxt = F.slice(rest, start, F.greatest(F.size(rest) - start + 1, F.lit(0)))
        # _rest{j} lives only long enough to cut the next slice from it.
        out = out.withColumn(f"_rest{j + 1}", nxt)
    return out.drop(f"_rest{j}", f"_p{j}")


def _finish_tuples(frame: DataFrame, keep: list[str], m: int, distinct: bool) -> DataFrame:
    entries = [F.col(f"_e{j}") for j in range(m)]
    itemset = F.array(*[e.getField("item") for e in entries])
    if distinct:
        weight = F.lit(1).cast("bigint")
    else:
        # weight = prod_j (cnt_j - t_j) / prod_j (t_j + 1), where t_j counts the
        # earlier choices of the same entry; the product of (c - t) / (t + 1)
        # over t = 0..r-1 is C(c, r).
        num = F.lit(1).cast("bigint")
        den = F.lit(1).cast("bigint")
        for j, e in enumerate(entries):
            num = num * (e.getField("cnt") - F.col(f"_t{j}"))
            den = den * (F.col(f"_t{j}") + 1)
        weight = F.call_function("div", num, den)
    return frame.select(*keep, itemset.alias("itemset"), weight.alias("weight"))


def weighted_itemsets(df: DataFrame, m: int, *, bag: str = "bag", distinct: bool = False,
                      up_to: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Emit each row's distinct m-itemsets with their occurrence counts.

    Input: a DataFrame with a bag column (see :func:`with_bag`). Output:
    ``keep`` columns, ``itemset ARRAY<STRING>`` (sorted) and ``weight BIGINT``,
    the number of position choices of the row giving that itemset. With
    ``distinct=True`` only sets of distinct items are emitted, each with weight 1.
    ``up_to=True`` (with ``distinct``) emits the sets of 1 to ``m`` items, all in
    one enumeration: an empty entry before the others fills the unused places.
    """
    check_params(m)
    keep = list(keep or [])
    entries = F.col(bag)
    if up_to:
        entries = F.concat(F.array(F.get(entries, F.size(entries))), entries)
    frame = _spread_blocks(df.select(*keep, entries.alias("_rest0")), keep, m)
    for j in range(m):
        frame = _explode_level(frame, keep, j, m, distinct)
    out = _finish_tuples(frame, keep, m, distinct)
    if up_to:
        out = out.withColumn("itemset", F.array_compact("itemset")).where(F.size("itemset") > 0)
    return out.where(F.col("weight") > 0) if not distinct else out


def explode_itemsets(df: DataFrame, m: int, items: str = "items",
                     keep: list[str] | None = None) -> DataFrame:
    """One row per choice of ``m`` positions of each row, as a sorted itemset.

    A row of ``n`` non-null items yields ``C(n, m)`` rows; equal itemsets from
    one row are separate rows. This is the position-level enumeration; support
    counting uses the weighted form instead.
    """
    bagged = with_bag(df, items, bag="_bag")
    weighted = weighted_itemsets(bagged, m, bag="_bag", keep=keep)
    # Expand each weighted itemset back into its individual occurrences.
    return (weighted
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("weight"))))
            .drop("_copy", "weight"))


def itemset_support(df: DataFrame, m: int, items: str = "items", *,
                    distinct: bool = False) -> DataFrame:
    """Support of every occurring m-itemset: ``itemset, support BIGINT``.

    With ``distinct=True`` each row counts a set of distinct items once, so
    support is the number of rows containing it.
    """
    return support_from_bags(with_bag(df, items, distinct=distinct, bag="_bag"), m, bag="_bag", distinct=distinct)


def rare_itemsets(support: DataFrame, k: int) -> DataFrame:
    """Itemsets with support from 1 to ``k - 1``; unseen itemsets are not rare."""
    check_params(1, k)
    return support.where((F.col("support") >= 1) & (F.col("support") < k))


def rare_sets_up_to_m(df: DataFrame, m: int, k: int, items: str = "items") -> DataFrame:
    """Rare sets of 1..m distinct items, counted per row.

    This is the stricter model where every combination of up to ``m`` distinct
    items found in a row must be found in at least ``k`` rows. Output:
    ``itemset, size INT, support BIGINT``.
    """
    check_params(m, k)
    bagged = with_bag(df, items, distinct=True, bag="_bag")
    sets = rare_itemsets(support_from_bags(bagged, m, bag="_bag", distinct=True, up_to=True), k)
    return sets.select("itemset", F.size("itemset").alias("size"), "support")


def canonical_itemsets(df: DataFrame, m: int, items: str = "items") -> DataFrame:
    """Each distinct occurring m-itemset with its separator-free legacy key."""
    bagged = with_bag(df, items, bag="_bag")
    return (weighted_itemsets(bagged, m, bag="_bag")
            .select("itemset").distinct()
            .withColumn("legacy_key", F.array_join("itemset", "")))


def combination_volume(df: DataFrame, m: int, items: str = "items") -> DataFrame:
    """Predict the enumeration size by row length, before paying for it.

    One row per length present: ``n_items, lines, per_line = C(n_items, m),
    combinations = lines * per_line``.
    """
    check_params(m)
    lengths = df.select(F.size(present_items(items)).alias("n_items"))
    return (lengths.groupBy("n_items").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("per_line", binomial("n_items", m))
            .withColumn("combinations", F.col("lines") * F.col("per_line"))
            .select(F.col("n_items").cast("int"), "lines", "per_line", "combinations"))


def item_frequency(df: DataFrame, items: str = "items") -> DataFrame:
    """Occurrences of each item and the number of rows containing it."""
    # The 1-itemsets of each row, weighted by the item's count in the row.
    singles = weighted_itemsets(with_bag(df.select(items), items, bag="_bag"), 1, bag="_bag")
    return (singles.groupBy(F.col("itemset")[0].alias("item"))
            .agg(F.sum("weight").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).alias("lines")))


def distinct_items(df: DataFrame, items: str = "items") -> DataFrame:
    """Reduce each row to its sorted set of distinct non-null items."""
    return df.withColumn(items, F.sort_array(F.array_distinct(present_items(items))))
