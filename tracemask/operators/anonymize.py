"""Item-suppression anonymization.

Given rows with an item array, a combination size ``m`` and a threshold
``k``, :func:`anonymize` finds the rare m-itemsets (support from 1 to
``k - 1``), picks a greedy hitting set of items that covers all of them, and
deletes the picked items from every row. Deleting an item everywhere creates
no new itemset and leaves the support of itemsets without it unchanged, so
after one pass no m-itemset of the output is rare.

Three ways of counting support are offered:

* ``"occurrences"`` (default): every choice of ``m`` positions of a row is
  one occurrence, so repeats count and one row alone can reach ``k``. Rows
  shorter than ``m`` are not checked at all.
* ``"distinct"``: a row contributes each set of ``m`` distinct items once, so
  support is the number of rows containing the set.
* ``"up_to_m"``: like ``"distinct"``, but every set of 1 to ``m`` distinct
  items must reach ``k`` rows, which is the k^m-anonymity guarantee. Only
  this mode protects short rows; do not describe the output of the other
  two modes as k^m-anonymous.

By default the greedy cover takes the item that covers most. With
``least_loss`` it weighs that against how often the item occurs, so that far
fewer occurrences are deleted for the same guarantee.

Suppression only ever removes items; row count and all other columns are
kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemask.functions.text import format_items, split_items
from tracemask.operators.cover import greedy_hitting_set
from tracemask.operators.itemsets import (
    bags_from_visits,
    check_params,
    item_frequency,
    itemset_support,
    rare_itemsets,
    rare_sets_up_to_m,
    support_from_bags,
)
from tracemask.operators.suppress import suppress_items
from tracemask.session import saved

Mode = Literal["occurrences", "distinct", "up_to_m"]
MODES = get_args(Mode)


@dataclass
class Anonymized:
    """Result of :func:`anonymize`: the cleaned rows, the picks
    (``step, item, gain``) and the rare itemsets that were covered."""

    cleaned: DataFrame
    picks: DataFrame
    rare: DataFrame


def find_rare(df: DataFrame, m: int, k: int, *, items: str = "items",
              mode: Mode = "occurrences") -> DataFrame:
    """Rare itemsets under the chosen counting mode: ``itemset, support``."""
    check_params(m, k)
    if mode == "up_to_m":
        return rare_sets_up_to_m(df, m, k, items).select("itemset", "support")
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    return rare_itemsets(itemset_support(df, m, items, distinct=(mode == "distinct")), k)


def anonymize(df: DataFrame, m: int, k: int, *, items: str = "items",
              mode: Mode = "occurrences",
              max_rounds: int | None = None, distinct: bool = False, least_loss: bool = False) -> Anonymized:
    """Suppress a greedy hitting set of items so that no m-itemset is rare.

    ``distinct=True`` is short for ``mode="distinct"``. With ``least_loss`` the
    picks rank by gain over occurrences, repeats counting. Raises ``ValueError`` unless ``m >= 1`` and
    ``k >= 1``.
    """
    check_params(m, k)
    if distinct:
        mode = "distinct"
    rare = saved(find_rare(df, m, k, items=items, mode=mode), "rare-itemsets")
    picks = greedy_hitting_set(rare, costs=item_costs(df, items) if least_loss else None, max_rounds=max_rounds)
    return Anonymized(cleaned=suppress_items(df, picks, items=items), picks=picks, rare=rare)


def item_costs(df: DataFrame, items: str = "items") -> DataFrame:
    """What deleting an item costs, its occurrences: ``item, cost``."""
    return saved(item_frequency(df, items).select("item", F.col("occurrences").alias("cost")), "item-costs")


def anonymize_by_group(df: DataFrame, m: int, k: int, *, group: str, items: str = "items",
                       mode: Mode = "occurrences",
                       max_rounds: int | None = None) -> Anonymized:
    """Anonymize every group of rows (such as an input batch) on its own.

    Items are tagged with their group, so itemsets, degrees and picks never
    mix groups, and all groups go through the same distributed rounds instead
    of one job per group. Picks come back as ``group, step, item, gain`` with
    steps numbered within each group.
    """
    check_params(m, k)
    tagged = df.withColumn("_tagged", F.transform(F.filter(items, lambda x: x.isNotNull()),
                                                  lambda x: F.struct(F.col(group).alias("g"), x.alias("i"))))
    rare = saved(find_rare(tagged, m, k, items="_tagged", mode=mode), "rare-itemsets")
    picks = greedy_hitting_set(rare, max_rounds=max_rounds)
    cleaned = suppress_items(df.withColumn("_item_key", F.transform(items, lambda x: F.struct(
        F.col(group).alias("g"), x.alias("i")))), picks, items="_item_key")
    cleaned = cleaned.withColumn(items, F.transform("_item_key", lambda e: e["i"])).drop("_item_key")
    within = Window.partitionBy(group).orderBy("step")
    flat = picks.select(F.col("item.g").alias(group), F.col("item.i").alias("item"), "gain", "step")
    flat = flat.select(group, F.row_number().over(within).cast("bigint").alias("step"), "item", "gain")
    return Anonymized(cleaned=cleaned, picks=flat, rare=rare)


def anonymize_visits(visits: DataFrame, m: int, k: int, *, keys: list[str], order: list[str],
                     item: str = "item", mode: Mode = "occurrences", visit_id: str | None = None,
                     max_rounds: int | None = None) -> Anonymized:
    """Anonymize trajectories given as one row per visit.

    Support is counted from per-trajectory bags built by aggregation (see
    :func:`~tracemask.operators.itemsets.bags_from_visits`), so no
    trajectory is gathered for counting. The cleaned output, ``keys, items``
    in ``order``, is built in one grouping after the picks are known, with
    picked visits left out; a trajectory whose visits are all picked keeps
    its row with an empty array. With ``visit_id``, repeated deliveries of a
    visit (exact copies) are kept once. ``mode`` is as for :func:`anonymize`.
    """
    check_params(m, k)
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    by_row = mode != "occurrences"
    bags = bags_from_visits(visits, keys, item, distinct=by_row, visit_id=visit_id)
    rare = saved(rare_itemsets(support_from_bags(bags, m, distinct=by_row, up_to=(mode == "up_to_m")), k), "rare-itemsets")
    picks = greedy_hitting_set(rare, max_rounds=max_rounds)
    return Anonymized(cleaned=visits_without(visits, picks, keys=keys, order=order, item=item, visit_id=visit_id), picks=picks, rare=rare)


def visits_without(visits: DataFrame, picks: DataFrame, *, keys: list[str], order: list[str],
                   item: str = "item", visit_id: str | None = None) -> DataFrame:
    """Trajectories ``keys, items`` of the visits whose item is no pick."""
    flagged = flag_picked(visits, picks, item)
    entry = F.when(F.col(item).isNotNull() & ~F.col("_picked"),
                   F.struct(*[F.col(c) for c in order], F.col(item).alias("_it")))
    collect = F.collect_set if visit_id else F.collect_list
    return (flagged.groupBy(*keys)
            .agg(F.transform(F.sort_array(collect(entry)), lambda e: e["_it"]).alias("items")))


def flag_picked(visits: DataFrame, picks: DataFrame, item: str = "item") -> DataFrame:
    """Add ``_picked``: whether the visit's item is a pick."""
    marks = picks.select(F.col("item").alias(item), F.lit(True).alias("_picked")).distinct()
    return visits.join(marks, item, "left").withColumn("_picked", F.coalesce("_picked", F.lit(False)))


def parse_lines(lines: DataFrame, value: str = "value", items: str = "items") -> DataFrame:
    """Add the parsed item array of each text line (see :func:`split_items`)."""
    return lines.withColumn(items, split_items(value))


def anonymize_lines(lines: DataFrame, m: int, k: int, *, value: str = "value",
                    mode: Mode = "occurrences",
                    max_rounds: int | None = None, least_loss: bool = False) -> Anonymized:
    """Anonymize text lines in the comma-and-space format.

    Each output line is its parsed items minus the picks, joined with a comma
    and one space, or ``''`` when nothing is left. Spacing is normalized even
    where nothing is removed.
    """
    parsed = parse_lines(lines, value, "_items")
    result = anonymize(parsed, m, k, items="_items", mode=mode, max_rounds=max_rounds, least_loss=least_loss)
    cleaned = result.cleaned.withColumn(value, format_items("_items")).drop("_items")
    return Anonymized(cleaned=cleaned, picks=result.picks, rare=result.rare)


__all__ = ["Anonymized", "anonymize", "anonymize_by_group", "anonymize_lines", "anonymize_visits", "find_rare", "item_costs",
           "parse_lines", "visits_without"]
