"""Array expressions over item lists.

A trajectory is an ``ARRAY<STRING>`` in visit order, with repeats. Counting
itemsets does not need that order, only each row's *bag*: its distinct items,
sorted, with how often each occurs. Building the bag with array functions is a
narrow step (see ``tracemask.operators.itemsets.with_bag``), and it collapses a
hot item that repeats many times in one row to a single entry, which keeps
combination counts from exploding on such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_items(c: Column | str) -> Column:
    """The non-null elements of an item array; a null array gives an empty one."""
    arr = _col(c)
    # An empty array of the column's own element type (strings or tagged structs).
    empty = F.array_repeat(F.get(arr, 0), 0)
    return F.filter(F.coalesce(arr, empty), lambda x: x.isNotNull())


def sorted_runs(sorted_items: Column | str) -> Column:
    """0-based start positions of the runs of equal items in a sorted array."""
    s = _col(sorted_items)
    n = F.size(s)
    return F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                    lambda i: (i < n) & ((i == 0) | (F.get(s, i) != F.get(s, i - 1))))


def bag_from_runs(sorted_items: Column | str, starts: Column | str, *, distinct: bool = False) -> Column:
    """``ARRAY<STRUCT<item, cnt BIGINT>>`` from a sorted array and its run starts.

    Both arguments should be plain column references: expressions inside a
    lambda are evaluated once per element.
    """
    s, st = _col(sorted_items), _col(starts)
    n = F.size(s)
    return F.transform(st, lambda p, j: F.struct(
        F.get(s, p).alias("item"),
        (F.lit(1).cast("bigint") if distinct
         else (F.coalesce(F.get(st, j + 1), n) - p).cast("bigint")).alias("cnt")))


def binomial(n: Column | str, m: int) -> Column:
    """Exact C(n, m) as BIGINT, and 0 when n < m.

    Folds ``acc * (n - m + i) div i`` over ``i = 1..m``; each partial result
    is itself a binomial coefficient, so the division is exact. Overflow raises
    under ANSI mode instead of wrapping.
    """
    n = _col(n).cast("bigint")
    acc = F.lit(1).cast("bigint")
    for i in range(1, m + 1):
        acc = F.call_function("div", acc * (n - F.lit(m - i)), F.lit(i).cast("bigint"))
    return F.when(n < F.lit(m), F.lit(0).cast("bigint")).otherwise(acc)


def concat_key(c: Column | str) -> Column:
    """The separator-free key that concatenates an itemset's items.

    Different itemsets can share it (``[x1, x2x3]`` and ``[x1x2, x3]``), so it
    is for display and audits only; itemsets are keyed by their arrays.
    """
    return F.array_join(_col(c), "")
