"""Greedy hitting set over rare itemsets.

The rare itemsets are the edges of a hypergraph on items. The greedy cover
repeatedly picks the item of highest *degree* (its number of occurrences in
the rare itemsets not yet covered, twice for an itemset holding it twice),
breaking ties towards the smaller item in binary order, and marks every
itemset containing the pick as covered. Coverage is exact membership: picking
``x1`` does not cover an itemset holding ``x10``.

With ``costs``, an item ranks by its degree divided by its cost, compared
exactly, so items that cover much and are seldom used go first.

An item's rank only falls while others are picked, which allows many picks in
one round, all of them the picks of the one-at-a-time loop with equal gains:

* **Leaders.** The best-ranked items are compared with the next best one. As long
  as a leader outranks it, no item outside can come first, so only itemsets shared
  by leaders matter. Spark finds those, and they are replayed in order on Spark's
  driver. There are as many leaders as keep the itemsets they share within a fixed
  number, whatever the size of the input: few where items share many itemsets, and
  a good part of all items where they share few.
* **Local bests.** An item that outranks every item it shares an uncovered
  itemset with is picked before any of them, wherever it ranks. All such items
  are found with joins. This pays off when there are far more items than
  leaders, and is left out when fewer such items are expected than leaders were picked.

Sorting all picks by ``(rank, item)`` restores the one-at-a-time order. An
uncovered itemset is one row with its items in separate columns, so no round
groups by itemset. Each round writes what is left as a table, so Spark knows the
true size of what it joins next, and a lost executor repeats at most one round.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tracemask.operators.ordering import number_rows
from tracemask.session import checkpoint, saved, work_path

# Most itemsets that the leading items of a round may share, and most such items.
SHARED_SETS = 4_000_000
MOST_LEADERS = 400_000
# Items lead a round, however many itemsets they share, if they have no more combinations than this.
LEADER_SETS = 2_000_000


class CoverDidNotFinish(RuntimeError):
    """Raised when the greedy cover reaches ``max_rounds`` with itemsets left."""


def itemset_members(rare: DataFrame, itemset: str = "itemset") -> DataFrame:
    """One row per distinct item of each itemset with its multiplicity:
    ``itemset, item, cnt``."""
    return (rare.select(itemset, F.explode(F.array_distinct(itemset)).alias("item"))
            .withColumn("cnt", F.size(F.filter(itemset, lambda x: x == F.col("item"))).cast("bigint"))
            .withColumnRenamed(itemset, "itemset"))


def explode_items(rare: DataFrame, itemset: str = "itemset") -> DataFrame:
    """One row per element of each itemset, repeats included: ``itemset, item``."""
    return rare.select(itemset, F.explode(itemset).alias("item"))


def item_degrees(rare: DataFrame, itemset: str = "itemset") -> DataFrame:
    """Degree of each item: occurrences in the given itemsets, not weighted by
    support. ``item, degree``."""
    return (itemset_members(rare, itemset).groupBy("item")
            .agg(F.sum("cnt").cast("bigint").alias("degree")))


def rank_items(degrees: DataFrame) -> DataFrame:
    """All items with positive degree in greedy order, rendered as the ranked
    ``item<TAB>degree`` lines: ``rank, item, degree, line``."""
    ranked = number_rows(degrees.where(F.col("degree") > 0),
                         [F.col("degree").desc(), F.col("item").asc()], "rank")
    return ranked.select("rank", "item", "degree",
                         F.concat_ws("\t", "item", F.col("degree").cast("string")).alias("line"))


def top_item(degrees: DataFrame) -> DataFrame:
    """The first greedy pick: highest degree, ties to the smaller item."""
    return (degrees.where(F.col("degree") > 0)
            .orderBy(F.col("degree").desc(), F.col("item").asc()).limit(1)
            .select("item", "degree"))


def covered_itemsets(rare: DataFrame, picks: DataFrame, itemset: str = "itemset") -> DataFrame:
    """The distinct itemsets holding at least one picked item exactly."""
    members = rare.select(F.col(itemset).alias("itemset"), F.explode(itemset).alias("item"))
    return (members.join(picks.select("item").distinct(), "item", "left_semi")
            .select("itemset").distinct())


def drop_covered(rare: DataFrame, picks: DataFrame, itemset: str = "itemset") -> DataFrame:
    """Rare itemsets none of whose elements equals a pick."""
    covered = covered_itemsets(rare, picks, itemset).withColumnRenamed("itemset", itemset)
    return rare.join(covered, itemset, "left_anti")


def count_uncovered(rare: DataFrame, picks: DataFrame, itemset: str = "itemset") -> DataFrame:
    """One row: ``rare`` itemsets, how many stay ``uncovered`` by the picks, and
    the number of distinct ``picks``."""
    total = rare.agg(F.count(F.lit(1)).alias("rare"))
    left = drop_covered(rare, picks, itemset).agg(F.count(F.lit(1)).alias("uncovered"))
    n_picks = picks.select("item").distinct().agg(F.count(F.lit(1)).alias("picks"))
    # Three one-row aggregates placed side by side on a constant key.
    one = F.lit(1).alias("_k")
    return (total.select("*", one).join(left.select("*", one), "_k")
            .join(n_picks.select("*", one), "_k").drop("_k"))


def leading_items(m: int) -> int:
    """The most items whose combinations of up to ``m`` stay within LEADER_SETS,
    1,998 for pairs. So many can lead any round."""
    count = 2
    while count < MOST_LEADERS and math.comb(count + 1 + m, m) <= LEADER_SETS:
        count += 1
    return count


def itemset_slots(rare: DataFrame, itemset: str = "itemset") -> tuple[DataFrame, list[str]]:
    """The itemsets with each item in a column of its own, and those columns.
    Shorter itemsets end in nulls."""
    longest = rare.agg(F.max(F.size(itemset))).first()[0] or 0
    slots = [f"item_{i}" for i in range(longest)]
    return rare.select(*[F.get(itemset, F.lit(i)).alias(slot) for i, slot in enumerate(slots)]), slots


def rank_digits(gain: Column, cost: Column, largest: int) -> list[Column]:
    """Columns that sort ascending where ``gain / cost`` falls, without rounding.

    They are the quotient's whole part and its first two digits in base
    ``largest``; fractions with denominators up to ``largest`` that agree in
    these are equal.
    """
    if largest == 1:
        return [-gain]
    digits, wide = [F.call_function("div", gain, cost)], cost.cast("decimal(38,0)")
    rest = (gain % cost).cast("decimal(38,0)")
    for _ in range(2):
        rest = rest * F.lit(largest)
        digits.append(F.call_function("div", rest, wide))
        rest = rest % wide
    return [-digit for digit in digits]


def _ranked_items(state: DataFrame, slots: list[str], costs: DataFrame | None, largest: int) -> DataFrame:
    """Every item left, with ``first``: a struct that sorts by rank, then item,
    and ends in the item's degree and cost."""
    item = F.explode(F.array(*slots)).alias("item")
    items = (state.select(item).where(F.col("item").isNotNull())
             .groupBy("item").agg(F.count(F.lit(1)).alias("gain")))
    items = items.withColumn("cost", F.lit(1).cast("bigint")) if costs is None else items.join(costs.select("item", F.col("cost").cast("bigint")), "item")
    digits = [digit.alias(f"digit_{i}") for i, digit in enumerate(rank_digits(F.col("gain"), F.col("cost"), largest))]
    return items.select("item", F.struct(*digits, "item", "gain", "cost").alias("first"))


def _replay_leaders(leaders, count: int, shared, largest: int) -> list[tuple[int, int]]:
    """Place and gain of each leader that the greedy picks before any other item.

    ``leaders`` holds ``gain``, ``cost`` and ``turn``, the place among items, in
    rank order. The first ``count`` lead and the next one, if any, is the best item
    outside. ``shared`` has the itemsets with two or more leaders: their places,
    and how many itemsets are alike.
    """
    gains, costs, turns = (leaders[name].to_pylist() for name in ("gain", "cost", "turn"))

    def rank(place: int, gain: int) -> tuple[int, int, int]:
        return -(gain * largest * largest // costs[place]), turns[place], place

    limit = rank(count, gains[count]) if count < len(gains) else None
    places = shared["places"].combine_chunks()
    members = np.asarray(places.flatten())
    starts = np.asarray(places.offsets) - places.offsets[0].as_py()
    by_item = np.argsort(members, kind="stable")
    edges = memoryview(np.searchsorted(members[by_item], np.arange(count + 1)))
    holding = memoryview(np.repeat(np.arange(len(places), dtype=np.int32), np.diff(starts))[by_item])
    members, starts, alike = memoryview(members), memoryview(starts), memoryview(np.array(shared["itemsets"]))
    uncovered = bytearray(b"\1") * len(places)
    waiting = [(*rank(i, gain), gain) for i, gain in enumerate(gains[:count])]
    heapq.heapify(waiting)
    left = gains[:count]
    picks = []
    while waiting:
        *first, place, gain = waiting[0]
        now = left[place]
        if now != gain:
            later = rank(place, now)
            if now and (limit is None or later < limit):
                heapq.heapreplace(waiting, (*later, now))
            else:
                heapq.heappop(waiting)
            continue
        if limit is not None and (*first, place) > limit:
            break
        heapq.heappop(waiting)
        picks.append((place, gain))
        for itemset in holding[edges[place]:edges[place + 1]]:
            if uncovered[itemset]:
                uncovered[itemset] = 0
                for at in range(starts[itemset], starts[itemset + 1]):
                    left[members[at]] -= alike[itemset]
    return picks


def _leader_picks(state: DataFrame, slots: list[str], items: DataFrame, largest: int) -> tuple[DataFrame, int, bool]:
    """The next picks (``nth`` from 0, ``item, gain, cost``) among the ranked ``items``,
    their number, and whether they cover everything left."""
    spark = state.sparkSession
    best = items.orderBy("first").limit(MOST_LEADERS + 1)
    known = saved(best.select((F.row_number().over(Window.orderBy("first")) - 1).alias("place"),
                              F.row_number().over(Window.orderBy("item")).alias("turn"),
                              "item", "first.gain", "first.cost"), "leading-items")
    leaders = known.select("place", "turn", "gain", "cost").orderBy("place").toArrow()
    count = min(len(leaders), MOST_LEADERS)
    marked = state
    for slot in slots:
        marked = marked.join(F.broadcast(known.select(F.col("item").alias(slot), F.col("place").alias(f"at_{slot}"))), slot, "left")
    led = sum((F.col(f"at_{slot}").isNotNull().cast("int") for slot in slots), F.lit(0))
    places = F.sort_array(F.array_compact(F.array(*[f"at_{slot}" for slot in slots])))
    # An itemset is shared from its second leader on.
    met = saved(marked.where(led > 1).select(places.alias("places")).where(F.array_min("places") < F.array_max("places"))
                .withColumn("second", F.get(F.array_distinct("places"), F.lit(1))), "shared-itemsets")
    if met.count() > SHARED_SETS:
        sums = met.groupBy("second").agg(F.count("*").alias("itemsets")).orderBy("second").toArrow()
        within = int(np.searchsorted(np.cumsum(sums["itemsets"]), SHARED_SETS, "right"))
        if within < len(sums):
            count = min(count, max(sums["second"][within].as_py(), leading_items(len(slots))))
    shared = met.where(F.col("second") < count).select("places", F.lit(1).cast("bigint").alias("itemsets"))
    if len(slots) > 2:  # many itemsets can hold the same leaders
        shared = (shared.select(F.filter("places", lambda place: place < count).alias("places"))
                  .groupBy("places").agg(F.count("*").alias("itemsets")))
    picks = _replay_leaders(leaders, count, shared.toArrow(), largest)
    order = pa.table({"nth": pa.array(range(len(picks)), pa.int64()), "place": pa.array([place for place, _ in picks], pa.int32()),
                      "gain": pa.array([gain for _, gain in picks], pa.int64())})
    found = spark.createDataFrame(order).join(known.drop("gain", "turn"), "place").select("nth", "item", "gain", "cost")
    return found, len(picks), count == len(leaders)


def _one_round(state: DataFrame, slots: list[str], costs: DataFrame | None = None, largest: int = 1) -> DataFrame:
    """Add each itemset's ``best`` item, its ``gain`` and ``cost``, and whether it is
    ``picked``, being the best of all its itemsets."""
    items = _ranked_items(state, slots, costs, largest)
    ranked = state
    for slot in slots:
        ranked = ranked.join(items.select(F.col("item").alias(slot), F.col("first").alias(f"first_{slot}")), slot, "left")
    ranked = (ranked.withColumn("_first", F.array_min(F.array(*[f"first_{slot}" for slot in slots])))
              .select(*slots, F.col("_first.item").alias("best"), F.col("_first.gain").alias("gain"), F.col("_first.cost").alias("cost")))
    item = F.explode(F.array(*slots)).alias("item")
    beaten = (ranked.select("best", item).where(F.col("item") != F.col("best"))
              .select(F.col("item").alias("best"), F.lit(False).alias("picked")).distinct())
    return ranked.join(beaten, "best", "left").withColumn("picked", F.coalesce("picked", F.lit(True)))


def _expected_local_bests(items: DataFrame, slots: list[str]) -> float:
    """About how many ranked items outrank all they share an itemset with, if ranks were dealt by chance."""
    return items.agg(F.sum(1 / (1 + F.col("first.gain") * (len(slots) - 1)))).first()[0] or 0.0


def greedy_hitting_set(rare: DataFrame, *, itemset: str = "itemset", costs: DataFrame | None = None,
                       max_rounds: int | None = None, first_step: int = 1) -> DataFrame:
    """Greedy hitting set of the rare itemsets: ``step, item, gain``.

    ``gain`` is the pick's degree when picked, and steps count from
    ``first_step``. ``costs`` (``item, cost``, one row for each item of the
    itemsets, costs of 1 or more) makes the greedy pick by gain over cost. No rare
    itemsets gives no rows. Raises :class:`CoverDidNotFinish` rather than
    return a partial cover.
    """
    spark = rare.sparkSession
    state, slots = itemset_slots(rare, itemset)
    element = rare.schema[itemset].dataType.elementType
    schema = StructType([StructField("step", LongType()), StructField("item", element),
                         StructField("gain", LongType()), StructField("cost", LongType())])
    if not slots:
        return spark.createDataFrame([], schema).drop("cost")
    largest = 1 if costs is None else int(costs.agg(F.max("cost")).first()[0] or 1)
    folder = work_path(spark, "greedy-cover")
    step, rounds, in_turn, finished = first_step, 0, True, False
    written: list[str] = []

    def save(rows: DataFrame) -> DataFrame:
        written.append(f"{folder}/picks-{len(written)}")
        rows.select("step", "item", "gain", "cost").write.parquet(written[-1])
        return spark.read.schema(schema).parquet(written[-1])

    while not finished:
        if rounds == max_rounds:
            if state.isEmpty():
                break
            raise CoverDidNotFinish(f"itemsets remain uncovered after {max_rounds} rounds")
        items = saved(_ranked_items(state, slots, costs, largest), "ranked-items")
        found, picked, finished = _leader_picks(state, slots, items, largest)
        leaders = save(found.withColumn("step", F.col("nth") + F.lit(step)))
        step += picked
        rounds += 1
        if finished:
            break
        for slot in slots:
            state = state.join(F.broadcast(leaders.select(F.col("item").alias(slot))), slot, "left_anti")
        state = saved(state.select(*slots), "uncovered-itemsets")
        if _expected_local_bests(items, slots) > picked:
            result = saved(_one_round(state, slots, costs, largest), "local-bests")
            local = save(result.where("picked").select(F.lit(0).cast("bigint").alias("step"), F.col("best").alias("item"), "gain", "cost").distinct())
            state, in_turn, step = result.where(~F.col("picked")).select(*slots), False, step + local.count()
    if not written:
        return spark.createDataFrame([], schema).drop("cost")
    picks = spark.read.schema(schema).parquet(*written)
    if not in_turn:
        order = [*rank_digits(F.col("gain"), F.col("cost"), largest), F.col("item")]
        picks = number_rows(picks.drop("step"), order, "_n").withColumn("step", F.col("_n") + F.lit(first_step - 1))
    return picks.select("step", "item", "gain")


def drop_spare_picks(rare: DataFrame, picks: DataFrame, itemset: str = "itemset") -> DataFrame:
    """The picks (``step, item, gain``) that remain when, from the last to the
    first, each pick is given back if every itemset holding it holds another
    pick not given back. What remains covers all that ``picks`` cover.

    Only the picks within an itemset matter. A pick that is alone in one stays, so
    all itemsets that hold such a pick are settled at once, with joins; usually few
    are left. An earlier pick is never given back before a later one, so the other
    picks are decided in blocks from the last one on, and a block needs only the
    itemsets whose remaining picks all lie in it; their number is bounded by the
    size of the block.
    """
    spark = rare.sparkSession
    state, slots = itemset_slots(rare, itemset)
    if not slots or picks.isEmpty():
        return picks
    for slot in slots:
        state = state.join(picks.select(F.col("item").alias(slot), F.col("step").alias(f"at_{slot}")), slot, "left")
    held = F.array_sort(F.array_distinct(F.array_compact(F.array(*[f"at_{slot}" for slot in slots]))))
    folder = work_path(spark, "spare-picks")
    state.select(held.alias("held")).where(F.size("held") > 0).distinct().write.parquet(f"{folder}/held")
    state = spark.read.schema("held array<bigint>").parquet(f"{folder}/held")
    kept = [f"{folder}/kept-0"]
    state.where(F.size("held") == 1).select(F.get("held", F.lit(0)).alias("step")).write.parquet(kept[0])
    alone = spark.read.schema("step bigint").parquet(kept[0])
    for i in range(len(slots)):
        state = state.join(alone, F.get("held", F.lit(i)) == F.col("step"), "left_anti")
    block = leading_items(len(slots))
    while True:
        path = f"{folder}/left-{len(kept)}"
        state.write.parquet(path)
        state = spark.read.schema("held array<bigint>").parquet(path)
        last = state.select(F.explode("held").alias("step")).distinct().orderBy(F.desc("step")).limit(block)
        steps = [row["step"] for row in last.collect()]
        if not steps:
            break
        inside = state.where(F.array_min("held") >= steps[-1]).toArrow()["held"].to_pylist()
        stay, given_back = _decide_block(inside, steps)
        kept.append(f"{folder}/kept-{len(kept)}")
        spark.createDataFrame([(step,) for step in stay], "step bigint").coalesce(1).write.parquet(kept[-1])
        state = (state.where(~F.arrays_overlap("held", F.lit(stay).cast("array<bigint>")))
                 .select(F.array_except("held", F.lit(given_back).cast("array<bigint>")).alias("held")).distinct())
    return picks.join(spark.read.schema("step bigint").parquet(*kept), "step", "left_semi").select(*picks.columns)


def _decide_block(itemsets: list[list[int]], steps: list[int]) -> tuple[list[int], list[int]]:
    """Which of the picks ``steps``, last one first, stay and which are given back."""
    holding: dict[int, list[int]] = {}
    for number, held in enumerate(itemsets):
        for step in held:
            holding.setdefault(step, []).append(number)
    left = [len(held) for held in itemsets]
    kept, given_back = [], []
    for step in steps:
        if any(left[number] == 1 for number in holding.get(step, ())):
            kept.append(step)
            for number in holding[step]:
                left[number] = len(itemsets) + len(steps) + 1  # holds a pick that stays
        else:
            given_back.append(step)
            for number in holding.get(step, ()):
                left[number] -= 1
    return kept, given_back


def replay_picks(rare: DataFrame, saved: DataFrame, itemset: str = "itemset") -> tuple[DataFrame, DataFrame]:
    """Replay an ordered pick list (``pos, item``, positions 1..p, each item
    once) over the rare itemsets.

    Returns ``(replayed, remaining)``: ``replayed`` is ``step, item, gain``
    where gain counts the pick's occurrences among itemsets still uncovered
    when it is replayed (0 if none); ``remaining`` holds the itemsets no saved
    pick covers.
    """
    members = itemset_members(rare, itemset)
    hit = members.join(saved.select("item", "pos"), "item")
    first = hit.groupBy("itemset").agg(F.min("pos").alias("first_pos"))
    gains = (hit.join(first, "itemset").where(F.col("pos") == F.col("first_pos"))
             .groupBy("item").agg(F.sum("cnt").alias("gain")))
    replayed = (saved.join(gains, "item", "left")
                .select(F.col("pos").cast("bigint").alias("step"), "item",
                        F.coalesce("gain", F.lit(0)).cast("bigint").alias("gain")))
    remaining = rare.select(F.col(itemset).alias("itemset")).join(first, "itemset", "left_anti")
    return replayed, remaining


def resume_hitting_set(rare: DataFrame, saved: DataFrame, *, itemset: str = "itemset",
                       max_rounds: int | None = None) -> DataFrame:
    """Continue a greedy cover from the ordered picks a stopped run saved.

    ``saved`` has ``pos`` (1..p, in the saved order) and ``item``. The saved
    picks become steps 1..p and the greedy continues from step p + 1. Output:
    ``step, item, gain, resumed``.
    """
    replayed, remaining = replay_picks(rare, saved, itemset)
    replayed = checkpoint(replayed)
    p = replayed.count()
    rest = greedy_hitting_set(checkpoint(remaining), max_rounds=max_rounds, first_step=p + 1)
    return (replayed.withColumn("resumed", F.lit(True))
            .unionByName(rest.withColumn("resumed", F.lit(False))))


def cover_progress(rare: DataFrame, picks: DataFrame, itemset: str = "itemset") -> DataFrame:
    """Per step: ``covered`` = rare itemsets first covered by that pick and
    ``remaining`` = rare itemsets still uncovered after it."""
    members = rare.select(F.col(itemset).alias("itemset"), F.explode(itemset).alias("item"))
    first = (members.join(picks.select("item", "step"), "item")
             .groupBy("itemset").agg(F.min("step").alias("step")))
    covered = first.groupBy("step").agg(F.count(F.lit(1)).alias("covered"))
    total = rare.count()
    per_step = picks.join(covered, "step", "left").withColumn("covered", F.coalesce("covered", F.lit(0)))
    run = number_rows(per_step, [F.col("step").asc()], "_n", running={"_cum": "covered"})
    return run.select("step", "item", "gain", F.col("covered").cast("bigint"),
                      (F.lit(total) - F.col("_cum")).cast("bigint").alias("remaining"))
