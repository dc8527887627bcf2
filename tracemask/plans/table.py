"""Jobs over the parsed ``trajectories`` table (``traj_id, user_id, day,
items, source``).

Null arrays and null elements add nothing to the counts and pass through
suppression unchanged; every other column is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.functions.arrays import present_items
from tracemask.operators.anonymize import Anonymized, anonymize, find_rare
from tracemask.operators.cover import cover_progress, greedy_hitting_set as greedy_op, resume_hitting_set as resume_op
from tracemask.operators.itemsets import itemset_support, rare_itemsets, rare_sets_up_to_m as rare_sets_op
from tracemask.operators.ordering import number_rows
from tracemask.operators.suppress import replace_items, suppress_items as suppress_op
from tracemask.session import checkpoint, saved, work_path
from tracemask.sources.tables import read_table, write_rare_itemsets as write_rare_table, write_table
from tracemask.sources.text import (
    read_ordered_lines,
    saved_items,
    scan_lines,
    write_suppressed_items as write_picks_text,
    write_trajectories as write_trajectories_text,
)

M, K = 2, 5
COLUMNS = ["traj_id", "user_id", "day", "items", "source"]


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trajectories")


def _run(spark: SparkSession, data_dir: str, mode: str = "occurrences", m: int = M, k: int = K) -> Anonymized:
    return anonymize(_table(spark, data_dir), m, k, mode=mode)


def anonymize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize the table (m=2, k=5, repeats counting), write the cleaned
    table and the pick list, and return the cleaned rows."""
    result = _run(spark, data_dir)
    path = work_path(spark, "cleaned-trajectories")
    write_table(result.cleaned, path)
    write_table(result.picks, work_path(spark, "trajectory-picks"))
    return spark.read.parquet(path).select(*COLUMNS)


def anonymize_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """k^m-anonymize in two steps, to delete less: name rare places by their
    category only, then delete what is still rare (categories are items there).

    Places without a category are deleted in the first step. Writes the cleaned
    table, the replaced items with their category, and the deleted items.
    """
    table = _table(spark, data_dir)
    places = (read_table(spark, data_dir, "pois")
              .select(F.concat(F.lit("x"), F.col("poi_id").cast("string")).alias("item"), F.col("category").alias("to")))
    first = anonymize(table, M, K, mode="up_to_m", least_loss=True).picks
    named = saved(first.select("item").join(places, "item", "left"), "items-by-category")
    general = saved(replace_items(table, named), "generalized-trajectories")
    second = anonymize(general, M, K, mode="up_to_m", least_loss=True)
    write_table(named.where(F.col("to").isNull()).select("item").union(second.picks.select("item")), work_path(spark, "deleted-items"))
    return saved(second.cleaned.select(*COLUMNS), "cleaned-trajectories")


def greedy_hitting_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy picks covering every rare 2-itemset of the table."""
    return _run(spark, data_dir).picks


def anonymize_table_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize with support counted in rows: a pair of distinct items
    counts once per row."""
    return _run(spark, data_dir, "distinct").cleaned.select(*COLUMNS)


def hitting_set_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy picks when support counts rows rather than occurrences."""
    return _run(spark, data_dir, "distinct").picks


def anonymize_km_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """k^m-anonymize: every set of 1 or 2 distinct items in a row is found in
    at least 5 rows."""
    return _run(spark, data_dir, "up_to_m").cleaned.select(*COLUMNS)


def km_hitting_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy picks covering all rare sets of 1 or 2 distinct items."""
    return _run(spark, data_dir, "up_to_m").picks


def rare_sets_up_to_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare sets of 1 or 2 distinct items, counted per row."""
    return rare_sets_op(_table(spark, data_dir), M, K)


def residual_km_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the k^m anonymization: sets of 1 or 2 distinct items that are
    found in 1 to 4 rows of its output. A correct run gives none."""
    cleaned = _run(spark, data_dir, "up_to_m").cleaned
    return rare_sets_op(cleaned, M, K)


def km_anonymity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the k^m anonymization costs and buys: for each set size (1 or 2)
    and support from 1 to 4, the number of rare sets of distinct items before
    (``sets_before``) and after (``sets_after``) suppression."""
    table = _table(spark, data_dir)
    before = rare_sets_op(table, M, K).groupBy("size", "support").agg(F.count(F.lit(1)).alias("sets_before"))
    after = (rare_sets_op(_run(spark, data_dir, "up_to_m").cleaned, M, K)
             .groupBy("size", "support").agg(F.count(F.lit(1)).alias("sets_after")))
    return (before.join(after, ["size", "support"], "full")
            .select("size", "support",
                    F.coalesce("sets_before", F.lit(0)).cast("bigint").alias("sets_before"),
                    F.coalesce("sets_after", F.lit(0)).cast("bigint").alias("sets_after")))


def hitting_set_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick: rare 2-itemsets it covers first and how many remain."""
    result = _run(spark, data_dir)
    return cover_progress(result.rare, result.picks)


def parameter_sweep(spark: SparkSession, data_dir: str, ms: tuple[int, ...] = (1, 2),
                    ks: tuple[int, ...] = (2, 5, 10)) -> DataFrame:
    """Outcome of the anonymization for each (m, k) of a grid: rare itemsets,
    picks, item counts before and after, and emptied rows."""
    table = _table(spark, data_dir).select("items", F.size(present_items("items")).alias("n_before"))
    rows = []
    for m in ms:
        support = saved(itemset_support(table, m), "itemset-support")
        for k in ks:
            rare = rare_itemsets(support, k)
            picks = saved(greedy_op(rare), "picks")
            after = suppress_op(table, picks).select("n_before", F.size(present_items("items")).alias("n_after"))
            stats = (after
                     .agg(F.sum("n_before").cast("bigint").alias("items_before"),
                          F.sum("n_after").cast("bigint").alias("items_after"),
                          F.sum(((F.col("n_before") > 0) & (F.col("n_after") == 0)).cast("long"))
                          .cast("bigint").alias("emptied")))
            stats = checkpoint(stats.select(
                F.lit(m).cast("int").alias("m"), F.lit(k).cast("int").alias("k"),
                F.lit(rare.count()).cast("bigint").alias("rare"),
                F.lit(picks.count()).cast("bigint").alias("picks"),
                F.coalesce("items_before", F.lit(0)).cast("bigint").alias("items_before"),
                F.coalesce("items_after", F.lit(0)).cast("bigint").alias("items_after"),
                F.coalesce("emptied", F.lit(0)).cast("bigint").alias("emptied")))
            rows.append(stats)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def saved_order(lists: DataFrame) -> DataFrame:
    """Ordered picks of one saved list: ``pos`` (1..p), ``item``; only each
    item's first line counts."""
    first = saved_items(lists).groupBy("item").agg(F.min("line_no").alias("line_no"))
    return number_rows(first, [F.col("line_no").asc()], "pos").select("pos", "item")


def resume_hitting_set(spark: SparkSession, data_dir: str, list_name: str = "legal_hold_q2") -> DataFrame:
    """Continue the greedy cover of the table from a stopped run's saved picks."""
    lists = read_table(spark, data_dir, "suppress_lists").where(F.col("list_name") == list_name)
    saved = checkpoint(saved_order(lists))
    rare = checkpoint(find_rare(_table(spark, data_dir), M, K))
    picks = resume_op(rare, saved)
    write_picks_text(picks, work_path(spark, "resumed-picks"))
    return picks


def suppress_items(spark: SparkSession, data_dir: str, list_name: str = "partner_optout") -> DataFrame:
    """Delete the items of a saved list from every row."""
    lists = read_table(spark, data_dir, "suppress_lists").where(F.col("list_name") == list_name)
    picks = saved_items(lists).select("item").distinct()
    return suppress_op(_table(spark, data_dir), picks).select(*COLUMNS)


def write_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as text lines and read them back: ``value``."""
    path = work_path(spark, "trajectory-lines")
    write_trajectories_text(_table(spark, data_dir), path)
    return scan_lines(spark, path)


def write_suppressed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table's greedy picks as text in step order and read them
    back in file order: ``line_no, item``."""
    picks = _run(spark, data_dir).picks
    path = work_path(spark, "picked-items")
    write_picks_text(picks, path)
    return read_ordered_lines(spark, path).select("line_no", F.col("value").alias("item"))


def write_rare_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rare 2-itemsets as Parquet (item boundaries kept) and read
    them back."""
    rare = find_rare(_table(spark, data_dir), M, K)
    path = work_path(spark, "rare-itemsets")
    write_rare_table(rare, path)
    return spark.read.parquet(path)
