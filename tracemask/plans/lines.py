"""Jobs over trajectory text lines (the ``traj_lines`` table).

Each line is one trajectory in the comma-and-space text format. The main job
anonymizes the lines with ``m = 2`` and ``k = 5`` and writes the cleaned lines
and the pick list; the other jobs expose each step, audit the result, or
validate the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemask.functions.arrays import binomial, concat_key
from tracemask.functions.text import (
    comma_space_tokens,
    format_items,
    raw_pieces,
    split_items,
)
from tracemask.operators.anonymize import anonymize_by_group, anonymize_lines as anonymize_text_lines
from tracemask.operators.cover import (
    count_uncovered as count_uncovered_op,
    drop_covered as drop_covered_op,
    explode_items as explode_items_op,
    item_degrees as item_degrees_op,
    rank_items as rank_items_op,
    top_item as top_item_op,
)
from tracemask.operators.itemsets import (
    canonical_itemsets as canonical_itemsets_op,
    combination_volume as combination_volume_op,
    explode_itemsets as explode_itemsets_op,
    item_frequency as item_frequency_op,
    itemset_support as itemset_support_op,
    rare_itemsets as rare_itemsets_op,
    weighted_itemsets,
    with_bag,
)
from tracemask.operators.ordering import number_rows
from tracemask.operators.suppress import suppress_items
from tracemask.session import checkpoint, work_path
from tracemask.sources.tables import read_table, write_table
from tracemask.sources.text import (
    saved_items,
    require_absent,
    scan_lines as scan_text,
    write_lines,
    write_suppressed_items,
)

M, K = 2, 5


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traj_lines")


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, batch, value, items`` with the value parsed into items."""
    return _lines(spark, data_dir).withColumn("items", split_items("value"))


def saved_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Distinct items of one saved suppression list: ``item``."""
    lists = read_table(spark, data_dir, "suppress_lists").where(F.col("list_name") == list_name)
    return saved_items(lists).select("item").distinct()


def _rare(spark: SparkSession, data_dir: str) -> DataFrame:
    return rare_itemsets_op(itemset_support_op(parsed_lines(spark, data_dir), M), K)


# ---------------------------------------------------------------- parsing

def parse_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's items: ``line_id, items``."""
    return parsed_lines(spark, data_dir).select("line_id", "items")


def ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines into a typed Parquet table (``line_id, batch, items,
    n_items``), blank lines as empty arrays; returns the table read back."""
    typed = parsed_lines(spark, data_dir).select(
        "line_id", "batch", "items", F.size("items").cast("int").alias("n_items"))
    path = work_path(spark, "ingested-lines")
    write_table(typed, path)
    return spark.read.parquet(path)


def format_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines normalized to the output text form: ``line_id, value``."""
    return _lines(spark, data_dir).select("line_id", format_items(split_items("value")).alias("value"))


def filter_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines long enough to yield 3-itemsets: ``line_id, n_items``."""
    lines = parsed_lines(spark, data_dir).select("line_id", F.size("items").cast("int").alias("n_items"))
    return lines.where(F.col("n_items") >= 3)


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's sorted distinct tokens, split on commas or spaces."""
    return _lines(spark, data_dir).select(
        "line_id", F.sort_array(F.array_distinct(comma_space_tokens("value"))).alias("items"))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lines: writes passing lines to a clean input folder and
    the others, with their reason, to a quarantine table, and returns the
    quarantine: ``line_id, batch, value, reason``."""
    quarantine = work_path(spark, "quarantined-lines")
    split_quarantine(spark, data_dir, work_path(spark, "clean-lines"), quarantine)
    return spark.read.parquet(quarantine)


def check_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``, the first rule of the text format that a line breaks:
    ``blank``, ``empty_item``, ``merged_item`` or ``bad_item``; null if none."""
    pieces = raw_pieces("value")
    return lines.withColumn("reason", (
        F.when(~F.exists(pieces, lambda p: p != ""), F.lit("blank"))
        .when(F.exists(pieces, lambda p: p == ""), F.lit("empty_item"))
        .when(F.exists(pieces, lambda p: p.contains(",")), F.lit("merged_item"))
        .when(F.exists(pieces, lambda p: ~p.rlike("^x[0-9]+$")), F.lit("bad_item"))))


def split_quarantine(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write passing lines to ``clean_path`` (text, one folder per batch) and
    quarantined lines with their reason to ``quarantine_path`` (Parquet)."""
    checked = check_lines(_lines(spark, data_dir))
    write_table(checked.where(F.col("reason").isNotNull()).select("line_id", "batch", "value", "reason"), quarantine_path)
    write_lines(checked.where(F.col("reason").isNull()), clean_path, partition_by=["batch"])


# ---------------------------------------------------------------- mining

def explode_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of positions of every line as a sorted itemset."""
    return explode_itemsets_op(parsed_lines(spark, data_dir), M, keep=["line_id"])


def canonical_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 2-itemsets with their separator-free legacy keys."""
    return canonical_itemsets_op(parsed_lines(spark, data_dir), M)


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of every occurring 2-itemset."""
    return itemset_support_op(parsed_lines(spark, data_dir), M)


def rare_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-itemsets occurring 1 to 4 times."""
    return _rare(spark, data_dir)


def combination_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-itemset enumeration size by line length."""
    return combination_volume_op(parsed_lines(spark, data_dir), 3)


def support_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many itemsets have each support, and how many have at most it."""
    support = itemset_support_op(parsed_lines(spark, data_dir), M)
    hist = support.groupBy("support").agg(F.count(F.lit(1)).alias("itemsets"))
    run = number_rows(hist, [F.col("support").asc()], "_n", running={"cum_itemsets": "itemsets"})
    return run.select("support", "itemsets", F.col("cum_itemsets").cast("bigint"))


def top_itemsets(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent 2-itemsets, ties broken by itemset."""
    support = itemset_support_op(parsed_lines(spark, data_dir), M)
    top = (support.orderBy(F.col("support").desc(), F.col("itemset")[0].asc(), F.col("itemset")[1].asc())
           .limit(n))
    # At most n rows, so one ordered window is cheap.
    w = Window.orderBy(F.col("support").desc(), F.col("itemset")[0].asc(), F.col("itemset")[1].asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "itemset", "support")


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each item and the number of lines holding it."""
    return item_frequency_op(parsed_lines(spark, data_dir))


def legacy_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separator-free keys shared by several distinct itemsets."""
    support = itemset_support_op(parsed_lines(spark, data_dir), M)
    keyed = support.withColumn("legacy_key", concat_key("itemset"))
    return (keyed.groupBy("legacy_key")
            .agg(F.count(F.lit(1)).alias("n_itemsets"), F.sum("support").cast("bigint").alias("support"))
            .where(F.col("n_itemsets") >= 2))


def substring_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of distinct items where one contains the other.

    Each item's distinct proper substrings are generated and equi-joined with
    the item set, so no pair of unrelated items is ever formed.
    """
    items = (parsed_lines(spark, data_dir).select(F.explode("items").alias("item")).distinct())
    items = checkpoint(items)
    n = F.length("long_item")
    subs = (items.select(F.col("item").alias("long_item"))
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))))
            .withColumn("len", F.explode(F.sequence(F.lit(1), F.greatest(n - F.col("start") + 1, F.lit(1)))))
            .where((F.col("len") < n) & (F.col("start") + F.col("len") - 1 <= n))
            .select("long_item", F.substring("long_item", F.col("start"), F.col("len")).alias("short_item"))
            .distinct())
    return (subs.join(items.select(F.col("item").alias("short_item")), "short_item")
            .select("short_item", "long_item"))


def approx_distinct_itemsets(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct 2-itemsets (HyperLogLog++, about 1% error) and the
    exact number of pair occurrences, before building the support table."""
    bagged = with_bag(parsed_lines(spark, data_dir), "items", bag="_bag")
    w = weighted_itemsets(bagged, M, bag="_bag")
    exact = parsed_lines(spark, data_dir).agg(F.sum(binomial(F.size("items"), M)).alias("combinations"))
    est = w.agg(F.approx_count_distinct(F.array_join("itemset", "\u0000"), rsd).cast("double")
                .alias("distinct_itemsets"))
    one = F.lit(1).alias("_k")
    return (est.select("*", one).join(exact.select("*", one), "_k")
            .select("distinct_itemsets", F.coalesce("combinations", F.lit(0)).cast("bigint").alias("combinations")))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate length quantiles (rank error at most 0.001 N) and the
    exact maximum."""
    qs = [0.5, 0.9, 0.99, 0.999]
    lengths = parsed_lines(spark, data_dir).select(F.size("items").alias("n"))
    agg = lengths.agg(F.percentile_approx("n", qs, 10_000).alias("p"), F.max("n").alias("mx"))
    rows = [F.struct(F.lit(q).alias("q"), F.col("p")[i].alias("n_items")) for i, q in enumerate(qs)]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("n_items")))
    return (agg.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.col("r.q").cast("double").alias("q"), F.col("r.n_items").cast("int").alias("n_items")))


# ---------------------------------------------------------------- first greedy round

def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each rare 2-itemset, repeats included."""
    return explode_items_op(_rare(spark, data_dir))


def item_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round degree of each item in the rare 2-itemsets."""
    return item_degrees_op(_rare(spark, data_dir))


def rank_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ranked by first-round degree with their ``item<TAB>degree`` lines."""
    return rank_items_op(item_degrees_op(checkpoint(_rare(spark, data_dir))))


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first greedy pick and its degree."""
    return top_item_op(item_degrees_op(_rare(spark, data_dir)))


def rows_with_rare_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding a rare 2-itemset: number of rare position pairs and the
    smallest support among them."""
    lines = parsed_lines(spark, data_dir)
    rare = checkpoint(rare_itemsets_op(itemset_support_op(lines, M), K))
    per_line = weighted_itemsets(with_bag(lines, "items", bag="_bag"), M, bag="_bag", keep=["line_id"])
    return (per_line.join(rare, "itemset")
            .groupBy("line_id")
            .agg(F.sum("weight").cast("bigint").alias("rare_pairs"), F.min("support").alias("min_support")))


def drop_covered(spark: SparkSession, data_dir: str, list_name: str = "policy_sensitive_sites") -> DataFrame:
    """Rare 2-itemsets a saved pick list leaves uncovered."""
    return drop_covered_op(_rare(spark, data_dir), saved_list(spark, data_dir, list_name))


def count_uncovered(spark: SparkSession, data_dir: str, list_name: str = "policy_sensitive_sites") -> DataFrame:
    """Rare 2-itemsets before and after covering by a saved pick list."""
    return count_uncovered_op(checkpoint(_rare(spark, data_dir)), saved_list(spark, data_dir, list_name))


# ---------------------------------------------------------------- the anonymization job

def anonymize_text(spark: SparkSession, input_path: str, output_path: str, picks_path: str,
                   m: int = M, k: int = K) -> DataFrame:
    """Anonymize the text lines under ``input_path``.

    Writes the cleaned lines (one per input line, blank when emptied) to
    ``output_path`` and the picked items, one per line in pick order, to
    ``picks_path``. Fails before any work if either output exists. Returns the picks.
    """
    require_absent(spark, output_path, picks_path)
    result = anonymize_text_lines(scan_text(spark, input_path), m, k)
    write_lines(result.cleaned, output_path)
    write_suppressed_items(result.picks, picks_path)
    return result.picks


def _anonymized_lines(spark: SparkSession, data_dir: str):
    lines = _lines(spark, data_dir).select("line_id", "value")
    return anonymize_text_lines(lines, M, K)


def anonymize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anonymization job on the lines table with m=2, k=5: writes the
    cleaned lines and the picks as text, returns ``line_id, value``."""
    result = _anonymized_lines(spark, data_dir)
    cleaned = checkpoint(result.cleaned.select("line_id", "value"))
    write_lines(cleaned, work_path(spark, "cleaned-lines"))
    write_suppressed_items(result.picks, work_path(spark, "picked-items"))
    return cleaned


def anonymize_lines_hitting_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items the job picks, in order: ``step, item, gain``."""
    return _anonymized_lines(spark, data_dir).picks


def anonymize_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize every weekly batch of lines on its own (m=2, k=5) in one
    distributed job; writes one cleaned folder and one pick list per batch.
    The pick list of a batch without picks holds a single blank line."""
    lines = parsed_lines(spark, data_dir).select("line_id", "batch", "items")
    result = anonymize_by_group(lines, M, K, group="batch")
    cleaned = checkpoint(result.cleaned.select("line_id", "batch", format_items("items").alias("value")))
    write_lines(cleaned, work_path(spark, "cleaned-batches"), partition_by=["batch"])
    write_batch_picks(cleaned.select("batch").distinct(), result.picks, work_path(spark, "picked-batches"))
    return cleaned


def write_batch_picks(batches: DataFrame, picks: DataFrame, path: str) -> None:
    """Write a pick list for each of ``batches``, in step order, to its own
    folder; a batch without picks gets a single blank line."""
    named = picks.select(F.col("batch").alias("of"), "item", "step")
    lists = batches.join(named, F.col("batch").eqNullSafe(F.col("of")), "left")
    (lists.select("batch", F.coalesce("item", F.lit("")).alias("value"), "step")
     .repartition("batch").sortWithinPartitions("batch", "step").drop("step")
     .write.mode("errorifexists").partitionBy("batch").text(path))


def apply_saved_suppressions(spark: SparkSession, data_dir: str,
                             list_name: str = "run_2026_02_m2_k5") -> DataFrame:
    """Apply a saved pick list to the lines without recomputing picks; writes
    the cleaned lines and returns them."""
    lines = parsed_lines(spark, data_dir).select("line_id", "items")
    cleaned = suppress_items(lines, saved_list(spark, data_dir, list_name))
    path = work_path(spark, "suppressed-lines")
    write_table(cleaned.select("line_id", format_items("items").alias("value")), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- audits

def _before_after(spark: SparkSession, data_dir: str):
    result = _anonymized_lines(spark, data_dir)
    before = parsed_lines(spark, data_dir).select("line_id", F.col("items").alias("before"))
    after = result.cleaned.select("line_id", split_items("value").alias("after"))
    return result, before, after


def residual_rare_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-itemsets of the cleaned lines still occurring 1 to 4 times; a correct
    run gives none."""
    result = _anonymized_lines(spark, data_dir)
    cleaned = result.cleaned.select(split_items("value").alias("items"))
    return rare_itemsets_op(itemset_support_op(cleaned, M), K)


def short_unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned one-item lines whose item is the whole content of fewer than
    5 cleaned lines; the 2-itemset rule does not protect them."""
    result = _anonymized_lines(spark, data_dir)
    single = (result.cleaned.select("line_id", split_items("value").alias("items"))
              .where(F.size("items") == 1).select("line_id", F.col("items")[0].alias("value")))
    copies = single.groupBy("value").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") < K)
    return single.join(copies, "value").select("line_id", "value", "copies")


def information_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of what the anonymization removed."""
    result, before, after = _before_after(spark, data_dir)
    both = before.join(after, "line_id")
    totals = both.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(((F.size("before") > 0) & (F.size("after") == 0)).cast("long")).alias("emptied"),
        F.sum(F.size("before")).cast("bigint").alias("items_before"),
        F.sum(F.size("after")).cast("bigint").alias("items_after"))
    d_before = before.select(F.explode("before").alias("i")).distinct().agg(F.count(F.lit(1)).alias("distinct_before"))
    d_after = after.select(F.explode("after").alias("i")).distinct().agg(F.count(F.lit(1)).alias("distinct_after"))
    picks = result.picks.agg(F.count(F.lit(1)).alias("picks"))
    one = F.lit(1).alias("_k")
    out = (totals.select("*", one).join(d_before.select("*", one), "_k")
           .join(d_after.select("*", one), "_k").join(picks.select("*", one), "_k"))
    return out.select(
        "lines", F.coalesce("emptied", F.lit(0)).cast("bigint").alias("emptied"),
        F.coalesce("items_before", F.lit(0)).cast("bigint").alias("items_before"),
        F.coalesce("items_after", F.lit(0)).cast("bigint").alias("items_after"),
        "distinct_before", "distinct_after", "picks",
        (F.col("items_after") / F.when(F.col("items_before") > 0, F.col("items_before"))).cast("double")
        .alias("kept_share"))


def item_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick: occurrences removed and lines touched."""
    result = _anonymized_lines(spark, data_dir)
    freq = item_frequency_op(parsed_lines(spark, data_dir))
    return (result.picks.join(freq, "item", "left")
            .select("step", "item", "gain",
                    F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("removed"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lines as text, one folder per batch, and read every line
    back, blank ones included: ``batch, value``."""
    path = work_path(spark, "line-folders")
    write_lines(_lines(spark, data_dir), path, partition_by=["batch"])
    return scan_text(spark, path, ["batch"])

