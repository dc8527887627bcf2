"""Other ways to anonymize trajectory lines (the ``traj_lines`` table), with
``m = 2`` and ``k = 5``: with fewer deletions, against someone who knows the
order of visits, or without needless picks; and what deletion does to the moves
between places.

Each job writes the cleaned lines (one per input line, blank when emptied) and
the picked items, one per line in pick order, and returns ``line_id, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.functions.text import format_items
from tracemask.operators.anonymize import anonymize, find_rare, item_costs
from tracemask.operators.cover import drop_spare_picks, greedy_hitting_set
from tracemask.operators.routes import moves, rare_routes
from tracemask.operators.suppress import pick_table, suppress_items, with_found
from tracemask.plans.lines import K, M, parsed_lines
from tracemask.session import saved, work_path
from tracemask.sources.text import write_lines, write_suppressed_items


def _written(lines: DataFrame, picks: DataFrame) -> DataFrame:
    cleaned = suppress_items(lines.select("line_id", "items"), picks)
    cleaned = saved(cleaned.select("line_id", format_items("items").alias("value")), "cleaned-table")
    write_lines(cleaned, work_path(lines.sparkSession, "cleaned-lines"))
    write_suppressed_items(picks, work_path(lines.sparkSession, "picked-items"))
    return cleaned


def anonymize_low_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make every pair of items occur at least 5 times or not at all, picking
    items by what they cover for each deleted visit."""
    lines = parsed_lines(spark, data_dir)
    return _written(lines, anonymize(lines, M, K, least_loss=True).picks)


def anonymize_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make every two items that follow each other in a line, at any distance,
    do so in at least 5 lines."""
    lines = parsed_lines(spark, data_dir)
    rare = saved(rare_routes(lines, M, K), "rare-routes")
    return _written(lines, greedy_hitting_set(rare, costs=item_costs(lines)))


def anonymize_without_spare_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make every one or two distinct items of a line occur together in at least
    5 lines, and give back each pick that the others make needless."""
    lines = parsed_lines(spark, data_dir)
    rare = saved(find_rare(lines, M, K, mode="up_to_m"), "rare-itemsets")
    return _written(lines, drop_spare_picks(rare, greedy_hitting_set(rare)))


def flow_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between places before and after the low-loss anonymization, and the
    false ones, which lead past a deleted stop:
    ``origin, destination, moves_before, moves_after, false_moves``."""
    lines = parsed_lines(spark, data_dir).select("items")
    picks = anonymize(lines, M, K, least_loss=True).picks
    return moves(with_found(lines, pick_table(lines, picks), F.collect_set("item")), left_out="_found")
