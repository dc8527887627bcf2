"""DataFrame operators: itemset mining, greedy cover, suppression, anonymization."""

from tracemask.operators.anonymize import (
    Anonymized,
    anonymize,
    anonymize_by_group,
    anonymize_lines,
    anonymize_visits,
    find_rare,
    parse_lines,
)
from tracemask.operators.cover import (
    CoverDidNotFinish,
    count_uncovered,
    cover_progress,
    covered_itemsets,
    drop_covered,
    explode_items,
    greedy_hitting_set,
    item_degrees,
    itemset_members,
    rank_items,
    replay_picks,
    resume_hitting_set,
    top_item,
)
from tracemask.operators.itemsets import (
    bags_from_visits,
    canonical_itemsets,
    check_params,
    combination_volume,
    distinct_items,
    explode_itemsets,
    filter_min_length,
    item_frequency,
    itemset_support,
    rare_itemsets,
    rare_sets_up_to_m,
    weighted_itemsets,
    with_bag,
)
from tracemask.operators.ordering import number_rows
from tracemask.operators.suppress import suppress_items

__all__ = [
    "Anonymized", "CoverDidNotFinish", "anonymize", "anonymize_by_group", "anonymize_lines",
    "anonymize_visits", "bags_from_visits", "canonical_itemsets",
    "check_params", "combination_volume", "count_uncovered", "cover_progress", "covered_itemsets",
    "distinct_items", "drop_covered", "explode_items", "explode_itemsets", "filter_min_length",
    "find_rare", "greedy_hitting_set", "item_degrees", "item_frequency",
    "itemset_members", "itemset_support", "number_rows", "parse_lines", "rank_items",
    "rare_itemsets", "rare_sets_up_to_m", "replay_picks", "resume_hitting_set", "suppress_items",
    "top_item", "weighted_itemsets", "with_bag",
]
