"""Item-suppression anonymization of trajectories and other item lists on Spark.

The top-level call is :func:`anonymize`; every step is also available as a
DataFrame operator in :mod:`tracemask.operators`.
"""

from tracemask.operators import (
    Anonymized,
    anonymize,
    anonymize_lines,
    anonymize_visits,
    greedy_hitting_set,
    itemset_support,
    rare_itemsets,
    suppress_items,
)

__all__ = [
    "Anonymized", "anonymize", "anonymize_lines", "anonymize_visits", "greedy_hitting_set", "itemset_support",
    "rare_itemsets", "suppress_items",
]
