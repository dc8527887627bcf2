"""Column expressions: text parsing and formatting, item bags, binomials."""

from tracemask.functions.arrays import bag_from_runs, binomial, concat_key, present_items, sorted_runs
from tracemask.functions.text import (
    ITEM_SEPARATOR,
    comma_space_tokens,
    first_tab_field,
    format_items,
    raw_pieces,
    split_items,
    strip_white_space,
)

__all__ = [
    "ITEM_SEPARATOR", "binomial", "comma_space_tokens", "concat_key", "first_tab_field",
    "format_items", "bag_from_runs", "present_items", "sorted_runs", "raw_pieces", "split_items", "strip_white_space",
]
