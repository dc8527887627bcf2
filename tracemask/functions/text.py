"""Column expressions for the trajectory text format.

A trajectory line holds items separated by a comma and one space. These helpers
turn such lines into item arrays and back, and read the first field of a saved
``item<TAB>degree`` line. All of them are built-in Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The item separator of the text format: a comma followed by one space.
ITEM_SEPARATOR = ", "

# Java regular expression for Unicode White_Space at either end of a string
# (space, tab, CR, LF, U+00A0, U+2000..U+200A, U+3000 and the rest of the set).
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"

# Characters up to U+0020 at either end, as removed by a classic string trim.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove Unicode White_Space from both ends of a string.

    Spark's ``trim`` only removes the ASCII space, so tabs, CR and U+00A0 would
    otherwise survive.
    """
    return F.regexp_replace(_col(c), _EDGE_WHITE_SPACE, "")


def split_items(c: Column | str, separator: str = ITEM_SEPARATOR) -> Column:
    """Split a line on the literal separator, strip each piece, drop empty ones.

    ``' x1, \\tx2 , , x3,x4, '`` gives ``[x1, x2, x3,x4]``: a comma without a
    following space does not separate, and a blank line gives an empty array.
    A null line gives null.
    """
    pattern = _literal_pattern(separator)
    pieces = F.transform(F.split(_col(c), pattern), strip_white_space)
    return F.filter(pieces, lambda x: x != F.lit(""))


def raw_pieces(c: Column | str, separator: str = ITEM_SEPARATOR) -> Column:
    """The stripped pieces of a line, empty pieces kept (for validation)."""
    return F.transform(F.split(_col(c), _literal_pattern(separator)), strip_white_space)


def format_items(c: Column | str, separator: str = ITEM_SEPARATOR) -> Column:
    """Join the non-null items of an array with the separator.

    An empty or null array gives the empty string, which is written as a blank
    line.
    """
    return F.coalesce(F.array_join(_col(c), separator), F.lit(""))


def first_tab_field(c: Column | str) -> Column:
    """The text before the first TAB (the whole line if none), stripped.

    This reads both plain item lists and ranked ``item<TAB>degree`` lists.
    """
    return strip_white_space(F.substring_index(_col(c), "\t", 1))


def comma_space_tokens(c: Column | str) -> Column:
    """Tokenize loosely: runs of characters other than comma and space, after
    trimming characters up to U+0020 at both ends.

    Unlike :func:`split_items`, ``x3,x4`` gives two tokens and inner tabs or
    U+00A0 are ordinary characters.
    """
    trimmed = F.regexp_replace(_col(c), _EDGE_CONTROL, "")
    return F.filter(F.split(trimmed, "[, ]+"), lambda x: x != F.lit(""))


def _literal_pattern(separator: str) -> str:
    """Quote a literal separator for Spark's regex-based ``split``."""
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in separator)
