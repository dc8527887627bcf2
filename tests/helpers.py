"""Comparison helpers and a plain-Python model of the anonymization."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import duckdb


def normalize(value):
    """A hashable, order-stable form of a result cell."""
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return normalize(value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(normalize(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(sql: str, tables: dict[str, str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())


def parse_line(value: str) -> list[str]:
    """Split on comma+space, strip Unicode white space, drop empty pieces."""
    return [p.strip(WHITE_SPACE) for p in value.split(", ") if p.strip(WHITE_SPACE)]


# The Unicode White_Space characters.
WHITE_SPACE = "".join(chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
                                       *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def model_anonymize(rows: list[list[str | None] | None], m: int, k: int, mode: str = "occurrences"):
    """Sequential model: rare itemsets, one greedy pick at a time, suppression."""
    support: Counter = Counter()
    for row in rows:
        items = [x for x in (row or []) if x is not None]
        if mode == "occurrences":
            for combo in combinations(items, m):
                support[tuple(sorted(combo))] += 1
        else:
            distinct = sorted(set(items))
            sizes = range(1, m + 1) if mode == "up_to_m" else [m]
            for size in sizes:
                for combo in combinations(distinct, size):
                    support[combo] += 1
    rare = [s for s, c in support.items() if c < k]
    uncovered = set(rare)
    picks = []
    while uncovered:
        degree: Counter = Counter()
        for s in uncovered:
            for x in s:
                degree[x] += 1
        item, gain = min(degree.items(), key=lambda kv: (-kv[1], kv[0]))
        picks.append((len(picks) + 1, item, gain))
        uncovered = {s for s in uncovered if item not in s}
    chosen = {p[1] for p in picks}
    cleaned = [None if row is None else [x for x in row if x is None or x not in chosen] for row in rows]
    return picks, cleaned, sorted(rare)
