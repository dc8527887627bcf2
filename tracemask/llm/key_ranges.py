"""Explicit key ranges: rows in ascending key order over numbered partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


def range_bounds(rows: DataFrame, place: str, parts: int) -> list[int]:
    """Up to ``parts - 1`` ascending values of the integer column ``place``
    that cut the rows into ranges of near equal counts."""
    steps = [i / parts for i in range(1, parts)]
    found = rows.stat.approxQuantile(place, steps, 1 / (8 * parts)) if steps else []
    return sorted({int(x) for x in found})


def range_number(place: Column, bounds: list[int]) -> Column:
    """Number of the range that holds ``place``; range 0 lies below all bounds."""
    cuts = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def number(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(np.int64), "right").astype(np.int32))

    return number(place)
