"""Shards of near equal bytes by sampled splitters.

Rows are ordered by a hash of their text, so equal texts lie together. A sample
in which each row's chance is proportional to its size gives quantile splitters,
and the splitters cut the order into many small ranges. Ranges that turn out
overfull are sampled again and cut further; if a single text fills a range, its
copies are cut by their keys. Neighbouring ranges then fill the shards one after
another. Only splitters and one row of sums for each range reach the driver.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemask.session import checkpoint

SHARDS = 8
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 40
# Rows that one range may hold, so that numbering its rows stays a small sort.
RANGE_ROWS = 1_000_000
_FIRST = -(1 << 63)

Splitter = tuple[int, int]


def _range_of(place: Column, tie: Column, splitters: list[Splitter]) -> Column:
    """Number of splitters at or below ``(place, tie)``."""
    places = np.array([x for x, _ in splitters], np.int64)

    @F.pandas_udf("int")
    def number(at: pd.Series, second: pd.Series) -> pd.Series:
        values = at.to_numpy(np.int64)
        low, high = np.searchsorted(places, values, "left"), np.searchsorted(places, values, "right")
        for i in np.flatnonzero(high > low):
            high[i] = bisect.bisect_right(splitters, (values[i], second.iloc[i]))
        return pd.Series(high.astype(np.int32))

    return number(place, tie)


def _sample(rows: DataFrame, bytes_per_draw: float) -> dict[int, list[tuple[int, int, int]]]:
    """By range, ``place, tie, times drawn`` in order; a row is drawn once for
    each ``bytes_per_draw`` of its size on average."""
    chance = F.pmod(F.xxhash64("tie", "place", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    times = F.floor(F.col("size") / F.lit(float(bytes_per_draw)) + chance).cast("long")
    drawn = rows.withColumn("times", times).where("times > 0").groupBy("range", "place", "tie").agg(F.sum("times").alias("times"))
    points: dict[int, list[tuple[int, int, int]]] = {}
    for x in sorted(drawn.collect()):
        points.setdefault(x["range"], []).append((x["place"], x["tie"], x["times"]))
    return points


def _quantiles(points: list[tuple[int, int, int]], parts: int) -> set[Splitter]:
    """Splitters that cut the sample into ``parts``. A text is cut within its
    copies only where it holds more than one quantile."""
    ends = np.cumsum([times for _, _, times in points])
    picks = np.searchsorted(ends, np.arange(1, parts) * ends[-1] / parts)
    chosen = [points[i][:2] for i in picks]
    seen = Counter(place for place, _ in chosen)
    return {(place, tie if seen[place] > 1 else _FIRST) for place, tie in chosen}


def split_by_size(rows: DataFrame, shards: int = SHARDS) -> tuple[list[Splitter], dict[int, tuple[int, int]]]:
    """Splitters over ``place, tie, size`` rows, and for each range its shard
    and how many rows of that shard come before it."""
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    if not count:
        return [], {}
    ranges = max(shards * RANGES_PER_SHARD, count // RANGE_ROWS)
    mean = total / ranges
    splitters: list[Splitter] = []
    parts = {0: ranges}
    while True:
        numbered = rows.withColumn("range", _range_of(F.col("place"), F.col("tie"), splitters))
        full = numbered if len(parts) > len(splitters) else numbered.where(F.col("range").isin(list(parts)))
        more = set()
        for number, points in _sample(full, mean / SAMPLES_PER_RANGE).items():
            more |= _quantiles(points, parts[number])
        fresh = more - set(splitters)
        splitters = sorted({*splitters, *fresh})
        sums = sorted(rows.groupBy(_range_of(F.col("place"), F.col("tie"), splitters).alias("range"))
                      .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
        parts = {x["range"]: int(x["bytes"] // mean) + 1 for x in sums if x["bytes"] > 2 * mean and x["rows"] > 1}
        if not parts or not fresh:
            break
    # Ranges that hold copies of one text stay together unless these overfill a shard.
    units: list[list] = []
    for x in sums:
        within = x["range"] > 0 and splitters[x["range"] - 1][1] != _FIRST
        if units and within and sum(y["bytes"] for y in units[-1]) + x["bytes"] <= total / shards:
            units[-1].append(x)
        else:
            units.append([x])
    places, loads, filled = {}, [0] * shards, [0] * shards
    for unit in sorted(units, key=lambda unit: -sum(x["bytes"] for x in unit)):
        shard = loads.index(min(loads))
        for x in unit:
            places[x["range"]] = (shard, filled[shard])
            filled[shard] += x["rows"]
            loads[shard] += x["bytes"]
    return splitters, places


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``size, shard, slot``: every row once, in shards of near equal bytes.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` counts a shard's rows
    from 0 without gaps. Equal texts share a shard unless their copies alone
    overfill it. Null text counts as empty, null keys as any other key, and
    repeated rows stay in the same range. Columns that ``docs`` has under the
    new names are replaced. An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    marked = docs.select(F.struct(*own).alias("row"), F.xxhash64(body).alias("place"),
                         F.xxhash64(F.col(key).cast("string")).alias("tie"), (F.octet_length(body) + F.lit(1)).cast("long").alias("size"))
    splitters, places = split_by_size(checkpoint(marked.select("place", "tie", "size")), shards)
    table = docs.sparkSession.createDataFrame(
        [(number, shard, first) for number, (shard, first) in places.items()],
        T.StructType([T.StructField("range", T.IntegerType()), T.StructField("shard", T.IntegerType()),
                      T.StructField("first", T.LongType())]))
    order = Window.partitionBy("range").orderBy("place", "tie")
    numbered = marked.withColumn("range", _range_of(F.col("place"), F.col("tie"), splitters)).withColumn("nth", F.row_number().over(order))
    return numbered.join(F.broadcast(table), "range").select(
        "row.*", "size", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of near equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(digest).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
