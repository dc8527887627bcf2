"""Benchmark passages inside documents, by greedy string tiling.

Running Karp-Rabin hashes of five-word windows find the places that a document
shares with a test item. Shared windows that follow each other are matches; the
longest match is marked first, then the longest among what is still unmarked,
until no match of five words is left. The marked words over the item's words
are its coverage. Since tiles may lie in any order, a passage whose sentences
were moved around is still covered.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemask.llm.words import SHINGLE_WORDS, shingle_hashes, text_batches, word_hashes

COVERAGE = 0.5
# Characters of test items that are sent to the tasks at once; more items take more passes.
ITEM_BLOCK_CHARS = 8_000_000

_FILTER_BITS = 22


def tile(matches: list[tuple[int, int, int]], least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles of ``matches``, each ``(document place, item place, words)``.

    Longest first, then by document and item place; words already marked on
    either side are cut off, and what remains counts if it has ``least`` words.
    """
    queue = [(-size, left, right) for left, right, size in matches]
    heapq.heapify(queue)
    used_left: set[int] = set()
    used_right: set[int] = set()
    tiles = []
    while queue:
        size, left, right = heapq.heappop(queue)
        free = [i for i in range(-size) if left + i not in used_left and right + i not in used_right]
        if len(free) == -size:
            tiles.append((left, right, -size))
            used_left.update(range(left, left - size))
            used_right.update(range(right, right - size))
            continue
        runs = np.split(np.array(free), np.flatnonzero(np.diff(free) != 1) + 1) if free else []
        for run in runs:
            if len(run) >= least:
                heapq.heappush(queue, (-len(run), left + int(run[0]), right + int(run[0])))
    return sorted(tiles)


class ItemWindows:
    """All five-word windows of a block of test items, ready to be looked up."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.sizes = np.zeros(len(ids), np.int64)
        hashes, items, places = [], [], []
        done = 0
        for batch in text_batches(texts):
            words, offsets = word_hashes(batch)
            counts = np.diff(offsets)
            self.sizes[done:done + len(batch)] = counts
            windows, cuts = shingle_hashes(words, offsets)
            item = np.repeat(np.arange(len(batch)), np.diff(cuts))
            whole = counts[item] >= SHINGLE_WORDS
            hashes.append(windows[whole])
            items.append(item[whole] + done)
            places.append((np.arange(len(windows)) - cuts[item])[whole])
            done += len(batch)
        flat = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        self.items = np.concatenate(items)[order] if items else flat
        self.places = np.concatenate(places)[order] if places else flat
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, windows: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """By item, the maximal matches with a document given by its windows."""
        near = np.flatnonzero(self.filter[windows >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.hashes, windows[near], "left")
        many = np.searchsorted(self.hashes, windows[near], "right") - first
        left = np.repeat(near, many)
        if not len(left):
            return {}
        entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(len(left))
        item, right = self.items[entry], self.places[entry]
        order = np.lexsort((left, left - right, item))
        item, left, right = item[order], left[order], right[order]
        breaks = np.flatnonzero((np.diff(item) != 0) | (np.diff(left) != 1) | (np.diff(right) != 1)) + 1
        found = defaultdict(list)
        for start, stop in zip([0, *breaks.tolist()], [*breaks.tolist(), len(item)], strict=True):
            found[int(item[start])].append((int(left[start]), int(right[start]), stop - start + SHINGLE_WORDS - 1))
        return found


def _tiler(shared, coverage: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: ItemWindows = shared.value
        for rows in batches:
            out, done = [], 0
            for batch in text_batches(rows["body"]):
                windows, cuts = shingle_hashes(*word_hashes(batch))
                hit = np.flatnonzero(index.filter[windows >> np.uint64(64 - _FILTER_BITS)])
                for at in np.unique(np.searchsorted(cuts, hit, "right") - 1).tolist():
                    for item, matches in index.matches(windows[cuts[at]:cuts[at + 1]]).items():
                        tiles = tile(matches)
                        covered = sum(size for _, _, size in tiles) / int(index.sizes[item])
                        if covered >= coverage:
                            out.append((rows["row_key"].iloc[done + at], index.ids[item], covered, tiles))
                done += len(batch)
            yield pd.DataFrame(out, columns=["row_key", "item_id", "coverage", "tiles"])
    return run


def tiled_passages(docs: DataFrame, items: DataFrame, *, coverage: float = COVERAGE, text: str = "text",
                   key: str = "doc_id", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold at least ``coverage`` of a test item's words.

    Returns a row for each such document and item: ``key, item_id, coverage,
    tiles``, where a tile is ``doc_word, item_word, words`` counted from 0.

    The items go to the tasks in blocks of bounded size, one pass over the
    documents for each block, so any number of items is served. Items of fewer
    than five words are too short to tell and match nothing; null texts count
    as empty. Repeated documents or items give repeated rows, null keys are
    kept, and other columns are not read. No documents or no items: no rows.
    """
    spark = docs.sparkSession
    kind, item_kind = docs.schema[key].dataType, items.schema[item_key].dataType
    tile_type = T.StructType([T.StructField(x, T.IntegerType()) for x in ("doc_word", "item_word", "words")])
    schema = T.StructType([T.StructField("row_key", kind), T.StructField("item_id", item_kind),
                           T.StructField("coverage", T.DoubleType()), T.StructField("tiles", T.ArrayType(tile_type))])
    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("body"))
    chosen = items.select(F.col(item_key).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("body"))
    chars = chosen.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = chars // ITEM_BLOCK_CHARS + 1
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(ItemWindows([x["item"] for x in part], [x["body"] for x in part]))
        passes = rows.mapInPandas(_tiler(shared, coverage), schema)
        found = passes if block == 0 else found.union(passes)
    return found.withColumnRenamed("row_key", key)


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the tiles."""
    return tiled_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
