"""Bottom-k sketches of documents: the k smallest hashes of their five-word shingles.

A sketch is kept as text: each hash has 48 bits and takes eight characters.
Equal texts have equal sketches. Two sketches merge into the sketch of both
texts together, and estimate resemblance, containment and the number of distinct
shingles. Up to k distinct shingles all of these are exact.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.llm.key_ranges import LOWEST, range_bounds, range_number
from tracemask.llm.words import mix, shingles_by_text
from tracemask.session import shuffle_partitions

SKETCH_HASHES = 128
_BITS = 48


def sketches(texts: list[str], k: int = SKETCH_HASHES) -> Iterator[np.ndarray]:
    """The sorted ``k`` smallest distinct shingle hashes of each text. A text
    without letters or digits, empty ones too, counts as one shingle."""
    for text, shingles in zip(texts, shingles_by_text(texts), strict=True):
        if not len(shingles):
            shingles = mix(np.array([zlib.crc32((text or "").encode()) + 1], np.uint64))
        hashes = shingles >> np.uint64(64 - _BITS)
        if len(hashes) > 8 * k:  # the k smallest distinct ones lie below this hash unless many repeat
            low = hashes[hashes <= np.partition(hashes, 4 * k)[4 * k]]
            found = np.unique(low)
            yield found[:k] if len(found) >= k else np.unique(hashes)[:k]
        else:
            yield np.unique(hashes)[:k]


def to_text(sketch: np.ndarray) -> str:
    """The sketch as text, eight characters a hash."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The sketch that ``to_text`` wrote."""
    octets = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(octets, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


def merged(a: np.ndarray, b: np.ndarray, k: int = SKETCH_HASHES) -> np.ndarray:
    """The sketch of both shingle sets together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_HASHES) -> float:
    """Estimated share of the distinct shingles of both that are in each."""
    both = merged(a, b, k)
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both).sum() / len(both))


def distinct_shingles(a: np.ndarray, k: int = SKETCH_HASHES) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**_BITS / float(a[-1] + np.uint64(1))


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_HASHES) -> float:
    """Estimated share of the shingles of ``a`` that are in ``b`` too."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return min(1.0, both / distinct_shingles(a, k))


def group_sketches(rows: DataFrame, group: str, sketch: str = "fingerprint") -> DataFrame:
    """``group, fingerprint, shingles``: one merged sketch for each group.

    Each task first merges what it reads, so a group of any size sends one
    sketch a task and batch. Null sketches are left out; null groups form a group.
    """
    def merge(sketch_texts: pd.Series) -> np.ndarray:
        return np.unique(np.concatenate([from_text(x) for x in sketch_texts]))[:SKETCH_HASHES]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch.dropna(subset=["fingerprint"]).groupby("name", dropna=False)["fingerprint"]
            parts = [(name, to_text(merge(texts))) for name, texts in found]
            yield pd.DataFrame(parts, columns=["name", "fingerprint"])

    def final(parts: pd.DataFrame) -> pd.DataFrame:
        whole = merge(parts["fingerprint"])
        return pd.DataFrame({"name": parts["name"].iloc[:1], "fingerprint": [to_text(whole)],
                             "shingles": [distinct_shingles(whole)]})

    named = rows.select(F.col(group).cast("string").alias("name"), F.col(sketch).alias("fingerprint"))
    return (named.mapInPandas(partial, "name string, fingerprint string")
            .groupBy("name").applyInPandas(final, "name string, fingerprint string, shingles double")
            .withColumnRenamed("name", group))


def _with_next(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one range in order, each with the text that follows it."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        held = rows.iloc[-1:]
        # Only the first of the guests that stand for the next range is used.
        own = rows.iloc[:-1][~rows["guest"].iloc[:-1].to_numpy(bool)]
        if len(own):
            follows = rows["body"].shift(-1).iloc[own.index]
            yield own.assign(after=follows)


def _sketch_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import hashlib

    for rows in _with_next(batches):
        texts, after = rows["body"].tolist(), rows["after"].tolist()
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, after, strict=True)]
        own = list(sketches([*texts, after[-1]]))
        changed = list(sketches(edited))
        yield pd.DataFrame({
            "row_key": rows["row_key"], "n_chars": list(map(len, texts)),
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": list(map(to_text, own[:-1])), "edited_fingerprint": list(map(to_text, changed)),
            "near_edited": [resemblance(a, b) for a, b in zip(own, changed, strict=False)],
            "near_next": [resemblance(a, b) for a, b in zip(own, own[1:], strict=False)],
            "shingles": [distinct_shingles(x) for x in own[:-1]]})


def compare_with_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """How far each document's sketch is from that of an edited copy and of the next document.

    The edited copy has its second half (rounded down) replaced by as much of
    the start of the next document in ascending ``key`` order; after the last
    comes the first. Returns ``key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, shingles``.

    Texts move once, into key ranges. The first document of each range is also
    sent to the range before it, so neighbours always meet. Null text counts as
    empty; null keys come first; rows with equal keys are ordered by text. The
    key is an integer. Other columns are not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("row_key"), F.coalesce(F.col(key), F.lit(LOWEST)).cast("long").alias("place"),
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    bounds = range_bounds(rows, "place", shuffle_partitions(spark))
    part = range_number(F.col("place"), bounds)
    heads = sorted((x["part"], x["head"]) for x in rows.select("place", part.alias("part")).groupBy("part")
                   .agg(F.min("place").alias("head")).collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def guest_of(places: pd.Series) -> pd.Series:
        return places.map(lambda x: [-1, before[x]] if x in before else [-1])

    sent = (rows.withColumn("part", part).withColumn("to", F.explode(guest_of("place")))
            .select("row_key", "place", "body", (F.col("to") >= 0).alias("guest"),
                    F.when(F.col("to") >= 0, F.col("to")).otherwise(F.col("part")).alias("part")))
    ordered = sent.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("guest", "place", "body")
    kind = docs.schema[key].dataType.simpleString()
    return (ordered.select("row_key", "body", "guest").mapInPandas(
        _sketch_edits, f"row_key {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double, shingles double")
        .withColumnRenamed("row_key", key))


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch of every document beside those of its edited copy and its successor."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
