"""Near-copy classes of documents by ordered minimum sketches.

Each text is seen as its sequence of five-word shingles. Shingles that occur
again are labelled by occurrence. One sample of a text hashes all labelled
shingles, takes the few smallest and keeps them in text order; two texts with
the same sample likely share most shingles in the same order. Texts that share
a sample are compared by a banded alignment of their whole shingle sequences:
likeness is the number of aligned shingles over the number of distinct places
in both, and 0.8 or more makes a link. Linked texts form classes.

In a group that shares a sample, every text is first compared with the group's
smallest text, its lead, which links the copies of a hot group into one class. Texts
outside that class are then compared with one text of it. Texts still in different
classes meet only if they also share a rare shingle: with shingles in one order, those
of the fewest texts first, two texts of likeness 0.8 have one of their first shingles
in common (a fifth of the longer text's, a ninth of the shorter one's), and the more of
them the nearer their lengths are: about half if they are equally long. Texts made from
one template share only frequent shingles, so they do not meet, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.llm.components import components
from tracemask.llm.words import mix, shingles_by_text
from tracemask.session import saved, shuffle_partitions

LIKENESS = 0.8
# Long texts of likeness 0.8 share a sample with a chance of 0.8 ** 6, and none of 36 once in 50,000 pairs.
SAMPLES = 36
SAMPLE_SHINGLES = 6
# In shorter texts the chance is less, and none if a text has no more shingles than a
# sample. Texts of up to SHORT_SHINGLES get further samples of two shingles: with 4 of 5
# in common they share one with a chance of 0.6, and none of 12 once in 60,000 pairs.
# Of pairs in which only one text is that short, one in 30,000 shares no sample.
SHORT_SHINGLES = 50
SHORT_SAMPLES = 12
SHORT_SAMPLE_SHINGLES = 2
# Texts are compared in tiles of two blocks: the fewest blocks, and about how
# many characters a block and pairs a tile may hold before there are more.
LEAST_BLOCKS = 12
BLOCK_CHARS = 16_000_000
TILE_PAIRS = 50_000


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hashes in which the second, third ... occurrence of a shingle differ."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))[:len(ranked)]
    place = np.arange(len(ranked))
    nth = np.empty(len(ranked), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return np.where(nth > 0, mix(shingles + nth), shingles)


def ordered_samples(shingles: np.ndarray, samples: int = SAMPLES, size: int = SAMPLE_SHINGLES, first: int = 1) -> np.ndarray:
    """One hash for each sample: the ``size`` labelled shingles that a hash
    function ranks lowest, in text order. The functions are numbered from
    ``first``. No shingles, no samples."""
    if not len(shingles):
        return np.empty(0, np.int64)
    labels = label_occurrences(shingles)
    size = min(size, len(labels))
    salts = mix(np.arange(first, first + samples, dtype=np.uint64))
    found = np.empty(samples, np.uint64)
    step = max(1, (1 << 18) // len(labels))
    for at in range(0, samples, step):
        salt = salts[at:at + step, None]
        ranks = (labels[None, :] ^ salt) * (salt | np.uint64(1))
        if size < len(labels):
            places = np.sort(np.argpartition(ranks, size - 1, axis=1)[:, :size], axis=1)
        else:
            places = np.broadcast_to(np.arange(size), ranks.shape)
        value = salt[:, 0].copy()
        for column in range(size):
            value = mix(value + labels[places[:, column]])
        found[at:at + step] = value
    return found.view(np.int64)


def text_samples(shingles: np.ndarray) -> np.ndarray:
    """All samples of a text; a short one has more of them."""
    found = ordered_samples(shingles)
    if len(shingles) > SHORT_SHINGLES:
        return found
    return np.concatenate((found, ordered_samples(shingles, SHORT_SAMPLES, SHORT_SAMPLE_SHINGLES, SAMPLES + 1)))


def aligned_shingles(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` that pairs
    places at most ``band`` apart, by one row of bits per place of ``b``."""
    shorter = min(len(a), len(b))
    same = a[:shorter] == b[:shorter]
    head = shorter if same.all() else int(np.argmin(same))
    a, b = a[head:], b[head:]
    shorter = min(len(a), len(b))
    same = a[len(a) - shorter:][::-1] == b[len(b) - shorter:][::-1]
    tail = shorter if same.all() else int(np.argmin(same))
    a, b = a[:len(a) - tail].tolist(), b[:len(b) - tail].tolist()
    places: dict[int, list[int]] = {}
    for i, shingle in enumerate(a):
        places.setdefault(shingle, []).append(i)
    # Bit i of the row is 0 where the alignment grows at a[low + i].
    width = 2 * band + 1
    full = (1 << width) - 1
    top = 1 << (width - 1)
    row, low, count = full, -band, 0
    for shingle in b:
        match = 0
        for i in places.get(shingle, ()):
            if 0 <= i - low < width:
                match |= 1 << (i - low)
        if match:
            grown = row & match
            row = ((row + grown) | (row - grown)) & full
        count += not row & 1
        row = row >> 1 | top
        low += 1
    return head + tail + count + width - row.bit_count()


def likeness(a: np.ndarray, b: np.ndarray, least: float = LIKENESS) -> float:
    """Aligned shingles over all places of both texts, 0 to 1. The band is as
    wide as any pair of likeness ``least / 2`` can need; two texts without
    shingles are unlike."""
    both = len(a) + len(b)
    if not len(a) or not len(b):
        return 0.0
    band = int(both * (2 - least) / (2 + least)) + 1
    common = aligned_shingles(a, b, band)
    return common / (both - common)


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [text_samples(x).tolist() for x in shingles_by_text(rows["body"])]
        yield pd.DataFrame({"node": rows["node"], "buckets": found})


class _Tile:
    """The texts of a tile, and how many labelled shingles its pairs have in common."""

    def __init__(self, texts: pd.DataFrame):
        self.places = {node: at for at, node in enumerate(texts["node"])}
        self.shingles = list(shingles_by_text(texts["body"]))
        self.sizes = np.array([len(x) for x in self.shingles])
        distinct, ids = np.unique(np.concatenate([label_occurrences(x) for x in self.shingles]), return_inverse=True)
        self.ids = np.split(ids, np.cumsum(self.sizes)[:-1])
        self.held = np.zeros(len(distinct), bool)

    def overlaps(self, pairs: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each text ``b``: its place, those of its partners ``a``, and the likeness
        that each pair has if order is ignored."""
        for b, partners in pairs.groupby("b")["a"]:
            b, partners = self.places[b], np.array([self.places[a] for a in partners])
            self.held[self.ids[b]] = True
            both = np.array([np.count_nonzero(self.held[self.ids[a]]) for a in partners])
            self.held[self.ids[b]] = False
            yield b, partners, both / (self.sizes[partners] + self.sizes[b] - both)


def _compared_with_leads(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
    tile, node, found = _Tile(texts), texts["node"], []
    for b, partners, shared in tile.overlaps(pairs):
        for a, alike in zip(partners, shared, strict=True):
            linked = alike >= LIKENESS and likeness(tile.shingles[a], tile.shingles[b]) >= LIKENESS
            found.append((node[a], node[b], tile.sizes[a], linked))
    return pd.DataFrame(found, columns=["a", "b", "size", "linked"])


def _linked(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
    """Links among the pairs, leaving out those between texts that other links of the tile join."""
    tile, node, found = _Tile(texts), texts["node"], []
    joined = np.arange(len(node))
    for b, partners, shared in tile.overlaps(pairs):
        for a in partners[shared >= LIKENESS]:
            if joined[a] != joined[b] and likeness(tile.shingles[a], tile.shingles[b]) >= LIKENESS:
                found.append((node[a], node[b]))
                joined[joined == joined[a]] = joined[b]
    return pd.DataFrame(found, columns=["a", "b"])


def _compare(pairs: DataFrame, texts: DataFrame, compared, schema: str) -> DataFrame:
    """``compared`` applied to all pairs ``a, b`` of text keys and their texts, tile by tile.

    Keys are hashed into blocks, and a tile holds the pairs of two blocks. A text
    goes once to each tile that needs it, however many pairs it has there. The
    number of blocks grows with the texts and pairs, so tiles stay small.
    """
    pairs = saved(pairs, "compared-pairs")
    chars = texts.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, chars // BLOCK_CHARS + 1, math.isqrt(pairs.count() // TILE_PAIRS) + 1)
    parts = shuffle_partitions(pairs.sparkSession)
    block_a, block_b = (F.pmod(F.xxhash64(x), F.lit(blocks)) for x in "ab")
    tiled = pairs.withColumn("tile", block_a * blocks + block_b)
    bodies = tiled.select("tile", F.explode(F.array("a", "b")).alias("node")).distinct().join(texts, "node").select(F.col("tile").alias("part"), "node", "body")
    return saved(tiled.repartition(parts, "tile").groupBy("tile").cogroup(bodies.repartition(parts, "part").groupBy("part"))
                      .applyInPandas(compared, schema), "compared-texts")


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"a": rows["node"], "labels": [label_occurrences(x).view(np.int64) for x in shingles_by_text(rows["body"])]})


def _first_shingles(size: Column) -> Column:
    """How many of its ``size`` shingles, rarest first, a text has to look at to meet all near copies."""
    return F.floor(size * (1 - LIKENESS) + 1e-6) + 1


def rare_shingles(texts: DataFrame) -> DataFrame:
    """``a, place, shingle``: the shingles by which text ``a`` can meet others, and their
    places when those of the fewest texts come first. Shingles of a single text take
    places but are left out."""
    labelled = saved(texts.mapInPandas(_labelled, "a binary, labels array<bigint>"), "labelled-shingles")
    each = labelled.select("a", F.size("labels").alias("size"), F.explode("labels").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = (each.join(counts, "shingle").groupBy("a", "size")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle")))["shingle"].alias("shingles"))
              .withColumn("single", F.col("size") - F.size("shingles")))
    most = (_first_shingles(F.col("size")) - F.col("single")).cast("int")
    return (ranked.where(most > 0).select("a", "single", F.posexplode(F.slice("shingles", F.lit(1), most)).alias("at", "shingle"))
            .select("a", (F.col("single") + F.col("at")).alias("place"), "shingle"))


def _with_classes(members: DataFrame, linked: DataFrame) -> DataFrame:
    return members.join(linked.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))


def _joined(linked: DataFrame, links: DataFrame) -> DataFrame:
    """The classes ``linked`` after more links."""
    return components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def pairs_with_main_classes(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Each text outside the main class of one of its leads, with one text of that class."""
    named = _with_classes(members, linked)
    main = (named.groupBy("b", "component").agg(F.count("*").alias("texts"), F.min_by("a", F.xxhash64("a", "b")).alias("one"))
            .groupBy("b").agg(F.max(F.struct("texts", "component", "one")).alias("main")))
    return named.join(main, "b").where(F.col("component") != F.col("main.component")).select("a", F.col("main.one").alias("b")).distinct()


def pairs_between_classes(members: DataFrame, linked: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts that may be near copies but are in different classes so far.

    ``members`` has each text ``a`` with each of its leads ``b``, ``linked`` the classes.
    """
    named = _with_classes(members, linked)
    mixed = named.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("b")
    apart = saved(named.join(mixed, "b").groupBy("a", "size", "component").agg(F.collect_list(F.xxhash64("b")).alias("leads")), "texts-in-mixed-groups")
    rare = saved(rare_shingles(texts.join(apart.select(F.col("a").alias("node")), "node", "left_semi"))
                 .join(apart.drop("leads"), "a"), "rare-shingles")
    main = (rare.groupBy("shingle", "component").agg(F.count("*").alias("texts"))
            .groupBy("shingle").agg(F.max(F.struct("texts", "component"))["component"].alias("main"), F.count("*").alias("classes"))
            .where("classes > 1").drop("classes"))
    # Of two texts in different classes, one at least is outside the shingle's main class.
    loose = rare.join(main, "shingle").where("component <> main").select("shingle", "main", *[F.col(x).alias(f"other_{x}") for x in ("a", "size", "component", "place")])
    size, other, place, other_place = (F.col(x) for x in ("size", "other_size", "place", "other_place"))
    needed = (size + other) * (LIKENESS / (1 + LIKENESS)) - 1e-6
    # No more can be in common than the places before this shingle and those from it on.
    most = F.least(place, other_place) + F.least(size - place, other - other_place)
    # Beyond the first shingles of the text whose first ones end earlier, all the rest may be in common.
    rest = F.greatest(size - _first_shingles(size), other - _first_shingles(other))
    met = (rare.join(loose, "shingle")
           .where((F.col("component") != F.col("other_component")) & (most >= needed)
                  & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("other_a"))))  # each pair once for a shingle
           .groupBy(F.least("a", "other_a").alias("a"), F.greatest("a", "other_a").alias("b"))
           .agg(F.count("*").alias("shared"), F.max(needed - rest).alias("least_shared"))
           .where("shared >= least_shared").select("a", "b"))
    # Texts that share a sample share its lead.
    return (met.join(apart.select("a", "leads"), "a").join(apart.select(F.col("a").alias("b"), F.col("leads").alias("other_leads")), "b")
            .where(F.arrays_overlap("leads", "other_leads")).select("a", "b"))


def link_texts(texts: DataFrame) -> DataFrame:
    """``node, component`` of every text that is near-equal to another text.

    ``texts`` has ``node``, a key of the text, and ``body``; rows may repeat.
    """
    marks = saved(texts.mapInPandas(_sampled, "node binary, buckets array<bigint>")
                  .select("node", F.explode("buckets").alias("bucket")), "text-samples")
    leads = (marks.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last"))
             .where("b <> last").drop("last"))
    stars = saved(marks.join(leads, "bucket").where("node <> b").select(F.col("node").alias("a"), "b").distinct(), "texts-with-leads")
    # As a table of known size, a short list can be sent to the texts, which then need no shuffle.
    wanted = saved(stars.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "wanted-texts")
    bodies = saved(texts.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("body").alias("body")), "shared-texts")
    members = _compare(stars, bodies, _compared_with_leads, "a binary, b binary, size long, linked boolean")
    links = members.where("linked").select("a", "b")
    linked = components(links)
    # Most of a large family joins its main class here, which leaves few texts for the pairs below.
    linked = _joined(linked, _compare(pairs_with_main_classes(members, linked), bodies, _linked, "a binary, b binary"))
    late = _compare(pairs_between_classes(members, linked, bodies), bodies, _linked, "a binary, b binary")
    return linked if late.isEmpty() else _joined(linked, late)


def near_copy_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Class of every row of ``docs``: ``key, class_id, class_size, copies, first``
    and the ``keep`` columns.

    ``class_id`` is the smallest key in the class, ``class_size`` its number of
    rows, ``copies`` the rows with exactly this text and ``first`` is true for
    the row that should stay: the one whose key is ``class_id``.

    Null text counts as empty. Texts without letters or digits are alike only
    if equal. A null key takes part by its text and is ``first`` only when its
    whole class has null keys. Repeated rows stay repeated, and rows that repeat
    the smallest key are all ``first``. An empty
    table gives an empty table.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    node = F.unhex(F.md5(body))
    linked = link_texts(docs.select(node.alias("node"), body.alias("body")))
    rows = docs.select(F.col(key).alias("row_key"), node.alias("node"), *[F.col(c).alias(f"kept_{c}") for c in keep])
    texts = rows.groupBy("node").agg(F.min("row_key").alias("low"), F.count("*").alias("copies"))
    named = texts.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sums = named.groupBy("component").agg(F.min("low").alias("class_id"), F.sum("copies").alias("class_size"))
    classes = named.join(sums, "component").select("node", "class_id", "class_size", "copies")
    return rows.join(classes, "node").select(
        F.col("row_key").alias(key), "class_id", "class_size", "copies",
        F.col("row_key").eqNullSafe(F.col("class_id")).alias("first"), *[F.col(f"kept_{c}").alias(c) for c in keep])


def documents_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copy_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
