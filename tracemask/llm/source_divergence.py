"""How far the word use of each source departs from the others of its language.

Each language keeps the terms found in enough of its documents. A source gives
each kept term a smoothed share of its words, in parts per billion, and two sources
differ by the triangular discrimination of their shares, ``(p - q)**2 / (p + q)``,
summed over all kept terms. All arithmetic is on integers.

The sums need no table of all sources by all terms. An index lists, for each
term, the sources that use it. Each source scatters its terms through the index
into one accumulator over its peers, within the tasks that hold the terms, so no
pair of index entries is ever a row. Most terms are unused by most sources and
then have the share of a zero count; these baselines follow from how often each
share occurs in a source, and the accumulator holds only what a term used by both
sources changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemask.llm.code_book import expand
from tracemask.session import saved

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
PARTS = 1_000_000_000
# What separates terms: everything below U+0080 but letters.
BREAKS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term: 1 plus the whole parts per billion."""
    scaled = (count + 2).cast("decimal(27,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + terms * 2).cast("decimal(20,0)")) + 1


def discrimination(p, q):
    """Triangular discrimination of two shares, rounded down; for columns and arrays."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) * (p - q) // (p + q)


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Occurrences of the kept terms: ``lang, source, term, count``.

    ``docs`` has ``text, lang, source`` without nulls in the last two.
    """
    words = F.split(F.translate("text", UPPER, LOWER), BREAKS)
    rows = docs.select("lang", "source", words.alias("words"))
    kept = (rows.select("lang", F.explode(F.array_distinct("words")).alias("term")).where("term <> ''")
            .groupBy("lang", "term").agg(F.count("*").alias("documents")).where(F.col("documents") >= least_documents))
    counts = (rows.select("lang", "source", F.explode("words").alias("term")).where("term <> ''")
              .groupBy("lang", "source", "term").agg(F.count("*").alias("count")))
    return counts.join(kept.select("lang", "term"), ["lang", "term"])


def _accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum what shared terms change for each source and peer, from index rows
    with the ``entries`` (group, share, zero share) of one term each."""
    for rows in batches:
        entries, flat = rows["entries"], rows["entries"].flatten()
        starts = np.concatenate(([0], np.cumsum(np.asarray(entries.value_lengths()), dtype=np.int64)))
        group, own, zero = (np.asarray(flat.field(name)) for name in ("group", "share", "zero"))
        names, group = np.unique(group, return_inverse=True)
        term, every = np.repeat(np.arange(len(entries)), np.diff(starts)), np.arange(len(flat))
        by_group = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[by_group], np.arange(len(names) + 1))
        for at, name in enumerate(names):
            mine = by_group[edges[at]:edges[at + 1]]
            peers, counts = expand(every, starts, term[mine])
            p, p0, q, q0 = np.repeat(own[mine], counts), zero[mine[0]], own[peers], zero[peers]
            change = discrimination(p, q) - discrimination(p, q0) - discrimination(p0, q) + discrimination(p0, q0)
            summed = np.zeros(len(names), np.int64)
            np.add.at(summed, group[peers], change)
            found = np.unique(group[peers])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), name)), pa.array(names[found]), pa.array(summed[found])],
                                             names=["group", "peer", "change"])


def compare_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", *,
                    least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of every source from each other source of its language, and
    the terms that mark it: ``lang, source, part, item, value, rank``.

    Part ``pair`` has a row for each other source of the language, part ``term`` the
    ``top_terms`` terms that the source uses more than its language as a whole and
    that add most to its divergence from it. Ranks fall with the value, ties
    rise with the item.

    Null text, language or source counts as empty. A source without kept terms is
    compared like any other, and values are 0 in a language without kept terms.
    Repeated rows count each time; an empty table gives an empty table; other
    columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    counts = saved(term_counts(docs, least_documents), "term-counts")
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
              .select("lang", "source", F.xxhash64("lang", "source").alias("group"), F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")))
    zero = F.when(F.col("terms") > 0, share(F.lit(0).cast("long"), F.col("total"), F.greatest("terms", F.lit(1))))
    groups = saved(groups.withColumn("zero", zero), "source-totals")
    shares = saved(counts.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("terms"))), "term-shares")

    index = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("group", "share", "zero")).alias("entries")).where(F.size("entries") > 1)
    shared = (index.select("entries").mapInArrow(_accumulate, "group long, peer long, change long")
              .groupBy("group", "peer").agg(F.sum("change").alias("change")))
    pairs = (groups.select("lang", "source", "group", "zero", "terms")
             .join(groups.select("lang", F.col("source").alias("item"), F.col("group").alias("peer"), F.col("zero").alias("peer_zero")), "lang")
             .where("group <> peer"))
    # What the terms of a source add for each peer that does not use them.
    often = shares.groupBy("group", "share").agg(F.count("*").alias("times"))
    alone = (often.join(pairs.select("group", "peer", "zero", "peer_zero"), "group").groupBy("group", "peer")
             .agg(F.sum(F.col("times") * (discrimination(F.col("share"), F.col("peer_zero")) - discrimination(F.col("zero"), F.col("peer_zero")))).alias("alone")))
    other = alone.select(F.col("group").alias("peer"), F.col("peer").alias("group"), F.col("alone").alias("peer_alone"))
    value = sum((F.coalesce(c, F.lit(0)) for c in ("alone", "peer_alone", "change")),
                F.coalesce(F.col("terms") * discrimination(F.col("zero"), F.col("peer_zero")), F.lit(0)))
    pairs = (pairs.join(alone, ["group", "peer"], "left").join(other, ["group", "peer"], "left").join(shared, ["group", "peer"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")))

    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("all"))
    whole_total = counts.groupBy("lang").agg(F.sum("count").alias("all_total"))
    usual = share(F.col("all"), F.col("all_total"), F.col("terms"))
    marks = (shares.join(whole, ["lang", "term"]).join(whole_total, "lang").withColumn("usual", usual).where("share > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), discrimination(F.col("share"), F.col("usual")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).union(marks.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents within each language."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
