"""Secrets in texts, with a ledger of what was scanned under which rules.

Every text version is a blob named by its SHA-256. A run scans only blobs that
the ledger does not hold for the current version of the rules, records them, and
joins the findings back to every path that has such a text. All work is DataFrame
functions.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemask.session import work_path


class Rule(NamedTuple):
    """A pattern, the group whose length counts, and its least length."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Change this with every change of RULES: all blobs are then scanned again.
RULES_VERSION = 1

_SCANNED = "blob string, rules int, run string"
_FOUND = "blob string, rules int, run string, kind string, rank int, start long, end long"


def _hits(body: Column, rank: int, rule: Rule) -> Column:
    """For each match in order: the characters before it since the last match,
    its own length, and whether it is long enough."""
    found = F.regexp_extract_all(body, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(body, rule.pattern, -1)
    return F.when(F.size(found) > 0, F.transform(found, lambda match, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("nth"), F.length(F.get(gaps, i)).cast("long").alias("gap"),
        F.length(match).cast("long").alias("width"),
        (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("kept"))))


def find_spans(blobs: DataFrame) -> DataFrame:
    """``blob, kind, rank, start, end`` of every secret in ``blobs`` (``blob, body``).

    Positions count code points; the end is exclusive. Matches of one kind are
    taken leftmost first and do not overlap; too short ones are dropped after.
    """
    hits = F.array(*[_hits(F.col("body"), rank, rule) for rank, rule in enumerate(RULES)])
    rows = (blobs.select("blob", F.filter(hits, lambda x: x.isNotNull()).alias("hits"))
            .where(F.size("hits") > 0).select("blob", F.inline(F.flatten("hits"))))
    so_far = Window.partitionBy("blob", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("width")).over(so_far)
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    return (rows.withColumn("end", end).where("kept")
            .select("blob", F.get(kinds, F.col("rank")).alias("kind"), "rank", (F.col("end") - F.col("width")).alias("start"), "end"))


def _ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table, empty before its first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _blob(text: str) -> tuple[Column, Column]:
    body = F.coalesce(F.col(text), F.lit(""))
    return body, F.sha2(body.cast("binary"), 256)


def update_ledger(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Scan what the ledger has not seen and return all its current findings.

    ``ledger`` is a shared folder with the tables ``scanned`` and ``found``.
    Findings are written first and count only once ``scanned`` names their blob
    with their run, so whatever a stopped run left unnamed is simply done again. Returns ``blob, kind,
    rank, start, end``, for blobs of this and earlier runs.
    """
    spark = docs.sparkSession
    body, blob = _blob(text)
    run = uuid.uuid4().hex
    seen = _ledger(spark, f"{ledger}/scanned", _SCANNED).where(F.col("rules") == RULES_VERSION).select("blob").distinct()
    stamp = [F.lit(RULES_VERSION).alias("rules"), F.lit(run).alias("run")]
    unseen = docs.select(blob.alias("blob"), body.alias("body")).groupBy("blob").agg(F.first("body").alias("body")) \
        .join(seen, "blob", "left_anti")
    find_spans(unseen).select("blob", *stamp, "kind", "rank", "start", "end").write.mode("append").parquet(f"{ledger}/found")
    docs.select(blob.alias("blob")).distinct().join(seen, "blob", "left_anti").select("blob", *stamp) \
        .write.mode("append").parquet(f"{ledger}/scanned")
    runs = _ledger(spark, f"{ledger}/scanned", _SCANNED).where(F.col("rules") == RULES_VERSION).select("blob", "run")
    return (_ledger(spark, f"{ledger}/found", _FOUND).where(F.col("rules") == RULES_VERSION)
            .join(runs, ["blob", "run"], "left_semi").select("blob", "kind", "rank", "start", "end"))


def scan_secrets(docs: DataFrame, ledger: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Secrets of every row of ``docs``: ``key, blob, spans`` and a count for each kind.

    ``spans`` lists ``kind:start:end`` by start, then by the order of the rules,
    joined with commas; it is empty if nothing was found. Null text counts as
    empty. Repeated rows and null keys stay as they are, equal texts have equal
    findings, and other columns are not read. An empty table gives no rows.
    """
    found = update_ledger(docs, ledger, text)
    name = F.concat_ws(":", "kind", "start", "end")
    counts = [F.count_if(F.col("kind") == rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    listed = found.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", name.alias("name")))).alias("spans"), *counts)
    spans = F.array_join(F.col("spans.name"), ",")
    rows = docs.select(F.col(key), _blob(text)[1].alias("blob"))
    return rows.join(listed.withColumn("spans", spans), "blob", "left").select(
        key, "blob", F.coalesce("spans", F.lit("")).alias("spans"),
        *[F.coalesce(f"n_{rule.kind}", F.lit(0)).cast("long").alias(f"n_{rule.kind}") for rule in RULES])


def mask_secrets(docs: DataFrame, ledger: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of the text replaced by ``mask``.

    Spans that touch or overlap get one mask. Rows, their other columns and
    texts without secrets stay as they are, null texts included.
    """
    found = update_ledger(docs, ledger, text)
    before = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("end").over(before), F.lit(0))
    # The text kept before a span runs from the furthest end so far to the span's start.
    kept = found.withColumn("from", reach).where((F.col("start") > F.col("from")) | (F.col("from") == 0))
    ends = found.groupBy("blob").agg(F.max("end").alias("last"))
    cuts = kept.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("from", "start"))).alias("cuts")).join(ends, "blob")
    body = F.col(text)
    pieces = F.transform("cuts", lambda cut: F.substring(body, (cut["from"] + 1).cast("int"), (cut["start"] - cut["from"]).cast("int")))
    rest = F.substring(body, (F.col("last") + 1).cast("int"), F.length(body))
    masked = F.array_join(F.concat(pieces, F.array(rest)), mask)
    names = [F.col(f"row.{c}").alias(c) if c != text else F.coalesce("masked", f"row.{c}").alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text), _blob(text)[1].alias("blob"))
    return rows.join(cuts, "blob", "left").withColumn("masked", F.when(F.col("cuts").isNotNull(), masked)).select(*names)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every document, scanned into a fresh ledger."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), work_path(spark, "secret-ledger"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans", "blob")
