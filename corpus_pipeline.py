"""Clean a table of documents for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.llm.byte_gru import UNKNOWN, fold, label_languages
from tracemask.llm.near_copies import near_copy_classes
from tracemask.llm.passage_tiling import tiled_passages
from tracemask.llm.piece_lattice import MODEL_FILE, segment_texts
from tracemask.llm.secret_ledger import mask_secrets
from tracemask.session import work_path


# Least score of a recognized language.
LANGUAGE_SCORE = 0.4


def _whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row as one column ``document`` beside the ``columns`` that a stage reads, so
    that no other column's name can clash with the stage's own."""
    return docs.select(F.struct(*docs.columns).alias("document"), *columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which a language is recognized, and name it where ``lang`` is null.

    Null and letterless texts go, and so do those that resemble no learned language.
    Repeated rows share one fate, and an empty table gives an empty table.
    """
    found = label_languages(_whole_rows(docs, "doc_id", "text", "lang"), fold("doc_id", 5) != 0, ["document"])
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE))
    named = F.coalesce("document.lang", "lang_pred").alias("lang")
    return kept.select(*[named if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.

    Rows without an id stay unless they copy one that has an id, rows that repeat the
    smallest id all stay, and an empty table gives an empty table.
    """
    return near_copy_classes(_whole_rows(docs, "doc_id", "text"), keep=["document"]).where("first").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Rows are judged by their text alone, so a missing or repeated id changes nothing.
    Null texts stay, and an empty table gives an empty table.
    """
    name = F.md5("text")
    texts = docs.where("text is not null").select(name.alias("doc_id"), "text")
    found = tiled_passages(texts, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(F.col("doc_id").alias("_text")).distinct()
    return docs.join(found, name == F.col("_text"), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets within the texts. All rows stay, those with null text unchanged."""
    return mask_secrets(docs, work_path(spark, "secret-ledger")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with its best segmentations; null text counts as empty."""
    return segment_texts(docs, ["doc_id", "lang", "source"], os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret masking", hide_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each result written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"stage-{at}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
