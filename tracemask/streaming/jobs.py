"""Structured Streaming jobs over landing folders.

Each job reads a folder where files keep arriving, runs until the files
present are processed (``availableNow``), and keeps its progress in a
checkpoint folder, so a restarted job resumes after the last committed
micro-batch:

Every job publishes each micro-batch once, under its number (see
:mod:`tracemask.sources.merge`), so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemask.functions.text import format_items, split_items
from tracemask.operators.anonymize import anonymize_by_group
from tracemask.operators.itemsets import itemset_support
from tracemask.operators.suppress import suppress_items
from tracemask.plans.checkin_store import apply_checkin_batch, merge_visits
from tracemask.sources.merge import publish, read_published
from tracemask.sources.text import LINE_SEP


def _run(writer, checkpoint_path: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def stream_itemset_support(spark: SparkSession, source_path: str, table_path: str,
                           checkpoint_path: str, m: int = 2, files_per_batch: int = 4) -> None:
    """Maintain m-itemset support over text lines arriving under
    ``source_path``: each micro-batch adds its own counts to the table at
    ``table_path``, and :func:`read_support` sums them."""
    lines = (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
             .option("lineSep", LINE_SEP).text(source_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(itemset_support(batch.select(split_items("value").alias("items")), m), table_path, _name(batch_id))

    _run(lines.writeStream.foreachBatch(write), checkpoint_path)


def read_support(spark: SparkSession, table_path: str) -> DataFrame:
    """The running support table: ``itemset, support``."""
    counts = read_published(spark, table_path, "itemset array<string>, support bigint")
    return counts.groupBy("itemset").agg(F.sum("support").alias("support"))


def stream_apply_suppressions(spark: SparkSession, source_path: str, output_path: str,
                              checkpoint_path: str, saved: DataFrame | list[str], schema: StructType,
                              files_per_batch: int = 4) -> None:
    """Remove the saved items (a list or a table with ``item``) from lines
    (``line_id, value``) as they arrive and add the cleaned lines to the table
    at ``output_path`` (see :func:`read_cleaned`)."""
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = suppress_items(batch.select("line_id", split_items("value").alias("items")), saved)
        publish(cleaned.select("line_id", format_items("items").alias("value")), output_path, _name(batch_id))

    _run(lines.writeStream.foreachBatch(write), checkpoint_path)


def read_cleaned(spark: SparkSession, output_path: str) -> DataFrame:
    """The cleaned lines so far: ``line_id, value``."""
    return read_published(spark, output_path, "line_id bigint, value string")


def stream_checkin_days(spark: SparkSession, source_path: str, visits_path: str, days_path: str,
                        checkpoint_path: str, schema: StructType, files_per_batch: int = 4) -> None:
    """Maintain per-user, per-day trajectories from check-ins arriving under
    ``source_path``; late rows rebuild their past day."""
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        apply_checkin_batch(batch, visits_path, days_path, _name(batch_id))

    _run(arriving.writeStream.foreachBatch(write), checkpoint_path)


def stream_upsert_checkins(spark: SparkSession, source_path: str, visits_path: str,
                           checkpoint_path: str, schema: StructType, files_per_batch: int = 4) -> None:
    """Upsert check-ins arriving under ``source_path`` into the visits table
    keyed by ``visit_id``."""
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_visits(batch, visits_path, _name(batch_id))

    _run(arriving.writeStream.foreachBatch(write), checkpoint_path)


def stream_anonymize_batches(spark: SparkSession, source_path: str, cleaned_path: str, picks_path: str,
                             checkpoint_path: str, m: int = 2, k: int = 5) -> None:
    """Anonymize each folder of lines (``line_id, value``) under ``source_path``
    on its own, once, when it lands.

    A folder is named ``batch=NAME`` and must appear whole, so it is written
    elsewhere and then moved there. A micro-batch takes all files that are
    new, so it never splits a folder. The cleaned lines of a folder form a
    subfolder of their own (see :func:`read_cleaned_batches`), and its picks one row,
    even if there are none (see :func:`read_batch_picks`).
    """
    lines = spark.readStream.schema("line_id bigint, value string, batch string").parquet(source_path)

    def write(arrived: DataFrame, batch_id: int) -> None:
        parsed = arrived.select("line_id", "batch", split_items("value").alias("items"))
        result = anonymize_by_group(parsed, m, k, group="batch")
        named = result.picks.groupBy(F.col("batch").alias("of")).agg(F.sort_array(F.collect_list(F.struct("step", "item", "gain"))).alias("picks"))
        lists = parsed.select("batch").distinct().join(named, F.col("batch").eqNullSafe(F.col("of")), "left")
        publish(lists.select("batch", "picks"), picks_path, _name(batch_id))
        cleaned = result.cleaned.select("line_id", "batch", format_items("items").alias("value"), F.col("batch").alias("folder"))
        publish(cleaned, cleaned_path, _name(batch_id), ["folder"])

    _run(lines.writeStream.foreachBatch(write), checkpoint_path)


def read_cleaned_batches(spark: SparkSession, cleaned_path: str) -> DataFrame:
    """The cleaned lines of all folders so far: ``line_id, batch, value``."""
    return read_published(spark, cleaned_path, "line_id bigint, batch string, value string")


def read_batch_picks(spark: SparkSession, picks_path: str) -> DataFrame:
    """One row per folder so far: ``batch, picks``, an array of ``step, item,
    gain`` in pick order, empty if nothing was picked."""
    lists = read_published(spark, picks_path, "batch string, picks array<struct<step: bigint, item: string, gain: bigint>>")
    return lists.withColumn("picks", F.coalesce("picks", F.array()))
