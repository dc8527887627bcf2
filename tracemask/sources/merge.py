"""Tables that grow by batches and survive a stop at any moment.

Each batch is written to a new folder and then published by an empty marker
file, created last. Readers see published batches only, and nothing published
is ever changed, so a stop loses no rows: the restarted job writes its
unfinished batch again, and a batch that was published is left as it is.
Rows that replace earlier ones are resolved when reading, by batch name.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _published(spark: SparkSession, path: str) -> dict[str, str]:
    """Data folder of each published batch, by batch name."""
    fs, markers = _folder(spark, f"{path}/published")
    names = sorted(f.getPath().getName() for f in fs.listStatus(markers)) if fs.exists(markers) else []
    return {name.rpartition(".")[0]: f"{path}/batches/{name}" for name in names}


def is_published(spark: SparkSession, path: str, batch: str) -> bool:
    return batch in _published(spark, path)


def write_batch(rows: DataFrame, path: str, batch: str, partition_by: Sequence[str] = ()) -> str:
    """Write the batch's rows without publishing them; returns their name."""
    name = f"{batch}.{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{path}/batches/{name}")
    return name


def publish(rows: DataFrame, path: str, batch: str, partition_by: Sequence[str] = ()) -> None:
    """Add a batch to the table at ``path``, unless one of that name is there.
    The columns ``partition_by`` divide it into subfolders and are not read back."""
    spark = rows.sparkSession
    if not is_published(spark, path, batch):
        name = write_batch(rows, path, batch, partition_by)
        fs, marker = _folder(spark, f"{path}/published/{name}")
        fs.create(marker, False).close()


def read_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all published batches; a table without any has no rows."""
    folders = list(_published(spark, path).values())
    # Columns come from the files alone, not from the names of subfolders.
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(*folders) if folders else spark.createDataFrame([], schema)
