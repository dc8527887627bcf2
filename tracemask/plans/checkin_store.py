"""Incrementally maintained check-in tables.

Two tables are kept current as check-ins arrive in named batches:

* **visits** holds every delivered check-in with the UTC day of its ``ts``;
  reading it keeps the last delivery of each ``visit_id``.
* **days** holds trajectories by ``(user_id, day)``. A batch rebuilds exactly
  those its check-ins fall on, from all visits received so far, so late rows
  rebuild their past day; reading it keeps the last build of each.

Batches are published one by one (see :mod:`tracemask.sources.merge`), so a
restarted run goes on with the first unfinished one. Their names must sort in
the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.plans.trajectories import collect_ordered, utc_date
from tracemask.session import spread, work_path
from tracemask.sources.merge import is_published, publish, read_published

VISITS = ("visit_id bigint, user_id bigint, poi_id bigint, ts timestamp, received_ts timestamp, "
          "source string, accuracy_m double")
CHECKIN_COLUMNS = [column.split()[0] for column in VISITS.split(", ")]
DAYS = "user_id bigint, day date, items array<string>, n_visits int"


def merge_visits(batch: DataFrame, visits_path: str, name: str) -> None:
    """Add a batch of check-ins to the visits table."""
    publish(batch.select(*CHECKIN_COLUMNS, utc_date(batch, "ts").alias("day")), visits_path, name)


def apply_checkin_batch(batch: DataFrame, visits_path: str, days_path: str, name: str) -> None:
    """Add a batch of check-ins and rebuild the trajectories it touches."""
    spark = batch.sparkSession
    merge_visits(batch, visits_path, name)
    touched = batch.select("user_id", utc_date(batch, "ts").alias("day")).distinct()
    # One value per calendar day: lets the scan skip files of other days.
    days = [r["day"] for r in touched.select("day").distinct().collect()]
    received = read_published(spark, visits_path, f"{VISITS}, day date")
    visits = received.where(F.col("day").isin(days) & F.col("poi_id").isNotNull())
    visits = (visits.join(touched, ["user_id", "day"], "left_semi")
              .select("user_id", "day", "ts", "visit_id", F.concat(F.lit("x"), F.col("poi_id").cast("string")).alias("item")))
    visits = spread(visits, received.count(), "user_id", "day")
    rebuilt = collect_ordered(visits, ["user_id", "day"], ["ts", "visit_id"], drop_copies=True)
    publish(rebuilt.select("user_id", "day", "items", F.size("items").alias("n_visits"), F.lit(name).alias("batch")), days_path, name)


def _latest(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    rest = [c for c in columns if c not in keys]
    return (spread(df, df.count(), *keys).groupBy(*keys).agg(F.max_by(F.struct(*rest), F.coalesce(order, F.lit(0).cast(df.schema[order].dataType))).alias("_row"))
            .select(*keys, "_row.*").select(*columns))


def read_days(spark: SparkSession, days_path: str) -> DataFrame:
    """The days table: ``user_id, day, items, n_visits``."""
    built = read_published(spark, days_path, f"{DAYS}, batch string")
    return _latest(built, ["user_id", "day"], "batch", ["user_id", "day", "items", "n_visits"])


def read_visits(spark: SparkSession, visits_path: str) -> DataFrame:
    """The visits table with the check-in columns, one row per ``visit_id``."""
    return _latest(read_published(spark, visits_path, VISITS), ["visit_id"], "received_ts", CHECKIN_COLUMNS)


def run_batches(spark: SparkSession, checkins: DataFrame, batch_of: Column, visits_path: str,
                days_path: str | None = None) -> None:
    """Process check-ins in batches, in batch order, skipping finished ones.

    ``batch_of`` gives a check-in's batch; its text must sort by arrival. With
    ``days_path=None`` only the visits table is maintained.
    """
    arrived = work_path(spark, "arrived-checkins")
    labelled = checkins.withColumn("_batch", F.coalesce(batch_of.cast("string"), F.lit("0")))
    # Dealt out by visit, since a whole batch may be too much for one task.
    spread(labelled, checkins.count(), "visit_id").write.partitionBy("_batch").parquet(arrived)
    labels = sorted(r[0] for r in labelled.select("_batch").distinct().collect())
    for label in labels:
        if is_published(spark, days_path or visits_path, label):
            continue
        batch = spark.read.schema(checkins.schema).parquet(f"{arrived}/_batch={label}")
        if days_path is None:
            merge_visits(batch, visits_path, label)
        else:
            apply_checkin_batch(batch, visits_path, days_path, label)
