"""Jobs over raw check-ins (``checkins``) and the POI catalog (``pois``).

Check-ins arrive in delivery order, may be delivered more than once, may be
late by days, and may lack a POI. They are turned into one trajectory per
user and UTC day, anonymized with ``m = 2`` and ``k = 5``, and reported on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemask.functions.text import format_items
from tracemask.operators.anonymize import Anonymized, anonymize_visits, visits_without
from tracemask.operators.cover import greedy_hitting_set
from tracemask.operators.inference import leaking_pairs
from tracemask.plans.checkin_store import read_days, read_visits, run_batches
from tracemask.plans.trajectories import checkin_days, checkin_visits, utc_date
from tracemask.session import saved, work_path
from tracemask.sources.tables import read_table, write_table
from tracemask.sources.text import saved_items, write_lines, write_suppressed_items

M, K = 2, 5


def _checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkins")


def _anonymized(spark: SparkSession, data_dir: str) -> Anonymized:
    visits = checkin_visits(_checkins(spark, data_dir))
    return anonymize_visits(visits, M, K, keys=["user_id", "day"], order=["ts", "visit_id"],
                            visit_id="visit_id")


def build_checkin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user, per-day trajectories in array and text form; writes them as
    a table and the text lines as a folder, and returns the table."""
    days = checkin_days(_checkins(spark, data_dir))
    out = days.select("user_id", "day", "items", F.size("items").cast("int").alias("n_visits"),
                      format_items("items").alias("line"))
    path = work_path(spark, "checkin-days")
    write_table(out, path)
    write_lines(spark.read.parquet(path), work_path(spark, "checkin-day-lines"), value="line")
    return spark.read.parquet(path)


def anonymize_checkin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize the per-user, per-day trajectories; writes the cleaned
    trajectories and the pick list."""
    result = _anonymized(spark, data_dir)
    path = work_path(spark, "cleaned-checkin-days")
    write_table(result.cleaned, path)
    write_suppressed_items(result.picks, work_path(spark, "checkin-picks"))
    return spark.read.parquet(path).select("user_id", "day", "items")


def checkin_days_hitting_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items picked, in order, for the per-user, per-day trajectories."""
    return _anonymized(spark, data_dir).picks


def _written(trajectories: DataFrame, picks: DataFrame) -> DataFrame:
    spark = picks.sparkSession
    write_suppressed_items(picks, work_path(spark, "checkin-picks"))
    return saved(trajectories, "cleaned-checkins")


def anonymize_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize whole histories, one trajectory per person: any one or two
    places of a person are places of at least 5 persons. Writes the cleaned
    trajectories and the pick list; returns ``user_id, items``."""
    result = anonymize_visits(checkin_visits(_checkins(spark, data_dir)), M, K, keys=["user_id"],
                              order=["ts", "visit_id"], visit_id="visit_id", mode="up_to_m")
    return _written(result.cleaned, result.picks)


def limit_sensitive_inference(spark: SparkSession, data_dir: str, list_name: str = "policy_sensitive_sites",
                              one_in: int = 5) -> DataFrame:
    """Delete places from whole histories until no place of a person reveals a
    sensitive one, from the list ``list_name``, with a likelihood above one in
    ``one_in``; places that reveal much and are seldom visited go first. Writes the
    cleaned trajectories and the pick list; returns ``user_id, items``."""
    visits = checkin_visits(_checkins(spark, data_dir))
    lists = read_table(spark, data_dir, "suppress_lists").where(F.col("list_name") == list_name)
    counted = saved(visits.groupBy("user_id", "item").agg(F.count_distinct("visit_id").alias("visits")), "visited-places")
    leaks = saved(leaking_pairs(counted, saved_items(lists).select("item").distinct(), one_in, ["user_id"]), "leaking-pairs")
    picks = greedy_hitting_set(leaks, costs=counted.groupBy("item").agg(F.sum("visits").alias("cost")))
    return _written(visits_without(visits, picks, keys=["user_id"], order=["ts", "visit_id"], visit_id="visit_id"), picks)


def suppressed_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suppressed POIs with catalog details and their distinct visits."""
    picks = _anonymized(spark, data_dir).picks
    pois = read_table(spark, data_dir, "pois").select("poi_id", "name", "category")
    with_id = picks.withColumn(
        "poi_id", F.when(F.col("item").rlike("^x[0-9]+$"),
                         F.expr("try_cast(substring(item, 2) AS BIGINT)")))
    visits = (_checkins(spark, data_dir).where(F.col("poi_id").isNotNull())
              .groupBy("poi_id").agg(F.count_distinct("visit_id").alias("visits")))
    return (with_id.join(pois, "poi_id", "left").join(visits, "poi_id", "left")
            .select("step", "item", "gain", "poi_id", "name", "category",
                    F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")))


def checkin_loss_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: trajectories, visits before and after suppression, and days
    left empty."""
    result = _anonymized(spark, data_dir)
    before = checkin_days(_checkins(spark, data_dir)).select("user_id", "day", F.size("items").alias("n_before"))
    after = result.cleaned.select("user_id", "day", F.size("items").alias("n_after"))
    return (before.join(after, ["user_id", "day"])
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("n_before").cast("bigint").alias("visits_before"),
                 F.sum("n_after").cast("bigint").alias("visits_after"),
                 F.sum((F.col("n_after") == 0).cast("long")).cast("bigint").alias("emptied_days")))


def checkin_problems(checkins: DataFrame, pois: DataFrame) -> DataFrame:
    """Problem reasons per visit: ``visit_id, reason`` for ``null_poi``,
    ``unknown_poi``, ``duplicate`` and ``clock_skew``. Late arrival alone is
    not a problem."""
    known = pois.select(F.col("poi_id").alias("_known")).distinct()
    flagged = (checkins.join(known, checkins["poi_id"] == known["_known"], "left")
               .select("visit_id",
                       F.col("poi_id").isNull().alias("null_poi"),
                       (F.col("poi_id").isNotNull() & F.col("_known").isNull()).alias("unknown_poi"),
                       (F.col("received_ts") < F.col("ts")).alias("clock_skew")))
    per_visit = flagged.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("null_poi").cast("int")).alias("null_poi"),
        F.max(F.col("unknown_poi").cast("int")).alias("unknown_poi"),
        F.max(F.coalesce(F.col("clock_skew"), F.lit(False)).cast("int")).alias("clock_skew"))
    reasons = F.filter(F.array(
        F.when(F.col("null_poi") == 1, F.lit("null_poi")),
        F.when(F.col("unknown_poi") == 1, F.lit("unknown_poi")),
        F.when(F.col("_n") > 1, F.lit("duplicate")),
        F.when(F.col("clock_skew") == 1, F.lit("clock_skew"))), lambda r: r.isNotNull())
    return per_visit.select("visit_id", F.explode(reasons).alias("reason"))


def validate_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine problem visits with their reasons; writes valid visits (one
    row per visit_id, repeated deliveries collapsed) and the quarantine."""
    checkins = _checkins(spark, data_dir)
    problems = checkin_problems(checkins, read_table(spark, data_dir, "pois"))
    path = work_path(spark, "checkin-quarantine")
    write_table(problems, path)
    problems = spark.read.parquet(path)
    blocking = problems.where(F.col("reason") != "duplicate").select("visit_id").distinct()
    valid = checkins.dropDuplicates(["visit_id"]).join(blocking, "visit_id", "left_anti")
    write_table(valid, work_path(spark, "valid-checkins"))
    return problems


def upsert_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the check-ins, batch by batch in arrival order, into a visits
    table keyed by ``visit_id``, and return the final table."""
    checkins = _checkins(spark, data_dir)
    visits = work_path(spark, "visits")
    run_batches(spark, checkins, F.trunc(utc_date(checkins, "received_ts"), "month"), visits)
    return read_visits(spark, visits)


def incremental_checkin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-user, per-day trajectories current as check-ins arrive in
    monthly batches of arrival date, rebuilding only the trajectories each
    batch touches."""
    checkins = _checkins(spark, data_dir)
    visits, days = work_path(spark, "visits"), work_path(spark, "days")
    run_batches(spark, checkins, F.trunc(utc_date(checkins, "received_ts"), "month"), visits, days)
    return read_days(spark, days)
