"""A batch that was stopped before or after its data was written is added once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracemask import session
from tracemask.plans import checkin_store
from tracemask.session import work_path
from tracemask.sources import merge


def test_stop_between_data_and_marker(spark):
    path = work_path(spark, "table")
    rows = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert merge.read_published(spark, path, "id bigint").count() == 0
    merge.write_batch(rows, path, "a")
    assert merge.read_published(spark, path, "id bigint").count() == 0
    merge.publish(rows, path, "a")
    merge.publish(rows, path, "a")
    merge.publish(rows.where("id = 2"), path, "b")
    assert sorted(r["id"] for r in merge.read_published(spark, path, "id bigint").collect()) == [1, 2, 2]


def test_stop_while_writing(spark):
    path = work_path(spark, "table")
    failing = spark.range(4).selectExpr("if(id = 3, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        merge.publish(failing, path, "a")
    merge.publish(spark.range(4), path, "a")
    assert merge.read_published(spark, path, "id bigint").count() == 4


def test_no_task_holds_a_whole_batch_of_checkins(spark, monkeypatch, tmp_path):
    # Made-up check-ins of one month; every second one is delivered twice.
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    monkeypatch.setattr(checkin_store, "work_path", lambda spark, name: f"{tmp_path}/{name}")
    visits = spark.range(1000).selectExpr(
        "id AS visit_id", "id % 7 AS user_id", "id % 5 AS poi_id", "timestamp_seconds(id * 60) AS ts",
        "timestamp_seconds(id * 60 + 5) AS received_ts", "'web' AS source", "double(id) AS accuracy_m")
    path = work_path(spark, "visits")
    checkin_store.run_batches(spark, visits.union(visits.where("visit_id % 2 = 0")).coalesce(1), F.lit("2026-01"), path)
    assert len(list(tmp_path.glob("arrived-checkins/_batch=*/*.parquet"))) >= 20
    table = checkin_store.read_visits(spark, path)
    assert table.exceptAll(visits).isEmpty() and table.count() == 1000
    assert table.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 100
