"""Streams read a table kept as a folder of part files as they read one kept in a single file."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from quarry.streaming import demand, events

rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)


def in_parts(spark, data_dir, folder, *tables):
    """A table folder whose tables are folders of three part files each."""
    for name in tables:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_notification_lookup_of_a_table_in_parts(spark, data_dir, tmp_path):
    root = in_parts(spark, data_dir, tmp_path, "bucket_notifications", "object_listing")
    found = rows(events.bucket_event_object_lookup_job(spark, root))
    assert found and found == rows(events.bucket_event_object_lookup_job(spark, f"{data_dir}/sf0.001"))


def test_notifications_in_several_batches_count_once(spark, tmp_path):
    body = lambda space: f'{{"Records":{space}[{{"eventName":"put","eventTime":"t","s3":{{"bucket":{{"name":"b"}},"object":{{"key":"a"}}}}}}]}}'
    current = spark.createDataFrame([("b", "a", 5, "e", "text")], "bucket string, object_name string, size long, etag string, content_type string")
    batch = lambda *bodies: spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    name = f"lookups_{uuid4().hex}"
    apply = lambda b, seen="seen": events.apply_notifications(spark, b, f"{name}_{seen}", name, str(tmp_path / "bad"), current)
    for b in (batch(body("")), batch(body(""), body(" ")), batch(body(" "))):
        apply(b)
    apply(batch(body(""), body(" ")), "seen_after_a_failure")  # lookups were stored, but the bodies not yet marked
    assert [(r.object_key, r.size) for r in spark.table(name).collect()] == [("a", 5)] * 2


def test_file_events_of_a_table_in_parts(spark, data_dir, tmp_path):
    found = rows(events.file_event_latest_job(spark, in_parts(spark, data_dir, tmp_path, "file_events")))
    assert found and found == rows(events.file_event_latest_job(spark, f"{data_dir}/sf0.001"))


def test_hourly_demand_of_records_in_parts(spark, data_dir, tmp_path):
    counts = lambda root: rows(demand.taxi_zone_hourly_demand_job(spark, root).select("zone", "hour", "trips"))
    found = counts(in_parts(spark, data_dir, tmp_path, "trip_records"))
    assert found and found == counts(f"{data_dir}/sf0.001")
