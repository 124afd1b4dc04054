"""Webhook event streams: an upload-notice log with a latest-payload cache per
file name, and bucket notifications resolved to the objects they name.

Both run as Structured Streaming queries whose micro-batches are written by
``foreachBatch``.  Every write is replay-safe: the event log only appends
deliveries it does not hold yet, and the cache rows of the file names a batch
touches are recomputed from the log, so re-running a batch after a failure
gives the same tables.  No per-key state lives inside the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.objects import current_objects
from quarry.session import work_path
from quarry.sources.tables import Tables, table_stream

FILE_EVENT_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("file_size", T.StringType()),
        T.StructField("bucket_name", T.StringType()),
    ])),
])


def latest_per_name(log: DataFrame) -> DataFrame:
    """Cache rows: per file name, the latest delivery by (received_at, delivery_id) and the delivery count."""
    named = log.filter(F.col("data").isNotNull() & F.col("data.file_name").isNotNull())
    order = F.struct("received_at", "delivery_id")
    latest = F.max_by(F.struct("event_type", "data.file_size", "data.bucket_name", "received_at", "delivery_id"),
                      order)
    return named.groupBy(F.col("data.file_name").alias("file_name")).agg(
        latest.alias("l"), F.count_distinct("delivery_id").alias("deliveries")
    ).select("file_name", "l.event_type", "l.file_size", "l.bucket_name", "l.received_at", "l.delivery_id",
             "deliveries")


def _table_or_none(spark, name):
    return spark.table(name) if spark.catalog.tableExists(name) else None


def apply_file_events(spark: SparkSession, batch: DataFrame, log_table: str, cache_table: str) -> None:
    """Append new deliveries to the log, then recompute the cache rows of the names they touch."""
    fresh = batch.dropDuplicates(["delivery_id"])
    log = _table_or_none(spark, log_table)
    if log is not None:
        fresh = fresh.join(log.select("delivery_id"), "delivery_id", "left_anti")
    fresh = fresh.select(*FILE_EVENT_SCHEMA.names).checkpoint(eager=True)
    if log is None:
        fresh.write.saveAsTable(log_table)
    else:
        fresh.write.mode("append").insertInto(log_table)
    touched = batch.filter(F.col("data.file_name").isNotNull()).select(
        F.col("data.file_name").alias("file_name")).distinct()
    log = spark.table(log_table)
    recomputed = latest_per_name(
        log.join(touched, F.col("data.file_name") == F.col("file_name"), "left_semi"))
    cache = _table_or_none(spark, cache_table)
    if cache is not None:
        kept = cache.join(touched, "file_name", "left_anti")
        recomputed = kept.unionByName(recomputed)
    recomputed.checkpoint(eager=True).write.mode("overwrite").saveAsTable(cache_table)


def file_event_latest_job(spark, root):
    suffix = work_path(spark, "e").rsplit("/", 1)[-1]
    log_table, cache_table = f"file_event_log_{suffix}", f"file_event_cache_{suffix}"
    stream = table_stream(spark, root, "file_events", FILE_EVENT_SCHEMA)
    q = (stream.writeStream.option("checkpointLocation", work_path(spark, "file_events", "checkpoint"))
         .foreachBatch(lambda df, _id: apply_file_events(spark, df, log_table, cache_table))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.table(cache_table)


FILE_EVENT_LATEST_SQL = """
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM file_events),
n AS (SELECT * FROM d WHERE data IS NOT NULL AND data.file_name IS NOT NULL)
SELECT data.file_name AS file_name,
       arg_max(event_type, (received_at, delivery_id)) AS event_type,
       arg_max(data.file_size, (received_at, delivery_id)) AS file_size,
       arg_max(data.bucket_name, (received_at, delivery_id)) AS bucket_name,
       max(received_at) AS received_at,
       arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id,
       count(DISTINCT delivery_id) AS deliveries
FROM n GROUP BY 1
"""


# --------------------------------------------------------------------------- bucket notifications

NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
BODY_SCHEMA = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([
                T.StructField("key", T.StringType()), T.StructField("size", T.LongType()),
                T.StructField("eTag", T.StringType()), T.StructField("sequencer", T.StringType()),
            ])),
        ])),
    ]))),
])


def notification_records(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine): one row per element of Records, with its body's hash and the object key URL-decoded."""
    parsed = bodies.withColumn("j", F.from_json("body", BODY_SCHEMA)).withColumn(
        "valid", F.expr("schema_of_variant(try_parse_json(body))").startswith("OBJECT"))
    ok = F.col("valid") & F.col("j.Records").isNotNull()
    bad = parsed.filter(~F.coalesce(ok, F.lit(False))).select("received_at", "body")
    recs = parsed.filter(F.coalesce(ok, F.lit(False))).select("body_hash", F.explode("j.Records").alias("r")).select(
        "body_hash", F.col("r.s3.bucket.name").alias("bucket"),
        F.try_url_decode(F.col("r.s3.object.key")).alias("object_key"),
        F.col("r.eventName").alias("event_name"),
        F.col("r.eventTime").alias("event_time"),
    )
    return recs, bad


def lookup_objects(records: DataFrame, current: DataFrame) -> DataFrame:
    """Each record with the current listing entry of the object it names (found, size, etag, type)."""
    objs = current.select(F.col("bucket").alias("o_bucket"), "object_name", "size", "etag", "content_type")
    return records.join(
        objs, (F.col("bucket") == F.col("o_bucket")) & (F.col("object_key") == F.col("object_name")), "left"
    ).select(*records.columns, F.col("object_name").isNotNull().alias("found"),
             "size", "etag", "content_type")


def apply_notifications(spark: SparkSession, batch: DataFrame, seen_table: str, out_table: str,
                        quarantine: str, current: DataFrame) -> None:
    """Process bodies not seen before (exact repeats count once) and append their lookups.

    Lookups keep the hash of their body: a batch that failed before its bodies
    were marked as seen adds nothing when it is repeated.
    """
    bodies = batch.dropDuplicates(["body"]).withColumn("body_hash", F.sha2("body", 256))
    seen = _table_or_none(spark, seen_table)
    if seen is not None:
        bodies = bodies.join(seen, "body_hash", "left_anti")
    bodies = bodies.checkpoint(eager=True)
    recs, bad = notification_records(bodies)
    bad.write.mode("append").parquet(quarantine)
    rows = lookup_objects(recs, current)
    if spark.catalog.tableExists(out_table):
        rows = rows.join(spark.table(out_table).select("body_hash"), "body_hash", "left_anti").select(*rows.columns)
        rows.write.mode("append").insertInto(out_table)
    else:
        rows.write.saveAsTable(out_table)
    hashes = bodies.select("body_hash")
    if seen is None:
        hashes.write.saveAsTable(seen_table)
    else:
        hashes.write.mode("append").insertInto(seen_table)


def bucket_event_object_lookup_job(spark, root):
    suffix = work_path(spark, "n").rsplit("/", 1)[-1]
    seen_table, out_table = f"notification_seen_{suffix}", f"notification_lookup_{suffix}"
    current = current_objects(Tables(spark, root).object_listing)
    stream = table_stream(spark, root, "bucket_notifications", NOTIFICATION_SCHEMA)
    quarantine = work_path(spark, "notifications", "quarantine")
    q = (stream.writeStream.option("checkpointLocation", work_path(spark, "notifications", "checkpoint"))
         .foreachBatch(lambda df, _id: apply_notifications(spark, df, seen_table, out_table, quarantine, current))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.table(out_table).drop("body_hash")


BUCKET_EVENT_OBJECT_LOOKUP_SQL = """
WITH b AS (SELECT DISTINCT body FROM bucket_notifications WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
           AND json_type(body::JSON, '$.Records') = 'ARRAY'),
r AS (SELECT unnest(from_json(json_extract(body::JSON, '$.Records'),
        '[{"eventTime":"VARCHAR","eventName":"VARCHAR","s3":{"bucket":{"name":"VARCHAR"},"object":{"key":"VARCHAR"}}}]')) AS r
      FROM b),
c AS (SELECT DISTINCT ON (bucket, object_name, version_id) * FROM object_listing
      WHERE is_latest AND NOT is_dir AND NOT is_delete_marker),
k AS (SELECT r.s3.bucket.name AS bucket, url_decode(replace(r.s3.object.key, '+', ' ')) AS object_key,
             r.eventName AS event_name, r.eventTime AS event_time FROM r)
SELECT k.bucket, k.object_key, k.event_name, k.event_time, c.object_name IS NOT NULL AS found,
       c.size, c.etag, c.content_type
FROM k LEFT JOIN c ON k.bucket = c.bucket AND k.object_key = c.object_name
"""
