"""An object catalogue kept up to date from bucket notifications.

For every object the catalogue remembers its last known state, removals
included, and what the listing said.  Both are maxima over time, so states can be
merged in any order, in any batches and more than once, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.tables import Tables
from quarry.streaming.events import BODY_SCHEMA

KEY = ["bucket", "object_name"]


def _state(time, listed: bool, gone, size):
    """Of equal times the listing wins, then a removal, then the largest size."""
    return F.struct(time.cast("timestamp_ntz").alias("time"), F.lit(listed).alias("listed"), gone.alias("gone"), size.cast("bigint").alias("size"))


def listing_states(listing: DataFrame) -> DataFrame:
    """What a verbose listing says of each object that is not a folder; a delete marker means it is gone."""
    state = _state(F.col("last_modified"), True, F.col("is_delete_marker"), F.col("size"))
    return listing.where("is_latest and not is_dir").select(*KEY, state.alias("latest"), state.alias("listed"))


def event_states(notifications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(states, bodies that are no JSON) of notifications about objects created or removed.

    Events without bucket, name or a readable time say nothing and are left out.
    """
    valid = F.expr("try_parse_json(body) IS NOT NULL")
    event = notifications.where(valid).select(F.explode(F.from_json("body", BODY_SCHEMA)["Records"]).alias("e"))
    time = F.expr("convert_timezone(current_timezone(), 'UTC', CAST(try_cast(e.eventTime AS timestamp) AS timestamp_ntz))")
    removed = F.col("e.eventName").startswith("s3:ObjectRemoved")
    states = (event.where(removed | F.col("e.eventName").startswith("s3:ObjectCreated"))
              .select(F.col("e.s3.bucket.name").alias("bucket"), F.try_url_decode("e.s3.object.key").alias("object_name"),
                      _state(time, False, removed, F.col("e.s3.object.size")).alias("latest")))
    states = states.where("bucket IS NOT NULL AND object_name IS NOT NULL AND latest.time IS NOT NULL")
    return states.withColumn("listed", F.lit(None).cast(states.schema["latest"].dataType)), notifications.where(~valid)


def merge_states(*states: DataFrame) -> DataFrame:
    """One state per object from any number of state tables, earlier results of this function among them."""
    rows = states[0]
    for more in states[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*KEY).agg(F.max("latest").alias("latest"), F.max("listed").alias("listed"))


def present_objects(states: DataFrame) -> DataFrame:
    """The objects that are there, and how each differs from the listing: added, updated or unchanged."""
    change = (F.when(F.col("latest.listed"), "unchanged").when(F.col("listed").isNull() | F.col("listed.gone"), "added").otherwise("updated"))
    return states.where("NOT latest.gone").select(*KEY, "latest.size", F.col("latest.time").alias("last_modified"), change.alias("change"))


def object_catalog_refresh_job(spark, root):
    """Apply all notifications to the last listing; writes the catalogue as a table and unreadable bodies to quarantine."""
    t = Tables(spark, root)
    events, unreadable = event_states(t.bucket_notifications)
    unreadable.write.parquet(work_path(spark, "catalog", "quarantine"))
    table = "object_catalog_" + work_path(spark, "t").rsplit("/", 1)[-1]
    present_objects(merge_states(listing_states(t.object_listing), events)).write.saveAsTable(table)
    return spark.table(table)


OBJECT_CATALOG_REFRESH_SQL = """
WITH l AS (
  SELECT bucket, object_name, last_modified, is_delete_marker AS gone, size FROM object_listing WHERE is_latest AND NOT is_dir
  QUALIFY row_number() OVER (PARTITION BY bucket, object_name ORDER BY last_modified DESC, is_delete_marker DESC, size DESC NULLS LAST) = 1),
r AS (
  SELECT unnest(from_json(json_extract(body::JSON, '$.Records'),
    '[{"eventTime":"VARCHAR","eventName":"VARCHAR","s3":{"bucket":{"name":"VARCHAR"},"object":{"key":"VARCHAR","size":"BIGINT"}}}]')) AS r
  FROM bucket_notifications WHERE json_valid(body) AND json_type(body::JSON, '$.Records') = 'ARRAY'),
e AS (
  SELECT r.s3.bucket.name AS bucket, url_decode(replace(r.s3.object.key, '+', ' ')) AS object_name,
         try_cast(r.eventTime AS TIMESTAMPTZ)::TIMESTAMP AS t, starts_with(r.eventName, 's3:ObjectRemoved') AS gone, r.s3.object.size AS size
  FROM r WHERE starts_with(r.eventName, 's3:ObjectRemoved') OR starts_with(r.eventName, 's3:ObjectCreated')),
f AS (
  SELECT * FROM e WHERE bucket IS NOT NULL AND object_name IS NOT NULL AND t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bucket, object_name ORDER BY t DESC, gone DESC, size DESC NULLS LAST) = 1),
j AS (
  SELECT coalesce(l.bucket, f.bucket) AS bucket, coalesce(l.object_name, f.object_name) AS object_name,
         f.t IS NOT NULL AND (l.bucket IS NULL OR f.t > l.last_modified) AS applies, l.bucket IS NULL OR l.gone AS absent,
         f.t, f.gone AS f_gone, f.size AS f_size, l.last_modified, l.gone AS l_gone, l.size AS l_size
  FROM l FULL JOIN f ON l.bucket = f.bucket AND l.object_name = f.object_name)
SELECT bucket, object_name, CASE WHEN applies THEN f_size ELSE l_size END AS size, CASE WHEN applies THEN t ELSE last_modified END AS last_modified,
       CASE WHEN NOT applies THEN 'unchanged' WHEN absent THEN 'added' ELSE 'updated' END AS change
FROM j WHERE NOT CASE WHEN applies THEN f_gone ELSE l_gone END
"""
