"""Reports over bucket listings: current objects, dataset keys, inventories and
lifecycle decisions.

A listing has one row per object version.  The current objects are the latest
versions that are neither folders nor delete markers; repeated listing rows
(same bucket, name and version) count once.  Everything is a filter, a
projection or a keyed de-duplication, so it scales with the listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import work_path
from quarry.sources.tables import Tables

VERSION_KEY = ["bucket", "object_name", "version_id"]


def current_objects(listing: DataFrame) -> DataFrame:
    """Latest, real (not folder, not delete marker) object versions, each listed once."""
    return listing.filter(
        F.col("is_latest") & ~F.col("is_dir") & ~F.col("is_delete_marker")
    ).dropDuplicates(VERSION_KEY)


CURRENT_SQL = """SELECT DISTINCT ON (bucket, object_name, version_id) * FROM object_listing
  WHERE is_latest AND NOT is_dir AND NOT is_delete_marker"""


# --------------------------------------------------------------------------- digit_key_split

def digit_key_split(listing: DataFrame, bucket: str = "mnist", smoke_test_count: int = 0
                    ) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): split from the first key segment, integer label from the second.

    ``smoke_test_count`` > 0 keeps only the first n keys of each split in
    code-point order (a ranked filter Spark limits per task).
    """
    parts = F.split(F.col("object_name"), "/")
    keyed = current_objects(listing.filter(F.col("bucket") == bucket)).select(
        "object_name", F.get(parts, 0).alias("split"), F.get(parts, 1).alias("label_text"))
    keyed = keyed.withColumn("label", F.col("label_text").try_cast("int"))
    good = keyed.filter(F.col("label").isNotNull())
    bad = keyed.filter(F.col("label").isNull()).withColumn("reason", F.lit("label is not an integer"))
    if smoke_test_count > 0:
        w = Window.partitionBy("split").orderBy(F.col("object_name").cast("binary"))
        good = good.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= smoke_test_count)
    return good.select("object_name", "split", "label"), bad.select("object_name", "label_text", "reason")


DIGIT_KEY_SPLIT_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT object_name, split_part(object_name, '/', 1) AS split,
       TRY_CAST(split_part(object_name, '/', 2) AS INTEGER) AS label
FROM c WHERE bucket = 'mnist' AND TRY_CAST(split_part(object_name, '/', 2) AS INTEGER) IS NOT NULL
"""


# --------------------------------------------------------------------------- prefix_object_scan

def prefix_object_scan(listing: DataFrame, bucket: str = "mnist", prefix: str = "train/",
                       suffix: str = ".jpeg") -> DataFrame:
    """Current objects of one bucket under a prefix (and with a suffix, when given)."""
    rows = listing.filter((F.col("bucket") == bucket) & F.col("object_name").startswith(prefix))
    if suffix:
        rows = rows.filter(F.col("object_name").endswith(suffix))
    return current_objects(rows).select("object_name", "size", "last_modified")


PREFIX_OBJECT_SCAN_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT object_name, size, last_modified FROM c
WHERE bucket = 'mnist' AND starts_with(object_name, 'train/') AND ends_with(object_name, '.jpeg')
"""


# --------------------------------------------------------------------------- object_inventory_report

INVENTORY_COLUMNS = ["bucket", "object_name", "content_type", "etag", "is_dir", "last_modified", "metadata",
                     "owner_id", "owner_name", "size", "storage_class", "tags", "version_id"]


def object_inventory(listing: DataFrame) -> DataFrame:
    """Verbose inventory of current objects, without each bucket's own inventory file."""
    rows = current_objects(listing).filter(
        F.col("object_name") != F.concat(F.col("bucket"), F.lit("-inventory.json")))
    return rows.select(*INVENTORY_COLUMNS)


def write_inventory(inventory: DataFrame, path: str) -> None:
    """One JSON inventory document per bucket, under ``path/bucket=<name>/``."""
    inventory.repartition("bucket").write.mode("overwrite").partitionBy("bucket").json(path)


OBJECT_INVENTORY_REPORT_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT {", ".join(INVENTORY_COLUMNS)} FROM c WHERE object_name <> bucket || '-inventory.json'
"""


# --------------------------------------------------------------------------- lifecycle_action_report

def lifecycle_action_report(listing: DataFrame, as_of: str = "2026-01-01 00:00:00", transition_days: int = 30,
                            tier: str = "GLACIER", expire_days: int = 365) -> DataFrame:
    """Keep / transition / expire / retain decision per current object; nothing is changed."""
    as_of_ts = dt.datetime.fromisoformat(as_of)
    micros = F.unix_micros(F.col("last_modified").cast("timestamp"))
    age = F.floor((F.unix_micros(F.lit(as_of_ts).cast("timestamp")) - micros) / F.lit(86_400_000_000)).cast("int")
    held = (F.coalesce(F.col("legal_hold"), F.lit(False))
            | F.coalesce(F.col("retain_until") > F.lit(as_of_ts), F.lit(False)))
    rows = current_objects(listing).select(
        "bucket", "object_name", "storage_class", age.alias("age_days"), held.alias("held"))
    old = F.col("age_days") >= expire_days
    action = (
        F.when(old & ~F.col("held"), "expire")
        .when(old & F.col("held"), "retain")
        .when((F.col("age_days") >= transition_days)
              & ~F.coalesce(F.col("storage_class") == tier, F.lit(False)), "transition")
        .otherwise("keep")
    )
    return rows.withColumn("action", action)


LIFECYCLE_ACTION_REPORT_SQL = f"""
WITH c AS ({CURRENT_SQL}),
a AS (
  SELECT bucket, object_name, storage_class,
         CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(last_modified)) / 86400000000) AS INTEGER) AS age_days,
         coalesce(legal_hold, false) OR coalesce(retain_until > TIMESTAMP '2026-01-01 00:00:00', false) AS held
  FROM c)
SELECT *, CASE WHEN age_days >= 365 AND NOT held THEN 'expire'
               WHEN age_days >= 365 AND held THEN 'retain'
               WHEN age_days >= 30 AND NOT coalesce(storage_class = 'GLACIER', false) THEN 'transition'
               ELSE 'keep' END AS action
FROM a
"""


# --------------------------------------------------------------------------- jobs

def digit_key_split_job(spark, root):
    good, bad = digit_key_split(Tables(spark, root).object_listing)
    bad.write.mode("overwrite").parquet(work_path(spark, "digit_key_split", "quarantine"))
    return good


def prefix_object_scan_job(spark, root):
    return prefix_object_scan(Tables(spark, root).object_listing)


def object_inventory_report_job(spark, root):
    inv = object_inventory(Tables(spark, root).object_listing)
    path = work_path(spark, "object_inventory")
    write_inventory(inv, path)
    return inv


def lifecycle_action_report_job(spark, root):
    return lifecycle_action_report(Tables(spark, root).object_listing)


# --------------------------------------------------------------------------- bucket_storage_history

def bucket_storage_history(listing: DataFrame) -> DataFrame:
    """Objects and bytes of each bucket at every month's end, current versions apart from older ones.

    An object's last version of a month is its current one until the next month
    in which it changes.  Each such span adds its size at its start and takes it
    off at its end, so months are running sums over a small table of changes and
    no version is repeated for every month it lasts.
    """
    month = F.date_trunc("month", "last_modified").cast("date").alias("month")
    versions = listing.where("not is_dir").dropDuplicates(VERSION_KEY).select(
        "bucket", "object_name", month, "last_modified", "version_id", F.coalesce("size", F.lit(0)).alias("size"), "is_delete_marker")
    last = versions.groupBy("bucket", "object_name", "month").agg(F.max_by(
        F.struct("is_delete_marker", "size"), F.struct("last_modified", "version_id")).alias("v"), F.sum("size").alias("stored"))
    before = F.lag("v").over(Window.partitionBy("bucket", "object_name").orderBy("month"))  # one row per month at most
    there = lambda v: F.coalesce((~v["is_delete_marker"]).cast("int"), F.lit(0))
    held = lambda v: F.when(there(v) == 1, v["size"]).otherwise(0)
    changes = last.withColumn("before", before).select(
        "bucket", "month", (there(F.col("v")) - there(F.col("before"))).alias("objects"), (held(F.col("v")) - held(F.col("before"))).alias("current"), "stored")
    changes = changes.groupBy("bucket", "month").agg(*[F.sum(c).alias(c) for c in ("objects", "current", "stored")])
    end = changes.agg(F.max("month").alias("end"))
    months = changes.groupBy("bucket").agg(F.min("month").alias("start")).join(F.broadcast(end)).select(
        "bucket", F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("month"))
    so_far = Window.partitionBy("bucket").orderBy("month")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return months.join(changes, ["bucket", "month"], "left").select(
        "bucket", "month", total("objects").alias("objects"), total("current").alias("current_bytes"), (total("stored") - total("current")).alias("older_bytes"))


def bucket_storage_history_job(spark, root):
    return bucket_storage_history(Tables(spark, root).object_listing)


BUCKET_STORAGE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (bucket, object_name, version_id) * FROM object_listing WHERE NOT is_dir),
m AS (SELECT bucket, unnest(generate_series(date_trunc('month', min(last_modified)), (SELECT date_trunc('month', max(last_modified)) FROM v), INTERVAL 1 MONTH))::DATE AS month
      FROM v GROUP BY bucket),
r AS (SELECT m.bucket, month, coalesce(size, 0) AS size, is_delete_marker,
        row_number() OVER (PARTITION BY m.bucket, month, object_name ORDER BY last_modified DESC, version_id DESC NULLS LAST) = 1 AS latest
      FROM m JOIN v ON v.bucket = m.bucket AND last_modified < month + INTERVAL 1 MONTH)
SELECT bucket, month, count(*) FILTER (latest AND NOT is_delete_marker) AS objects,
       CAST(coalesce(sum(size) FILTER (latest AND NOT is_delete_marker), 0) AS BIGINT) AS current_bytes,
       CAST(coalesce(sum(size) FILTER (NOT latest OR is_delete_marker), 0) AS BIGINT) AS older_bytes
FROM r GROUP BY 1, 2
"""
