"""Table upkeep: stored views, idempotent warehouse loads, version history,
schema evolution, backups with checksums and small-file compaction.

Tables live in the session catalog or as Parquet folders under a location the
caller names.  Every step is a Spark write or a catalog statement; rows never
pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import work_path
from quarry.sources.tables import Tables, table_path

# --------------------------------------------------------------------------- revenue_by_region_view

REVENUE_BY_REGION_VIEW = """
SELECT r.r_name AS region, sum(o.o_totalprice) AS total_revenue, count(*) AS order_count
FROM {orders} o
JOIN {customer} c ON o.o_custkey = c.c_custkey
JOIN {nation} n ON c.c_nationkey = n.n_nationkey
JOIN {region} r ON n.n_regionkey = r.r_regionkey
GROUP BY r.r_name
ORDER BY total_revenue DESC, region ASC
"""


def create_revenue_by_region_view(spark: SparkSession, root: str, name: str = "revenue_by_region") -> DataFrame:
    """Store revenue and order count per region as a named view over the table folder; reads see new orders."""
    sources = {t: f"parquet.`{table_path(root, t)}`" for t in ("orders", "customer", "nation", "region")}
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {REVENUE_BY_REGION_VIEW.format(**sources)}")
    return spark.table(name)


REVENUE_BY_REGION_VIEW_SQL = REVENUE_BY_REGION_VIEW.format(
    orders="orders", customer="customer", nation="nation", region="region")


def revenue_by_region_view_job(spark, root):
    return create_revenue_by_region_view(spark, root)


# --------------------------------------------------------------------------- table_backup_restore

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def table_checksum(df: DataFrame) -> DataFrame:
    """(row_count, checksum): an order-independent digest of full row contents.

    Each row is written as JSON with its nulls spelt out, so that a value that
    moves to another column or place counts, and hashed to 64 bits; the digest is the row count together with the sum
    of the hashes and the sum of a second, differently seeded hash, which
    multisets of equal rows share and a changed value alters.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {
        "ignoreNullFields": "false", "timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS})
    h1 = F.xxhash64(row).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(7), row).cast("decimal(38,0)")
    return df.agg(
        F.count("*").alias("row_count"),
        F.concat_ws(":", F.coalesce(F.sum(h1), F.lit(0)).cast("string"),
                    F.coalesce(F.sum(h2), F.lit(0)).cast("string")).alias("checksum"),
    )


def backup_tables(spark: SparkSession, tables: dict[str, DataFrame], location: str, backup_id: str) -> DataFrame:
    """Copy the tables under ``location/backup_id/<table>`` and write a manifest beside them."""
    base = f"{location.rstrip('/')}/{backup_id}"
    manifests = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        copy = spark.read.parquet(f"{base}/{name}")
        manifests.append(table_checksum(copy).select(F.lit(name).alias("table_name"), "*"))
    manifest = manifests[0]
    for m in manifests[1:]:
        manifest = manifest.unionByName(m)
    manifest.write.mode("overwrite").json(f"{base}/_manifest")
    return spark.read.schema("table_name string, row_count bigint, checksum string").json(f"{base}/_manifest")


def restore_tables(spark: SparkSession, location: str, backup_id: str, target: str) -> DataFrame:
    """Restore every table of a backup into ``target/<table>`` and return the manifest recomputed there."""
    base = f"{location.rstrip('/')}/{backup_id}"
    manifest = spark.read.schema("table_name string, row_count bigint, checksum string").json(f"{base}/_manifest")
    names = [r.table_name for r in manifest.select("table_name").collect()]
    out = []
    for name in names:
        spark.read.parquet(f"{base}/{name}").write.mode("errorifexists").parquet(f"{target}/{name}")
        out.append(table_checksum(spark.read.parquet(f"{target}/{name}")).select(
            F.lit(name).alias("table_name"), "*"))
    result = out[0]
    for m in out[1:]:
        result = result.unionByName(m)
    return result


def table_backup_restore_job(spark, root):
    t = Tables(spark, root)
    location = work_path(spark, "backups")
    manifest = backup_tables(spark, {"documents": t.documents, "embeddings": t.embeddings}, location, "backup-1")
    restored = restore_tables(spark, location, "backup-1", work_path(spark, "restored"))
    if sorted(map(tuple, restored.collect())) != sorted(map(tuple, manifest.collect())):
        raise RuntimeError("restored tables do not match the backup manifest")
    return manifest


# --------------------------------------------------------------------------- table_snapshot_history

def append_version(df: DataFrame, path: str, version: int) -> None:
    """Append rows stamped with a new version number (a partition of the table folder)."""
    df.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)


def read_as_of(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Rows visible at ``version``: the partition filter prunes later versions from the scan."""
    return spark.read.parquet(path).filter(F.col("version") <= version).drop("version")


def version_history(spark: SparkSession, path: str, label: str | None = None) -> DataFrame:
    """Per version: rows added and the running total visible at that version."""
    table = spark.read.parquet(path)
    aggs = [F.count("*").alias("added_records")]
    if label:
        aggs.append(F.first(label).alias(label))
    per = table.groupBy("version").agg(*aggs)
    # one row per version: the history table is small
    running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total_records", F.sum("added_records").over(running))


# --------------------------------------------------------------------------- table_add_column

def add_nullable_column(spark: SparkSession, table: str, column: str, dtype: str) -> None:
    """Add a nullable column to a catalog table in place; old files are not rewritten."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {dtype})")


# --------------------------------------------------------------------------- warehouse_tables_load

WAREHOUSE_PARTITIONS = {"orders": ("o_orderdate", "o_year"), "lineitem": ("l_shipdate", "l_year")}


def trimmed(df: DataFrame) -> DataFrame:
    """Every text column with leading and trailing spaces removed; other columns unchanged."""
    return df.select(*[
        F.trim(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields])


def load_warehouse(spark: SparkSession, sources: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Create the schema and its tables if missing and fill each new table by a trimming insert-select.

    Orders and line items are partitioned by year.  A table that already
    exists is skipped, so running the load twice leaves the same contents.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    existing = {r.tableName for r in spark.sql(f"SHOW TABLES IN {database}").collect()}
    for name, df in sources.items():
        if name in existing:
            continue
        rows = trimmed(df)
        writer = rows
        if name in WAREHOUSE_PARTITIONS:
            src, part = WAREHOUSE_PARTITIONS[name]
            writer = rows.withColumn(part, F.year(src).cast("int"))
            writer.write.mode("ignore").partitionBy(part).saveAsTable(f"{database}.{name}")
        else:
            writer.write.mode("ignore").saveAsTable(f"{database}.{name}")
    tables = sorted(r.tableName for r in spark.sql(f"SHOW TABLES IN {database}").collect()
                    if r.tableName in sources)
    counts = [spark.table(f"{database}.{t}").agg(F.count("*").alias("row_count"))
              .select(F.lit(t.lower()).alias("table_name"), "row_count") for t in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


WAREHOUSE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def warehouse_tables_load_job(spark, root):
    t = Tables(spark, root)
    database = "warehouse_" + work_path(spark, "x").rsplit("/", 1)[-1]
    location = work_path(spark, "warehouse")
    sources = {name: t[name] for name in WAREHOUSE_TABLES}
    load_warehouse(spark, sources, database, location)
    return load_warehouse(spark, sources, database, location)


WAREHOUSE_TABLES_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in WAREHOUSE_TABLES)


# --------------------------------------------------------------------------- table_compaction

COMPACTION_THRESHOLD = 128 * 1024 * 1024


def partition_files(spark: SparkSession, table: str, partition_col: str) -> DataFrame:
    """(partition value, file path, file size) of every data file the table reads now."""
    return spark.table(table).select(
        F.col(partition_col).alias("part"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size")).distinct()


def compact_table(spark: SparkSession, table: str, partition_col: str, location: str,
                  threshold: int = COMPACTION_THRESHOLD) -> DataFrame:
    """Rewrite each partition with several files under ``threshold`` into fewer, larger files.

    The rows of a chosen partition are written to a new folder under
    ``location`` (about one file per ``threshold`` bytes), then the partition
    is pointed at that folder with one catalog statement, so readers switch to
    the new files at once and the old files are no longer read.  Returns the
    per-partition file counts before and after.
    """
    files = partition_files(spark, table, partition_col)
    per = files.groupBy("part").agg(
        F.count("*").alias("files_before"), F.sum("file_size").alias("bytes"),
        F.count(F.when(F.col("file_size") < threshold, 1)).alias("small"))
    chosen = per.filter("small > 1").collect()
    for row in chosen:  # one catalog statement per partition; the rows never reach the driver
        target = f"{location.rstrip('/')}/{partition_col}={'null' if row.part is None else row.part}"
        n = max(1, -(-int(row.bytes) // threshold))
        (spark.table(table).filter(F.col(partition_col).eqNullSafe(F.lit(row.part))).drop(partition_col)
         .coalesce(n).write.mode("errorifexists").parquet(target))
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition_col} = {'null' if row.part is None else repr(row.part)}) SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    after = partition_files(spark, table, partition_col).groupBy("part").agg(F.count("*").alias("files_after"))
    return per.join(after, "part", "left").select("part", "files_before", "files_after")
