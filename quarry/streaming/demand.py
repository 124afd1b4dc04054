"""Hourly taxi demand per pickup zone, kept up to date from the trip topic.

Each micro-batch adds one small table of partial sums, and one of the offsets it
counted.  Both are written under the batch's number, so a repeated batch
replaces its own files, and records that an earlier batch has counted are left
out.  Partial sums of one zone and hour are added up on reading: a record counts
in its pickup hour however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.tables import read_existing, table_stream
from quarry.streaming.topic import RECORD_SCHEMA, decode

COUNTED = "partition int, offset bigint, batch bigint"
PARTIAL = "zone bigint, hour timestamp_ntz, trips bigint, revenue double, minutes double, timed bigint, batch bigint"


def _time(column: str):
    valid = F.col(column).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    return F.when(valid, F.expr(f"try_cast({column} AS timestamp_ntz)"))


def hourly_sums(trips: DataFrame) -> DataFrame:
    """Sums per pickup zone and hour; trips without a zone or a valid pickup time are left out."""
    times = trips.select(F.col("PULocationID").alias("zone"), "total_amount", _time("tpep_pickup_datetime").alias("start"), _time("tpep_dropoff_datetime").alias("end"))
    minutes = F.when(F.col("end") >= F.col("start"), F.expr("timestampdiff(SECOND, start, end)") / 60)
    return (times.where("zone IS NOT NULL AND start IS NOT NULL").withColumn("minutes", minutes)
            .groupBy("zone", F.date_trunc("hour", "start").cast("timestamp_ntz").alias("hour"))
            .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("minutes").alias("minutes"), F.count("minutes").alias("timed")))


def count_batch(records: DataFrame, batch: int, store: str) -> None:
    """Add a batch of topic records to the sums under ``store``; doing so again changes nothing."""
    spark = records.sparkSession
    records = records.dropDuplicates(["partition", "offset"])
    bounds = records.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    counted = read_existing(spark, f"{store}/counted", COUNTED)
    if counted is not None:
        near = F.lit(False)
        for b in bounds.collect():  # one range per topic partition; only files of these offsets are read
            near |= (F.col("partition") == b.partition) & F.col("offset").between(b.low, b.high)
        records = records.join(counted.where(near & (F.col("batch") != batch)), ["partition", "offset"], "left_anti")
    hourly_sums(decode(records).where("status = 'ok'")).write.mode("overwrite").parquet(f"{store}/sums/batch={batch}")
    records.select("partition", "offset").write.mode("overwrite").parquet(f"{store}/counted/batch={batch}")


def zone_hourly_demand(spark: SparkSession, store: str) -> DataFrame:
    """Current demand: trips, revenue and mean minutes per zone and hour."""
    sums = spark.read.schema(PARTIAL).parquet(f"{store}/sums")
    minutes = F.try_divide(F.sum("minutes"), F.sum("timed"))
    return sums.groupBy("zone", "hour").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), minutes.alias("mean_minutes"))


def follow_demand(records: DataFrame, store: str, checkpoint: str, trigger: dict):
    """Start the stream that keeps the sums under ``store`` up to date."""
    return (records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, number: count_batch(batch, number, store)).trigger(**trigger).start())


def taxi_zone_hourly_demand_job(spark, root):
    store, checkpoint = work_path(spark, "demand", "store"), work_path(spark, "demand", "checkpoint")
    follow_demand(table_stream(spark, root, "trip_records", RECORD_SCHEMA), store, checkpoint, {"availableNow": True}).awaitTermination()
    return zone_hourly_demand(spark, store)


TAXI_ZONE_HOURLY_DEMAND_SQL = r"""
WITH r AS (SELECT DISTINCT ON (partition, "offset") * FROM trip_records),
p AS (SELECT try_cast(decode(value[6:]) AS VARCHAR) AS j FROM r WHERE value IS NOT NULL AND octet_length(value) > 5 AND value[1:1] = '\x00'::BLOB),
o AS (SELECT j::JSON AS j FROM p WHERE json_valid(j) AND json_type(j::JSON) = 'OBJECT'),
t AS (
  SELECT try_cast(j->>'PULocationID' AS BIGINT) AS zone, try_cast(j->>'total_amount' AS DOUBLE) AS amount,
         try_strptime(j->>'tpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS a, try_strptime(j->>'tpep_dropoff_datetime', '%Y-%m-%d %H:%M:%S') AS b
  FROM o)
SELECT zone, date_trunc('hour', a) AS hour, count(*) AS trips, sum(amount) AS revenue, avg(CASE WHEN b >= a THEN epoch(b - a) / 60 END) AS mean_minutes
FROM t WHERE zone IS NOT NULL AND a IS NOT NULL GROUP BY ALL
"""
