"""Continuous loading of comma-separated objects that arrive under a prefix.

A file stream with a declared schema (never inferred for streams) picks up
each new object once, as recorded in the checkpoint, and appends its rows to a
catalog table that the first micro-batch creates.  Restarting on the same
checkpoint only loads objects that arrived since.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "mode": "PERMISSIVE"}


def continuous_csv_load(spark: SparkSession, prefix: str, schema: T.StructType, table: str, checkpoint: str,
                        trigger: dict | None = None, files_per_trigger: int = 100):
    """Start the stream from ``prefix`` into ``table``; the default trigger runs once a minute."""
    trigger = trigger or {"processingTime": "1 minute"}
    stream = (spark.readStream.schema(schema).options(**CSV_OPTIONS)
              .option("maxFilesPerTrigger", files_per_trigger).csv(prefix))
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).toTable(table)
