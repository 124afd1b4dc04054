"""Headerless delimited text dumps to Parquet.

Columns get their names and types from a given schema only when the field
count matches it; otherwise the generic ``_c0, _c1, ...`` names and text values
are kept.  A trailing delimiter on every line adds an empty last field, which
is dropped.  Output is written as ``max(1, input bytes // 128 MiB)`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_FILE_BYTES = 128 * 1024 * 1024


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    raw = spark.read.option("sep", sep).option("header", "false").option("inferSchema", "false").csv(path)
    cols = raw.columns
    if cols and raw.filter(F.col(cols[-1]).isNotNull() & (F.col(cols[-1]) != "")).isEmpty():
        cols = cols[:-1]
    if len(cols) != len(schema.fields):
        return raw.select(*cols)
    return raw.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(cols, schema.fields)])


def input_bytes(spark: SparkSession, path: str) -> int:
    files = spark.read.text(path).select("_metadata.file_path", "_metadata.file_size").distinct()
    return int(files.agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0])


def delimited_to_parquet(spark: SparkSession, path: str, out: str, schema: T.StructType, sep: str = "|") -> int:
    """Convert the dump at ``path`` to Parquet at ``out``; returns the number of output files asked for."""
    files = max(1, input_bytes(spark, path) // TARGET_FILE_BYTES)
    read_delimited(spark, path, schema, sep).repartition(files).write.mode("overwrite").parquet(out)
    return files
