"""Readers for the Parquet tables a job works on.

A table folder holds one ``<name>.parquet`` per table.  Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def table_stream(spark: SparkSession, root: str, name: str, schema, batch_bytes: int = 1 << 30) -> DataFrame:
    """One table of a table folder as a stream, in micro-batches of about ``batch_bytes``.

    The path is a glob, since only a glob matches a table kept as one file as
    well as one kept as a folder of part files.
    """
    path = table_path(root, name)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{path[:-1]}[{path[-1]}]")


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, root).orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def read_existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A Parquet folder written by an earlier run, or None if there is none yet; a failed read stays an error."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
        return None
    return spark.read.schema(schema).parquet(path)


def preview(spark: SparkSession, path: str, num_rows: int = 5) -> DataFrame:
    """First rows of a Parquet file or folder, as a quick look at its contents."""
    return spark.read.parquet(path).limit(num_rows)
