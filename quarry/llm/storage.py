"""Intermediate tables in the cluster's shared work folder.

A written table cuts lineage: a lost executor costs only the tasks it was
running, never a repeat of everything before.  Shuffle files of the write are
released as soon as it ends, so the disk holds one phase of a job at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_path

#: Shuffle files go when their query ends, and texts reach Python in batches of a few MB (a longer text is one of its own).
_LEAN = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

#: Folders that this process wrote, by the DataFrame that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for queries planned inside this block."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def lean_queries(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside this block hold little disk and memory."""
    return settings(spark, _LEAN)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back."""
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    with lean_queries(spark):
        df.write.parquet(path, compression=compression)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more; other DataFrames are left alone."""
    for table in tables:
        if path := _FOLDERS.pop(table, None):
            location = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            location.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(location, True)
