"""Dataset export: one folder per split in Parquet, JSON Lines and CSV, read back
with a declared schema so every copy round-trips to the same rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.mlprep import seeded_split
from quarry.session import work_path
from quarry.sources.tables import Tables

FORMATS = ("parquet", "json", "csv")
#: Outer spaces stay, and null and empty text are told apart.  Null is written as ``\\N``; texts that begin with a backslash get another one.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _texts(df: DataFrame, change: Callable[[Column], Column], *but: str) -> DataFrame:
    return df.withColumns({name: change(F.col(name)) for name, kind in df.dtypes if kind == "string" and name not in but})


def export_splits(df: DataFrame, base: str, split_col: str = "split") -> dict[str, str]:
    """Write the dataset once per format, partitioned by split; returns the folder of each format."""
    paths = {}
    for fmt in FORMATS:
        path = f"{base.rstrip('/')}/{fmt}"
        rows = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c), split_col) if fmt == "csv" else df
        rows.write.mode("overwrite").partitionBy(split_col).options(**CSV_OPTIONS if fmt == "csv" else {}).format(fmt).save(path)
        paths[fmt] = path
    return paths


def read_split_copy(spark: SparkSession, path: str, fmt: str, schema, split_col: str = "split") -> DataFrame:
    """Read one exported copy back with the dataset's declared schema."""
    reader = spark.read.schema(schema)
    if fmt != "csv":
        return reader.format(fmt).load(path)
    return _texts(reader.options(**CSV_OPTIONS).csv(path), lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c), split_col)


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    joined = documents.select("doc_id", "text", "lang").join(labels.select("doc_id", "quality", "toxic"), "doc_id")
    return seeded_split(joined).select("doc_id", "text", "lang", "quality", "toxic", "split")


def dataset_split_export_job(spark, root):
    t = Tables(spark, root)
    rows = labelled_documents(t.documents, t.labels)
    paths = export_splits(rows, work_path(spark, "dataset_export"))
    schema = rows.schema
    return read_split_copy(spark, paths["parquet"], "parquet", schema).select(*schema.names)


DATASET_SPLIT_EXPORT_COLUMNS = ("doc_id", "text", "lang", "quality", "toxic", "split")
