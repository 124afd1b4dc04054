"""Object-store style sinks.

Two shapes are offered:

* an **object table**: a Parquet table of ``(object_name, body, metadata)``
  rows, the scalable way to keep millions of small texts (one file per object
  is an anti-pattern at scale), and
* **one object per row**, written from the executors with a filesystem chosen
  from the destination URI (local paths, ``s3://``, HDFS, ...), returning a
  manifest DataFrame of what was written.  Only rows flow through the tasks;
  nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])


def write_object_table(df: DataFrame, path: str, name_col: str = "object_name", body_col: str = "body",
                       metadata_col: str | None = None, mode: str = "append") -> None:
    """Store rows as objects of an object table: one row per object name."""
    cols = [F.col(name_col).alias("object_name"), F.col(body_col).alias("body")]
    if metadata_col:
        cols.append(F.col(metadata_col).alias("metadata"))
    df.select(*cols).write.mode(mode).parquet(path)


def read_object_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _filesystem(base: str):
    from pyarrow import fs

    if "://" not in base:
        return fs.LocalFileSystem(), base
    return fs.FileSystem.from_uri(base)


def write_objects(df: DataFrame, base: str, key_col: str, body_col: str,
                  metadata_cols: tuple[str, ...] = (), id_cols: tuple[str, ...] = ()) -> DataFrame:
    """Write each row's body (text or bytes) as its own object ``base/<key>`` from the executors.

    Returns a manifest with ``id_cols``, ``object_key``, ``bytes`` and the
    metadata map.  Writing is idempotent: a rerun overwrites the same keys.
    """
    schema = T.StructType([df.schema[c] for c in id_cols] + list(MANIFEST_SCHEMA.fields))
    cols = list(id_cols) + [key_col, body_col] + list(metadata_cols)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(base)
        made = set()
        for pdf in batches:
            out = {c: [] for c in schema.names}
            for row in pdf.itertuples(index=False):
                rec = dict(zip(cols, row))
                key, body = rec[key_col], rec[body_col]
                data = body.encode("utf-8") if isinstance(body, str) else bytes(body)
                path = f"{root.rstrip('/')}/{key}"
                parent = path.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                with filesystem.open_output_stream(path) as fh:
                    fh.write(data)
                for c in id_cols:
                    out[c].append(rec[c])
                out["object_key"].append(key)
                out["bytes"].append(len(data))
                out["metadata"].append({m: (None if rec[m] is None else str(rec[m])) for m in metadata_cols})
            yield pd.DataFrame(out, columns=schema.names)

    return df.select(*cols).mapInPandas(write, schema)
