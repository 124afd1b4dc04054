"""Token ids of a corpus in ORC files.

Ids are stored as integer lists, which ORC packs by run-length encoding.  Files
follow the order of document ids, so the row index of each stripe bounds the ids
it holds, and a Bloom filter tells which groups of rows can hold a wanted one:
looking up some documents reads those groups only.  Readers get whole stripes,
many at a time from one file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import lean_queries
from quarry.llm.tokens import encoder
from quarry.session import ship_package, work_path
from quarry.sources.tables import read_table

FORMAT = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 << 20),
}
#: Texts encoded before their rows are handed on, in bytes.
BATCH_BYTES = 4 << 20


def _encode(folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, before = encoder(folder), TaskContext.get().partitionId(), 0

        def rows(doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal before
            ends = np.cumsum([0, *map(len, ids)])
            out = [pa.array(doc_ids, kind), pa.array(np.full(len(ids), shard, np.int32)), pa.array(before + ends[:-1]), pa.array(np.diff(ends)),
                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))]
            before += int(ends[-1])
            return pa.RecordBatch.from_arrays(out, names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])

        for batch in batches:
            kind, doc_ids, ids, size = batch["doc_id"].type, [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py() or ""
                doc_ids.append(doc_id.as_py())
                ids.append(np.append(encode(text), end_id).astype(np.uint32))
                size += len(text)
                if size > BATCH_BYTES:
                    yield rows(doc_ids, ids)
                    doc_ids, ids, size = [], [], 0
            if ids:
                yield rows(doc_ids, ids)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_folder: str, end_id: int = 0, partitions: int | None = None) -> None:
    """Write every text's ids, followed by ``end_id``, to ORC files in ascending order of ``doc_id``.

    A null id comes first, a null text is empty, and rows with equal ids follow
    one another in the order of the input.  Each row also has the number of its
    file (``shard``), the ids before it there (``shard_start``) and its number
    of ids.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    order = ("doc_id", "row")  # the row number lets even one repeated id spread over many tasks
    dealt = numbered.repartitionByRange(partitions, *order) if partitions else numbered.repartitionByRange(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    with lean_queries(docs.sparkSession):
        (dealt.sortWithinPartitions(*order).select("doc_id", "text")
         .mapInArrow(_encode(tokenizer_folder, end_id), f"doc_id {kind}, shard int, shard_start bigint, n_tokens bigint, ids array<int>")
         .write.options(**FORMAT).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """The stored rows; with ``doc_ids``, those documents alone, found by index and Bloom filter."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        ends = ids.offsets.to_numpy()
        data = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["shard"], batch["shard_start"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])


def token_file_index(rows: DataFrame) -> DataFrame:
    """Place, length and checksum of every document in the stream of all ids.

    ``rows`` are all rows of token files.  Returns ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    unsigned little-endian 32-bit numbers).
    """
    ship_package(rows.sparkSession)
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(_sums, f"doc_id {kind}, shard int, shard_start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per file: few enough to be added up in one task.
    files = rows.groupBy("shard").agg(F.max(F.col("shard_start") + F.col("n_tokens")).alias("length"))
    before = F.coalesce(F.sum("length").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (found.join(files.select("shard", before.alias("before")), "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids, each with end id 0, and read them back; TOKENIZER_DIR names the vocabulary's folder."""
    path = work_path(spark, "llm", "token_ids")
    write_token_files(read_table(spark, root, "documents"), path, os.environ["TOKENIZER_DIR"])
    return token_file_index(read_token_files(spark, path))
