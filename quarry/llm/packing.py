"""Packing documents into training sequences of fixed length.

Token pieces are packed by best-fit decreasing in many partitions at once.  A
lower bound from dual-feasible functions certifies each partition: if it equals
the number of sequences used, no packing of that partition can be better.  A
partition with a gap gives the pieces of its emptiest sequences away; those of
all partitions are dealt anew and packed again, until the gaps are closed or no
longer shrink.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.tokens import encoder
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Pieces packed together in one task: a few megabytes, and enough for gaps of a few hundredths of a percent.
PARTITION_PIECES = 100_000


def _cut(folder: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *[pa.array(x, pa.int64()) for x in (starts, lengths, sums)]],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer_folder: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of every text: its ids followed by ``end_id``, cut only if longer than ``capacity``.

    The first piece takes the remainder, all later ones are full.  A null text
    counts as empty and gives one piece with the end id alone.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer_folder, capacity, end_id), f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that items need, the best of two families of dual-feasible functions.

    A dual-feasible function changes item lengths so that every set that fits a
    bin still fits; the changed total over the capacity is then a bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    # Items longer than capacity - t fill a bin, those shorter than t vanish.
    items, total = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    long_items = items[-1] - items[capacity - t]
    middle = total[capacity - t] - total[t - 1]
    best = max(best, int((long_items - (-middle // capacity)).max(initial=0)))
    # Lengths are rounded down to k-ths of a bin; exact multiples of 1 / (k + 1) stay.
    for k in range(1, 25):
        steps, rest = np.divmod(size * (k + 1), capacity)
        worth = np.where(rest == 0, size * k, steps * capacity)
        best = max(best, -(-int(count @ worth) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of every item: longest first, each into the fullest bin that still holds it."""
    bins = np.empty(len(lengths), dtype=np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set if a bin with room r is open
    opened = 0
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[item]
        fits = some >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            one = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, one = capacity, opened
            opened += 1
        bins[item] = one
        left -= size
        if left:
            room[left].append(one)
            some |= 1 << left
    return bins


def _pack(capacity: int, last: bool):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece_id")
        lengths = pieces["length"].to_numpy()
        bins = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        gap = len(filled) - fewest_bins(lengths, capacity)
        released = np.zeros(len(filled), dtype=bool)
        if gap and not last:
            # The emptiest sequences, with several times the room that the gap could save.
            order = np.argsort(filled, kind="stable")
            released[order[:max(2, int(np.searchsorted(np.cumsum(capacity - filled[order]), 4 * gap * capacity)) + 1)]] = True
        out = pieces.assign(bin=bins).sort_values(["bin", "piece_id"])
        grouped = out.groupby("bin")
        out["sequence_id"] = grouped["piece_id"].transform("min")
        out["offset"] = grouped["length"].cumsum() - out["length"]
        out["released"] = released[out["bin"].to_numpy()]
        out["gap"] = np.where(np.arange(len(out)) == 0, gap, 0)
        return out[["piece_id", "length", "sequence_id", "offset", "released", "gap"]]
    return run


def pack_pieces(pieces: DataFrame, capacity: int = 1024, most_rounds: int = 6, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Sequence and offset of every piece.

    ``pieces`` has a unique ``piece_id`` and a ``length`` of 1 to ``capacity``.
    Returns ``piece_id``, ``sequence_id`` (the smallest piece id in it) and
    ``offset``.  Only pieces that are not full are packed; tasks hold about
    ``partition_pieces`` of them at any size of the table.
    """
    full = pieces.where(F.col("length") == capacity).select("piece_id", F.col("piece_id").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    pool, done, gap_before = pieces.where(F.col("length") < capacity).select("piece_id", "length"), full, None
    for turn in range(most_rounds):
        tasks = max(1, round(pool.count() / partition_pieces))
        last = turn == most_rounds - 1
        dealt = pool.withColumn("task", F.pmod(F.xxhash64("piece_id", F.lit(turn)), F.lit(tasks)))
        packed = stored(dealt.groupBy("task").applyInPandas(
            _pack(capacity, last), "piece_id bigint, length bigint, sequence_id bigint, offset bigint, released boolean, gap bigint"), "packed")
        gap = packed.agg(F.sum("gap")).first()[0] or 0
        if last or not gap or (gap_before is not None and gap >= gap_before):
            return done.union(packed.select("piece_id", "sequence_id", "offset"))
        done = done.union(packed.where("not released").select("piece_id", "sequence_id", "offset"))
        pool, gap_before = packed.where("released").select("piece_id", "length"), gap
    return done


def pack_documents(docs: DataFrame, tokenizer_folder: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all texts into as few sequences of at most ``capacity`` tokens as the method finds.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as unsigned
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``; the pieces of
    a sequence follow one another without gaps from offset 0.  Repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_folder, capacity, end_id).withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack_pieces(pieces, capacity), "piece_id").drop("piece_id")


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; TOKENIZER_DIR names the vocabulary's folder."""
    return pack_documents(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
