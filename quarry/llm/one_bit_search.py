"""Nearest neighbours by inner product from one-bit codes.

Every vector is rotated at random and only the signs of its components are kept,
packed into machine words, next to two numbers: its length and how well the
signs match its direction.  From these the inner product with a query follows up
to an error with a known bound.  Vectors whose upper bound does not reach the
lower bound of the current best are never looked at; the others are compared
exactly.

Vectors and queries are packed into blocks.  Each pair of a query block and a
vector block is one unit of work and sends on only its best few per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Bytes of vectors and of queries in a block.
VECTOR_BLOCK, QUERY_BLOCK = 4 << 20, 1 << 19
#: Bits to which a rotated query component is rounded.
QUERY_BITS = 6
#: Width of the error bound in standard deviations; a true neighbour lies outside about once in 10,000 cases.
CONFIDENCE = 4.0


def rotation(dimension: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(seed)).standard_normal((dimension, dimension)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of rotated vectors, their lengths, and the cosine between each vector and its code."""
    rotated = vectors @ turn
    lengths = np.sqrt((rotated**2).sum(axis=1))
    match = np.abs(rotated).sum(axis=1) / (lengths * np.sqrt(vectors.shape[1]))
    bits = np.packbits(rotated > 0, axis=1)
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))
    return np.ascontiguousarray(bits).view(np.uint64), lengths, match


def estimate(query: np.ndarray, codes: np.ndarray, lengths: np.ndarray, match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of one rotated query with coded vectors, and the errors to allow for.

    The query is rounded to ``QUERY_BITS`` bits, one packed plane per bit, so
    that its product with a code is a weighted count of common bits.
    """
    dimension = len(query)
    low, high = query.min(), query.max()
    step = (high - low) / (2**QUERY_BITS - 1) or 1.0
    levels = np.rint((query - low) / step).astype(np.uint8)
    planes = np.packbits((levels[None, :] >> np.arange(QUERY_BITS)[:, None]) & 1, axis=1)
    planes = np.ascontiguousarray(np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8)))).view(np.uint64)
    common = sum((np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << k) for k, plane in enumerate(planes))
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    # Signs are +1 and -1: twice the sum over set bits less the sum over all.
    signed = 2 * (step * common + low * ones) - (step * levels.sum(dtype=np.int64) + low * dimension)
    product = signed / np.sqrt(dimension)
    size = np.sqrt((query**2).sum())
    spread = np.sqrt(np.maximum(0, 1 - match**2)) / match / np.sqrt(max(1, dimension - 1))
    rounding = step * np.sqrt(dimension) / 2 / match
    return lengths * product / match, lengths * (CONFIDENCE * spread * size + rounding)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, codes: tuple, k: int) -> Iterator[tuple]:
    """For each query its ``k`` best vectors of the block: ids and exact scores, best first, ties to smaller ids."""
    for query_id, query, rotated in zip(query_ids, queries, queries @ turn):
        guess, error = estimate(rotated, *codes)
        low = guess - error
        low[ids == query_id] = -np.inf
        enough = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        chosen = np.flatnonzero((guess + error >= enough) & (ids != query_id))
        scores = (vectors[chosen] * query).sum(axis=1)
        best = np.lexsort((ids[chosen], -scores))[:k]
        yield query_id, ids[chosen][best], scores[best]


def usable(column: str):
    """Whether a vector is there, has only finite components, and is not zero."""
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(column).isNotNull() & whole & F.exists(column, lambda x: x != 0)


def _blocks(rows: DataFrame, dimension: int, size: int, name: str) -> tuple[DataFrame, int]:
    """Vectors packed into one row per block, ids and doubles as bytes, and the number of blocks."""
    count = max(1, -(-rows.count() * dimension * 8 // size))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["vec_id"].to_numpy(dtype=np.int64)
        data = np.stack(block["embedding"].to_list()).astype("<f8")
        return pd.DataFrame({"block": [block["block"].iloc[0]], "ids": [ids.tobytes()], "vectors": [data.tobytes()]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    return stored(dealt.groupBy("block").applyInPandas(pack, "block bigint, ids binary, vectors binary"), name), count


def one_bit_search(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 11) -> DataFrame:
    """The ``k`` nearest vectors of each query by inner product.

    Both tables have ``vec_id`` (bigint) and ``embedding``.  A query never finds a vector with its own id.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of
    the original vectors in double precision; ties go to the smaller id.  Null
    and zero vectors, those with null or non-finite components or of another
    dimension than most, and rows without an id take no part.  Repeated rows
    count once.
    """
    ship_package(vectors.sparkSession)
    usual = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = usual.n if usual else 0
    clean = lambda rows: rows.where((F.size("embedding") == dimension) & usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
    base, blocks = _blocks(clean(vectors), dimension, VECTOR_BLOCK, "vectors")
    asked, _ = _blocks(clean(queries), dimension, QUERY_BLOCK, "queries")
    asked = asked.withColumnsRenamed({"block": "query_block", "ids": "query_ids", "vectors": "query_vectors"})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, codes, held = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "query_ids"))
                data = np.frombuffer(row["vectors"], dtype="<f8").reshape(len(ids), -1)
                if turn is None:
                    turn = rotation(data.shape[1], seed)
                if held != row["block"]:
                    held, codes = row["block"], encode(data, turn)
                wanted = np.frombuffer(row["query_vectors"], dtype="<f8").reshape(len(query_ids), -1)
                found = list(nearest_in_block(wanted, query_ids, data, ids, turn, codes, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))], names=["query_id", "vec_id", "score"])

    # Every query block visits every vector block: keyed by the vector block, so its rows stay together.
    visits = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    pairs = visits.join(base, "block")
    found = pairs.select("block", "ids", "vectors", "query_ids", "query_vectors").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return one_bit_search(vectors, vectors.where("vec_id % 20 = 0"))
