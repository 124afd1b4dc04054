"""Nearest-neighbour search over a vector collection, exact or approximate.

Vectors and queries are dealt into blocks of bounded size.  A task compares one
block of queries with one of vectors by matrix products, and keeps only the best
few of every query, so no candidate pair is ever shuffled or sorted.

For approximate search, vectors are grouped into cells by MLlib k-means
(``nlist`` cells) and stored partitioned by cell, with the cell centres as a
small table.  Every query is compared with the vectors of the ``nprobe`` cells
whose centres are nearest, which the same search finds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from quarry.llm.storage import lean_queries
from quarry.operators.vectors import vector_problems
from quarry.session import ship_package, work_path
from quarry.sources.tables import Tables

DIM = 64
#: Bytes of a block at most; a smaller cell is still dealt into up to SPREAD blocks of SPREAD_ROWS rows, so that several tasks share it.
BLOCK_BYTES, SPREAD, SPREAD_ROWS = 16 << 20, 4, 4096
#: Queries and vectors in one matrix product, and pairs whose exact distance is taken at once.
QUERY_ROWS, VECTOR_ROWS, PAIRS = 1024, 4096, 1 << 16


def valid_vectors(vectors: DataFrame, dim: int = DIM, kind: str = "double") -> DataFrame:
    return vectors.filter(F.col("vec_id").isNotNull() & vector_problems(F.col("embedding"), dim).isNull()).select(
        "vec_id", F.col("embedding").cast(f"array<{kind}>").alias("v"))


def build_cells(vectors: DataFrame, path: str, nlist: int = 128, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors and store them partitioned by cell; returns (cells table, vectors table)."""
    spark = vectors.sparkSession
    n = vectors.count()
    k = max(1, min(nlist, n))
    feats = vectors.withColumn("features", array_to_vector("v"))
    model = KMeans(k=k, seed=seed, maxIter=20, featuresCol="features", predictionCol="cell").fit(feats)
    (model.transform(feats).select("vec_id", "v", F.col("cell").cast("int").alias("cell")).hint("rebalance", "cell")
     .write.mode("overwrite").partitionBy("cell").parquet(f"{path}/vectors"))
    stored = spark.read.parquet(f"{path}/vectors")
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cell int, centre array<double>")
    centres.join(stored.groupBy("cell").agg(F.count("*").alias("members")), "cell").write.mode("overwrite").parquet(f"{path}/cells")
    return spark.read.parquet(f"{path}/cells"), stored


def top_k(cand: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _first_copies(ids: np.ndarray, data: np.ndarray, k: int) -> np.ndarray:
    """Places of the vectors without those copies that can be nobody's k nearest, as k others with smaller ids are as near."""
    rows = np.ascontiguousarray(data).view(np.dtype((np.void, data.itemsize * data.shape[1]))).ravel()
    _, copies = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, copies))
    copies, ids = copies[order], ids[order]
    number = np.cumsum(np.append(True, (copies[1:] != copies[:-1]) | (ids[1:] != ids[:-1])))
    return np.sort(order[number - number[np.searchsorted(copies, copies)] <= k])


class Nearest:
    """The k nearest vectors met so far of each of some queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool):
        self.ids, self.vectors, self.k, self.exclude_self = ids, vectors.astype(np.float64), k, exclude_self
        self.limits = np.full(len(ids), np.inf)
        self.query, self.neighbor, self.distance = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)

    def _least_distances(self, data: np.ndarray) -> np.ndarray:
        """Lower bounds of all squared distances, in single precision unless values are too large for it."""
        largest = max(np.abs(self.vectors).max(initial=0), np.abs(data).max(initial=0))
        kind = np.float32 if largest < 1e15 else np.float64
        share = 1 - 2 * (data.shape[1] + 8) * np.finfo(kind).eps  # the rest covers the rounding of the product
        left, right = (np.empty((len(rows), data.shape[1] + 2), dtype=kind) for rows in (self.vectors, data))
        left[:, :-2], left[:, -2], left[:, -1] = self.vectors, 1, share * np.einsum("ij,ij->i", self.vectors, self.vectors)
        right[:, :-2], right[:, -2], right[:, -1] = data, share * np.einsum("ij,ij->i", data, data, dtype=np.float64), 1
        right[:, :-2] *= -2
        return left @ right.T

    def _distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.vectors[query]) ** 2).sum(axis=-1)

    def meet(self, ids: np.ndarray, data: np.ndarray) -> None:
        """Compare all queries with further vectors; only those within a query's limit are looked at one by one."""
        near = self._least_distances(data)
        limits = self.limits.copy()
        fresh = np.flatnonzero(np.isinf(limits))
        if len(fresh) and len(ids) > self.k:
            guess = near[fresh]
            if self.exclude_self:
                guess[self.ids[fresh, None] == ids] = np.inf
            places = np.argpartition(guess, self.k - 1, axis=1)[:, :self.k]
            reached = np.isfinite(np.take_along_axis(guess, places, axis=1)).all(axis=1)
            limits[fresh] = np.where(reached, np.max([self._distances(fresh, data[place]) for place in places.T], axis=0), np.inf)
        info = np.finfo(near.dtype)
        with np.errstate(over="ignore"):
            limits = (limits * (1 + 4 * info.eps) + data.shape[1] * 4 * info.tiny).astype(near.dtype)
        query, place = np.divmod(np.flatnonzero(near <= limits[:, None]), max(len(ids), 1))
        if self.exclude_self:
            other = self.ids[query] != ids[place]
            query, place = query[other], place[other]
        if not len(query):
            return
        found = [(self.query, self.neighbor, self.distance)]
        for low in range(0, len(query), PAIRS):
            q, p = query[low:low + PAIRS], place[low:low + PAIRS]
            found.append((q, ids[p], self._distances(q, data[p])))
        query, neighbor, distance = map(np.concatenate, zip(*found))
        order = np.lexsort((neighbor, distance, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.limits[query[rank == self.k - 1]] = distance[order[rank == self.k - 1]]
        self.query, self.neighbor, self.distance = query[rank < self.k], neighbor[kept], distance[kept]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.ids[self.query], "neighbor_id": self.neighbor, "distance": self.distance})


def _block_count(vectors: DataFrame, dim: int, name: str) -> DataFrame:
    """The number of blocks of each cell."""
    rows = F.count("*")
    return vectors.groupBy("cell").agg(F.greatest(F.ceil(rows * F.lit(dim * 4 / BLOCK_BYTES)), F.least(F.ceil(rows / SPREAD_ROWS), F.lit(SPREAD))).alias(name))


def search_cells(vectors: DataFrame, queries: DataFrame, path: str, k: int, dim: int, exclude_self: bool) -> DataFrame:
    """The k nearest vectors of every query among those of the same cell; both have vec_id, v and cell.

    A query may stand in several cells.
    """
    blocks = F.broadcast(_block_count(vectors, dim, "blocks").join(_block_count(queries, dim, "query_blocks"), "cell"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Every row in its block, once for each block of the other side."""
        return rows.join(blocks, "cell").select(
            "cell", F.pmod(F.xxhash64("vec_id"), own).alias(own), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other), "vec_id", "v"
        ).toDF("cell", own, other, "vec_id", "v").groupBy("cell", "blocks", "query_blocks")

    def arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return rows["vec_id"].to_numpy(), pc.list_flatten(rows["v"]).to_numpy().reshape(-1, dim)

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        (ids, data), (query_ids, query_data) = arrays(base), arrays(asked)
        if len(ids):
            first = _first_copies(ids, data, k)
            ids, data = ids[first], data[first]
        found = [Nearest(query_ids[:0], query_data[:0], k, exclude_self).rows()]
        for at in range(0, len(query_ids), QUERY_ROWS):
            nearest = Nearest(query_ids[at:at + QUERY_ROWS], query_data[at:at + QUERY_ROWS], k, exclude_self)
            for low in range(0, len(ids), VECTOR_ROWS):
                nearest.meet(ids[low:low + VECTOR_ROWS], data[low:low + VECTOR_ROWS])
            found.append(nearest.rows())
        return pa.Table.from_pandas(pd.concat(found), preserve_index=False)

    found = dealt(vectors, "blocks", "query_blocks").cogroup(dealt(queries, "query_blocks", "blocks")).applyInArrow(
        search, "query_id bigint, neighbor_id bigint, distance double")
    with lean_queries(vectors.sparkSession):
        found.write.parquet(f"{path}/found")
    return top_k(vectors.sparkSession.read.schema(found.schema).parquet(f"{path}/found"), k).select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance")


def knn_search(vectors: DataFrame, path: str, k: int = 5, nlist: int = 128, nprobe: int = 16,
               exact: bool = False, seed: int = 42, queries: DataFrame | None = None, dim: int = DIM) -> DataFrame:
    """Top-k neighbours (squared distance, ties to the smaller id) of every valid vector.

    With ``queries`` (columns vec_id and embedding, same dimension) the
    neighbours of those vectors are searched instead, and a query may match a
    collection vector with the same id.
    """
    ship_package(vectors.sparkSession)
    # Single-precision vectors are searched as they are: half the bytes to shuffle, and no digit lost.
    single = exact and all(v.schema["embedding"].dataType == ArrayType(FloatType(), v.schema["embedding"].dataType.containsNull) for v in (vectors, vectors if queries is None else queries))
    valid = valid_vectors(vectors, dim, "float" if single else "double")
    asked = valid if queries is None else valid_vectors(queries, dim, "float" if single else "double")
    one_cell = F.lit(0).alias("cell")
    if exact:
        return search_cells(valid.select("*", one_cell), asked.select("*", one_cell), path, k, dim, queries is None)
    cells, stored = build_cells(valid, path, nlist, seed)
    centres = cells.select(F.col("cell").cast("bigint").alias("vec_id"), F.col("centre").alias("v"), one_cell)
    near = search_cells(centres, asked.dropDuplicates(["vec_id"]).select("*", one_cell), f"{path}/probes", nprobe, dim, False)
    probes = near.select(F.col("query_id").alias("vec_id"), F.col("neighbor_id").cast("int").alias("cell")).distinct()
    return search_cells(stored, asked.join(probes, "vec_id"), f"{path}/search", k, dim, queries is None)


def exact_knn_search_job(spark, root):
    return knn_search(Tables(spark, root).embeddings, work_path(spark, "knn_exact"), exact=True)


def ivf_knn_search_job(spark, root):
    return knn_search(Tables(spark, root).embeddings, work_path(spark, "knn_ivf"), exact=False)


EXACT_KNN_SEARCH_SQL = """
WITH v AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))),
p AS (
  SELECT a.vec_id AS query_id, b.vec_id AS neighbor_id,
         list_sum(list_transform(list_zip(a.embedding, b.embedding),
                  lambda t: (CAST(t[1] AS DOUBLE) - CAST(t[2] AS DOUBLE)) * (CAST(t[1] AS DOUBLE) - CAST(t[2] AS DOUBLE)))) AS distance
  FROM v a JOIN v b ON a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rk FROM p)
SELECT query_id, CAST(rk AS INTEGER) AS rank, neighbor_id, distance FROM r WHERE rk <= 5
"""


def recall(found: DataFrame, truth: DataFrame) -> float:
    """Mean over queries of the share of true neighbours found."""
    hit = truth.join(found.select("query_id", "neighbor_id"), ["query_id", "neighbor_id"], "left_semi")
    per = truth.groupBy("query_id").count().join(
        hit.groupBy("query_id").agg(F.count("*").alias("hits")), "query_id", "left")
    return float(per.agg(F.avg(F.coalesce(F.col("hits"), F.lit(0)) / F.col("count"))).first()[0] or 0.0)

