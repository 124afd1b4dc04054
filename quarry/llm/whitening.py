"""Whitening of embeddings by their exact covariance.

Vectors are rounded to whole steps, so every sum is exact.  Only squares are
ever summed: for each dimension, and for the sum of each two dimensions.  As
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, differences of these variances
give all covariances (the polarisation identity).  Tasks return one partial sum
per pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Vectors handled at a time; with values below SMALL, sums of as many squares fit 64 bits.
BLOCK = 1024
SMALL = 1 << 25
#: Eigenvalues below this share of the largest one are rounding noise.
NOISE = 1e-12


@dataclass(frozen=True)
class Fit:
    """What whitening needs to know: vectors, exact sums, and components by falling eigenvalue."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray

    @property
    def centre(self) -> list[int]:
        """The mean, rounded down to whole steps."""
        return [s // self.n for s in self.sums]


def whole_steps(vector: Column, steps: int) -> Column:
    """The vector in whole steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(steps))))


def complete(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _centred(column: pa.Array, centre: list[int]) -> Iterator[np.ndarray]:
    """Blocks of vectors less the centre; Python's unbounded integers take over where 64 bits could overflow."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(column), len(centre))
    for at in range(0, len(rows), BLOCK):
        block = rows[at:at + BLOCK]
        wide = max(map(abs, (int(block.min()), int(block.max()), *centre))) >= SMALL if block.size else False
        yield (block.astype(object) if wide else block) - np.array(centre, dtype=object if wide else np.int64)


def _squares(centre: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        total = [np.zeros(size - i, dtype=object) for i in range(size)]
        for batch in batches:
            for block in _centred(batch["x"], centre):
                for i in range(size):
                    both = block[:, i:i + 1] + block[:, i:]
                    both[:, 0] = block[:, i]
                    total[i] = total[i] + (both * both).sum(axis=0)
        pairs = np.array([(i, j) for i in range(size) for j in range(i, size)], dtype=np.int32).reshape(-1, 2)
        held = [Decimal(int(v)) for part in total for v in part]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(held, pa.decimal128(38, 0))], names=["i", "j", "squares"])
    return run


def covariance(n: int, rest: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """All covariances from sums of squares of dimensions (``i, i``) and of sums of two dimensions (``i, j``).

    ``rest`` has the sums of the centred values, as the centre is a whole number
    and the mean is not; they are taken out exactly before the division.
    """
    size = len(rest)
    spread = {}
    for i, j in combinations_with_replacement(range(size), 2):
        left = rest[i] if i == j else rest[i] + rest[j]
        spread[i, j] = n * squares[i, j] - left * left
    out = np.empty((size, size))
    for (i, j), value in spread.items():
        cross = Fraction(value) if i == j else Fraction(value - spread[i, i] - spread[j, j], 2)
        out[i, j] = out[j, i] = float(cross / (n * n))
    return out


def fit_whitening(vectors: DataFrame) -> Fit | None:
    """Exact covariance and components of a stored table of whole-step vectors ``x`` of one length."""
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(19,0)")).alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], [int(r["total"]) for r in sums]
    centre = [t // n for t in totals]
    found = vectors.mapInArrow(_squares(centre), "i int, j int, squares decimal(38,0)").groupBy("i", "j").agg(F.sum("squares").alias("squares"))
    squares = {(r["i"], r["j"]): int(r["squares"]) for r in found.collect()}
    values, components = np.linalg.eigh(covariance(n, [t - n * c for t, c in zip(totals, centre)], squares))
    return Fit(n, tuple(totals), np.maximum(values[::-1], 0), components[:, ::-1])


def _project(fit: Fit, count: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = fit.centre
        rest = np.array([s - fit.n * c for s, c in zip(fit.sums, centre)], dtype=object)
        mean = (rest / fit.n).astype(float)
        scale = np.sqrt(fit.values[:count])
        for batch in batches:
            for at, block in enumerate(_centred(batch["x"], centre)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    white = ((block.astype(float) - mean) @ fit.vectors[:, :count]) / scale
                white[:, fit.values[:count] <= NOISE * fit.values[0]] = np.nan
                # Each row's sum of (n * x - S) ** 2, multiplied out so that the sums over dimensions stay small.
                squares, mixed = (block * block).sum(axis=1).astype(object), (block.astype(object) * rest).sum(axis=1)
                deviation = fit.n * fit.n * squares - 2 * fit.n * mixed + (rest * rest).sum()
                rows = batch.slice(at * BLOCK, len(block))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel(), from_pandas=True))
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array([Decimal(v) for v in deviation], pa.decimal128(38, 0)), lists], names=["id", "deviation", "white"])
    return run


def _identity_error(white: DataFrame, count: int) -> float:
    """Largest entry by which the covariance of the whitened fit list differs from the identity."""
    value = lambda k: F.col("white")[k]
    pairs = list(combinations_with_replacement(range(count), 2))
    if not pairs:
        return 0.0
    found = white.agg(*[F.covar_pop(value(i), value(j)) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Each vector's values on the leading components, scaled to variance 1.

    Vectors are first rounded down to whole steps of ``1 / steps``.  Mean and
    covariance are those of the distinct rounded vectors, so copies do not weigh
    more; every row gets its result, repeated ones too.  Rows whose vector is
    null or holds a null or non-finite entry are left out, and so are vectors of
    another length than most distinct ones (the longest of equally common ones).

    Returns one row per vector and component (from 1, by falling variance):
    the id, ``component``, ``n`` (distinct vectors), ``deviation`` (sum over
    dimensions of ``(n * x - S) ** 2`` with S their sums, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest difference between the covariance of the
    whitened distinct vectors and the identity.  A component without variance
    has null in ``whitened``, and ``explained`` is null if nothing varies.
    An empty table gives no rows.  Sums have up to 38 digits, which any
    embedding fits; entries of some ``2 ** 50`` steps or more raise an error.
    """
    spark = rows.sparkSession
    ship_package(spark)
    kept = rows.where(complete(F.col(vector_column)) & (F.size(vector_column) > 0)).select(F.col(id_column).alias("id"), whole_steps(F.col(vector_column), steps).alias("x"))
    distinct = stored(kept.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    one_length = distinct.where(F.size("x") == length)
    fit = fit_whitening(one_length)
    if fit is None:
        kind = rows.schema[id_column].dataType.simpleString()
        return spark.createDataFrame([], f"`{id_column}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double")
    count = min(components, length)
    varied = int((fit.values[:count] > NOISE * fit.values[0]).sum())
    kind = rows.schema[id_column].dataType.simpleString()
    project = lambda df, kind: df.mapInArrow(_project(fit, count), f"id {kind}, deviation decimal(38,0), white array<double>")
    error = _identity_error(project(one_length.select(F.lit(0).alias("id"), "x"), "int"), varied)
    total = float(fit.values.sum())
    shares = F.array(*[F.lit(float(v) / total if total else None).cast("double") for v in fit.values[:count]])
    return (project(kept.where(F.size("x") == length), kind)
            .select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four leading components; a deviation beyond 64 bits is null."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
