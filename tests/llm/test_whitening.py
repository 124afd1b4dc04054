import os
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.whitening import covariance, whiten, whitened_vectors_job


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.integers(-2**40, 2**40), min_size=3, max_size=3), min_size=1, max_size=8))
def test_covariance_from_squares_only_is_exact(rows):
    n = len(rows)
    squares = {(i, j): sum((r[i] if i == j else r[i] + r[j]) ** 2 for r in rows) for i in range(3) for j in range(i, 3)}
    sums = [sum(r[i] for r in rows) for i in range(3)]
    found = covariance(n, sums, squares)
    for i in range(3):
        for j in range(3):
            exact = sum((r[i] - Fraction(sums[i], n)) * (r[j] - Fraction(sums[j], n)) for r in rows) / n
            assert found[i, j] == float(exact)


def expected(rows, steps=256):
    """The same figures by NumPy, from the distinct rounded vectors."""
    x = [tuple(int(np.floor(steps * float(c))) for c in v) for _, v in rows]
    fit = np.array(sorted(set(x)), dtype=float)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)
    return x, fit, values[order], vectors[:, order]


def test_matches_numpy(spark):
    draw = np.random.default_rng(3)
    rows = [(k, [float(np.float32(v)) for v in draw.normal(size=6) * [3, 2, 1, .5, .4, .3] + 5]) for k in range(700)]
    rows += [(1000 + k, rows[0][1]) for k in range(300)]
    odd = [(1, None), (2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (3, [float("nan")] * 6), (4, [float("inf")] * 6), (5, []), (6, [1.0])]
    df = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "vec_id long, embedding array<float>, n string")
    got = {(r.vec_id, r.component): r for r in whiten(df).collect()}
    assert len(got) == 4 * 1000
    x, fit, values, vectors = expected(rows)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    flip = {}
    for (vec_id, _), steps in zip(rows, x):
        for c in range(4):
            one = got[vec_id, c + 1]
            want = (np.array(steps) - fit.mean(axis=0)) @ vectors[:, c] / np.sqrt(values[c])
            flip.setdefault(c, np.sign(want * one.whitened))
            assert one.whitened == pytest.approx(flip[c] * want, abs=1e-8)
            assert one.n == n and one.deviation == sum((n * v - s) ** 2 for v, s in zip(steps, sums))
            assert one.explained == pytest.approx(values[c] / values.sum(), rel=1e-9) and one.identity_error < 1e-9


def test_values_far_beyond_32_bits_stay_exact(spark):
    rows = [(k, [2.0**50 * k, 3.0]) for k in range(5)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    steps = [2**58 * k for k in range(5)]
    want = {k: (5 * v - sum(steps)) ** 2 for k, v in enumerate(steps)}
    assert all(int(r.deviation) == want[r.vec_id] for r in got)
    assert {r.whitened is None for r in got if r.component == 2} == {True}  # the second dimension never varies


@pytest.mark.parametrize("rows, count", [([], 0), ([(1, None)], 0), ([(1, [2.0, 3.0]), (1, [2.0, 3.0])], 4)])
def test_tables_without_variance(spark, rows, count):
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(got) == count and all(r.whitened is None and r.explained is None and r.deviation == 0 for r in got)


def test_all_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = whitened_vectors_job(spark, root)
    assert dict(got.dtypes)["deviation"] == "bigint"
    assert got.count() == 4 * spark.read.parquet(f"{root}/embeddings.parquet").where("forall(embedding, e -> e is not null)").count()
