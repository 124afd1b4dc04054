"""Reports on training are compared with what their laws and plain versions say."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.ml.training import Network, _epoch, labelled_vectors, mlp_training, run_metric_rollup, run_metric_rollup_job
from quarry.session import ship_package


def entropy(labels):
    counts = Counter(labels)
    return -sum(n / len(labels) * math.log(n / len(labels)) for n in counts.values())


def test_slope_matches_small_changes_of_the_weights():
    draw = np.random.default_rng(1)
    rows, labels = draw.normal(size=(5, 3)), np.array([0, 1, 2, 1, 0])
    loss = lambda net: -net.scores(rows)[1][np.arange(5), labels].mean()
    net = Network(3, 4, 3, 7)
    before = net.weights.copy()
    assert abs(net.learn(rows, labels, 0.1) / 5 - loss(Network(3, 4, 3, 7))) < 1e-12
    for k in range(len(before)):
        sides = []
        for change in (1e-6, -1e-6):
            other = Network(3, 4, 3, 7)
            other.weights = before + change * (np.arange(len(before)) == k)
            sides.append(loss(other))
        assert abs(10 * net.mean[k] - (sides[0] - sides[1]) / 2e-6) < 1e-6


def test_loss_falls_below_the_entropy_of_the_labels(spark, data_dir, tmp_path):
    embeddings = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    history = mlp_training(spark, embeddings, str(tmp_path / "runs")).orderBy("epoch").collect()
    labels = [r.label for r in labelled_vectors(embeddings).where("split = 'train'").collect()]
    assert [r.epoch for r in history] == list(range(1, 11))
    assert history[-1].train_loss < 0.8 * entropy(labels) and history[-1].train_loss < history[0].train_loss


def test_network_learns_what_the_vectors_tell(spark, tmp_path):
    draw = np.random.default_rng(2)
    rows = [(k, (draw.normal(size=64) + 4 * np.eye(64)[k % 4]).tolist(), k % 4) for k in range(2_000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    assert mlp_training(spark, table, str(tmp_path / "runs"), epochs=4).agg(F.max("test_accuracy")).first()[0] > 0.9


def test_metric_rollup(spark, data_dir):
    log = [("r", 1, "loss", 2.0), ("r", 1, "loss", 4.0), ("r", 1, "elapsed_s", 5.0), ("r", 1, "elapsed_s", 1.0), ("r", 1, "compute_s", 2.0)]
    assert [tuple(r) for r in run_metric_rollup(spark.createDataFrame(log, "run_id string, epoch int, metric string, value double")).collect()] == [("r", 1, 3.0, 6.0, 2.0, 4.0)]
    assert all(0 <= r.io_s < r.elapsed_s for r in run_metric_rollup_job(spark, f"{data_dir}/sf0.001").collect())


def test_workers_add_up_the_training_states(spark):
    ship_package(spark)
    rows = spark.range(64).select(F.array(F.rand(1), F.rand(2)).alias("vector"), (F.col("id") % 2).cast("int").alias("label")).repartition(8)
    states = rows.mapInArrow(_epoch(Network(2, 3, 2, 1), 0.01, 4), "place bigint, value double").groupBy("place").agg(F.sum("value").alias("total"))
    assert states.count() == 5 + 3 * (2 * 3 + 3 + 3 * 2 + 2)
    assert states.where("place = 0").first().total == 64
