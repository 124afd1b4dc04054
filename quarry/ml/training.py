"""Model training and evaluation, data-parallel over the partitions of the
training DataFrame: with MLlib, and for networks with steps in each task.

Models are saved as ``PipelineModel`` folders under a model store and listed in
a model table by name and version; scoring always reloads the stored model.
Metrics (confusion matrices, forecast errors, loss histories) are aggregations
of prediction DataFrames, never collected row by row.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.knn import valid_vectors
from quarry.operators.mlprep import date_holdout_split, forecast_errors, microbusiness_features, seeded_split
from quarry.session import ship_package, work_path
from quarry.sources.tables import Tables


# --------------------------------------------------------------------------- model store

def save_model(spark: SparkSession, model: PipelineModel, store: str, name: str, version: str) -> str:
    """Save a model under ``store/<name>/<version>`` and record it in the store's model table."""
    path = f"{store.rstrip('/')}/{name}/{version}"
    model.write().overwrite().save(path)
    spark.createDataFrame([(name, version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                          "name string, version string, path string, saved_at timestamp_ntz") \
        .write.mode("append").parquet(f"{store.rstrip('/')}/_models")
    return path


def load_model(spark: SparkSession, store: str, name: str, version: str) -> PipelineModel:
    row = (spark.read.parquet(f"{store.rstrip('/')}/_models")
           .filter((F.col("name") == name) & (F.col("version") == version))
           .orderBy(F.desc("saved_at")).select("path").first())
    if row is None:
        raise KeyError(f"no model {name} version {version}")
    return PipelineModel.load(row.path)


# --------------------------------------------------------------------------- embedding_classifier

def labelled_vectors(embeddings: DataFrame, seed: int = 42) -> DataFrame:
    v = valid_vectors(embeddings.filter(F.col("label").isNotNull()).select("vec_id", "embedding", "label"))
    v = v.join(embeddings.select(F.col("vec_id"), F.col("label").cast("double").alias("label")), "vec_id")
    return seeded_split(v, "vec_id", seed).withColumn("features", array_to_vector("v"))


def confusion(predictions: DataFrame) -> DataFrame:
    """(true, predicted) counts and their share of the true label's rows."""
    counts = predictions.groupBy(F.col("label").cast("int").alias("true_label"),
                                 F.col("prediction").cast("int").alias("predicted_label")).agg(
        F.count("*").alias("count"))
    totals = counts.groupBy(F.col("true_label").alias("t")).agg(F.sum("count").alias("n"))
    return counts.join(totals, F.col("true_label") == F.col("t")).select(
        "true_label", "predicted_label", "count", (F.col("count") / F.col("n")).alias("share"))


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Correct and incorrect counts, accuracy and support-weighted F1 (one row)."""
    f1 = MulticlassClassificationEvaluator(metricName="weightedFMeasure").evaluate(predictions)
    return predictions.agg(
        F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("correct"),
        F.count(F.when(F.col("label") != F.col("prediction"), 1)).alias("incorrect"),
    ).select("correct", "incorrect", (F.col("correct") / (F.col("correct") + F.col("incorrect"))).alias("accuracy"),
             F.lit(f1).alias("weighted_f1"))


def embedding_classifier(spark: SparkSession, embeddings: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """(confusion matrix on test rows, metrics) of a multinomial logistic model on frozen embeddings."""
    data = labelled_vectors(embeddings)
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    model = Pipeline(stages=[LogisticRegression(maxIter=3000, family="multinomial")]).fit(train)
    save_model(spark, model, store, "embedding_classifier", "1")
    pred = load_model(spark, store, "embedding_classifier", "1").transform(test)
    return confusion(pred), classification_metrics(pred)


def embedding_classifier_job(spark, root):
    matrix, metrics = embedding_classifier(spark, Tables(spark, root).embeddings, work_path(spark, "models"))
    metrics.write.mode("overwrite").parquet(work_path(spark, "classifier_metrics"))
    return matrix


# --------------------------------------------------------------------------- mlp_digit_classifier

class Network:
    """A feed-forward network with one hidden layer, and Adam's running means of its gradient."""

    def __init__(self, inputs: int, hidden: int, classes: int, seed: int):
        draw = np.random.default_rng(seed)
        self.shapes = [(inputs, hidden), (hidden,), (hidden, classes), (classes,)]
        self.weights = np.concatenate([(draw.normal(size=shape) / np.sqrt(shape[0]) if len(shape) > 1 else np.zeros(shape)).ravel() for shape in self.shapes])
        self.mean, self.square, self.steps = np.zeros_like(self.weights), np.zeros_like(self.weights), 0

    def _parts(self) -> list[np.ndarray]:
        ends = np.cumsum([np.prod(shape) for shape in self.shapes])
        return [part.reshape(shape) for part, shape in zip(np.split(self.weights, ends[:-1]), self.shapes)]

    def scores(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and the log-probability of every class."""
        w1, b1, w2, b2 = self._parts()
        hidden = np.tanh(rows @ w1 + b1)
        out = hidden @ w2 + b2
        out = out - out.max(axis=1, keepdims=True)
        return hidden, out - np.log(np.exp(out).sum(axis=1, keepdims=True))

    def learn(self, rows: np.ndarray, labels: np.ndarray, rate: float) -> float:
        """One Adam step; returns the summed loss of the rows before it."""
        hidden, logs = self.scores(rows)
        miss = np.exp(logs)
        miss[np.arange(len(labels)), labels] -= 1
        miss /= len(labels)
        back = (miss @ self._parts()[2].T) * (1 - hidden ** 2)
        slope = np.concatenate([(rows.T @ back).ravel(), back.sum(axis=0), (hidden.T @ miss).ravel(), miss.sum(axis=0)])
        self.steps += 1
        self.mean, self.square = 0.9 * self.mean + 0.1 * slope, 0.999 * self.square + 0.001 * slope ** 2
        self.weights = self.weights - rate * self.mean / (1 - 0.9 ** self.steps) / (np.sqrt(self.square / (1 - 0.999 ** self.steps)) + 1e-8)
        return float(-logs[np.arange(len(labels)), labels].sum())


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    rows = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
    return rows, batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)


def _epoch(network: Network, rate: float, size: int):
    """One task's pass over its rows, in small steps from the shared state.

    Returns the task's rows, loss, steps and seconds, then its state times its
    rows, each value with its place, so that Spark can add up the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n, loss, computing, began = deepcopy(network), 0, 0.0, 0.0, time.perf_counter()
        for batch in batches:
            start = time.perf_counter()
            rows, labels = _vectors(batch)
            for at in range(0, len(rows), size):
                loss += own.learn(rows[at:at + size], labels[at:at + size], rate)
            n, computing = n + len(rows), computing + time.perf_counter() - start
        if n:
            figures = [n, loss, own.steps, computing, time.perf_counter() - began]
            values = np.concatenate([figures, n * own.weights, n * own.mean, n * own.square])
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(values)), "value": values})
    return run


def mlp_training(spark: SparkSession, embeddings: DataFrame, run_table: str, epochs: int = 10, hidden: int = 64, seed: int = 42,
                 metric_log: str | None = None, run_id: str = "run-1", rate: float = 0.01, step_rows: int = 32) -> DataFrame:
    """Train a feed-forward network on all workers, logging train loss and test accuracy per epoch.

    In every epoch each task learns from its own rows, in small steps that start
    from the shared weights and optimiser state; both are then averaged over the
    tasks, by rows, and carried into the next epoch.  Workers add up the states, so
    the driver gets one of fixed size per epoch, however many tasks there are.  ``train_loss`` is the mean loss of all training rows as the epoch
    meets them.

    With ``metric_log`` every epoch also appends (run_id, epoch, metric, value)
    rows: the loss, the tasks' seconds, and the part of these spent computing;
    the rest went into reading and handing over rows.
    """
    ship_package(spark)
    data = labelled_vectors(embeddings).select("split", F.col("label").cast("int").alias("label"), F.col("v").alias("vector")).cache()
    train, test = (data.where(F.col("split") == split).select("label", "vector") for split in ("train", "test"))
    inputs, classes = data.agg(F.max(F.size("vector")), F.max("label") + 1).first()
    network, rows, log = Network(inputs or 1, hidden, classes or 1, seed), [], []

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, labels = _vectors(batch)
            yield pa.RecordBatch.from_pydict({"n": [len(labels)], "hits": [int((network.scores(vectors)[1].argmax(axis=1) == labels).sum())]})

    for epoch in range(1, epochs + 1):
        places = (train.mapInArrow(_epoch(network, rate, step_rows), "place bigint, value double")
                  .groupBy("place").agg(F.sum("value").alias("total"), F.max("value").alias("most")).orderBy("place").collect())
        if not places:
            break
        n, loss, _, compute_s, elapsed_s = (p.total for p in places[:5])
        network.weights, network.mean, network.square = np.split(np.array([p.total for p in places[5:]]) / n, 3)
        network.steps = int(places[2].most)
        tested, hits = test.mapInArrow(right, "n bigint, hits bigint").agg(F.sum("n"), F.sum("hits")).first()
        loss /= n
        rows.append((epoch, loss, hits / tested if tested else 0.0))
        log += [(run_id, epoch, "loss", loss), (run_id, epoch, "elapsed_s", elapsed_s), (run_id, epoch, "compute_s", compute_s)]
    history = spark.createDataFrame(rows, "epoch int, train_loss double, test_accuracy double")
    if metric_log:
        spark.createDataFrame(log, "run_id string, epoch int, metric string, value double").write.mode("append").parquet(metric_log)
    history.withColumn("layers", F.lit(str([inputs, hidden, classes]))).write.mode("append").parquet(run_table)
    data.unpersist()
    return history


def mlp_digit_classifier_job(spark, root):
    return mlp_training(spark, Tables(spark, root).embeddings, work_path(spark, "runs"))


# --------------------------------------------------------------------------- rental_model_train_score

RENTAL_KEYS = ["kiosk_id", "Year", "Month", "Day"]


def rental_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["kiosk_id", "Month", "WeekDay"], outputCols=["k_i", "m_i", "w_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["k_i", "m_i", "w_i"], outputCols=["k_v", "m_v", "w_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["k_v", "m_v", "w_v", "Day", "Snow", "Holiday"], outputCol="features"),
        LinearRegression(labelCol="RentalCount", featuresCol="features", regParam=0.01),
    ])


def rental_train_score(spark: SparkSession, rentals: DataFrame, store: str, name: str = "rental_count",
                       version: str = "1", cutoff_year: int = 2015) -> DataFrame:
    """Train on days before ``cutoff_year``, store the model, reload it and score that year's days."""
    rows = rentals.dropDuplicates(RENTAL_KEYS).withColumn("RentalCount", F.col("RentalCount").cast("double"))
    train = rows.filter((F.col("Year") < cutoff_year) & F.col("RentalCount").isNotNull() & F.col("Snow").isNotNull())
    save_model(spark, rental_pipeline().fit(train), store, name, version)
    model = load_model(spark, store, name, version)
    target = rows.filter(F.col("Year") == cutoff_year)
    scored = model.transform(target.filter(F.col("Snow").isNotNull())).select(
        *[F.col(k).alias(f"s_{k}") for k in RENTAL_KEYS], "prediction")
    cond = [F.col(k) == F.col(f"s_{k}") for k in RENTAL_KEYS]
    return target.join(scored, cond, "left").select(
        *RENTAL_KEYS, F.col("prediction").alias("predicted"), F.col("RentalCount").cast("int").alias("actual"))


def rental_model_train_score_job(spark, root):
    out = rental_train_score(spark, Tables(spark, root).bike_rentals, work_path(spark, "models"))
    path = work_path(spark, "rental_predictions")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- microbusiness_forecast

def forecast_pipeline() -> Pipeline:
    return Pipeline(stages=[
        OneHotEncoder(inputCols=["cfips_code", "state_code"], outputCols=["c_v", "s_v"], handleInvalid="keep"),
        # Scaled anew by the range of the training rows, so later months have no say in it.
        VectorAssembler(inputCols=["elapsed_scaled"], outputCol="elapsed_v"), MinMaxScaler(inputCol="elapsed_v", outputCol="elapsed_t"),
        VectorAssembler(inputCols=["c_v", "s_v", "elapsed_t"], outputCol="features"),
        LinearRegression(labelCol="microbusiness_density", featuresCol="features", regParam=0.001),
    ])


def microbusiness_forecast(spark: SparkSession, panel: DataFrame, census: DataFrame, store: str,
                           predictions_path: str) -> DataFrame:
    """Errors of a density regressor on the validation and test months."""
    feats, _ = microbusiness_features(panel, census)
    splits = date_holdout_split(panel).select("row_id", "split")
    data = feats.join(splits, "row_id").filter(F.col("microbusiness_density").isNotNull())
    save_model(spark, forecast_pipeline().fit(data.filter(F.col("split") == "train")), store,
               "microbusiness_density", "1")
    model = load_model(spark, store, "microbusiness_density", "1")
    pred = model.transform(data.filter(F.col("split").isin("valid", "test"))).select(
        "row_id", "split", F.col("microbusiness_density").alias("y"), F.col("prediction").alias("p"))
    pred.write.mode("overwrite").parquet(predictions_path)
    return forecast_errors(spark.read.parquet(predictions_path), ["split"])


def microbusiness_forecast_job(spark, root):
    t = Tables(spark, root)
    return microbusiness_forecast(spark, t.county_density, t.census_s1501, work_path(spark, "models"),
                                  work_path(spark, "forecast_predictions"))


# --------------------------------------------------------------------------- run_metric_rollup

def run_metric_rollup(log: DataFrame) -> DataFrame:
    """Per (run, epoch): mean loss, the tasks' seconds, those spent computing, and the rest, which went into reading rows."""
    def metric(name, agg):
        return agg(F.when(F.col("metric") == name, F.col("value")))

    return log.groupBy("run_id", "epoch").agg(
        metric("loss", F.avg).alias("mean_loss"),
        metric("elapsed_s", F.sum).alias("elapsed_s"),
        metric("compute_s", F.sum).alias("compute_s"),
    ).withColumn("io_s", F.col("elapsed_s") - F.col("compute_s"))


def run_metric_rollup_job(spark, root):
    log = work_path(spark, "metric_log")
    mlp_training(spark, Tables(spark, root).embeddings, work_path(spark, "runs"), metric_log=log)
    return run_metric_rollup(spark.read.parquet(log))
