"""Experiment snapshots: one experiment's splits, hyper-parameters and model
saved together under a single version tag.

A versioned bucket is modelled as ``<base>/<experiment>/<version_tag>/``: a tag
is written once and never overwritten, so reading a tag back always gives the
splits that were saved under it.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.mlprep import split_hash
from quarry.session import work_path
from quarry.sources.tables import Tables

SPLIT_CSV = {"header": "true"}


def three_way_split(df: DataFrame, key: str, seed: int = 42, train: float = 0.8, valid: float = 0.1) -> DataFrame:
    """train / valid / test by a seeded hash of the key; every key falls in exactly one split."""
    u = split_hash(seed, key)
    return df.withColumn("split", F.when(u < train, "train").when(u < train + valid, "valid").otherwise("test"))


def save_experiment(spark: SparkSession, base: str, experiment: str, version_tag: str, splits: DataFrame,
                    hparams: dict, model) -> DataFrame:
    """Write df_<split>.csv for each split, model.pt and hparams.json under one tag; returns a manifest."""
    from pyarrow import fs

    root = f"{base.rstrip('/')}/{experiment}/{version_tag}"
    filesystem, local = (fs.LocalFileSystem(), root) if "://" not in root else fs.FileSystem.from_uri(root)
    if filesystem.get_file_info(local).type != fs.FileType.NotFound:
        raise FileExistsError(f"version {version_tag} of {experiment} already exists")
    counts = {}
    for name in ("train", "valid", "test"):
        part = splits.filter(F.col("split") == name).drop("split")
        part.write.options(**SPLIT_CSV).csv(f"{root}/df_{name}.csv")
        counts[name] = spark.read.options(**SPLIT_CSV).csv(f"{root}/df_{name}.csv").count()
    model.write().save(f"{root}/model.pt")
    filesystem.create_dir(local, recursive=True)
    with filesystem.open_output_stream(f"{local}/hparams.json") as fh:
        fh.write(json.dumps(hparams, sort_keys=True).encode("utf-8"))
    rows = [(f"/{experiment}/df_{n}.csv", version_tag, counts[n]) for n in ("train", "valid", "test")]
    rows += [(f"/{experiment}/model.pt", version_tag, None), (f"/{experiment}/hparams.json", version_tag, None)]
    return spark.createDataFrame(rows, "object_name string, version_tag string, rows bigint")


def experiment_snapshot_job(spark, root):
    labels = Tables(spark, root).labels
    splits = three_way_split(labels, "doc_id")
    hparams = {"maxIter": 100, "regParam": 0.01, "features": ["quality"], "label": "toxic"}
    train = splits.filter((F.col("split") == "train") & F.col("quality").isNotNull() & F.col("toxic").isNotNull())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["quality"], outputCol="features"),
        LogisticRegression(labelCol="toxic", maxIter=hparams["maxIter"], regParam=hparams["regParam"]),
    ]).fit(train.withColumn("toxic", F.col("toxic").cast("double")))
    return save_experiment(spark, work_path(spark, "experiments"), "labels-quality", "v1", splits, hparams, model)
