"""Insults and their disguises here are made up for the test."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.toxicity import fit_restorer, fit_toxicity, score_toxicity, suspicious_stretches, toxicity_job
from quarry.llm.words import text_bytes

rng = random.Random(2)
PLAIN = "the of and river house garden window summer letter paper mountain walking reading idea other under again never little people".split()
RUDE = ["idiot", "stupid", "loser", "moron"]


def text(*extra):
    words = [rng.choice(PLAIN) for _ in range(40)] + list(extra)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(), 0) for _ in range(300)] + [(text(*rng.sample(RUDE, 3)), 1) for _ in range(60)]
    labelled = spark.createDataFrame(rows, "text string, toxic int").cache()
    return fit_toxicity(labelled, fit_restorer(labelled))


def test_disguised_words_are_restored(model):
    for disguised, word in {"1d10t": "idiot", "$tup1d": "stupid", "i.d.i.o.t": "idiot", "l o s e r": "loser", "stuuuupid": "stupid", "m0r0n!!": "moron"}.items():
        assert model.restorer.restore(disguised) == word


def test_scores(spark, model):
    clean = [text() for _ in range(40)] + [text("1984", "24be64439e", "$5", "a", "b")]
    rude = [text("idiot", "loser", "moron"), text("1d10t", "l0ser", "stup1d"), text("i d i o t", "l.o.s.e.r", "m o r o n"), text("Stuuupid", "MORON!!!", "idiooooot")]
    rows = [(i, t, "clash") for i, t in enumerate(clean + rude + [None, "", "a " * 100_000])]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, score string"), model).collect()}
    assert len(scores) == len(rows)
    assert all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (len(clean) <= i < len(clean) + len(rude)) for i in scores), scores


def test_every_disguise_reaches_the_decoder(spark, model):
    disguised = {"idi07": "idiot", "stuupid": "stupid", "iiddiioott": "idiot", "stu.pid": "stupid", "s.t.u.pid": "stupid", "l-oser": "loser", "moro|\\|": None}
    for spelt, word in disguised.items():
        data, rows = text_bytes(pa.array([f"the {spelt} of", "river"]))
        assert [(row, data[start:end].tobytes().decode()) for row, start, end in suspicious_stretches(data, rows)] == [(0, spelt)]
        assert word is None or model.restorer.restored(spelt.encode()) == word
    assert model.restorer.restored(b"letter") == model.restorer.restored(b"little!") == ""
    rude = [text("idi07", "stuupid", "l-oser"), text("iiddiioott", "stu.pid", "mor0n"), text("s.t.u.pid", "los3r", "mooron")]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(rude)), "doc_id bigint, text string"), model).collect()
    assert all(r.score >= 0.5 for r in scored), scored


def test_no_labels_and_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, toxic int")
    model = fit_toxicity(none, fit_restorer(none))
    assert score_toxicity(none, model).collect() == []
    assert score_toxicity(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), model).first().score < 0.5


def test_accuracy_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    result = toxicity_job(spark, root).where("held_out").join(labels, "doc_id")
    right, found, toxic = result.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic")).first()
    assert right >= 0.98 and found >= 0.85 * toxic
