import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.context_mixing import (CLASS_BITS, TEXT_CONTEXTS, TEXT_SLOT_BITS, TextModel, byte_codes, first_places, fit_bit_model, held_out,
                                       score_texts, spelling, text_probability_job)


def tokens(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", folded), ""]


def test_codes_are_prefix_free():
    bits, lengths = byte_codes(np.arange(256) ** 3)
    assert sum(2.0 ** -lengths) == 1
    assert len({(b, n) for b, n in zip(bits, lengths)}) == 256
    assert lengths[255] < lengths[0]


def test_probabilities_of_all_words_add_up_to_one(spark):
    vocabulary = spark.createDataFrame([(b"", 5), (b"a", 9), (b"ab", 3), (b"aab", 1), (b"b", 0)], "word binary, n bigint")
    model = fit_bit_model(vocabulary)
    words, total = [b""], 0.0
    # All strings over the letters seen, until hardly any probability is left for longer ones.
    for _ in range(12):
        total += (10 ** model.log10_probability(*spelling(pa.array(words, pa.binary())))).sum()
        words = [w + c for w in words for c in (b"a", b"b")]
    assert 0.9 < total <= 1 + 1e-9


def test_counts_and_odd_rows(spark):
    texts = [None, "", "One one\ttwo", "é É two ", "new words", "x" * 100_000, " a b " * 3]
    rows = [(i, t, i == 4, "clash") for i, t in enumerate(texts)] + [(2, texts[2], False, "clash"), (None, "a", None, "clash")]
    result = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean, words string").repartition(3)).collect()
    assert len(result) == len(rows)
    counts = Counter(t for _, text, held, _ in rows if not held for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for r in result:
        own = tokens("a" if r.doc_id is None else texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score < 0 and r.bits_per_byte > 0
    assert score_texts(spark.createDataFrame([], "doc_id bigint, text string, held_out boolean")).collect() == []


def test_words_are_joined_before_texts_are_shuffled(spark):
    scores = score_texts(spark.createDataFrame([(1, "a b a", False), (2, "b c", True)], "doc_id bigint, text string, held_out boolean"))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert scores.count() == 2


def test_distinct_values_are_numbered_in_order():
    values = np.random.default_rng(4).integers(0, 50, 200).astype(np.uint64) << np.uint64(58)
    for some in (values, values[:0]):
        _, places, numbers = np.unique(some, return_index=True, return_inverse=True)
        assert [x.tolist() for x in first_places(some)] == [places.tolist(), numbers.tolist()]


def test_held_out_texts_are_likelier_than_under_word_counts(spark, data_dir):
    result = text_probability_job(spark, f"{data_dir}/sf0.1").cache()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in result.select("doc_id", "held_out").collect())
    score, base = result.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_word_order_counts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out())
    words = F.split(F.btrim(F.regexp_replace("text", r"\s+", " ")), " ")
    shuffled = docs.where("held_out").select((-1 - F.col("doc_id")).alias("doc_id"), F.array_join(F.shuffle(words, F.lit(3)), " ").alias("text"), "held_out")
    result = score_texts(docs.unionByName(shuffled)).where("held_out").groupBy((F.col("doc_id") < 0).alias("shuffled")).agg((F.sum("score") / F.sum("n_tokens")).alias("score"))
    score = {r.shuffled: r.score for r in result.collect()}
    assert score[True] < score[False] - 0.05


def test_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    model = TextModel.new(TEXT_CONTEXTS, TEXT_SLOT_BITS)
    model.ones[:] = rng.integers(0, 9, len(model.ones))
    model.zeros[:] = rng.integers(0, 9, len(model.ones))
    # One text of three words and its end for each class of its last word.
    classes = 1 << CLASS_BITS
    hashes = np.concatenate([[0, 77, 1234567], np.arange(classes)]).astype(np.uint32)
    tokens = np.stack([np.full(classes, 1), np.full(classes, 2), np.arange(classes) + 3, np.zeros(classes, int)], axis=1).ravel()
    chance = np.exp(model.class_log(hashes, tokens, np.full(classes, 4))).reshape(classes, 4)
    assert chance[:, 2].sum() == pytest.approx(1)
    assert len(set(chance[:, 0])) == len(set(chance[:, 1])) == 1
