"""Targets are compared with a plain water-filling, and the words taken with the targets."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import cyclic_weights, document_sizes, mix_sources, mixed_documents


def water_filling(sizes, weights, budget, epochs):
    """Raise a common level by bisection until the capped shares add up."""
    low, high = 0.0, budget * 1e6
    for _ in range(300):
        level = (low + high) / 2
        full = sum(min(epochs * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if full < budget else (low, level)
    return {s: min(epochs * sizes[s], high * weights[s]) for s in sizes}


@pytest.mark.parametrize("budget_share,epochs", [(1.5, 2.0), (0.4, 1.0), (3.0, 2.0)])
def test_targets_and_words_taken(spark, budget_share, epochs):
    rng = random.Random(9)
    names = ["b", "a", None, "Z", "é", "😀", "￮"]
    rows = [(i, " ".join("w" * rng.choice([0, 1, 5, 5, 40])), rng.choice(names + ["a"] * 9), "x") for i in range(900)]
    rows += rows[:20] + [(None, "a b c", "a", "x"), (5000, None, "b", "x")]
    sizes = document_sizes(spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").repartition(5)).cache()
    weights = cyclic_weights(sizes)
    assert [r.source for r in weights.collect()] == sorted(filter(None, names)) + [None]
    result = mix_sources(sizes, weights, budget_share, epochs).collect()
    assert len(result) == len(rows)
    size, taken, target = {}, {}, {}
    for r in result:
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= epochs * r.size
    expected = water_filling(size, {r.source: r.weight for r in weights.collect()}, min(budget_share, epochs) * sum(size.values()), epochs)
    for s in size:
        assert target[s] == pytest.approx(expected[s], rel=1e-6)
        assert abs(taken[s] - target[s]) <= 1
        assert {r.source_size for r in result if r.source == s} == {size[s]}
    key = lambda r: (str(r.doc_id), r.size, r.taken)
    again = mix_sources(sizes.repartition(2), weights, budget_share, epochs).collect()
    assert sorted(map(key, again)) == sorted(map(key, result))


def test_empty_table_and_texts(spark):
    schema = "doc_id bigint, text string, source string"
    empty = document_sizes(spark.createDataFrame([], schema))
    assert mix_sources(empty, cyclic_weights(empty)).collect() == []
    blank = document_sizes(spark.createDataFrame([(1, "", "a"), (2, None, None)], schema))
    assert [(r.size, r.target, r.taken) for r in mix_sources(blank, cyclic_weights(blank)).collect()] == [(0, 0.0, 0)] * 2


def test_mixed_documents_hold_the_words_taken(spark):
    rows = [(i, "\n" * (i % 2) + " \n".join(f"w{k}" for k in range(3 + i % 11)), "ab"[i % 5 == 0], "kept") for i in range(60)] + [(99, None, "a", "kept"), (98, " ", "b", "kept")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    sizes = document_sizes(docs)
    taken = {r.doc_id: r.taken for r in mix_sources(sizes, cyclic_weights(sizes)).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {}
    texts = {r[0]: r[1] for r in rows}
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text) and r.size == "kept"
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {i: n for i, n in taken.items() if n}
