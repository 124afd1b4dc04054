"""Nearest neighbours met block by block are those of all vectors."""

import numpy as np

from quarry.operators.embeddings import rag_prompts
from quarry.operators.knn import Nearest, _first_copies, knn_search


def test_nearest_vectors_over_several_blocks():
    draw = np.random.default_rng(1)
    data = np.round(draw.normal(size=(700, 4)), 1)  # many ties
    data[::7] = data[0]
    ids = draw.permutation(700)
    nearest = Nearest(ids, data, 5, True)
    for part in np.array_split(np.arange(700), [3, 300]):
        nearest.meet(ids[part], data[part])
    found = nearest.rows().groupby("query_id")["neighbor_id"].agg(list)
    for query, vector in zip(ids, data):
        distance = ((data - vector) ** 2).sum(axis=1)
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query]
        assert found[query] == ids[order[:5]].tolist()


def test_copies_that_can_be_no_neighbour_are_left_out():
    ids = np.array([9, 3, 7, 1, 5, 8, 3])
    data = np.array([[0.0], [0.0], [0.0], [0.0], [0.0], [2.0], [0.0]], dtype=np.float32)
    assert ids[_first_copies(ids, data, 2)].tolist() == [3, 1, 5, 8, 3]


def test_values_too_large_for_single_precision_products():
    data = np.array([[3e30], [1e30], [1.5e30], [-2e30]], dtype=np.float32)
    nearest = Nearest(np.arange(4), data, 1, True)
    nearest.meet(np.arange(4), data)
    assert nearest.rows()["neighbor_id"].tolist() == [2, 2, 1, 1]


def test_search_writes_no_packed_vectors(spark, tmp_path):
    """Only neighbours are stored: blocks of vectors as rows of several MB would fill a task's memory."""
    vectors = spark.range(50).selectExpr("id AS vec_id", "array(float(id), float(id % 7)) AS embedding")
    assert knn_search(vectors, str(tmp_path), k=2, exact=True, dim=2).count() == 100
    assert [p.name for p in tmp_path.iterdir()] == ["found"]


def test_prompts_store_chunks_once(spark, tmp_path):
    documents = spark.sql("SELECT * FROM VALUES (1L, 'the red fox'), (2L, 'a blue whale'), (3L, NULL) AS t(doc_id, text)")
    questions = spark.sql("SELECT * FROM VALUES (7L, 'which whale is blue') AS t(item_id, text)")
    row, = rag_prompts(questions, documents, str(tmp_path), top=1).collect()
    assert "Context:\na blue whale\n" in row.prompt
    assert sorted(p.name for p in (tmp_path / "cells").iterdir()) == ["found"]
