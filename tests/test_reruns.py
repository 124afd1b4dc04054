"""Rows that earlier runs stored are never added twice, and a failed read never passes for an empty store."""

import json

import pytest

from quarry.operators.embeddings import rag_prompts
from quarry.operators.knn import knn_search
from quarry.operators.retail import channel_profit_rollup
from quarry.plans.upkeep import table_checksum
from quarry.sources.exports import export_splits, read_split_copy


def test_export_keeps_spaces_empty_texts_and_nulls(spark, tmp_path):
    rows = [(1, " a ", "x"), (2, "", "x"), (3, None, "y"), (4, 'q"\n,b ', "y"), (5, "\\N", "x"), (6, "\\\\a", "x"), (7, "\\", "y")]
    table = spark.createDataFrame(rows, "id bigint, text string, split string")
    for kind, path in export_splits(table, str(tmp_path / "out")).items():
        assert sorted(map(tuple, read_split_copy(spark, path, kind, table.schema).select("id", "text", "split").collect())) == rows, kind


def test_digest_sees_a_value_move_between_columns(spark):
    digest = lambda row: table_checksum(spark.createDataFrame([row], "a string, b string, c array<int>")).first().checksum
    assert len({digest(r) for r in [(None, "x", [1]), ("x", None, [1]), ("x", None, [1, None])]}) == 3
    moment = lambda t: table_checksum(spark.sql(f"SELECT TIMESTAMP_NTZ '{t}' AS a, TIMESTAMP '{t}' AS b")).first().checksum
    assert moment("2024-01-01 00:00:00.000001") != moment("2024-01-01 00:00:00.000002")


def test_approximate_search_finds_most_neighbours(spark, data_dir, tmp_path):
    vectors = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    pairs = [{(r.query_id, r.neighbor_id) for r in knn_search(vectors, str(tmp_path / str(exact)), exact=exact).collect()} for exact in (True, False)]
    assert len(pairs[0] & pairs[1]) >= 0.6 * len(pairs[0])


def test_returns_without_amounts_are_zero(spark):
    lines = spark.createDataFrame([(1, 5, None, 0.1, "R")], "l_orderkey long, l_suppkey long, l_extendedprice double, l_discount double, l_returnflag string")
    orders = spark.createDataFrame([(1, "1-URGENT")], "o_orderkey long, o_orderpriority string")
    assert {r.returns for r in channel_profit_rollup(lines, orders).collect()} == {0.0}


def test_prompts_keep_documents_with_distant_ids_apart(spark, tmp_path):
    docs = spark.createDataFrame([(1, "apples grow on trees"), (8589934593, "ships sail the sea")], "doc_id long, text string")
    questions = spark.createDataFrame([(1, "what do apples grow on"), (2, "where do ships sail")], "item_id long, text string")
    found = {r.item_id: r for r in rag_prompts(questions, docs, str(tmp_path), top=1).collect()}
    assert [found[k].sources[0][0] for k in (1, 2)] == [1, 8589934593]
    assert "apples grow on trees" in found[1].prompt and "ships sail the sea" in found[2].prompt
