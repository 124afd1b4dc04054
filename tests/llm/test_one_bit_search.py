import numpy as np

from quarry.llm.one_bit_search import nearest_vectors_job, one_bit_search

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def test_ties_odd_vectors_and_small_tables(spark):
    one, two = [1.0] * 8 + [0.0] * 3, [0.5] * 11
    good = [(i, one) for i in range(30)] + [(100 + i, two) for i in range(5)]
    odd = [(40, None), (41, [0.0] * 11), (42, [float("nan")] * 11), (43, [float("inf")] + [1.0] * 10), (44, [None] + [9.0] * 10), (None, one), (45, [5.0]), (3, one)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in good + odd], SCHEMA).repartition(3)
    result = one_bit_search(table, table.where("vec_id in (2, 40, 41, 42, 104)")).collect()
    found = {q: [r.vec_id for r in sorted(result, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in result}}
    assert found == {2: [0, 1, *range(3, 21)], 104: list(range(20))}
    few = one_bit_search(table.where("vec_id < 4"), table.where("vec_id = 3")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in few] == [(1, 0, 8.0), (2, 1, 8.0), (3, 2, 8.0)]
    assert one_bit_search(table.limit(0), table).collect() == []


def test_recall_against_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=float)
    found = {}
    for r in nearest_vectors_job(spark, root).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    asked = ids[ids % 20 == 0]
    assert set(found) == set(asked.tolist())
    right = 0
    for q in asked:
        scores = data @ data[ids == q][0]
        scores[ids == q] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        right += len(set(best.tolist()) & set(found[q]))
        assert all(abs(found[q][i] - scores[ids == i][0]) < 1e-9 for i in found[q])
    assert right >= 0.99 * 20 * len(asked)
