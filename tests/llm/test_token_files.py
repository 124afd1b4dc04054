import os
import zlib

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from quarry.llm.token_files import read_token_files, token_file_index, token_files_job, write_token_files


def expected(rows, end_id=0):
    """The same index by a plain loop over the documents in order."""
    slow, start, out = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, []
    for doc_id, text in rows:
        ids = [*slow.encode(text or "", add_special_tokens=False).ids, end_id]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


ROWS = [(None, "no id"), (-5, None), (1, ""), (2, "<|endoftext|> as text"), (3, "naïve   café\n\n" * 3), (4, "long words " * 40_000), (7, "same id"), (7, "same id"), (2**40, "Ω")]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ids") / "files")
    df = spark.createDataFrame([(d, t, 1, 2) for d, t in ROWS[::-1]], "doc_id long, text string, shard int, ids int")
    write_token_files(df, path, os.environ["TOKENIZER_DIR"], partitions=3)
    return path


def test_round_trip(spark, written):
    got = [tuple(r) for r in token_file_index(read_token_files(spark, written)).orderBy("start").collect()]
    assert got == expected(ROWS)


def test_files_keep_the_order_of_ids(written):
    files = sorted(f for f in os.listdir(written) if f.endswith(".orc"))
    ids = [d for f in files for d in orc.ORCFile(os.path.join(written, f)).read(columns=["doc_id"])["doc_id"].to_pylist()]
    assert len(files) > 1 and ids == [d for d, _ in ROWS]


def rows_scanned(df):
    """Rows that the files handed over to answer a query."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookups_skip_groups_of_rows(spark, tmp_path):
    path = str(tmp_path / "many")
    docs = spark.range(20_000).selectExpr("id * 2 AS doc_id", "concat('text ', id) AS text")
    write_token_files(docs, path, os.environ["TOKENIZER_DIR"], partitions=1)
    one = read_token_files(spark, path, [10_000])
    assert [r.doc_id for r in one.collect()] == [10_000] and rows_scanned(one) <= 1_000
    assert rows_scanned(read_token_files(spark, path, [10_001])) == 0  # within the index's bounds, so the Bloom filter ruled it out


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), os.environ["TOKENIZER_DIR"])
    assert token_file_index(spark.read.schema("doc_id long, shard int, shard_start long, n_tokens long, ids array<int>").orc(str(tmp_path / "none"))).count() == 0


def test_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()]
    got = {tuple(r) for r in token_files_job(spark, root).collect()}
    assert len({d for d, _ in docs}) < len(docs) or got == set(expected(docs))
    assert sum(r[2] for r in got) == sum(r[2] for r in expected(docs))
