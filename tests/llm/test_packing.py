import os
import zlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm.packing import best_fit_decreasing, fewest_bins, pack_documents, pack_pieces


def optimum(lengths, capacity):
    """Fewest bins by trying every way to place each item."""
    best = len(lengths)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(lengths):
            best = len(free)
            return
        for k in {room: k for k, room in enumerate(free) if room >= lengths[i]}.values():
            place(i + 1, free[:k] + [free[k] - lengths[i]] + free[k + 1:])
        place(i + 1, free + [capacity - lengths[i]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=8))
def test_bound_never_exceeds_the_optimum(lengths):
    items = np.array(lengths)
    bins = best_fit_decreasing(items, 12)
    assert np.bincount(bins, weights=items).max() <= 12
    assert fewest_bins(items, 12) <= optimum(sorted(lengths, reverse=True), 12) <= len(set(bins.tolist()))


@pytest.mark.parametrize("partition_pieces,spare", [(100_000, 3), (10_000, 140)])
def test_few_sequences_beyond_the_bound(spark, partition_pieces, spare):
    lengths = np.random.default_rng(4).integers(1, 1024, 70_000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "piece_id bigint, length bigint")
    packed = pack_pieces(pieces, partition_pieces=partition_pieces).agg(F.countDistinct("sequence_id"), F.count("*")).first()
    assert packed[1] == len(lengths)
    assert packed[0] <= fewest_bins(lengths, 1024) + spare


def test_pieces_hold_the_documents_ids(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "a <|endoftext|> b", "word " * 1023, "word " * 1022, "many words\n" * 3000, " " * 5000 + "é😀"] + ["some more text " * k for k in range(1, 300, 7)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(2, texts[2], "clash"), (None, "no id", "clash")]
    result = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, piece_id string").repartition(3), folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in result if r.doc_id == i})
        assert pieces[0][:2] == (0, 0) and sum(p[2] for p in pieces) == len(ids)
        assert len(pieces) == -(-len(ids) // 1024) and all(p[2] == 1024 for p in pieces[1:])
        assert all(zlib.crc32(ids[start:start + length].tobytes()) == crc for _, start, length, crc in pieces)
    order = sorted(result, key=lambda r: (r.sequence_id, r.offset))
    for _, sequence in groupby(order, key=lambda r: r.sequence_id):
        at = 0
        for r in sequence:
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert sum(r.doc_id == 2 for r in result) == 2 and sum(r.doc_id is None for r in result) == 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), os.environ["TOKENIZER_DIR"]).collect() == []
