"""The n-gram join is compared with all pairs of small made-up texts."""

import random
import re

import numpy as np
import pytest

from quarry.llm.jaccard import fragment_keys, ngram_jaccard_components

SCHEMA = "doc_id bigint, text string, component_id string"


def ngrams(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in (text or ""))
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def brute_force(rows, width, percent):
    sets = {i: ngrams(t, width) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts(seed):
    """Texts of many lengths and chains of copies with more and more changed words."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyz")
    texts = [None, "", " \n\t", "one", "One", "a b c", "a b c d", "a\u00a0b c d"]
    for length in (5, 7, 9, 12, 20, 45, 90, 200, 700):
        for _ in range(3):
            words = [word() for _ in range(length)]
            texts += [" ".join(words)] * 2
            for _ in range(8):
                words = list(words)
                for _ in range(rng.randint(1, max(1, length // 60))):
                    words[rng.randrange(length)] = word()
                if rng.random() < 0.3:
                    words = words[:-1] + [word(), word()]
                texts.append("\n".join(words))
    rng.shuffle(texts)
    return [(i, t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (1, 50)])
def test_same_components_as_all_pairs(spark, width, percent):
    rows = made_up_texts(width)
    result = ngram_jaccard_components(spark.createDataFrame(rows, SCHEMA).repartition(3), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(rows, width, percent)
    assert len(result) == len(rows)


def test_empty_table_repeated_rows_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_jaccard_components(empty).collect() == []
    text = "this row occurs more than once in the table"
    rows = [(7, text, "x"), (7, text, "x"), (None, text, "x"), (3, text, "x"), (None, None, "x")]
    result = ngram_jaccard_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in result if r.n_shingles) == [(-1, 5, 3), (3, 5, 3), (7, 5, 3), (7, 5, 3)]
    assert [(r.doc_id, r.component_id) for r in result if not r.n_shingles] == [(None, None)]


@pytest.mark.parametrize("percent", [95, 85, 80, 50, 30])
def test_linked_sets_share_a_key(percent):
    draw = np.random.default_rng(percent)
    for _ in range(400):
        size = int(draw.integers(1, 30))
        one = set(draw.integers(0, 2**63, size).tolist())
        other = set(list(one)[int(draw.integers(0, size // 4 + 1)):]) | set(draw.integers(0, 2**63, int(draw.integers(0, size // 4 + 2))).tolist())
        if one == other or 100 * len(one & other) < percent * len(one | other):
            continue
        sets = [sorted(one), sorted(other)]
        rows = np.repeat([0, 1], [len(s) for s in sets])
        of, keys = fragment_keys(rows, np.array(sum(sets, []), dtype=np.uint64), np.array([len(s) for s in sets]), percent)
        assert set(keys[of == 0].tolist()) & set(keys[of == 1].tolist())


def test_unrelated_short_texts_rarely_meet():
    draw = np.random.default_rng(1)
    sizes = np.full(20_000, 6)  # nine words in n-grams of four
    grams = np.sort(draw.integers(0, 2**63, (20_000, 6)).astype(np.uint64), axis=1).ravel()
    _, keys = fragment_keys(np.repeat(np.arange(20_000), 6), grams, sizes, 85)
    assert np.unique(keys, return_counts=True)[1].max() < 5
