"""Counts are compared with plain Python; verdicts with made-up clean and junk texts."""

import random
import re

from quarry.llm.quality_rules import quality_verdicts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", "   \n ", "a", "a b c d e", "a a a a a a", "a a a a a", "# | a\n\n# | a\n b", "é ü x 😀 y z", " x\ty\x0bz\x0c\r\n"]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "a\n", "$ "]) for _ in range(n)) for n in (3, 9, 11, 30, 30, 60, 200)]
    rows = [(i, t, None if i % 3 else "en", "s", "clash") for i, t in enumerate(texts)] * 2
    result = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    for r in result:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_limits_follow_the_source(spark):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(40))
    table = lambda: prose().replace(" ", " | ")
    rows = [(i, prose(), "en", "prose", "") for i in range(200)] + [(200 + i, table(), "en", "tables", "") for i in range(200)]
    rows.append((999, table(), "en", "prose", ""))
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(999)
    assert all(kept.values())


def test_every_measure_decides_by_the_range_of_its_source(spark):
    rng = random.Random(7)
    word = lambda low, high: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(low, high)))
    lines = lambda low=2, high=9: [" ".join(word(low, high) for _ in range(8)) for _ in range(10)]
    usual, long_words = ["\n".join(lines()) for _ in range(200)], ["\n".join(lines(8, 12)) for _ in range(200)]
    own = lines()
    odd = {
        "symbols": "\n".join(["| " + own[0], *own[1:8], "# | " + own[8], "$ % & * | < > # | " + own[9]]),
        "capitals": "\n".join([own[0].upper(), *own[1:]]),
        "duplicate lines": "\n".join(lines() + ["so it is", "so it is", "as ever", "as ever", "once more", "once more", "and again", "and again", "the end", "the end", "the end"]),
        "repeated words": "\n".join([*own[:9], own[0]]),
        "word length": "\n".join(lines(8, 12)),
    }
    texts = [(t, "plain") for t in usual] + [(t, "long") for t in long_words] + [(t, "plain") for t in odd.values()]
    rows = [(i, t, "en", source, "") for i, (t, source) in enumerate(texts)]
    result = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(not result[i].kept for i in range(400)) == 0
    for i, name in enumerate(odd, 400):
        assert not result[i].base_failed and not result[i].kept, name


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []
