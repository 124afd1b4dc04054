import random

import pyarrow as pa

from quarry.llm.line_dedup import SENTENCE_GAP, line_runs, remove_repeated_lines

SCHEMA = "doc_id bigint, text string, removed string"
rng = random.Random(8)


def line(words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(words))


def cleaned(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    result = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(result) == len(texts)
    return [r.text for r in sorted(result, key=lambda r: r.doc_id)]


def test_blocks_go_from_later_documents_only(spark):
    a, b, c, d = ([line(n) for _ in range(4)] for n in (12, 3, 30, 4))
    own = [line(9) for _ in range(6)]
    text = lambda *parts: "\n".join(x for p in parts for x in ([p] if isinstance(p, str) else p))
    texts = [
        text(own[0], a, b, c),
        text(a, b, c, own[0]).upper(),       # moved lines and other letter case
        text(own[1], c, own[2], a, own[3]),  # blocks in another order
        text(own[4], b, b, own[4]),          # a repeated block of short lines
        text(b[0], own[5], b[1]),            # short lines that are no block
        text(d), text(d, "x", d),
        None, "", "\n\n",
    ]
    result = cleaned(spark, texts)
    assert result[0] == texts[0]
    assert result[1] == text(own[0]).upper()
    assert result[2] == text(own[1], own[2], own[3])
    assert result[3] == text(own[4], own[4])
    assert result[4:6] == texts[4:6]
    assert result[6] == "x"
    assert result[7:] == [None, "", "\n\n"]


def test_passages_within_lines(spark):
    a, b, c, d, e, f, g = (line(n) + end for n, end in zip((12, 3, 15, 4, 12, 6, 11), ".!?...."))
    texts = [
        f"{a} {b} {c}\n{d}",
        f"{e} {a} {b} {c} {f}\n{g}",       # in the middle of a longer line
        f"{line(5)}. {b} {c}\n\n{line(5)}.  ",  # at a line's end, which keeps its break
        f"{a}\n{b}\n{c}\n{f}",            # other line breaks
        f"{d} {b} {f}",                     # short sentences that are no passage
        ". ", " x. y", "? ",
    ]
    result = cleaned(spark, texts)
    assert result[0] == texts[0]
    assert result[1] == f"{e} {f}\n{g}"
    assert result[2] == texts[2].replace(f" {b} {c}", "")
    assert result[3] == f
    assert result[4:] == texts[4:]


def test_sentence_gaps_are_the_same_in_bytes_and_in_text():
    texts = ["".join(rng.choice(". !?\n\taé") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    first = line_runs(pa.array(texts), 10)[2]
    assert [sum(len(SENTENCE_GAP.split(x)) for x in t.split("\n")) for t in texts] == (first[1:] - first[:-1]).tolist()


def test_one_copy_of_every_block_remains(spark):
    blocks = ["\n".join(line(6) for _ in range(rng.randint(2, 4))) for _ in range(12)]
    texts = ["\n".join(rng.sample(blocks, rng.randint(1, 6))) for _ in range(60)]
    result = cleaned(spark, texts)
    used = {b for b in blocks if any(b in t for t in texts)}
    assert {b: sum(t.count(b) for t in result) for b in used} == dict.fromkeys(used, 1)


def test_many_copies_repeated_rows_and_missing_ids(spark):
    text = "\n".join(line(11) for _ in range(5))
    rows = [(i, text, "") for i in range(300)] + [(0, text, ""), (None, text, "")]
    result = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in result if r.text) == [(False, 0), (False, 0)]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_are_cut_once_per_row(spark):
    line = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, line), (2, line + "\nand more")], "doc_id long, text string")
    rest = remove_repeated_lines(docs).where("removed_lines > 0 and text <> ''")
    assert rest._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.doc_id, r.text) for r in rest.collect()] == [(2, "and more")]
