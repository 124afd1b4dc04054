"""Removing passages that an earlier document already holds.

Lines are cut at sentence ends as well, since a copied passage often stands
within a longer line or differs from its source in one sentence only.  What is
said of lines below holds for these pieces of lines.  Single short lines say little, so a line is looked up together with the lines
after it until they hold enough words; such line runs are rare outside copied
passages.  The earliest document with a run is the one that keeps it.  Every
other document with the run is aligned with that one by patience diff: runs that
are unique in both texts are matched first, the longest matches in common order
become anchors, and anchors grow line by line.  Blocks that stand in another
order are found by aligning what is left again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import discard, stored
from quarry.llm.words import IS_SPACE, hash_slices, mix, row_slices, text_bytes, word_bounds
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Words that a repeated block must have at least.
LEAST_WORDS = 10

#: The space between two sentences of a line; ``piece_breaks`` finds the same places in bytes.
SENTENCE_GAP = re.compile(r"(?<=[.!?])\x20(?=[^\x20\x09-\x0D])")
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?"]] = True


def piece_breaks(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Offsets of the line breaks and sentence gaps in the bytes of a text column."""
    gap = data == 0x20
    gap[1:] &= _ENDS_SENTENCE[data[:-1]]
    gap[:-1] &= ~IS_SPACE[data[1:]]
    edges = rows[(rows > 0) & (rows < len(data))]
    gap[edges] = gap[edges - 1] = False  # the bytes beside it belong to another text
    gap[:1] = gap[-1:] = False
    return np.flatnonzero(gap | (data == 0x0A))


def line_runs(column: pa.Array, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line hashes of every text, run hashes, and the row bounds into both.

    A run hash covers a line and as many after it as it takes to reach
    ``least_words`` words; where the text ends before, it is 0.
    """
    data, rows = text_bytes(column)
    breaks = piece_breaks(data, rows)
    # Each row is cut at its breaks and at its end.
    row_of = np.searchsorted(rows, breaks, side="right") - 1
    ends = np.concatenate([breaks, rows[1:]])
    order = np.lexsort((ends, np.concatenate([row_of, np.arange(len(column))])))
    ends = ends[order]
    row_of = np.concatenate([row_of, np.arange(len(column))])[order]
    first = np.searchsorted(row_of, np.arange(len(column) + 1))
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first[:-1]] = rows[:-1]
    lines = hash_slices(data, starts, ends)

    word_starts, _ = word_bounds(data, rows)
    words = np.append(0, np.cumsum(np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)))
    stops = np.searchsorted(words, words[:-1] + least_words)
    whole = stops <= first[row_of + 1]
    runs = np.zeros(len(lines), dtype=np.uint64)
    state = np.full(len(lines), 0x9E3779B97F4A7C15, dtype=np.uint64)
    at, open_runs = np.arange(len(lines)), np.flatnonzero(whole)
    with np.errstate(over="ignore"):
        while len(open_runs):
            state[open_runs] = mix(state[open_runs] * np.uint64(3) + lines[at[open_runs]])
            at[open_runs] += 1
            closed = at[open_runs] >= stops[open_runs]
            runs[open_runs[closed]] = state[open_runs[closed]] | np.uint64(1)
            open_runs = open_runs[~closed]
    return lines.view(np.int64), runs.view(np.int64), first


def _longest_in_order(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of matches, sorted by their first place, whose second places do not fall."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, place) in enumerate(matches):
        at = bisect_right(tails, place)
        tails[at:at + 1] = [place]
        ends[at:at + 1] = [k]
        before.append(ends[at - 1] if at else -1)
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(matches[k])
        k = before[k]
    return out[::-1]


def repeated_lines(later: tuple[list[int], list[int]], earlier: tuple[list[int], list[int]]) -> list[int]:
    """Numbers of the lines of ``later`` in blocks that ``earlier`` has too; each is (line hashes, run hashes)."""
    lines, runs = later
    other_lines, other_runs = earlier
    places: dict[int, list[int]] = {}
    for j, run in enumerate(other_runs):
        if run:
            places.setdefault(run, []).append(j)
    gone = [False] * len(lines)
    todo = [i for i, run in enumerate(runs) if run in places]
    while todo:
        times = Counter(runs[i] for i in todo)
        matches = [(i, places[runs[i]][0]) for i in todo if times[runs[i]] == 1 == len(places[runs[i]])]
        if not matches:  # only repeated runs are left: pair them in order of appearance
            seen: Counter[int] = Counter()
            for i in todo:
                there = places[runs[i]]
                matches.append((i, there[min(seen[runs[i]], len(there) - 1)]))
                seen[runs[i]] += 1
        done = -1
        for i, j in _longest_in_order(matches):
            if i <= done:
                continue
            low, high = 0, 0
            while i - low > 0 and j - low > 0 and not gone[i - low - 1] and lines[i - low - 1] == other_lines[j - low - 1]:
                low += 1
            while i + high < len(lines) and j + high < len(other_lines) and lines[i + high] == other_lines[j + high]:
                high += 1
            gone[i - low:i + high] = [True] * (low + high)
            done = i + high - 1
        todo = [i for i in todo if not gone[i]]
    return [i for i, one in enumerate(gone) if one]


def _hash_lines(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch["text"]):
                part = batch.slice(start, end - start)
                lines, runs, first = line_runs(part["text"], least_words)
                held = lambda values: pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["digest"], held(lines), held(runs)], names=["doc_id", "digest", "lines", "runs"])
    return run


def _align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        columns = zip(*(pairs[c] for c in ("lines", "runs", "first_lines", "first_runs")))
        pairs["removed"] = [repeated_lines((a.tolist(), b.tolist()), (c.tolist(), d.tolist())) for a, b, c, d in columns]
        yield pairs[["doc_id", "digest", "removed"]]


def _digest(text: str):
    return F.xxhash64(text)


def repeated_line_numbers(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Pieces to remove from each document: ``doc_id``, ``digest`` of its text, and the numbers ``removed``.

    Documents from which nothing is removed have no row.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", _digest("text").alias("digest"), "text")
    lines = stored(texts.mapInArrow(_hash_lines(least_words), f"doc_id {kind}, digest bigint, lines array<bigint>, runs array<bigint>"), "lines")
    # Rows that repeat a document are that document.
    runs = lines.select("doc_id", "digest", F.explode(F.array_distinct("runs")).alias("run")).where("run <> 0")
    age = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")
    firsts = runs.groupBy("run").agg(F.min(age).alias("first"), F.max(age).alias("last")).where("first <> last").select("run", "first")
    pairs = (runs.join(firsts, "run").where(age != F.col("first"))
             .select("doc_id", "digest", F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("first_digest")).distinct())
    later = lines.dropDuplicates(["doc_id", "digest"])
    earlier = lines.join(firsts.select("first.*").distinct().select(F.col("doc_id").alias("f"), F.col("digest").alias("g")),
                         F.col("doc_id").eqNullSafe(F.col("f")) & (F.col("digest") == F.col("g")), "left_semi")
    earlier = earlier.dropDuplicates(["doc_id", "digest"]).select(
        F.col("doc_id").alias("e_id"), F.col("digest").alias("e_digest"), F.col("lines").alias("first_lines"), F.col("runs").alias("first_runs"))
    both = pairs.join(later.withColumnsRenamed({"doc_id": "l_id", "digest": "l_digest"}), F.col("doc_id").eqNullSafe(F.col("l_id")) & (F.col("digest") == F.col("l_digest")))
    both = both.join(earlier, F.col("first_id").eqNullSafe(F.col("e_id")) & (F.col("first_digest") == F.col("e_digest")))
    found = both.select("doc_id", "digest", "lines", "runs", "first_lines", "first_runs").mapInPandas(_align, f"doc_id {kind}, digest bigint, removed array<int>")
    removed = stored(found.groupBy("doc_id", "digest").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed")), "removed")
    discard(lines)
    return removed


def without_pieces(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
    """Texts without the pieces of the given numbers, and how many lines that changed; null where nothing is removed."""
    out = []
    for text, numbers in zip(texts, removed):
        if numbers is None:
            out.append((None, None))
            continue
        gone, at, changed, kept = set(numbers), 0, 0, []
        for line in text.split("\n"):
            pieces = SENTENCE_GAP.split(line)
            rest = [piece for k, piece in enumerate(pieces, at) if k not in gone]
            at += len(pieces)
            changed += len(rest) < len(pieces)
            if rest:
                kept.append(" ".join(rest))
        out.append(("\n".join(kept), changed))
    return pd.DataFrame(out, columns=["text", "changed"]).astype({"text": object, "changed": "Int32"})


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, count_column: str = "removed_lines") -> DataFrame:
    """Documents without the passages that a document with a smaller id already holds.

    ``docs`` has ``doc_id`` and ``text``.  Returns its rows and columns with the
    remaining ``text``, and in place of any column of that name ``count_column``,
    the number of lines removed in whole or in part.  A passage is a series of equal
    lines or sentences (A-Z and a-z count as equal) of at least ``least_words``
    words; what is left keeps its line breaks.  Of each repeated passage the first
    document keeps its copy, so nothing is lost from the collection.  Null texts
    stay null, and rows without an id come last.  Rows equal in id and text are
    one document and keep equal texts.
    """
    found = repeated_line_numbers(docs, least_words).toDF("_of", "_digest", "_removed")
    joined = docs.drop(count_column).join(found, F.col("doc_id").eqNullSafe(F.col("_of")) & (_digest("text") == F.col("_digest")), "left")
    # Declared so, the texts are cut once per row, however many later filters and columns use the result.
    shorter = F.pandas_udf(without_pieces, "text string, changed int").asNondeterministic()(F.when(F.col("_removed").isNotNull(), F.col("text")), F.col("_removed"))
    return (joined.withColumn("_rest", shorter).withColumn("text", F.coalesce("_rest.text", "text"))
            .withColumn(count_column, F.coalesce("_rest.changed", F.lit(0))).drop("_of", "_digest", "_removed", "_rest"))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
