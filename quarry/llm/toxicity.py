"""Toxicity scores that see through disguised words.

Offenders write words so that filters miss them: digits for letters, letters set
apart, letters repeated.  Such spots are decoded before scoring.  Each character
stands for a few letters it may mean (or for none), which gives a lattice; the
Viterbi path that is likeliest under a character model of the corpus is the
restored text.  Plain and restored words then feed one logistic model over words
and word beginnings, so inflected and compound forms count as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import lean_queries
from quarry.llm.words import IS_SPACE, SPAN_BYTES, hash_slices, mix, row_slices, text_bytes, word_bounds
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Labelled documents that a model is fitted on at most (about: a seeded hash picks them).
MOST_LABELLED = 20_000
#: Words and word beginnings enter a model if their share of toxic documents is so many standard errors above that of others.
SIGNIFICANCE = 2.0
HEADS = (3, 4, 5, 6, 7, 8)

#: Letters that other characters may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Costs, as negative log-probabilities: of a lookalike, of a sign that stands for itself before a letter, of a letter
#: repeated once and more often, and of a separator within a word.
LOOKALIKE_COST, SIGN_COST, SECOND_COST, REPEAT_COST, SEPARATOR_COST = 0.7, 4.0, 2.5, 0.5, 0.3
#: From so many doubled letters on, doubling is taken for the disguise and costs no more than other repeats.
MANY_DOUBLES = 4
_DOUBLE = re.compile(r"([a-z])\1")
_GAPS = re.compile(r"[\x00-`{-\x7f]+")

LETTERS = "abcdefghijklmnopqrstuvwxyz"
_CODE = np.full(256, 27, dtype=np.uint8)  # 0 between words, 1 to 26 for letters, 27 for bytes of other letters
_CODE[:128] = 0
_CODE[[ord(c) for c in LETTERS]] = np.arange(1, 27)
_NO_LETTER = _CODE == 0
_IS_LETTER = (_CODE > 0) & (_CODE < 27)
_LOOKALIKE = np.zeros(256, dtype=bool)
_LOOKALIKE[[ord(c) for c in LOOKALIKES]] = True
_SEPARATES = ~(_IS_LETTER | _LOOKALIKE | (np.arange(256) > 127))


def trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter triples over all texts of a task; a word is preceded and followed by a gap."""
    total = np.zeros(28**3, dtype=np.int64)
    for batch in batches:
        for start, end in row_slices(batch["text"]):
            codes = _CODE[text_bytes(pc.utf8_lower(batch["text"].slice(start, end - start)))[0]]
            codes = np.pad(codes[(codes > 0) | (np.roll(codes, 1) > 0)], 2)
            for at in range(0, len(codes) - 2, SPAN_BYTES):
                span = codes[at:at + SPAN_BYTES + 2].astype(np.int32)
                total += np.bincount(span[:-2] * 784 + span[1:-1] * 28 + span[2:], minlength=28**3)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["triple", "n"])


@dataclass
class Restorer:
    """Restores disguised words under a character model: ``cost[a, b, c]`` is -log P(c after a and b)."""

    cost: np.ndarray
    restored: object = field(init=False)

    def __post_init__(self):
        self.restored = lru_cache(maxsize=100_000)(self._restored)

    def __getstate__(self):
        return {"cost": self.cost}

    def __setstate__(self, state):
        self.cost = state["cost"]
        self.__post_init__()

    def _restored(self, text: bytes) -> str:
        """The reading of a stretch of text, or nothing if its letters as they stand say the same."""
        letters = text.decode("utf-8", "ignore")
        reading = self.restore(letters)
        return "" if reading == _GAPS.sub(" ", letters).strip() else reading

    def restore(self, text: str) -> str:
        """The likeliest reading of a lower-case stretch of text, in letters and single spaces."""
        cost = self.cost
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        run = 0
        second = SECOND_COST if len(_DOUBLE.findall(text)) < MANY_DOUBLES else REPEAT_COST
        for k, char in enumerate(text):
            run = run + 1 if k and text[k - 1] == char else 1
            options: list[tuple[int | None, float]] = []
            if char in LETTERS:
                options.append((ord(char) - 96, 0.0))
                if run > 1:
                    options.append((None, second if run == 2 else REPEAT_COST))
            elif char in LOOKALIKES:
                options += [(ord(c) - 96, LOOKALIKE_COST) for c in LOOKALIKES[char]]
                if not char.isdigit():  # a sign may also just end a word; before a letter it rarely does
                    options.append((0, SIGN_COST if text[k + 1:k + 2].isalpha() else LOOKALIKE_COST))
                if run > 1:
                    options.append((None, REPEAT_COST))
            elif ord(char) > 127:
                options.append((27, 0.0))
            else:
                options += [(None, SEPARATOR_COST), (0, 0.0)]
            best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (so_far, path) in paths.items():
                for code, extra in options:
                    if code is None or code == b == 0:
                        state, total, way = (a, b), so_far + extra, path
                    else:
                        state, total, way = (b, code), so_far + extra + cost[a, b, code], (code, path)
                    if state not in best or total < best[state][0]:
                        best[state] = (total, way)
            paths = best
        _, path = min((total + cost[a, b, 0] * (b > 0), way) for (a, b), (total, way) in paths.items())
        out = []
        while path:
            out.append(" abcdefghijklmnopqrstuvwxyz?"[path[0]])
            path = path[1]
        return "".join(reversed(out)).strip()


def suspicious_stretches(data: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int]]:
    """Row, start and end of stretches of lower-case text that may hold disguised words.

    These are words with a lookalike beside a letter, a letter repeated, or a
    separator between letters, and single characters set apart.  Many are
    ordinary words; the character model decides how they read.
    """
    if len(data) < 2:
        return []
    letter, lookalike = _IS_LETTER[data], _LOOKALIKE[data]
    odd = np.zeros(len(data), dtype=bool)
    odd[:-1] |= lookalike[:-1] & letter[1:]
    odd[1:] |= letter[:-1] & (lookalike[1:] | (data[1:] == data[:-1]))
    odd[1:-1] |= _SEPARATES[data[1:-1]] & ~IS_SPACE[data[1:-1]] & letter[:-2] & letter[2:]
    starts, ends = word_bounds(data, rows)
    marked = np.searchsorted(starts, np.flatnonzero(odd), side="right") - 1
    marked = np.unique(marked)
    found = set(zip(starts[marked].tolist(), ends[marked].tolist()))
    # Four or more single characters in a row, each one or two bytes apart.
    starts, ends = word_bounds(data, rows, _SEPARATES)
    single = ends - starts == 1
    close = np.append(starts[1:] - ends[:-1] <= 2, False)
    ends_row = np.searchsorted(rows, starts, side="right")
    close[:-1] &= ends_row[1:] == ends_row[:-1]
    linked = single & close & np.append(single[1:], False)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
    for first, last in zip(edges[::2], edges[1::2]):
        if last - first >= 3:
            found.add((int(starts[first]), int(ends[last])))
    ordered = sorted(found)
    of_row = np.searchsorted(rows, np.array([start for start, _ in ordered], dtype=np.int64), side="right") - 1
    return [(row, start, end) for row, (start, end) in zip(of_row.tolist(), ordered)]


def word_features(column: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers and hashes of all words and word beginnings, restored ones included, and words per row."""
    data, rows = text_bytes(pc.utf8_lower(column))
    restored: dict[int, list[str]] = {}
    whole_text = data.tobytes()
    for row, start, end in suspicious_stretches(data, rows):
        if reading := restorer.restored(whole_text[start:end]):
            restored.setdefault(row, []).append(reading)
    parts = [(data, rows)]
    if restored:
        parts.append(text_bytes(pa.array([" ".join(restored.get(r, ())) for r in range(len(column))])))
    out_rows, out_hashes = [], []
    for k, (letters, bounds) in enumerate(parts):
        starts, ends = word_bounds(letters, bounds, _NO_LETTER)
        row = np.searchsorted(bounds, starts, side="right") - 1
        if k == 0:
            words = np.bincount(row, minlength=len(column))
        whole, *heads = hash_slices(letters, starts, ends, HEADS)
        out_rows.append(row)
        out_hashes.append(mix(whole + np.uint64(1)))  # a whole word differs from the same letters at a word's start
        for length, head in zip(HEADS, heads):
            longer = ends - starts > length
            out_rows.append(row[longer])
            out_hashes.append(head[longer])
    return np.concatenate(out_rows), np.concatenate(out_hashes), words


@dataclass
class ToxicityModel:
    """Logistic model over log counts of chosen words and word beginnings, the text's log length, and 1."""

    restorer: Restorer
    features: np.ndarray
    weights: np.ndarray

    def inputs(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, place and value of all inputs that are not 0."""
        rows, hashes, words = word_features(column, self.restorer)
        table = np.zeros(1 << 16, dtype=bool)  # most words are ruled out by the first bits of their hash
        table[(self.features >> np.uint64(48)).astype(np.int64)] = True
        maybe = table[(hashes >> np.uint64(48)).astype(np.int64)]
        rows, hashes = rows[maybe], hashes[maybe]
        at = np.minimum(np.searchsorted(self.features, hashes), max(len(self.features) - 1, 0))
        known = self.features[at] == hashes if len(self.features) else np.zeros(len(hashes), dtype=bool)
        width, every = len(self.features) + 2, np.arange(len(column))
        cells, counts = np.unique(rows[known] * width + at[known], return_counts=True)
        return (np.concatenate([cells // width, every, every]), np.concatenate([cells % width, np.full(len(every), width - 2), np.full(len(every), width - 1)]),
                np.concatenate([np.log1p(counts), np.log1p(words) / 5, np.ones(len(every))]))

    def score(self, column: pa.Array) -> np.ndarray:
        rows, places, values = self.inputs(column)
        return 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights=values * self.weights[places], minlength=len(column)), -30, 30)))


def fit_logistic(rows: np.ndarray, places: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int, steps: int = 600, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model by Adam over all rows, from their inputs that are not 0."""
    weights, mean, square = (np.zeros(width) for _ in range(3))
    for _ in range(steps):
        total = np.bincount(rows, weights=values * weights[places], minlength=len(labels))
        miss = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels
        slope = np.bincount(places, weights=values * miss[rows], minlength=width) / len(labels) + penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.03 * mean / (np.sqrt(square) + 1e-6)
    return weights


def fit_restorer(texts: DataFrame) -> Restorer:
    """Character model over the words of all texts; its size does not depend on theirs."""
    rows = texts.select("text").mapInArrow(trigram_counts, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(28**3)
    for row in rows:
        counts[row.triple] = row.n
    three = counts.reshape(28, 28, 28)
    two = three.sum(axis=0)
    single = (two.sum(axis=0) + 1) / (two.sum() + 28)
    two = (two + 5 * single) / (two.sum(axis=1, keepdims=True) + 5)
    return Restorer(-np.log((three + 5 * two) / (three.sum(axis=2, keepdims=True) + 5)))


def fit_toxicity(labelled: DataFrame, restorer: Restorer, significance: float = SIGNIFICANCE) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1); rows must be bounded in number by the caller.

    Features are all those that toxic documents hold significantly more often
    than others do, and at least the ten most telling ones.  Without labels of both kinds the model gives every text the same score.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch["text"]):
                rows, hashes, _ = word_features(batch["text"].slice(start, end - start), restorer)
                toxic = batch["toxic"].slice(start, end - start).to_numpy(zero_copy_only=False).astype(np.int64)
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                once = np.ones(len(rows), dtype=bool)
                once[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                rows, hashes = rows[once], hashes[once]
                starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, dtype=np.int64)
                bad = np.add.reduceat(toxic[rows], starts) if len(starts) else starts
                n = np.diff(np.append(starts, len(hashes)))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[starts].view(np.int64)), pa.array(bad), pa.array(n - bad)], names=["feature", "bad", "good"])

    n_bad, n_all = labelled.agg(F.sum("toxic"), F.count("*")).first()
    n_bad, n_good = int(n_bad or 0), int(n_all - (n_bad or 0))
    if not n_bad or not n_good:
        return ToxicityModel(restorer, np.zeros(0, dtype=np.uint64), np.array([0.0, 4.0 if n_bad else -4.0]))
    seen = labelled.mapInArrow(occurrences, "feature bigint, bad bigint, good bigint").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = (F.col("bad") + F.col("good")) / F.lit(n_bad + n_good)
    gain = (F.col("bad") / n_bad - F.col("good") / n_good) / F.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good) + 1e-9)
    telling = seen.where(F.col("bad") >= min(5, max(1, n_bad // 4))).select("feature", gain.alias("gain"))
    best = telling.where(F.col("gain") >= significance).union(telling.orderBy(F.desc("gain"), "feature").limit(10)).select("feature").distinct().collect()
    model = ToxicityModel(restorer, np.sort(np.array([r.feature for r in best], dtype=np.int64).view(np.uint64)), np.zeros(0))

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch["text"]):
                part = batch.slice(start, end - start)
                rows, places, values = model.inputs(part["text"])
                order = np.argsort(rows, kind="stable")
                ends = np.searchsorted(rows[order], np.arange(part.num_rows + 1))
                held = lambda x, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x[order], kind))
                yield pa.RecordBatch.from_arrays([held(places, pa.int32()), held(values, pa.float32()), part["toxic"]], names=["places", "values", "toxic"])

    found = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(inputs, "places array<int>, values array<float>, toxic int").toArrow().combine_chunks()
    places, values = found["places"].combine_chunks(), found["values"].combine_chunks()
    rows = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
    model.weights = fit_logistic(rows, places.flatten().to_numpy(), values.flatten().to_numpy().astype(float), found["toxic"].to_numpy(), len(model.features) + 2)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, seed: int = 5) -> DataFrame:
    """``text`` and ``toxic`` of about ``most`` labelled documents, or of all if there are fewer."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    part = min(1.0, most / max(1, labels.count()))
    chosen = lambda rows: rows if part == 1 else rows.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    # The sample of labels is small by construction, so the texts stay where they are.
    return chosen(docs.select("doc_id", "text")).join(F.broadcast(chosen(labels)), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row.

    Null and empty texts get the score of a text without words.  Repeated rows
    get equal scores; only the text is looked at.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch["text"]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.score(part["text"]))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def fit_from_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from all texts and the labels of all documents outside the held-out fifth."""
    ship_package(docs.sparkSession)
    with lean_queries(docs.sparkSession):
        return fit_toxicity(labelled_sample(docs, labels.where(~held_out())), fit_restorer(docs))


def held_out():
    """Whether a document belongs to the fifth whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    scores = score_toxicity(docs, fit_from_tables(docs, read_table(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
