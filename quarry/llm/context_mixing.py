"""Text probabilities from logistic mixing of bit predictors.

Every word is sorted into one of ``2 ** CLASS_BITS`` classes by its hash, and the
class of the next word is guessed bit by bit in running text.  Several predictors
guess each bit from counts under hashed contexts: none, the word two back, the
word before, and the two words before.  A gate picks a set of weights by how much
the longest contexts have been seen, the weighted guesses are mixed in the
logistic domain, and a last step corrects the mix by what came true in similar
cases.  Weights and corrections are learnt online, text by text, over all training
texts, each left out of the counts that predict it.

Within its class a word has the share of its own frequency.  That frequency is
mixed with a second model of the same kind, which spells words out in bits, so
that words never seen have a probability too: each byte has a prefix code that is
shorter for frequent bytes, and a final code ends the word.  This depends on the
word alone, so each distinct word of the corpus is spelt once, however often it
occurs.  Inside a text the words used before become likelier, by how well they
have predicted that text so far.

Texts are cut into blocks with their own small vocabularies; counts and scores
come back to a block by joins on the word.  Only tables of a fixed size are sent
to all tasks; when the corpus outgrows them, the weights learnt over it move to
the contexts that still tell something.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import discard, lean_queries, settings, stored
from quarry.llm.words import FOLD, hash_slices, mix, split_words, text_bytes
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Text bytes whose tokens share one small vocabulary.
BLOCK_BYTES = 8 << 20
#: Contexts: this many last bytes each, and -1 for the whole word so far.
CONTEXTS = (0, 1, 2, 3, -1)
#: Counters per context, as a power of two; fixes the size of the model.
SLOT_BITS = 18
#: Words learnt from or scored at a time.
STRIDE = 1024
#: Bits of a word's class, guessed from the words before.
CLASS_BITS = 6
#: Contexts of running text: none, the word two back, the word before, the two words before.
TEXT_CONTEXTS = 4
#: Counters per context of running text, as a power of two.
TEXT_SLOT_BITS = 19
#: Words of running text learnt from or scored at a time.
TEXT_STRIDE = 1 << 13
GATES = 25
#: Neighbouring counters that tasks return in one row: a zero and a one for each slot.
SLOTS_PER_ROW = 16
COUNTERS = [f"{value}_{place}" for place in range(SLOTS_PER_ROW) for value in ("zeros", "ones")]
CORRECTIONS = 24
#: Shares of the bit model next to a token's own frequency that are tried.
SPELLING_SHARES = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8)
#: How much a text's own vocabulary so far speaks for new words next; each is one adviser, weighed by its success in that text.
NOVELTY = (0.5, 2.0, 10.0)
#: Shuffled words per task up to which their join hashes them instead of sorting both sides.
HASHED_WORDS = "64m"
END = 0x20  # ends every word; no word holds a space


def first_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value comes first, in ascending order of values, and every value's number in that order."""
    found = pa.array(values).dictionary_encode()
    order = np.argsort(found.dictionary.to_numpy())
    met = found.indices.to_numpy()
    first = np.flatnonzero(np.diff(np.maximum.accumulate(met), prepend=-1))
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[order] = np.arange(len(order))
    return first[order], numbers[met]


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: each document's tokens as numbers into the block's vocabulary, and that vocabulary.

    The empty token, number 0, ends every text.
    """
    held: list[pa.RecordBatch] = []
    size = 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        texts = rows["text"].combine_chunks() if rows["text"].num_chunks != 1 else rows["text"].chunk(0)
        words = split_words(texts)
        places, numbers = first_places(words.hashes)
        letters = FOLD[words.data].tobytes()
        spelt = [b"", *(letters[s:e] for s, e in zip(words.starts[places].tolist(), words.ends[places].tolist()))]
        lengths = np.diff(words.first)
        ends = np.append(0, np.cumsum(words.ends - words.starts + 1))[words.first]
        learnt = ~rows["held_out"].to_numpy().astype(bool)
        counts = np.bincount(numbers[np.repeat(learnt, lengths)] + 1, minlength=len(places) + 1)
        counts[0] = learnt.sum()
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        packed = lambda values: pa.array([values.astype("<u4").tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, rows.num_rows], rows["doc_id"].combine_chunks() if rows["doc_id"].num_chunks != 1 else rows["doc_id"].chunk(0)),
             one(~learnt, pa.bool_()), one(lengths, pa.int64()), one(np.diff(ends) + 1, pa.int64()), pa.array([pa.compress((numbers + 1).astype("<u4").tobytes(), "zstd", asbytes=True)], pa.binary()),
             packed(np.append(np.uint64(0), words.hashes[places]) & np.uint64(0xFFFFFFFF)), one(spelt, pa.binary()), one(counts, pa.int64())],
            names=["doc_ids", "held_out", "lengths", "sizes", "tokens", "hashes", "words", "counts"])

    for batch in batches:
        offsets = text_bytes(batch["text"])[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES - size, side="right")) - 1)
            held.append(batch.slice(start, stop - start))
            size += offsets[stop] - offsets[start]
            start = stop
            if size >= BLOCK_BYTES or start < batch.num_rows:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def byte_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Huffman code of every byte value: its bits as a number, and their count."""
    heap = [(int(n) + 1, k, (k,)) for k, n in enumerate(counts)]
    heapq.heapify(heap)
    bits, lengths = np.zeros(256, dtype=np.int64), np.zeros(256, dtype=np.int64)
    while len(heap) > 1:
        (n, i, low), (m, j, high) = heapq.heappop(heap), heapq.heappop(heap)
        bits[list(high)] |= 1 << lengths[list(high)]
        lengths[list(low + high)] += 1
        heapq.heappush(heap, (n + m, min(i, j), low + high))
    return bits, lengths


def spelling(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words in one byte array, each followed by ``END``, and the offset of every word."""
    data = np.frombuffer(b" ".join([*words.to_pylist(), b""]), dtype=np.uint8)
    sizes = np.array([len(w) + 1 for w in words.to_pylist()], dtype=np.int64)
    return data, np.append(0, np.cumsum(sizes))


@dataclass
class Mixer:
    """Bit predictors and what mixes them; the last two contexts choose the gate."""

    zeros: np.ndarray
    ones: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    tables: tuple[int, np.ndarray, np.ndarray] | None

    @classmethod
    def new(cls, contexts: int, slot_bits: int, *rest: np.ndarray) -> Mixer:
        size = contexts << slot_bits
        return cls(np.zeros(size, np.float32), np.zeros(size, np.float32), np.full((contexts, GATES), 0.3), np.zeros((2, GATES * CORRECTIONS)), None, *rest)

    def mixed(self, slots: np.ndarray, bit: np.ndarray, own: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Guesses under each context, gates, mixed guesses, all in the logistic domain, and the case for the last correction.

        ``own`` is taken off the counter of the bit's true value: 1 while
        learning, so that no word is predicted from itself.
        """
        guesses, pairs = self.looked_up(own)
        at = slots * 2 + bit if own else slots
        longest = [pairs[row].view(np.float32).reshape(-1, 2).T for row in at[-2:]]
        inputs = [*(guesses[row] for row in at[:-2]), *(guess for guess, _ in longest)]
        gate = (longest[1][1] * np.float32(5) + longest[0][1]).astype(np.int64)
        weights = self.weights.astype(np.float32)
        mixed = weights[0][gate] * inputs[0]
        for k in range(1, len(inputs)):
            mixed += weights[k][gate] * inputs[k]
        np.clip(mixed, -15, 15, out=mixed)
        return inputs, gate, mixed, gate * CORRECTIONS + np.clip(mixed + 12, 0, CORRECTIONS - 1).astype(np.int64)

    def looked_up(self, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Guess for every slot, if ``own`` for either true value of the bit; and again, each beside how often the slot was seen.

        That goes from 0 to 4.  A pair of both is read as one double, since most time goes into reading from random places.
        """
        if self.tables is None or self.tables[0] != own:
            guess = lambda zeros, ones: np.log((np.maximum(ones, 0) + np.float32(0.3)) / (np.maximum(zeros, 0) + np.float32(0.3)))
            guesses = np.stack([guess(self.zeros - own, self.ones), guess(self.zeros, self.ones - own)], axis=1).ravel() if own else guess(self.zeros, self.ones)
            seen = np.minimum(np.log2(np.maximum(self.zeros + self.ones - own, 0) + 1), 4).astype(np.int8)
            pairs = np.stack([guesses, np.repeat(seen, 2) if own else seen], axis=1, dtype=np.float32).view(np.float64).ravel()
            self.tables = own, guesses, pairs
        return self.tables[1:]

    def chances(self, slots: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Corrected probability of each bit's value."""
        _, _, mixed, case = self.mixed(slots, bit, 0)
        # The correction counts for more the more often its case has come up.
        often = self.corrections.sum(axis=0) + 50
        one = (self.corrections[1] / often)[case] + (50 / often)[case] / (1 + np.exp(-mixed))
        np.clip(one, 1e-6, 1 - 1e-6, out=one)
        return np.abs(one - (1 - bit))

    def learn(self, slots: np.ndarray, bit: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """One online step over some bits, each with a weight."""
        inputs, gate, mixed, case = self.mixed(slots, bit, 1)
        miss = (bit - 1 / (1 + np.exp(-mixed))) * weight
        total = np.bincount(gate, weights=weight, minlength=GATES) + 1e-9
        for k, guess in enumerate(inputs):
            self.weights[k] += rate * np.bincount(gate, weights=miss * guess, minlength=GATES) / total
        self.corrections += np.bincount(case * 2 + bit, weights=weight, minlength=2 * GATES * CORRECTIONS).reshape(-1, 2).T

    def count(self, walks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """Sums of the weights of all zeros and ones, some slots to a row, from runs of weights, bits and slots."""
        total = np.zeros(2 * len(self.zeros))
        for weight, bit, slots in walks:
            for row in slots:
                np.add.at(total, row * 2 + bit, weight)
        total = total.reshape(-1, 2 * SLOTS_PER_ROW)
        used = np.flatnonzero(total.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T.copy())], names=["row", *COUNTERS])

    def trained(self, walks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """Weights and corrections after online steps over such runs."""
        own = replace(self, weights=self.weights.copy(), corrections=self.corrections.copy(), tables=None)
        total = 0.0
        for step, (weight, bit, slots) in enumerate(walks):
            own.learn(slots, bit, weight, 0.5 / (1 + step / 50))
            total += weight.sum()
        return pa.RecordBatch.from_arrays(
            [pa.array([total]), pa.array([own.weights.tobytes()], pa.binary()), pa.array([own.corrections.tobytes()], pa.binary())], names=["n", "weights", "corrections"])

    def fit(self, rows: DataFrame, walks: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> None:
        """Count under all contexts, then learn how to mix them, in two passes over ``rows``.

        ``walks`` turns rows into runs of weights, bits and slots.  Tasks return
        tables of a fixed size, which are summed, or averaged by the weight behind them.
        """
        def counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield self.count(walks(batches))

        def mixing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield self.trained(walks(batches))

        with lean_queries(rows.sparkSession):
            found = (rows.mapInArrow(counting, "row bigint, " + ", ".join(f"{name} double" for name in COUNTERS))
                     .groupBy("row").agg(*[F.sum(name).cast("float").alias(name) for name in COUNTERS]).toArrow())
            for k, table in enumerate((self.zeros, self.ones)):
                for place, name in enumerate(COUNTERS[k::2]):
                    table[found["row"].to_numpy() * SLOTS_PER_ROW + place] = found[name].to_numpy()
            parts = rows.mapInArrow(mixing, "n double, weights binary, corrections binary").where("n > 0").collect()
        if parts:
            read = lambda r, name: np.frombuffer(r[name]).reshape(getattr(self, name).shape)
            self.weights = sum(r.n * read(r, "weights") for r in parts) / sum(r.n for r in parts)
            self.corrections = sum(read(r, "corrections") for r in parts)


@dataclass
class BitModel(Mixer):
    """Spells words, a byte's prefix code at a time."""

    bits: np.ndarray
    lengths: np.ndarray

    def walk(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every bit of the given words: its word, its value, and its counter under each context."""
        word = np.repeat(np.arange(len(first) - 1), np.diff(first))
        depth = np.arange(len(data)) - first[word]
        contexts = []
        with np.errstate(over="ignore"):
            for order in CONTEXTS[:-1]:
                state = np.full(len(data), order + 1, dtype=np.uint64)
                for back in range(1, order + 1):
                    before = np.where(depth >= back, np.roll(data, back), 0).astype(np.uint64)
                    state = state * np.uint64(257) + before
                contexts.append(mix(state))
            # The whole word so far: a running sum of position-dependent letter hashes.
            sums = np.append(np.uint64(0), np.cumsum(mix(data.astype(np.uint64) + (depth.astype(np.uint64) << np.uint64(8)))))
            contexts.append(mix(sums[:-1] - sums[first[word]] + np.uint64(0x51ED270B)))
            sizes = self.lengths[data]
            at = np.repeat(np.arange(len(data)), sizes)
            left = np.cumsum(sizes)[at] - np.arange(len(at))  # bits of the byte's code not yet read
            code = self.bits[data][at]
            node = ((code | (1 << sizes[at])) >> left).astype(np.uint64)
            slots = np.empty((len(CONTEXTS), len(at)), dtype=np.int64)
            for k, context in enumerate(contexts):
                slots[k] = ((context[at] + node * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + (k << SLOT_BITS)
        return word[at], (code >> (left - 1)) & 1, slots

    def log10_probability(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of each word with its end."""
        word, bit, slots = self.walk(data, first)
        return np.bincount(word, weights=np.log10(self.chances(slots, bit)), minlength=len(first) - 1)


class TextModel(Mixer):
    """Guesses the class of each word of running text from the words before."""

    def walk(self, hashes: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class bits and counter slots, all words' first bits first, from the hashes of the words, of those before and of those two back."""
        depth = np.arange(CLASS_BITS, dtype=np.uint32)[:, None]
        word = hashes & np.uint32((1 << CLASS_BITS) - 1)
        node = ((word | np.uint32(1 << CLASS_BITS)) >> (np.uint32(CLASS_BITS) - depth)) * np.uint32(0x9E3779B1)
        mask = np.uint32((1 << TEXT_SLOT_BITS) - 1)
        slots = np.empty((TEXT_CONTEXTS, CLASS_BITS * len(hashes)), dtype=np.int64)
        both = (before * np.uint32(0x85EBCA6B)) ^ (earlier * np.uint32(0xC2B2AE35) >> np.uint32(7))
        for k, context in enumerate((np.zeros_like(before), earlier, before, both)):
            context = context * np.uint32(0x27D4EB2F)
            slots[k] = (((context ^ (context >> np.uint32(15))) + node) >> np.uint32(3) & mask | np.uint32(k << TEXT_SLOT_BITS)).ravel()
        return ((word >> (np.uint32(CLASS_BITS - 1) - depth)) & np.uint32(1)).ravel().astype(np.int64), slots

    def class_log(self, hashes: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each word's class, given the words before it in its text."""
        out = np.empty(len(tokens))
        for at, own in text_runs(hashes, tokens, lengths):
            bit, slots = self.walk(*own)
            out[at:at + len(own[0])] = np.log(self.chances(slots, bit).reshape(CLASS_BITS, -1).prod(axis=0))
        return out


def text_runs(hashes: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Runs of words: place of the first, and the hashes of the words, of those before and of those two back.

    Before a text's first word stands the end of a text.
    """
    words = np.concatenate([np.zeros(2, np.uint32), hashes[tokens]])
    starts = np.cumsum(lengths) - lengths
    earlier = words[:-2].copy()
    earlier[starts] = 0
    earlier[starts[lengths > 1] + 1] = 0
    for at in range(0, len(tokens), TEXT_STRIDE):
        stop = min(at + TEXT_STRIDE, len(tokens))
        yield at, (words[at + 2:stop + 2], words[at + 1:stop + 1], earlier[at:stop])


def running_text(tokens: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpacked token numbers of a block's texts, each with its end, and their number per text."""
    numbers = np.frombuffer(pa.decompress(tokens, 4 * int(lengths.sum()), "zstd"), dtype="<u4")
    return np.insert(numbers.astype(np.int64), np.cumsum(lengths), 0), lengths + 1


def fit_text_model(blocks: DataFrame) -> TextModel:
    """Learn from the training texts of blocks."""
    model = TextModel.new(TEXT_CONTEXTS, TEXT_SLOT_BITS)

    def walks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens, lengths = running_text(batch["tokens"][row].as_py(), batch["lengths"][row].values.to_numpy())
                learnt = ~batch["held_out"][row].values.to_numpy(zero_copy_only=False).astype(bool)
                tokens, lengths = tokens[np.repeat(learnt, lengths)], lengths[learnt]
                for _, own in text_runs(np.frombuffer(batch["hashes"][row].as_py(), dtype="<u4"), tokens, lengths):
                    bit, slots = model.walk(*own)
                    yield np.ones(len(bit)), bit, slots

    model.fit(blocks.select("held_out", "lengths", "tokens", "hashes"), walks)
    return model


def _strides(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for start in range(0, batch.num_rows, STRIDE):
        part = batch.slice(start, STRIDE)
        yield part, *spelling(part["word"])


def fit_bit_model(vocabulary: DataFrame) -> BitModel:
    """Learn from a table of ``word`` (bytes) and ``n``, its occurrences in the training texts.

    Three passes over the distinct words: byte counts for the codes, context
    counters, and mixing weights.
    """
    learnt = vocabulary.where("n > 0").select("word", "n")

    def byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256)
        for batch in batches:
            for part, data, first in _strides(batch):
                total += np.bincount(data, weights=np.repeat(part["n"].to_numpy(), np.diff(first)), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], names=["slot", "n"])

    found = learnt.mapInArrow(byte_counts, "slot bigint, n double").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(256)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    model = BitModel.new(len(CONTEXTS), SLOT_BITS, *byte_codes(counts))

    def walks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for part, data, first in _strides(batch):
                word, bit, slots = model.walk(data, first)
                yield part["n"].to_numpy()[word].astype(np.float64), bit, slots

    model.fit(learnt, walks)
    return model


def adapt_to_texts(chances: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, from its tokens and their probabilities given the words before.

    ``lengths`` are the tokens per text, at least one each.  Every adviser mixes
    the text's own earlier words into the prediction, less so the more different
    words the text has used; weighing the advisers online by their success so far
    gives the mean of what they give the whole text.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(text * (int(tokens.max(initial=0)) + 1) + tokens, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = (tokens[order][1:] != tokens[order][:-1]) | (text[order][1:] != text[order][:-1])
    at = np.arange(len(order))
    earlier = np.empty(len(order))
    earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    place = at - starts[text]
    first_use = (earlier == 0).astype(np.int64)
    different = np.cumsum(first_use) - first_use
    different -= different[starts][text]
    advice = np.empty((len(NOVELTY), len(lengths)))
    for k, novelty in enumerate(NOVELTY):
        new_words = np.where(place > 0, novelty * different, 1)
        advice[k] = np.add.reduceat(np.log((earlier + new_words * chances) / (place + new_words)), starts)
    best = advice.max(axis=0)
    return (best + np.log(np.exp(advice - best).mean(axis=0))) / np.log(10)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of those not held out.

    ``docs`` has ``doc_id``, ``text`` and a boolean ``held_out``; other columns
    are ignored.  Tokens are the words, A-Z lower-cased, and one end.  Returns
    per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (add-one unigram),
    ``score`` and ``bits_per_byte`` (of the words, a gap after each included).
    A null text counts as empty: its only token is the end.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out")).mapInArrow(
        block_rows, f"doc_ids array<{kind}>, held_out array<boolean>, lengths array<bigint>, sizes array<bigint>, tokens binary, hashes binary, words array<binary>, counts array<bigint>")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks", "zstd")
    uses = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "one")).select("block", "number", F.col("one.words").alias("word"), F.col("one.counts").alias("n"))
    vocabulary = stored(uses.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    distinct, train_tokens = vocabulary.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    speller, model = fit_bit_model(vocabulary), fit_text_model(blocks)

    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, first in _strides(batch):
                classes = hash_slices(data, first[:-1], first[1:] - 1) & np.uint64((1 << CLASS_BITS) - 1)
                yield pa.RecordBatch.from_arrays([part["word"], part["n"], pa.array(classes.astype(np.int32)), pa.array(10 ** speller.log10_probability(data, first))], names=["word", "n", "class", "spelt"])

    scored = stored(vocabulary.mapInArrow(probabilities, "word binary, n bigint, class int, spelt double"), "scored")
    mixed = lambda share, n: (1 - share) * n / max(train_tokens, 1) + share * F.greatest("spelt", F.lit(1e-300))
    fits = scored.where("n > 0").agg(*[F.sum(F.col("n") * F.log(mixed(share, F.col("n") - 1))) for share in SPELLING_SHARES]).first()
    share = SPELLING_SHARES[int(np.argmax(fits))] if train_tokens else 1.0
    # Probability of each class without context; what the spelling model leaves to words never seen is spread evenly.
    spelt, of_class = np.zeros(1 << CLASS_BITS), np.zeros(1 << CLASS_BITS)
    for row in scored.where("n > 0").groupBy("class").agg(F.sum("n").alias("n"), F.sum("spelt").alias("spelt")).collect():
        spelt[row["class"]], of_class[row["class"]] = row["spelt"], row["n"]
    of_class = (1 - share) * of_class / max(train_tokens, 1) + share * (spelt + max(1 - spelt.sum(), 1e-9) / len(spelt))
    discard(vocabulary)
    # Many rows go back to the blocks, so they hold only what the block can't work out.
    # They are stored, so that the join's shuffle files are gone before the blocks are shuffled.
    with settings(spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": HASHED_WORDS}):
        looked_up = stored(uses.select("block", "number", "word").join(scored, "word").select(
            F.col("block").alias("of_block"), "number", "n", F.log(F.greatest("spelt", F.lit(1e-300))).cast("float").alias("spelt")), "looked_up")
    discard(scored)

    def total(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.take(np.argsort(right["number"].to_numpy()))
        n = right["n"].to_numpy()
        base = np.log10((n + 1) / (train_tokens + distinct + 1))
        out = []
        for row in range(left.num_rows):
            hashes = np.frombuffer(left["hashes"][row].as_py(), dtype="<u4")
            chance = (1 - share) * n / max(train_tokens, 1) + share * np.exp(right["spelt"].to_numpy().astype(np.float64))
            chance /= of_class[hashes & np.uint32((1 << CLASS_BITS) - 1)]
            tokens, lengths = running_text(left["tokens"][row].as_py(), left["lengths"][row].values.to_numpy())
            add = lambda values: np.add.reduceat(values[tokens], np.cumsum(lengths) - lengths)
            score = adapt_to_texts(chance[tokens] * np.exp(model.class_log(hashes, tokens, lengths)), tokens, lengths)
            out.append(pa.table({
                "doc_id": left["doc_ids"][row].values, "held_out": left["held_out"][row].values, "n_tokens": lengths, "n_known": add((n > 0).astype(np.int64)),
                "train_tokens": np.full(len(lengths), train_tokens), "base_score": add(base), "score": score, "bits_per_byte": -score / np.log10(2) / left["sizes"][row].values.to_numpy()}))
        return pa.concat_tables(out)

    return blocks.select("block", "doc_ids", "held_out", "lengths", "sizes", "tokens", "hashes").groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInArrow(
        total, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double")


def held_out() -> Column:
    """Whether a document belongs to the seventh that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_probability_job(spark: SparkSession, root: str) -> DataFrame:
    """Probability of all documents under a model of six sevenths of them."""
    return score_texts(read_table(spark, root, "documents").withColumn("held_out", held_out()))
