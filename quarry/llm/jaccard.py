"""Exact join of texts by the Jaccard similarity of their word n-grams.

The hashed n-grams of all texts have one global order.  Cutting that order into
fragments serves twice:

* *Candidates.*  Two sets whose similarity reaches the threshold differ in at
  most ``k`` n-grams, so of ``k + 1`` (or more) fragments at least one holds the
  same n-grams in both.  Texts meet only where a whole fragment agrees, which a
  shared phrase or a frequent n-gram alone does not bring about.
* *Counting.*  The overlap of a candidate pair is counted fragment by fragment
  and the partial counts are summed per pair, so a very long text is never
  compared in one piece.

Texts with the same n-gram set are one node from the start.  Of the nodes that
meet in a fragment, each is first compared with the smallest one and with its
neighbour in the order, then with the one that meets most others, as the original
of many copies does; only nodes that are then still in different components are
compared pair by pair.  So a group of copies costs a number of comparisons
in proportion to its size, and no link between different components is missed.

Before two sets are compared, a parity sketch rules out most pairs that only
share a passage: where the parities of two sets differ in some cells, the sets
differ in at least as many n-grams.  It never rules out a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import discard, settings, stored
from quarry.llm.words import mix, row_slices, shingles, split_words
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Pieces of the global n-gram order in which overlaps are counted.
COUNTING_FRAGMENTS = 8
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 8
SKETCH = [f"s{k}" for k in range(SKETCH_WORDS)]
#: Most n-grams in a key of a small set, and most such keys.
SMALL_KEY = 3
SMALL_KEYS = 64
#: Few texts and sets are compared; Spark filters the scans by Bloom filters of fixed size, so that only these are shuffled.
BLOOM = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 26),
}


def distinct_ngrams(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every row: row numbers, hashes, and set sizes."""
    grams, first = shingles(split_words(column), width)
    for start, end in zip(first[:-1], first[1:]):
        grams[start:end].sort()
    rows = np.repeat(np.arange(len(column)), np.diff(first))
    keep = np.ones(len(grams), dtype=bool)
    keep[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    rows, grams = rows[keep], grams[keep]
    return rows, grams, np.bincount(rows, minlength=len(column))


def set_ids(rows: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's n-gram set, the same for equal sets."""
    sums = np.zeros(len(sizes), dtype=np.uint64)
    if len(grams):
        with np.errstate(over="ignore"):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            sums[rows[starts]] = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), starts)
    return mix(sums + sizes.astype(np.uint64)).view(np.int64)


def parity_sketches(rows: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every row, the parity of its n-grams' number in each of 512 cells, as eight 64-bit words."""
    out = np.zeros((SKETCH_WORDS, len(sizes)), dtype=np.uint64)
    if len(grams):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        bit, word = np.uint64(1) << (grams & np.uint64(63)), (grams >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
        for k in range(SKETCH_WORDS):
            out[k, rows[starts]] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), starts)
    return out.view(np.int64)


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower bounds of size classes, and how many n-grams linked sets of a class can differ in.

    A set links only with sets of its own class or a neighbouring one.  The
    second array holds, for the class of the smaller set, the largest possible
    symmetric difference.
    """
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    top = np.array(bounds[1:] + [bounds[-1] * 100 // percent + 1]) - 1
    return np.array(bounds), (100 - percent) * (top + top * 100 // percent) // (100 + percent)


def small_key_sizes(percent: int, bounds: np.ndarray) -> np.ndarray:
    """How many n-grams make up a key of a small set, for each size class.

    Linked sets of a class share at least this many of their first n-grams in
    hash order.  More n-grams make a key rarer, but a set then has more keys.
    """
    out = []
    for low, high in zip(bounds, np.append(bounds[1:], bounds[-1] * 100 // percent + 1)):
        shared = -(-percent * int(low) // 100)
        spare = lambda size: size - -(-percent * size // 100)
        fit = [m for m in range(1, min(SMALL_KEY, shared) + 1) if comb(spare(int(high) * 100 // percent) + m, m) <= SMALL_KEYS]
        out.append(max(fit, default=1))
    return np.array(out)


def fragment_keys(rows: np.ndarray, grams: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each row: linked rows with different sets share at least one.

    A key is what a row has in one fragment.  Fragments of a single n-gram say
    little and are left out, as empty ones are.  There are enough fragments for
    linked sets to agree in another one, except if both sets are small and
    leave many fragments thin.  Such rows have further keys: of linked rows with
    spare room for ``k`` different n-grams, the first ``k + m`` n-grams in hash
    order have ``m`` in common, so each choice of ``m`` of them is a key.
    """
    bounds, differ = size_classes(percent, int(sizes.max(initial=1)))
    chosen = small_key_sizes(percent, bounds)
    first = np.append(0, np.cumsum(np.bincount(rows, minlength=len(sizes))))
    own = np.searchsorted(bounds, sizes, side="right") - 1
    out_rows, out_keys = [], []
    for level in (own, own - 1):
        changes = np.where(level >= 0, differ[np.maximum(level, 0)], 0)
        fragments = np.where(changes > 0, changes + changes // 8 + 4, 0)
        used = fragments[rows] > 0
        row, gram = rows[used], grams[used]
        if not len(row):
            continue
        fragment = ((gram >> np.uint64(32)) * fragments[row].astype(np.uint64)) >> np.uint64(32)
        starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(fragment.astype(np.int64), prepend=-1) != 0))
        with np.errstate(over="ignore"):
            held = np.add.reduceat(mix(gram ^ np.uint64(0xDA942042E4DD58B5)), starts)
            # Below 85 percent, fragments are too small to do without those of one n-gram.
            several = np.diff(np.append(starts, len(row))) > (1 if percent >= 85 else 0)
            row, fragment = row[starts], fragment[starts]
            thin = (fragments > 0) & (np.bincount(row[several], minlength=len(sizes)) <= changes)
            place = mix((level[row].astype(np.uint64) << np.uint64(40)) + fragment)
            out_rows.append(row[several])
            out_keys.append(mix(held ^ place)[several])
            for r in np.flatnonzero(thin):
                own_grams, m = grams[first[r]:first[r + 1]], int(chosen[level[r]])
                prefix = mix(own_grams[:len(own_grams) - -(-percent * len(own_grams) // 100) + m] ^ np.uint64(0x3C6EF372FE94F82B))
                keys = np.array([prefix[list(some)].sum() for some in combinations(range(len(prefix)), m)], dtype=np.uint64)
                out_rows.append(np.full(len(keys), r))
                out_keys.append(mix(keys + np.uint64(level[r])))
    if not out_rows:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(out_rows), np.concatenate(out_keys).view(np.int64)


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch["text"]):
                part = batch.slice(start, end - start)
                rows, grams, sizes = distinct_ngrams(part["text"], width)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), pa.array(set_ids(rows, grams, sizes)), *map(pa.array, parity_sketches(rows, grams, sizes))],
                    names=["doc_id", "n_shingles", "set_id", *SKETCH])
    return run


def _keys(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task meet here, not after the shuffle
        for batch in batches:
            for start, end in row_slices(batch["text"]):
                rows, grams, sizes = distinct_ngrams(batch["text"].slice(start, end - start), width)
                ids = set_ids(rows, grams, sizes)
                new = np.zeros(len(ids), dtype=bool)
                for r, one in enumerate(ids.tolist()):
                    if one not in seen:
                        seen.add(one)
                        new[r] = True
                wanted = new[rows]
                rows, keys = fragment_keys(rows[wanted], grams[wanted], np.where(new, sizes, 0), percent)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[rows])], names=["key", "set_id"])
    return run


def _segments(width: int, fragments: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch["text"]):
                rows, grams, sizes = distinct_ngrams(batch["text"].slice(start, end - start), width)
                ids = set_ids(rows, grams, sizes)
                fragment = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
                starts = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(fragment.astype(np.int64), prepend=-1) != 0))
                held = pa.ListArray.from_arrays(pa.array(np.append(starts, len(grams)), pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows[starts]]), pa.array(fragment[starts].astype(np.int32)), pa.array(sizes[rows[starts]]), held],
                    names=["set_id", "fragment", "size", "grams"])
    return run


def _may_link(percent: int) -> Column:
    """Whether sizes and parity sketches of sets a and b leave room for a link."""
    differ = sum(F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in SKETCH)
    ratio = F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    return ratio & (differ * (100 + percent) <= (100 - percent) * (F.col("size_a") + F.col("size_b")))


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The stored candidate pairs whose similarity reaches the threshold.

    Each fragment of a pair gives a partial overlap; the sum of them decides.
    """
    left = segments.select(F.col("set_id").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    right = segments.select(F.col("set_id").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    partial = (pairs.where("a <> b").join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common")))
    sums = partial.groupBy("a", "b").agg(F.sum("common").alias("common"), F.first("size_a").alias("size_a"), F.first("size_b").alias("size_b"))
    with settings(pairs.sparkSession, BLOOM):
        return stored(sums.where(f"100 * common >= {percent} * (size_a + size_b - common)").select("a", "b"), "links")


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets that meet under keys whose sets are not all in one component, with their components."""
    members = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    split = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    return members.join(split, "key", "left_semi")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def ngram_jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Components of documents linked by n-gram similarity.

    Two documents are linked when ``100 * |A n B| >= percent * |A u B|`` for
    their sets of distinct ``width``-word n-grams; a text with fewer words is one
    n-gram, and a null or blank text has none and no links.  Returns one row for
    every input row: ``doc_id``, ``n_shingles`` (set size) and ``component_id``,
    the smallest id reachable by links.  Repeated rows are copies of each other.
    A null id never becomes a component id unless all ids of the component are
    null.  Other columns are ignored.  ``percent`` must lie in 1..100.

    Sets are compared by 64-bit hashes of their n-grams.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sets = stored(texts.mapInArrow(_sets(width), f"doc_id {kind}, n_shingles bigint, set_id bigint, " + ", ".join(f"{s} bigint" for s in SKETCH)), "sets")

    keys = texts.mapInArrow(_keys(width, percent), "key bigint, set_id bigint")
    order = Window.partitionBy("key").orderBy("set_id")
    met = stored(keys.withColumns({"least": F.first("set_id").over(order), "before": F.lag("set_id").over(order)})
                 .where("set_id <> least and set_id <> before"), "met")
    active = met.select("set_id").union(met.select(F.col("least").alias("set_id"))).distinct()
    same = sets.join(active, "set_id", "left_semi").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")).alias("one"), F.first("n_shingles").alias("size"), *[F.first(s).alias(s) for s in SKETCH])
    same = stored(same.withColumn("chosen_id", F.col("one.doc_id")).drop("one"), "active")
    side = lambda x: same.select(F.col("set_id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("size", *SKETCH)])

    tried = met.select(F.col("least").alias("a"), F.col("set_id").alias("b")).union(met.select(F.col("before").alias("a"), F.col("set_id").alias("b"))).distinct()
    tried = stored(tried.join(side("a"), "a").join(side("b"), "b").where(_may_link(percent)).select("a", "b"), "pairs")
    with settings(spark, BLOOM):
        # A few other documents may share a hash; their sets are then counted as well or never asked for.
        chosen = texts.withColumn("hash", F.xxhash64("doc_id")).join(same.where("size > 0").select(F.xxhash64("chosen_id").alias("hash")), "hash", "left_semi")
        segments = stored(
            chosen.select("doc_id", "text").mapInArrow(_segments(width, COUNTING_FRAGMENTS), "set_id bigint, fragment int, size bigint, grams array<bigint>")
            .dropDuplicates(["set_id", "fragment"]), "segments")

    links = _links(tried, segments, percent)
    groups = connected_components(links)
    everyone = met.select("key", "set_id").union(met.select("key", F.col("least").alias("set_id"))).distinct()
    apart = stored(_still_apart(everyone, groups), "members")
    popular = apart.join(apart.groupBy("key").count(), "key").groupBy("set_id").agg(F.sum("count").alias("meets"))
    centres = apart.join(popular, "set_id").groupBy("key").agg(F.max(F.struct("meets", "set_id")).alias("centre")).select("key", F.col("centre.set_id").alias("a"))
    spokes = apart.join(centres, "key").where("a <> set_id").select(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b")).distinct()
    spokes = stored(spokes.join(side("a"), "a").join(side("b"), "b").where(_may_link(percent)).select("a", "b").join(tried, ["a", "b"], "left_anti"), "pairs")
    groups = _joined(groups, _links(spokes, segments, percent))

    members = stored(_still_apart(everyone, groups).join(same.drop("chosen_id"), "set_id"), "members")
    left, right = (members.select("key", F.col("set_id").alias(x), F.col("component").alias(f"part_{x}"), *[F.col(c).alias(f"{c}_{x}") for c in ("size", *SKETCH)]) for x in "ab")
    rest = left.join(right, "key").where((F.col("a") < F.col("b")) & (F.col("part_a") != F.col("part_b")) & _may_link(percent)).select("a", "b").distinct()
    rest = stored(rest.join(tried.union(spokes), ["a", "b"], "left_anti"), "pairs")
    groups = _joined(groups, _links(rest, segments, percent))

    groups = stored(groups, "groups")
    discard(met, same, tried, segments, links, apart, spokes, members, rest)
    own = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least_id"))
    own = own.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = own.join(own.groupBy("component").agg(F.min("least_id").alias("component_id")), "component").select("set_id", "component_id")
    return sets.join(names, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: four-word n-grams, similarity of 0.85 or more."""
    return ngram_jaccard_components(read_table(spark, root, "documents"), width=4, percent=85)
