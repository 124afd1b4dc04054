"""Mixing sources to target weights, with a cap on repetition.

Every source gets a share of the mix by its weight.  A source that would have to
be repeated more often than allowed is held at its cap, and what it cannot take
is shared out again among the others by weight, until no source is above its
cap.  A source's target then becomes whole repetitions of all its documents plus
one seeded partial pass, which ends inside a document so that the target is met
to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.quality_rules import SPACE, WORD
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

#: Slices of a source's seeded order; only the slice in which its partial pass ends is sorted.
SLICES = 4096


def source_targets(sources: DataFrame, budget: float, most_epochs: float) -> DataFrame:
    """Adds ``target`` to a table of sources with ``source_size`` and ``weight``.

    Targets add up to ``budget``, or to all caps together if those are smaller.
    Each round holds the sources above their cap there and looks at the others
    again; it brings two totals to the driver, never the sources themselves.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    share = F.lit(0.0)
    held_before = -1
    while True:
        full = (F.col("weight") * share >= cap) if held_before >= 0 else F.lit(False)
        held, taken, weight = sources.agg(F.count(F.when(full, 1)), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if held == held_before or not weight:
            break
        share, held_before = F.lit(float((budget - (taken or 0.0)) / weight)), held
    return sources.withColumn("target", F.least(cap, F.col("weight") * share) if weight else cap)


def mix_sources(docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, most_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words, not null);
    ``weights`` has ``source`` and a positive ``weight`` for every source, null
    included.  The mix holds ``budget_share`` times all words.  Returns
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``,
    the words the mix takes with repeats counted: whole copies first, then the
    first ``taken % size`` words.

    The partial pass follows a seeded hash of id and size, ties broken by id, so
    reruns agree.  Repeated rows are documents of their own and empty documents
    take nothing.  A large source is never sorted as a whole: sums over slices of
    the seeded order find the slice in which the pass ends.
    """
    rows = docs.select("doc_id", "source", "size").withColumn("slice", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(SLICES)).cast("int"))
    slices = stored(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    totals = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    budget = budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    named = weights.select(F.col("source").alias("of"), "weight")
    sources = stored(totals.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "sources")
    targets = source_targets(sources, budget, most_epochs)
    # Whole passes over the source, and the words of the last, partial one.
    targets = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("partial", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("bigint"))

    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = slices.withColumn("ahead", F.coalesce(F.sum("slice_size").over(order), F.lit(0))).select(F.col("source").alias("of"), F.col("slice").alias("of_slice"), "slice_size", "ahead")
    ahead = ahead.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    placed = rows.join(ahead, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice"))).drop("of", "of_slice")

    ends_here = (F.col("ahead") < F.col("partial")) & (F.col("ahead") + F.col("slice_size") > F.col("partial"))
    whole = placed.where(~ends_here).withColumn("extra", F.when(F.col("ahead") < F.col("partial"), F.col("size")).otherwise(0))
    inside = Window.partitionBy("source").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left: Column = F.col("partial") - F.col("ahead") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    cut = placed.where(ends_here).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    return whole.unionByName(cut).select("doc_id", "source", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("extra")).cast("bigint").alias("taken"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of each document; a null text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(f"{WORD}+")), F.lit(0)).cast("bigint").alias("size"))


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for every source: the cycle's values in code-point order of the names, null last.

    The window numbers the distinct source names, of which there is one row each.
    """
    names = sizes.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)).alias("weight"))


def mixed_documents(docs: DataFrame, **options: float) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, the last time perhaps only its first words.

    Columns and their order stay.  Documents that the mix does not take have no
    row, empty ones among them.  Rows equal in id and size are taken equally.
    """
    sizes = stored(document_sizes(docs), "sizes")
    taken = mix_sources(sizes, stored(cyclic_weights(sizes), "weights"), **options).where("taken > 0")
    taken = taken.groupBy("doc_id", "size").agg(F.max("taken").alias("_taken")).toDF("_of", "_size", "_taken")
    size = F.coalesce(F.regexp_count("text", F.lit(f"{WORD}+")), F.lit(0))
    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_of")) & (size == F.col("_size")))
    # One entry per copy: the number of its words, or null for all of them.
    rest = F.col("_taken") % F.col("_size")
    copies = F.array_repeat(F.lit(None).cast("bigint"), F.floor(F.col("_taken") / F.col("_size")).cast("int"))
    each = joined.withColumn("_words", F.explode(F.concat(copies, F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))))
    # Cut after each word, so that the gaps before the words stay as they are.
    start = F.array_join(F.slice(F.split("text", f"(?<={WORD})(?={SPACE})"), F.lit(1), F.col("_words").cast("int")), "")
    return each.withColumn("text", F.when(F.col("_words").isNull(), F.col("text")).otherwise(start)).select(docs.columns)


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source: weights 5, 2, 1 in turn, half as much again as there is, no source more than twice."""
    sizes = stored(document_sizes(read_table(spark, root, "documents")), "sizes")
    return mix_sources(sizes, stored(cyclic_weights(sizes), "weights")).drop("source")
