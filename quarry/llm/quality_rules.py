"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs misjudge collections that differ by nature: tables, code and
prose have other shares of symbols, capitals and repeated lines.  Here every
measure is summarised in one quantile sketch per language and source.  Sketches
merge, so they are built where the rows are, and a small source borrows the
merged sketch of its language.  A document is dropped when a measure lies far
outside the usual range of its own collection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5

#: Measures that count against a document when unusually high, and by how much it must exceed the usual range of its
#: collection.  Many collections hold hardly any symbols or repeats, so their range alone would make one of them an offence.
MEASURES = {"symbols_per_word": 0.1, "capital_share": 0.03, "duplicate_line_share": 0.2, "repeated_word_share": 0.1, "word_length": 0.5}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often lambdas inside refer to it."""
    return F.transform(F.array(value), body)[0]


def _covered(positions: Column) -> Column:
    """Number of words in windows that start at the given ascending positions."""
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("total"))
    step = lambda acc, at: F.struct(at.alias("last"), (acc.total + F.least(F.lit(WINDOW), at - acc.last)).alias("total"))
    return F.aggregate(positions, start, step, lambda acc: acc.total)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text."""
    starts = lambda all_words: F.sequence(F.lit(1), F.size(all_words) - (WINDOW - 1))
    windows = _let(words, lambda w: F.transform(starts(w), lambda at: F.xxhash64(F.slice(w, at, F.lit(WINDOW)))))

    def repeats(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        same = lambda rows, one, other: F.coalesce(F.get(rows, other).h == one.h, F.lit(False))
        twice = _let(ordered, lambda rows: F.filter(rows, lambda one, i: same(rows, one, i - 1) | same(rows, one, i + 1)))
        return _covered(F.sort_array(F.transform(twice, lambda one: one.at)))

    found = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeats(h)).otherwise(F.lit(0).cast("bigint")))
    return F.when(F.size(words) < 2 * 1 + WINDOW - 1, F.lit(0).cast("bigint")).otherwise(found)


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Word, symbol and repetition counts of each text; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"), F.col(text_column).alias("text"))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = base.select("doc_id", "lang", "source", words.alias("words"), lines.alias("lines"),
                          F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                          F.regexp_count(text, F.lit(r"[A-Z]")).cast("bigint").alias("n_capitals"))
    return counted.select(
        "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("bigint").alias("word_chars"), "n_symbols", "n_capitals",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"))


def _rates(measures: DataFrame) -> DataFrame:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return measures.withColumns({
        "symbols_per_word": share("n_symbols", "n_words"), "capital_share": share("n_capitals", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"), "repeated_word_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words")})


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def adaptive_thresholds(rates: DataFrame, spread: float = 3.0, least_documents: int = 100) -> DataFrame:
    """Upper limit of every measure for each language and source.

    The usual range ends at the upper quartile plus ``spread`` times the distance
    between the quartiles, or at the ninth decile if that is higher, as it is
    where the quartiles coincide; the limit lies the measure's margin above.
    Texts that fail the fixed rules do not count as usual.  A source with fewer
    than ``least_documents`` others uses its language's merged sketch.
    """
    names = list(MEASURES)
    own = rates.where(~_base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n_documents"), *[F.kll_sketch_agg_double(name, 1024).alias(name) for name in names])
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(name, 1024).alias(f"all_{name}") for name in names])
    both = own.join(whole.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n_documents") >= least_documents, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, high, top = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75, 0.9))
        # Rounded up to two decimals: sketches are approximate, and a rerun must not move a limit by a hair.
        return (F.ceil(100 * (F.greatest(high + spread * (high - low), top) + MEASURES[name])) / 100).alias(f"most_{name}")

    return both.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), *[limit(name) for name in names])


def quality_verdicts(docs: DataFrame, **columns: str) -> DataFrame:
    """Counts and a verdict for every document.

    ``base_failed`` marks texts of fewer than ten words and texts in which more
    than a fifth of the words lie in repeated five-word windows.  ``kept`` is
    false for those and for texts with a measure above the limit of their
    language and source.  Null and blank texts have no words and fail.  Null
    languages and sources form groups of their own.  Repeated rows each get
    their row; other columns are ignored.
    """
    rates = _rates(stored(text_measures(docs, **columns), "measures"))
    limits = adaptive_thresholds(rates)
    judged = rates.join(limits, F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source")), "left")
    failed = _base_failed()
    usual = F.lit(True)
    for name in MEASURES:
        usual = usual & (F.col(name) <= F.coalesce(F.col(f"most_{name}"), F.lit(float("inf"))))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & usual).alias("kept"), "lang", "source")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of all documents, with limits adapted to language and source."""
    return quality_verdicts(read_table(spark, root, "documents"))
