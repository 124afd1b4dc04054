"""Text generation over batches of prompts, with any model.

A model is a function from a list of prompts to a list of texts, built once per
task.  The default one needs no weights: it writes the words that most often
follow one another in its prompt, so its answers can be checked.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import Tables

Model = Callable[[list[str]], list[str]]

#: Unicode white space, without the separators 1C to 1F that Python adds to it.
WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
MOST_WORDS = 200


def follow_words(prompt: str, most_words: int = MOST_WORDS) -> str:
    """The most frequent word, then each time the unwritten word that most often follows the last one.

    Equal counts go to the word that comes first by code point.
    """
    words = WORD.findall(prompt)
    followers: dict[str, Counter[str]] = defaultdict(Counter)
    for word, after in zip(words, words[1:]):
        followers[word][after] += 1
    written: dict[str, None] = {}
    choices = Counter(words)
    while choices and len(written) < most_words:
        word = min(choices, key=lambda w: (-choices[w], w))
        written[word] = None
        choices = {w: n for w, n in followers[word].items() if w not in written}
    return " ".join(written)


def follower_model() -> Model:
    return lambda prompts: [follow_words(p) for p in prompts]


def summary_prompts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the prompt that asks for a summary, for each document with a text; braces in names and texts stay as they are."""
    prompt = F.concat(F.lit("Summarize the following document '"), F.coalesce("source", F.lit("Unknown Document")), F.lit("':"),
                      F.col("text"), F.lit("Please provide the summary and key points."))
    return documents.where("text IS NOT NULL").select("doc_id", prompt.alias("prompt"))


def generate(prompts: DataFrame, make_model: Callable[[], Model] = follower_model) -> DataFrame:
    """Adds ``generated``, the model's answer to ``prompt``; ``make_model`` runs once per task."""
    ship_package(prompts.sparkSession)

    @F.pandas_udf("string")
    def answers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = make_model()
        for batch in batches:
            yield pd.Series(model(batch.tolist()), dtype=object)

    return prompts.withColumn("generated", answers("prompt"))


def batch_generation_model_job(spark, root):
    return generate(summary_prompts(Tables(spark, root).documents))
