"""Maths prompts and reply scoring for reinforcement fine-tuning data.

Prompts pair each question with a fixed system instruction asking for a
``<reasoning>`` and an ``<answer>`` block; replies are scored for the right
answer, an all-digit answer and the tag format.  All scores are column
expressions (``substring_index``, anchored regular expressions and
occurrence counts), so scoring a corpus is one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import WHITESPACE, ustrip
from quarry.sources.tables import Tables

# The system instruction, one line per element, joined with newlines.
SYSTEM_PROMPT = "\n".join([
    "",
    "Respond in the following format:",
    "<reasoning>",
    "...",
    "</reasoning>",
    "<answer>",
    "...",
    "</answer>",
    "",
])


def math_prompt_build(conversations: DataFrame) -> DataFrame:
    """Chat prompt (system instruction + question) and the reference answer after '####'."""
    per_conv = conversations.groupBy("conv_id").agg(
        F.min_by(F.when(F.col("role") == "user", F.col("text")),
                 F.when(F.col("role") == "user", F.col("turn"))).alias("question"),
        F.max(F.col("role") == "user").alias("has_user"),
        F.min_by(F.when(F.col("role") == "assistant", F.col("text")),
                 F.when(F.col("role") == "assistant", F.col("turn"))).alias("solution"),
    ).filter(F.col("has_user"))
    prompt = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("question").alias("content")),
    )
    answer = ustrip(F.get(F.split(F.col("solution"), "####"), 1))
    return per_conv.select("conv_id", prompt.alias("prompt"), answer.alias("answer"))


def extract_answer(text):
    """Text after the last '<answer>' (all of it when absent), cut before '</answer>', stripped."""
    after = F.substring_index(text, "<answer>", -1)
    return ustrip(F.substring_index(after, "</answer>", 1))


def answer_rewards(conversations: DataFrame) -> DataFrame:
    """Correctness (2.0 on an exact match) and all-digit (0.5) rewards per assistant reply."""
    answers = math_prompt_build(conversations).select(F.col("conv_id").alias("a_conv"), "answer")
    replies = conversations.filter(F.col("role") == "assistant").select("conv_id", "turn", "text")
    extracted = extract_answer(F.col("text"))
    return (
        replies.join(answers, F.col("conv_id") == F.col("a_conv"), "left")
        .select("conv_id", "turn", extracted.alias("extracted"), "answer")
        .select(
            "conv_id", "turn", "extracted",
            F.when(F.coalesce(F.col("extracted") == F.col("answer"), F.lit(False)), 2.0)
            .otherwise(0.0).alias("correctness"),
            F.when(F.coalesce(F.col("extracted").rlike(r"^\p{Nd}+$"), F.lit(False)), 0.5)
            .otherwise(0.0).alias("int_reward"),
        )
    )


def _count(text, literal: str):
    """Non-overlapping occurrences of a literal, as Python's str.count gives."""
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(literal), F.lit("")))) / len(literal))


STRICT_FORMAT = r"^<reasoning>\n[^\n]*\n</reasoning>\n<answer>\n[^\n]*\n</answer>\n\n?\z"
SOFT_FORMAT = rf"(?U)^<reasoning>[^\n]*</reasoning>{WHITESPACE}*<answer>[^\n]*</answer>"


def format_rewards(conversations: DataFrame) -> DataFrame:
    """Strict and soft tag-format rewards and the per-tag count score of each assistant reply."""
    t = F.col("text")

    def once(literal):
        return _count(t, literal) == 1

    tail_block = F.length(F.substring_index(t, "\n</answer>\n", -1))
    tail_tag = F.length(F.substring_index(t, "\n</answer>", -1)) - 1
    xml = (
        F.when(once("<reasoning>\n"), 0.125).otherwise(0.0)
        + F.when(once("\n</reasoning>\n"), 0.125).otherwise(0.0)
        + F.when(once("\n<answer>\n"), F.lit(0.125) - F.lit(0.001) * tail_block).otherwise(0.0)
        + F.when(once("\n</answer>"), F.lit(0.125) - F.lit(0.001) * tail_tag).otherwise(0.0)
    )
    return conversations.filter(F.col("role") == "assistant").select(
        "conv_id", "turn",
        F.when(F.coalesce(t.rlike(STRICT_FORMAT), F.lit(False)), 0.5).otherwise(0.0).alias("strict"),
        F.when(F.coalesce(t.rlike(SOFT_FORMAT), F.lit(False)), 0.5).otherwise(0.0).alias("soft"),
        F.coalesce(xml, F.lit(0.0)).cast("double").alias("xml_count"),
    )


def math_prompt_build_job(spark, root):
    return math_prompt_build(Tables(spark, root).conversations)


def answer_rewards_job(spark, root):
    return answer_rewards(Tables(spark, root).conversations)


def format_rewards_job(spark, root):
    return format_rewards(Tables(spark, root).conversations)
