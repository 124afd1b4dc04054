"""Column expressions shared by many jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order priorities mapped to sales channels: urgent and high are the store
# channel, medium the catalog channel, everything else the web channel.
STORE_PRIORITIES = ("1-URGENT", "2-HIGH")
CATALOG_PRIORITIES = ("3-MEDIUM",)
WEB_ONLY_PRIORITIES = ("4-NOT SPECIFIED", "5-LOW")

# Python's str.isspace() set: Unicode White_Space plus the four ASCII
# information separators U+001C..U+001F.
WHITESPACE = r"[\s\x{1c}-\x{1f}]"


def revenue(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """Discounted line revenue: price × (1 − discount)."""
    return F.col(price) * (F.lit(1.0) - F.col(discount))


def channel(priority: str = "o_orderpriority") -> Column:
    """Sales channel of an order from its priority ('store', 'catalog' or 'web')."""
    p = F.col(priority)
    return (
        F.when(p.isin(*STORE_PRIORITIES), F.lit("store"))
        .when(p.isin(*CATALOG_PRIORITIES), F.lit("catalog"))
        .otherwise(F.lit("web"))
    )


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, as Python's str.strip() does."""
    return F.regexp_replace(col, rf"(?U)^{WHITESPACE}+|{WHITESPACE}+$", "")


def collapse_whitespace(col: Column) -> Column:
    """Turn every run of Unicode whitespace into one space and strip both ends."""
    return ustrip(F.regexp_replace(col, rf"(?U){WHITESPACE}+", " "))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI mode would otherwise raise)."""
    return F.try_divide(num, den)


def year_of(col: str) -> Column:
    return F.year(F.col(col)).cast("int")


def lower_eq(col: str, value: str) -> Column:
    """Case-insensitive text flag, false for null."""
    return F.coalesce(F.lower(F.col(col)) == F.lit(value), F.lit(False))
