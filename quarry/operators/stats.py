"""Exact order statistics that stay distributed.

``exact_percentiles`` picks, per group, the value at 0-based position
``min(floor(n * p / 100), n - 1)`` of the ascending values (so the 50th
percentile of 1, 2, 3, 4 is 3).  It first reduces the rows to a histogram of
(group, value, count) with a partial aggregation, then walks running counts
over the histogram.  A group that holds a third of all rows therefore only
costs a sort of its distinct values, never a sort of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      percents: Sequence[float], prefix: str = "p", suffix: str = "") -> DataFrame:
    """Group columns plus one column ``{prefix}{p}{suffix}`` per percent, from non-null values."""
    group_cols = list(group_cols)
    hist = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).alias("_v"))
        .agg(F.count("*").alias("_c"))
    )
    w = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    hist = (
        hist.withColumn("_cum", F.sum("_c").over(w))
        .withColumn("_n", F.sum("_c").over(whole))
        .withColumn("_before", F.col("_cum") - F.col("_c"))
    )
    aggs = []
    for p in percents:
        pos = F.least(F.floor(F.col("_n") * F.lit(float(p)) / F.lit(100.0)), F.col("_n") - 1)
        hit = (F.col("_before") <= pos) & (pos < F.col("_cum"))
        label = str(int(p)) if float(p).is_integer() else str(p).replace(".", "_")
        aggs.append(F.min(F.when(hit, F.col("_v"))).alias(f"{prefix}{label}{suffix}"))
    return hist.groupBy(*group_cols).agg(*aggs)

