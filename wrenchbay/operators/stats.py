"""Exact medians per group without gathering a group's values in one buffer.

`percentile`/`median` aggregates keep every value of a group in memory, so a
label holding a third of the table would sit in one task.  A median only
needs the value *histogram*: the rows are first counted per (group, value),
which combines map-side and is bounded by the number of distinct values
(prices have at most ten million), then a running count over that histogram
finds the middle position(s).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """(group, name): the median of non-null `value`, the mean of the two middle
    values for an even count; exact for decimal and integer values."""
    hist = (
        df.filter(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    mids = hist.groupBy(group).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"),
    )
    return mids.select(group, ((F.col("_lo") + F.col("_hi")) / 2).alias(name))
