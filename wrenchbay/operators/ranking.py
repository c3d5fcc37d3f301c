"""Top-k rows per group, safe for groups holding a large share of the rows.

A plain `row_number()` over `Window.partitionBy(group)` sorts a whole group in
one task.  Here each group is first split into `splits` sub-groups by a hash
of a unique column; the top k of each sub-group is kept (an ordinary window,
spread over many tasks), and the final ranking runs over at most
`splits * k` survivors per group.  Every row of the true top k survives the
first step, so the result is exact.  The hash is deterministic, so a retried
task sees the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: list[Column],
    k: int,
    split_by: str,
    rank_name: str = "rank",
    splits: int = 32,
) -> DataFrame:
    """Rows ranked 1..k within `group` by `order` (which must be a total order)."""
    if k < 1:
        return df.limit(0).withColumn(rank_name, F.lit(None).cast("int"))
    part = F.pmod(F.xxhash64(F.col(split_by)), F.lit(splits))
    first = Window.partitionBy(group, "_split").orderBy(*order)
    survivors = (
        df.withColumn("_split", part)
        .withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= k)
        .drop("_split", "_r")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn(rank_name, F.row_number().over(final)).filter(F.col(rank_name) <= k)
