"""Previous / next row within a key's history, safe for keys with huge histories.

`lag` over `Window.partitionBy(key)` sends a key's whole history to one task.
The walk-in account holds a tenth of all appointments, so that task would hold
a tenth of the table.  Here the history is cut into buckets (for example
days) that are monotone in the order:

1. Within (key, bucket) an ordinary window gives the neighbour of every row
   but the bucket's first (or last), and, for each row, the bucket's last
   (or first) row.
2. The bucket edge rows - one per bucket - take their neighbour from the
   neighbouring bucket with a window per key over those edge rows only: per
   key that is one row per bucket (at most a few thousand days), not one per
   event.
3. The two sets of rows are unioned; there is no join.

The result is exactly the neighbour in the full order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: list[str],
    carry: list[str],
    direction: str = "previous",
    prefix: str | None = None,
) -> DataFrame:
    """Add `<prefix><c>` for each c in `carry`, taken from the previous (or next)
    row of the same key in `order`.  `bucket` must never decrease along `order`.
    Rows whose key is null get nulls."""
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    before = direction == "previous"
    fields = list(dict.fromkeys(order + carry))
    payload = F.struct(*[F.col(c) for c in fields])

    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    whole_bucket = Window.partitionBy(key, "_bucket")
    near = F.lag(payload).over(within) if before else F.lead(payload).over(within)
    # The edge of a bucket, as seen from the neighbouring bucket.
    edge = F.max(payload).over(whole_bucket) if before else F.min(payload).over(whole_bucket)
    b = b.withColumn("_near", near).withColumn("_edge", edge)

    inner = b.filter(F.col("_near").isNotNull()).withColumn("_found", F.col("_near"))
    across = Window.partitionBy(key).orderBy("_bucket")
    other = F.lag("_edge").over(across) if before else F.lead("_edge").over(across)
    edges = b.filter(F.col("_near").isNull()).withColumn("_found", other)
    found = F.when(F.col(key).isNotNull(), F.col("_found"))
    return inner.unionByName(edges).select(
        *[F.col(c) for c in df.columns],
        *[found[c].alias(f"{prefix}{c}") for c in carry],
    )
