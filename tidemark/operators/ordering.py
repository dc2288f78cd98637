"""Previous-row lookups that stay balanced when one table dominates.

A plain `lag() OVER (PARTITION BY table ORDER BY t)` sends every row of a table to one
task. Here rows are windowed per (table, time bucket) instead, and the first row of each
bucket takes its predecessor from the last row of the table's previous non-empty bucket,
found on a per-bucket aggregate that holds one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys, order: str, values, bucket: Column) -> DataFrame:
    """Add `prev_<order>` and `prev_<value>` columns: the previous row within `keys`.

    `df` must hold at most one row per (keys, order). Only without `values` may rows be equal in
    `order`: all but one of them then have an equal `prev_<order>`. `bucket` must be
    non-decreasing in `order` (for example the UTC day of a timestamp).
    """
    keys = list(keys)
    values = list(values)
    tracked = [order] + values
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    for c in tracked:
        b = b.withColumn(f"_lag_{c}", F.lag(c).over(inner))
    b = b.withColumn("_first", F.row_number().over(inner) == 1)

    last = b.groupBy(*keys, "_bucket").agg(F.max(F.struct(*tracked)).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(per_key).alias("_carry"))

    joined = b.join(carry, keys + ["_bucket"], "left")
    for c in tracked:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}"))
        )
    return joined.drop("_bucket", "_first", "_carry", *[f"_lag_{c}" for c in tracked])
