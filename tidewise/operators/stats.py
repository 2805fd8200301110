"""Global order statistics that stay distributed.

Spark's exact ``median`` merges every distinct value of a column in one task.
Here distinct values are counted and dealt out by range, each range reports how
many rows it holds, and only the range with the wanted rank is put in order.
The driver sees one small row per range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value_ranges(vals: DataFrame) -> list:
    """(low, high, rows) of consecutive ranges that cover all values, one per shuffle partition."""
    dealt = vals.groupBy("v").count().repartitionByRange("v").withColumn("part", F.spark_partition_id())
    ranges = dealt.groupBy("part").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("count").alias("rows"))
    return sorted(ranges.collect(), key=lambda r: (math.isnan(r.low), r.low))


def _at_ranks(df: DataFrame, column: str, ranks) -> tuple[int, float, float] | None:
    """(rows, x1, x2): the values at the two neighbouring 0-based ranks that ``ranks`` gives for a row count."""
    v = F.col("v")
    vals = df.select(F.col(column).cast("double").alias("v")).where(v.isNotNull())
    ranges = _value_ranges(vals)
    n = sum(r.rows for r in ranges)
    if n == 0:
        return None
    k1, k2 = ranks(n)
    before, below, hit = 0, 0, []
    for r in ranges:
        if before <= k2 and before + r.rows > k1:
            below = below if hit else before
            hit.append(r)
        before += r.rows
    counts = vals.where((v >= hit[0].low) & (v <= hit[-1].high)).groupBy("v").count()
    upto = F.sum("count").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)) + below
    row = counts.select("v", upto.alias("upto")).agg(
        F.min(F.when(F.col("upto") > k1, v)).alias("x1"), F.min(F.when(F.col("upto") > k2, v)).alias("x2")).first()
    return n, row.x1, row.x2


def exact_quantile_value(df: DataFrame, column: str, q: float) -> float | None:
    """Exact quantile, interpolated linearly at position ``q * (n - 1)``; None if empty.

    Cache or checkpoint ``df`` first: it is scanned twice.
    """
    found = _at_ranks(df, column, lambda n: (math.floor(q * (n - 1)), math.ceil(q * (n - 1))))
    if found is None:
        return None
    n, x1, x2 = found
    return x1 if x1 == x2 else x1 + (x2 - x1) * (q * (n - 1) % 1)


def exact_median_value(df: DataFrame, column: str) -> float | None:
    """Middle value, or the mean of the two middle values for an even count."""
    found = _at_ranks(df, column, lambda n: ((n - 1) // 2, n // 2))
    if found is None:
        return None
    n, x1, x2 = found
    return x1 if n % 2 == 1 else (x1 + x2) / 2.0
