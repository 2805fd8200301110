"""Gap filling for readings: forward, then backward, then a global median.

A busy gauge, or a group of repeated copies, may hold a large share of all
rows, so filling never sorts one gauge's record, or one copy group, in one
task.  Copies collapse into one row per gauge and time, a few batches at a time before the
shuffle and fully after it; the shuffle moves a day's readings as arrays, several times smaller in
memory than rows; times are filled inside each day; each day's first and last value is carried to
other days; only rows that miss a value are joined to the times that miss one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tidewise.functions.columns import nan_to_null
from tidewise.operators.stats import exact_median_value
from tidewise.session import cut_lineage


#: Arrow batches whose rows are merged together, 10,000 rows each by default.
MERGED_BATCHES = 32


def _merge_copies(rows: DataFrame, by: Sequence[str], into: Sequence[str] = ()) -> DataFrame:
    """``rows`` with those of a few batches that are equal in ``by`` merged into one, holding the maximum of each other column.

    With ``into``, merged rows that are equal in these columns then become one row, holding an array of each other column.
    This needs no shuffle, so rows of batches further apart stay apart.
    """
    names, by, into = rows.columns, list(by), list(into)

    def gather(table: pa.Table, keys: list[str], how: str) -> pa.Table:
        found = table.group_by(keys, use_threads=False).aggregate([(c, how) for c in names if c not in keys])
        return found.select([c if c in keys else f"{c}_{how}" for c in names]).rename_columns(names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, MERGED_BATCHES):
            merged = gather(pa.Table.from_batches(some), by, "max")
            yield from (gather(merged, into, "list") if into else merged).to_batches(max_chunksize=10_000)

    return rows.mapInArrow(merge, StructType([
        StructField(f.name, ArrayType(f.dataType)) if into and f.name not in into else f for f in rows.schema]))


def fill_forward_backward(df: DataFrame, value: str = "sea_level", out: str = "filled_level",
                          key: str = "station_name", order: Sequence[str] = ("obs_time",)) -> DataFrame:
    """Fill ``value`` per ``key`` in ``order``: last present value at or before the row,
    else the first present value of the key.  Adds no rows; present values stay.

    NaN counts as missing; the ``value`` column itself is returned unchanged.
    Rows tied on ``order`` see each other's values, so a missing reading takes a
    value reported at the same time; among several, the largest.  The first column of ``order`` is a time.

    Steps: (1) one row per key and time, dealt out by key and day in a single shuffle,
    before which nearby copies are merged and a day's times packed into arrays; (2) forward fill inside each day;
    (3) each day's first and last value per key, carried across days by a window over
    that much smaller table; (4) only rows and times that miss a value are joined.
    """
    order = list(order)
    cols = [c for c in df.columns if c != out]
    d = df.withColumn("_v", nan_to_null(value))
    day = F.coalesce(F.to_date(order[0]), F.lit("0001-01-01").cast("date"))  # rows without a time come first
    # Both readers of ``times`` take all its columns, so that Spark shuffles them once for the two.
    seen = d.where(F.col(key).isNotNull()).select(
        key, day.alias("_day"), *order, F.col("_v").alias("_tv"), F.col("_v").isNull().alias("_gap"))
    times = (_merge_copies(seen, [key, "_day", *order], into=[key, "_day"]).repartition(key, "_day")
             .select(key, "_day", F.inline(F.arrays_zip(*order, "_tv", "_gap")))
             .groupBy(key, "_day", *order).agg(F.max("_tv").alias("_tv"), F.max("_gap").alias("_gap")))
    in_day = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    time = F.struct(*order)
    at = F.when(F.col("_tv").isNotNull(), time)
    days = times.groupBy(key, "_day").agg(
        F.min(time).alias("_from"), F.min_by("_tv", at).alias("_first"), F.max_by("_tv", at).alias("_last"), F.max("_gap").alias("_gaps"))
    across = Window.partitionBy(key).orderBy("_from")
    days = days.select(
        key, "_day", "_gaps",
        F.last("_last", ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.first("_first", ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_lead")).where("_gaps")
    fills = (times.withColumn("_ff", F.last("_tv", ignorenulls=True).over(in_day)).where("_gap")
             .join(days, [key, "_day"], "left")
             .select(key, *order, F.coalesce("_ff", "_carry", "_lead").alias("_fill")))
    kept = d.where(F.col("_v").isNotNull()).select(*cols, F.col("_v").alias(out))
    missing = (d.where(F.col("_v").isNull()).join(fills, [key, *order], "left")
               .select(*cols, F.col("_fill").alias(out)))
    return kept.unionByName(missing)


def fill_with_value(df: DataFrame, column: str, fill: float | None) -> DataFrame:
    if fill is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(float(fill))))


def fill_global_median(df: DataFrame, column: str = "filled_level") -> DataFrame:
    """NULLs of ``column`` take the exact median of its non-null values (every row counts)."""
    df = cut_lineage(df)
    return fill_with_value(df, column, exact_median_value(df, column))


def fill_global_median_approx(df: DataFrame, column: str = "filled_level",
                              accuracy: int = 1000) -> DataFrame:
    """Like :func:`fill_global_median` with a sketch median (rank error n/accuracy).

    One pass builds a bounded-size quantile sketch per partition; the merged
    sketch yields the fill value.
    """
    df = cut_lineage(df)
    m = df.agg(F.percentile_approx(F.col(column), F.lit(0.5), F.lit(accuracy))).first()[0]
    return fill_with_value(df, column, m)
