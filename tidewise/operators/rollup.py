"""Daily rollup: one row per gauge and observed calendar day.

A group-by on (gauge, day) with partial aggregation, so a busy gauge is
combined map-side before the shuffle.  Absent days stay absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.functions.columns import day_bucket, nan_to_null

DAILY_COLUMNS = ["station_name", "date", "value", "value_max", "value_min", "value_std",
                 "latitude", "longitude"]


def earliest_present(c: str, time_col: str = "obs_time") -> F.Column:
    """Value of ``c`` at the earliest time where it is not NULL."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(time_col)))


def daily_rollup(readings: DataFrame, value: str = "sea_level") -> DataFrame:
    """Mean, max, min, sample std (0 under two values) and first coordinates per day.

    NaN and NULL levels are skipped; rows without a gauge or a time are ignored.
    """
    v = nan_to_null(value)
    keyed = readings.where(F.col("station_name").isNotNull() & F.col("obs_time").isNotNull())
    return (keyed.groupBy("station_name", day_bucket("obs_time").alias("date"))
            .agg(F.avg(v).alias("value"), F.max(v).alias("value_max"), F.min(v).alias("value_min"),
                 F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias("value_std"),
                 earliest_present("latitude").alias("latitude"),
                 earliest_present("longitude").alias("longitude")))
