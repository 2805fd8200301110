"""Daily features: rolling, lag, calendar, seasonal and anomaly columns.

Every frame counts observed daily rows, not calendar days, so a gap in the
record stretches a window instead of shrinking it.  All windows share one
partitioning (by gauge) and one sort (by date), which Catalyst plans as a
single exchange; a gauge's daily rows are bounded by its calendar span, not by
how often it reports.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewise.schemas import DAILY_FEATURE_COLUMNS

ANOMALY_EPS = 1e-9
YEAR_DAYS = 365.25


def _by_station(key: str = "station_name"):
    return Window.partitionBy(key).orderBy("date")


def _trailing(k: int, key: str = "station_name"):
    return _by_station(key).rowsBetween(1 - k, 0)


def rolling_columns(value: str = "value", key: str = "station_name") -> dict[str, F.Column]:
    """Trailing means (3, 7, 14 rows), stds (3, 14) and 14-row extremes of ``value``."""
    v = F.col(value)
    mx = F.max(v).over(_trailing(14, key))
    mn = F.min(v).over(_trailing(14, key))
    return {
        "value_3d_mean": F.avg(v).over(_trailing(3, key)),
        "value_7d_mean": F.avg(v).over(_trailing(7, key)),
        "value_14d_mean": F.avg(v).over(_trailing(14, key)),
        "value_3d_std": F.coalesce(F.stddev_samp(v).over(_trailing(3, key)), F.lit(0.0)),
        "value_14d_std": F.coalesce(F.stddev_samp(v).over(_trailing(14, key)), F.lit(0.0)),
        "value_14d_max": mx,
        "value_14d_min": mn,
        "value_14d_range": mx - mn,
    }


def trend_lag_columns(value: str = "value", key: str = "station_name") -> dict[str, F.Column]:
    """Endpoint slope over 6 rows and 1- and 7-row differences; 0 when a term is missing."""
    v = F.col(value)
    w = _by_station(key)
    return {
        "value_trend7": F.coalesce((v - F.lag(v, 6).over(w)) / F.lit(6.0), F.lit(0.0)),
        "value_diff1": F.coalesce(v - F.lag(v, 1).over(w), F.lit(0.0)),
        "value_diff7": F.coalesce(v - F.lag(v, 7).over(w), F.lit(0.0)),
    }


def calendar_columns(date: str = "date") -> dict[str, F.Column]:
    """Day of year, month, weekday (Monday 0) and the annual sine and cosine."""
    doy = F.dayofyear(F.col(date))
    angle = F.lit(2.0 * math.pi) * doy / F.lit(YEAR_DAYS)
    return {
        "doy": doy.cast("int"),
        "month": F.month(F.col(date)).cast("int"),
        "weekday": F.weekday(F.col(date)).cast("int"),
        "doy_sin": F.sin(angle),
        "doy_cos": F.cos(angle),
    }


def station_stat_columns(value: str = "value", key: str = "station_name") -> dict[str, F.Column]:
    """Mean and sample std (0 under two values) of the gauge's daily means, as window aggregates."""
    whole = Window.partitionBy(key)
    return {
        "st_mean": F.avg(F.col(value)).over(whole),
        "st_std": F.coalesce(F.stddev_samp(F.col(value)).over(whole), F.lit(0.0)),
    }


def anomaly(value: str = "value") -> F.Column:
    """(value - st_mean) / (st_std + eps) against given gauge statistics."""
    return (F.col(value) - F.col("st_mean")) / (F.col("st_std") + F.lit(ANOMALY_EPS))


def centred_anomaly(value: str = "value", key: str = "station_name") -> F.Column:
    """The same anomaly computed on values centred at the gauge's minimum.

    Mathematically equal to :func:`anomaly` with the gauge's own statistics, but
    the difference to the mean is taken between small centred numbers, so a
    constant gauge gets exactly 0 instead of rounding residue divided by eps.
    """
    whole = Window.partitionBy(key)
    centred = F.col(value) - F.min(F.col(value)).over(whole)
    return (centred - F.avg(centred).over(whole)) / (F.col("st_std") + F.lit(ANOMALY_EPS))


def series_stats(daily: DataFrame) -> DataFrame:
    """Per gauge: mean and std of daily means, daily rows and valued daily rows."""
    return daily.groupBy("station_name").agg(
        F.avg("value").alias("st_mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("st_std"),
        F.count("*").alias("n_days"),
        F.count("value").alias("n_value_days"))


def daily_features(daily: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The 27-column daily feature table from a daily rollup.

    ``stats`` (station_name, st_mean, st_std) replaces the gauge statistics, as
    when scoring with statistics stored at training time.
    """
    cols = {**rolling_columns(), **trend_lag_columns(), **calendar_columns()}
    if stats is None:
        cols.update(station_stat_columns())
        out = (daily.select("*", *[c.alias(n) for n, c in cols.items()])
               .withColumn("value_anom", centred_anomaly()))
    else:
        out = (daily.select("*", *[c.alias(n) for n, c in cols.items()])
               .join(stats.select("station_name", "st_mean", "st_std"), "station_name", "left")
               .withColumn("value_anom", anomaly()))
    return out.select(*DAILY_FEATURE_COLUMNS)
