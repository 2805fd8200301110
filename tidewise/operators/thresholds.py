"""Flood thresholds per gauge and the daily exceedance flag.

A gauge takes its official level when it has an entry (even an unusable one,
which then falls to the global median), else mean + k * std of its daily
means, else the global median of daily means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.operators.stats import exact_median_value

FALLBACK_K = 1.5


def statistical_thresholds(daily: DataFrame, k: float = FALLBACK_K) -> DataFrame:
    """mean + k * sample std of daily means; NULL under two valued days."""
    return daily.groupBy("station_name").agg(
        (F.avg("value") + F.lit(k) * F.stddev_samp("value")).alias("fallback"))


def percentile_thresholds(daily: DataFrame, p: float = 0.95) -> DataFrame:
    """Exact percentile of daily maxima per gauge, interpolated at p * (n - 1).

    A gauge's daily rows are bounded by its calendar span, so the per-group
    buffer is bounded too.
    """
    return (daily.where(F.col("value_max").isNotNull()).groupBy("station_name")
            .agg(F.percentile(F.col("value_max"), F.lit(p)).alias("p95"),
                 F.count("*").alias("n_days")))


def approx_percentile_thresholds(daily: DataFrame, p: float = 0.95,
                                 accuracy: int = 1000) -> DataFrame:
    """Sketch percentile of daily maxima per gauge: rank error at most n/accuracy."""
    return (daily.where(F.col("value_max").isNotNull()).groupBy("station_name")
            .agg(F.percentile_approx(F.col("value_max"), F.lit(p), F.lit(accuracy)).alias("p95"),
                 F.count("*").alias("n_days")))


def resolve_thresholds(daily: DataFrame, official: DataFrame | None = None,
                       k: float = FALLBACK_K, median: float | None = None) -> DataFrame:
    """One row per gauge with daily rows: official, fallback, thr_used and source.

    ``official`` has columns station_name, official (NULL when unusable); names
    match byte for byte.  ``median`` defaults to the exact median of all daily
    means.
    """
    if median is None:
        median = exact_median_value(daily, "value")
    m = F.lit(median).cast("double")
    stations = statistical_thresholds(daily, k)
    if official is None:
        resolved = stations.select("station_name", F.lit(None).cast("double").alias("official"),
                                   "fallback", F.lit(False).alias("_has"))
    else:
        off = official.select("station_name", "official", F.lit(True).alias("_has"))
        resolved = stations.join(off, "station_name", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    thr = F.when(has, F.coalesce(F.col("official"), m)).otherwise(F.coalesce(F.col("fallback"), m))
    source = (F.when(has & F.col("official").isNotNull(), F.lit("official"))
              .when(has, F.lit("median"))
              .when(F.col("fallback").isNotNull(), F.lit("fallback"))
              .otherwise(F.lit("median")))
    return resolved.select("station_name", "official", "fallback", thr.alias("thr_used"),
                           source.alias("source"))


def exceeded(value_max: str = "value_max", threshold: str = "thr_used") -> F.Column:
    """1 when the daily maximum is strictly above the threshold; NULLs give 0."""
    return F.when(F.col(value_max) > F.col(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def flag_exceedance(daily: DataFrame, resolved: DataFrame) -> DataFrame:
    """Daily rows with thr_used and the exceeded flag (small per-gauge side joined)."""
    return (daily.join(resolved.select("station_name", "thr_used"), "station_name", "left")
            .withColumn("exceeded", exceeded()))


SENSITIVITY_KS = (1.0, 1.5, 2.0, 2.5, 3.0)


def fallback_k_sensitivity(daily: DataFrame, ks=SENSITIVITY_KS) -> DataFrame:
    """Per gauge and multiplier k: the fallback mean + k * std and the share of days above it.

    ``daily`` is read twice: for the gauge statistics, and for the days above
    every level, counted side by side.
    """
    stats = daily.groupBy("station_name").agg(F.avg("value").alias("_m"),
                                              F.stddev_samp("value").alias("_s"))
    level = {float(k): F.col("_m") + F.lit(float(k)) * F.col("_s") for k in ks}
    counts = (daily.select("station_name", "value_max").join(stats, "station_name")
              .groupBy("station_name", "_m", "_s").agg(
                  F.count("*").alias("days"),
                  *[F.count_if(F.col("value_max") > at).alias(f"_above{i}") for i, at in enumerate(level.values())]))
    per_k = F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), at.alias("fallback"), F.col("days"), F.col(f"_above{i}").alias("flagged_days"))
        for i, (k, at) in enumerate(level.items())]))
    return (counts.select("station_name", per_k)
            .withColumn("flagged_share", F.col("flagged_days") / F.col("days")))
