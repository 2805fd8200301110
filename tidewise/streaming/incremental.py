"""Incremental daily features: apply new readings without recomputing from scratch.

State is a table of mergeable per-day partial aggregates (count, mean and sum
of squared deviations, extremes, earliest coordinates).  An increment is
aggregated to the same shape, merged into the days it touches (Chan's
parallel update keeps the variance exact to rounding), and only the gauges it
touches have their features recomputed, because rolling windows and gauge
statistics can change every day of a touched gauge.  The work per increment
grows with the daily table of the touched gauges, not with the raw history.

Each increment writes a complete new version folder and then records itself
in a small progress table; a rerun skips recorded increments, and an
increment interrupted before its record is redone from the last version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.columns import nan_to_null
from tidewise.operators.features import daily_features
from tidewise.operators.rollup import DAILY_COLUMNS
from tidewise.schemas import DAILY_FEATURE_COLUMNS
from tidewise.session import path_exists

KEYS = ["station_name", "date"]


def day_partials(readings: DataFrame) -> DataFrame:
    """Per (gauge, day): rows, valued count, mean, M2, max, min and earliest coordinates."""
    v = nan_to_null("sea_level")
    keyed = readings.where(F.col("station_name").isNotNull() & F.col("obs_time").isNotNull())

    def first_at(c):
        return F.min_by(F.struct(F.col("obs_time").alias("t"), F.col(c).alias("x")),
                        F.when(F.col(c).isNotNull(), F.col("obs_time")))

    return (keyed.groupBy("station_name", F.to_date("obs_time").alias("date"))
            .agg(F.count("*").alias("rows"), F.count(v).alias("n"), F.avg(v).alias("mean"),
                 (F.var_pop(v) * F.count(v)).alias("m2"), F.max(v).alias("vmax"),
                 F.min(v).alias("vmin"), first_at("latitude").alias("lat"),
                 first_at("longitude").alias("lon")))


def _earliest(a: F.Column, b: F.Column) -> F.Column:
    return (F.when(a.isNull() | a["x"].isNull(), b).when(b.isNull() | b["x"].isNull(), a)
            .when(b["t"] < a["t"], b).otherwise(a))


def merge_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two partial tables key by key (full outer join on gauge and day)."""
    a = old.select(*KEYS, *[F.col(c).alias(f"a_{c}") for c in old.columns if c not in KEYS])
    b = new.select(*KEYS, *[F.col(c).alias(f"b_{c}") for c in new.columns if c not in KEYS])
    j = a.join(b, KEYS, "full_outer")
    na, nb = F.coalesce("a_n", F.lit(0)), F.coalesce("b_n", F.lit(0))
    n = na + nb
    delta = F.col("b_mean") - F.col("a_mean")
    mean = (F.when(nb == 0, F.col("a_mean")).when(na == 0, F.col("b_mean"))
            .otherwise(F.col("a_mean") + delta * nb / n))
    m2 = (F.when(nb == 0, F.col("a_m2")).when(na == 0, F.col("b_m2"))
          .otherwise(F.col("a_m2") + F.col("b_m2") + delta * delta * na * nb / n))
    return j.select(
        *KEYS, (F.coalesce("a_rows", F.lit(0)) + F.coalesce("b_rows", F.lit(0))).alias("rows"),
        n.alias("n"), mean.alias("mean"), m2.alias("m2"),
        F.greatest("a_vmax", "b_vmax").alias("vmax"), F.least("a_vmin", "b_vmin").alias("vmin"),
        _earliest(F.col("a_lat"), F.col("b_lat")).alias("lat"),
        _earliest(F.col("a_lon"), F.col("b_lon")).alias("lon"))


def finalize_partials(partials: DataFrame) -> DataFrame:
    """Partial aggregates to the daily rollup columns."""
    std = F.when(F.col("n") >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1)))
    return partials.select(*KEYS, F.col("mean").alias("value"), F.col("vmax").alias("value_max"),
                           F.col("vmin").alias("value_min"),
                           F.coalesce(std, F.lit(0.0)).alias("value_std"),
                           F.col("lat")["x"].alias("latitude"), F.col("lon")["x"].alias("longitude")
                           ).select(*DAILY_COLUMNS)


def _progress(spark: SparkSession, state_dir: str) -> list:
    if not path_exists(spark, f"{state_dir}/progress"):
        return []
    return [r.asDict() for r in spark.read.json(f"{state_dir}/progress").orderBy("version").collect()]


def apply_increment(spark: SparkSession, state_dir: str, name: str, readings: DataFrame) -> int:
    """Merge one named batch of readings into the state; returns the state version.

    An increment already recorded in the progress table is not applied again.
    """
    done = _progress(spark, state_dir)
    if any(p["increment"] == name for p in done):
        return max(p["version"] for p in done)
    version = (max(p["version"] for p in done) + 1) if done else 1
    new = day_partials(readings)
    out = f"{state_dir}/v{version}"
    if done:
        prev = f"{state_dir}/v{version - 1}"
        old = spark.read.parquet(f"{prev}/partials")
        touched = new.select("station_name").distinct()
        merged = merge_partials(old.join(touched, "station_name", "left_semi"), new)
        partials = old.join(touched, "station_name", "left_anti").unionByName(merged)
        partials.write.mode("overwrite").parquet(f"{out}/partials")
        fresh = daily_features(finalize_partials(
            spark.read.parquet(f"{out}/partials").join(touched, "station_name", "left_semi")))
        kept = spark.read.parquet(f"{prev}/features").join(touched, "station_name", "left_anti")
        kept.unionByName(fresh.select(*DAILY_FEATURE_COLUMNS)).write.mode("overwrite") \
            .parquet(f"{out}/features")
    else:
        new.write.mode("overwrite").parquet(f"{out}/partials")
        daily_features(finalize_partials(spark.read.parquet(f"{out}/partials"))) \
            .write.mode("overwrite").parquet(f"{out}/features")
    spark.createDataFrame([(version, name)], "version int, increment string").coalesce(1) \
        .write.mode("append").json(f"{state_dir}/progress")
    return version


def current_features(spark: SparkSession, state_dir: str) -> DataFrame:
    done = _progress(spark, state_dir)
    if not done:
        raise RuntimeError(f"no increment has been applied under {state_dir}")
    version = max(p["version"] for p in done)
    return spark.read.parquet(f"{state_dir}/v{version}/features").select(*DAILY_FEATURE_COLUMNS)
