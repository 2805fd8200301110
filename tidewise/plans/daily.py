"""Daily rollup and feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.operators import features as feat
from tidewise.operators.cleaning import fill_forward_backward, fill_global_median
from tidewise.operators.rollup import DAILY_COLUMNS, daily_rollup as rollup
from tidewise.plans import inputs
from tidewise.plans import sql_parts as S
from tidewise.schemas import DAILY_FEATURE_COLUMNS
from tidewise.session import run_folder


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gauge and observed day of the readings feed."""
    return rollup(inputs.tide_readings(spark, data_dir)).select(*DAILY_COLUMNS)


def recent_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of the readings to score, the first step of serving."""
    return rollup(inputs.recent_readings(spark, data_dir)).select(*DAILY_COLUMNS)


def combined_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive (unfilled) and feed readings pooled into one daily history per gauge."""
    cols = ["obs_time", "station_name", "latitude", "longitude", "sea_level"]
    both = inputs.archive_long(spark, data_dir).select(*cols).unionByName(
        inputs.tide_readings(spark, data_dir).select(*cols))
    return rollup(both).select(*DAILY_COLUMNS)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.series_stats(rollup(inputs.tide_readings(spark, data_dir)))


def calendar_seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = rollup(inputs.tide_readings(spark, data_dir))
    cal = feat.calendar_columns()
    return daily.select("station_name", "date", *[cal[c].alias(c) for c in
                                                  ("doy", "month", "weekday", "doy_sin", "doy_cos")])


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = rollup(inputs.tide_readings(spark, data_dir))
    st = feat.station_stat_columns()
    return (daily.select("station_name", "date", "value", st["st_mean"].alias("st_mean"),
                         st["st_std"].alias("st_std"))
            .withColumn("value_anom", feat.centred_anomaly()))


def rolling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = rollup(inputs.tide_readings(spark, data_dir))
    cols = feat.rolling_columns()
    return daily.select("station_name", "date", *[c.alias(n) for n, c in cols.items()])


def trend_and_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = rollup(inputs.tide_readings(spark, data_dir))
    cols = feat.trend_lag_columns()
    return daily.select("station_name", "date", *[c.alias(n) for n, c in cols.items()])


def daily_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 27-column daily feature table, written as Parquet and read back."""
    out_dir = out_dir or run_folder(spark, "daily_features")
    feat.daily_features(rollup(inputs.tide_readings(spark, data_dir))).write.mode(
        "overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*DAILY_FEATURE_COLUMNS)


def load_archive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivoted archive with every gap filled: forward, backward, then the global median."""
    long = inputs.archive_long(spark, data_dir)
    filled = fill_forward_backward(long, value="sea_level", out="_filled",
                                   order=("obs_time", "file_id", "pos"))
    filled = fill_global_median(filled, "_filled")
    return filled.select("file_id", "pos", "obs_time", "station_name", "latitude", "longitude",
                         F.col("_filled").alias("sea_level"))


def archive_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily feature table computed from the filled archive."""
    hourly = load_archive_hourly(spark, data_dir)
    return feat.daily_features(rollup(hourly))


def fill_gaps_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gauge forward then backward fill of the feed's levels, as ``filled_level``."""
    keyed = inputs.tide_readings(spark, data_dir).where(F.col("station_name").isNotNull())
    return fill_forward_backward(keyed)


def fill_global_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_global_median(fill_gaps_forward_backward(spark, data_dir))


def approx_global_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidewise.operators.cleaning import fill_global_median_approx
    return fill_global_median_approx(fill_gaps_forward_backward(spark, data_dir))


# The same results restated in SQL (DuckDB, tables registered as views under their names).

DAILY_ROLLUP_SQL = S.with_ctes(S.READINGS, S.DAILY) + "SELECT * FROM daily"

RECENT_DAILY_ROLLUP_SQL = S.with_ctes(
    S.READINGS.replace("tide_readings", "recent_readings"), S.DAILY) + "SELECT * FROM daily"

COMBINED_DAILY_ROLLUP_SQL = S.with_ctes(S.ARCHIVE_LONG, S.READINGS, """
both_sources AS (
  SELECT obs_time, station_name, latitude, longitude, v FROM arch
  UNION ALL SELECT obs_time, station_name, latitude, longitude, v FROM r)""",
    S.daily_of("both_sources")) + "SELECT * FROM daily"

SERIES_STATS_SQL = S.with_ctes(S.READINGS, S.DAILY) + """
SELECT station_name, avg(value) AS st_mean, coalesce(stddev_samp(value), 0) AS st_std,
       count(*) AS n_days, count(value) AS n_value_days
FROM daily GROUP BY 1"""

CALENDAR_SEASONAL_FEATURES_SQL = S.with_ctes(S.READINGS, S.DAILY, S.FEATURES) + """
SELECT station_name, date, doy, month, weekday, doy_sin, doy_cos FROM features"""

ANOMALY_SCORES_SQL = S.with_ctes(S.READINGS, S.DAILY, S.FEATURES) + """
SELECT station_name, date, value, st_mean, st_std, value_anom FROM features"""

ROLLING_WINDOW_STATS_SQL = S.with_ctes(S.READINGS, S.DAILY, S.FEATURES) + """
SELECT station_name, date, value_3d_mean, value_7d_mean, value_14d_mean, value_3d_std,
       value_14d_std, value_14d_max, value_14d_min, value_14d_range FROM features"""

TREND_AND_LAGS_SQL = S.with_ctes(S.READINGS, S.DAILY, S.FEATURES) + """
SELECT station_name, date, value_trend7, value_diff1, value_diff7 FROM features"""

DAILY_FEATURES_SQL = S.with_ctes(S.READINGS, S.DAILY, S.FEATURES) + "SELECT * FROM features"

FILLED_READINGS = """
keyed AS (
  SELECT *, CASE WHEN isnan(sea_level) THEN NULL ELSE sea_level END AS v
  FROM tide_readings WHERE station_name IS NOT NULL
),
tied AS (SELECT *, max(v) OVER (PARTITION BY station_name, obs_time) AS tv FROM keyed),
fwd AS (
  SELECT *, last_value(tv IGNORE NULLS) OVER (PARTITION BY station_name ORDER BY obs_time
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff,
         first_value(tv IGNORE NULLS) OVER (PARTITION BY station_name ORDER BY obs_time
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS bf
  FROM tied
),
filled AS (
  SELECT obs_time, station_name, latitude, longitude, sea_level,
         coalesce(v, ff, bf) AS filled_level FROM fwd
)"""

FILL_GAPS_FORWARD_BACKWARD_SQL = S.with_ctes(FILLED_READINGS) + "SELECT * FROM filled"

FILL_GLOBAL_MEDIAN_SQL = S.with_ctes(FILLED_READINGS) + """
SELECT obs_time, station_name, latitude, longitude, sea_level,
       coalesce(filled_level, (SELECT median(filled_level) FROM filled)) AS filled_level
FROM filled"""

LOAD_ARCHIVE_HOURLY_SQL = S.with_ctes(S.ARCHIVE_LONG, """
afwd AS (
  SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY station_name ORDER BY obs_time, file_id, pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff,
         first_value(v IGNORE NULLS) OVER (PARTITION BY station_name ORDER BY obs_time, file_id, pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS bf
  FROM arch
),
afilled AS (SELECT *, coalesce(v, ff, bf) AS lvl FROM afwd)""") + """
SELECT file_id, pos, obs_time, station_name, latitude, longitude,
       coalesce(lvl, (SELECT median(lvl) FROM afilled)) AS sea_level
FROM afilled"""

ARCHIVE_DAILY_FEATURES_SQL = S.with_ctes(S.ARCHIVE_LONG, """
afwd AS (
  SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY station_name ORDER BY obs_time, file_id, pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff,
         first_value(v IGNORE NULLS) OVER (PARTITION BY station_name ORDER BY obs_time, file_id, pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS bf
  FROM arch
),
afilled AS (SELECT *, coalesce(v, ff, bf) AS lvl FROM afwd),
r AS (
  SELECT obs_time, station_name, latitude, longitude,
         coalesce(lvl, (SELECT median(lvl) FROM afilled)) AS v
  FROM afilled
)""", S.DAILY, S.FEATURES) + "SELECT * FROM features"
