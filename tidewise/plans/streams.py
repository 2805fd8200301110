"""Streaming and incremental jobs over the readings feed of a data folder.

Each run streams the feed table of the data folder, a file or a folder of files, into a fresh
folder under the checkpoint root and returns the resulting table; the library
functions in :mod:`tidewise.streaming` take explicit source, table and
checkpoint locations for long-running use and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewise.plans import inputs
from tidewise.plans import sql_parts as S
from tidewise.session import run_folder, table_path
from tidewise.streaming import incremental, ingest, rollup

FEED = "tide_readings"


def streaming_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream-ingest")
    ingest.run_ingest(spark, table_path(data_dir, FEED), f"{out}/tables", f"{out}/checkpoint")
    return ingest.ingested(spark, f"{out}/tables")[0]


def streaming_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream-daily")
    rollup.run_daily_rollup(spark, table_path(data_dir, FEED), f"{out}/daily", f"{out}/checkpoint")
    return rollup.daily_table(spark, f"{out}/daily")


def streaming_exceedance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream-flags")
    rollup.run_exceedance_flags(spark, table_path(data_dir, FEED), inputs.official(spark, data_dir), f"{out}/flags",
                                f"{out}/checkpoint")
    return rollup.flags_table(spark, f"{out}/flags")


def incremental_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed first, then the recent readings as a new increment."""
    state = run_folder(spark, "incremental")
    incremental.apply_increment(spark, state, "tide_readings", inputs.tide_readings(spark, data_dir))
    incremental.apply_increment(spark, state, "recent_readings", inputs.recent_readings(spark, data_dir))
    return incremental.current_features(spark, state)


# The same results restated in SQL (DuckDB, tables registered as views under their names).
STREAMING_INGEST_READINGS_SQL = """
SELECT obs_time, station_name, latitude, longitude,
       CASE WHEN isnan(sea_level) THEN NULL ELSE sea_level END AS sea_level
FROM tide_readings WHERE station_name IS NOT NULL AND obs_time IS NOT NULL"""

STREAMING_DAILY_ROLLUP_SQL = S.with_ctes(S.READINGS, S.DAILY) + "SELECT * FROM daily"

STREAMING_EXCEEDANCE_FLAGS_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES) + """
SELECT d.station_name, d.date, d.value_max, o.official AS threshold,
       CAST(CASE WHEN d.value_max > o.official THEN 1 ELSE 0 END AS INTEGER) AS exceeded
FROM daily d JOIN official o ON d.station_name = o.station_name
WHERE o.official IS NOT NULL"""

INCREMENTAL_DAILY_FEATURES_SQL = S.with_ctes("""
r AS (
  SELECT obs_time, station_name, latitude, longitude,
         CASE WHEN isnan(sea_level) THEN NULL ELSE sea_level END AS v
  FROM (SELECT * FROM tide_readings UNION ALL SELECT * FROM recent_readings)
  WHERE station_name IS NOT NULL
)""", S.DAILY, S.FEATURES) + "SELECT * FROM features"
