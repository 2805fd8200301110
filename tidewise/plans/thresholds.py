"""Threshold, flag and label jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewise.operators import regions, reports
from tidewise.operators import thresholds as thr
from tidewise.operators.rollup import daily_rollup
from tidewise.operators.windows import horizon_windows
from tidewise.plans import inputs
from tidewise.plans import sql_parts as S
from tidewise.session import cut_lineage
from tidewise.sources import thresholds as tf


def statistical_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return thr.statistical_thresholds(daily_rollup(inputs.tide_readings(spark, data_dir)))


def percentile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return thr.percentile_thresholds(daily_rollup(inputs.tide_readings(spark, data_dir)))


def approx_percentile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return thr.approx_percentile_thresholds(daily_rollup(inputs.tide_readings(spark, data_dir)))


def fallback_k_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge, the fallback threshold and share of flagged days for k in 1, 1.5, 2, 2.5, 3."""
    return thr.fallback_k_sensitivity(cut_lineage(daily_rollup(inputs.tide_readings(spark, data_dir))))


def resolve_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.prepare_tide(spark, data_dir).resolved


def flag_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.prepare_tide(spark, data_dir).flagged.select(
        "station_name", "date", "value_max", "thr_used", "exceeded")


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_windows(inputs.prepare_tide(spark, data_dir).flagged)


def threshold_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = inputs.prepare_tide(spark, data_dir)
    return reports.threshold_source_report(p.resolved, p.flagged)


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exceedance_episodes(inputs.prepare_tide(spark, data_dir).flagged)


def regional_flood_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms that hit several places: episodes of gauges within 500 km that peak within two days."""
    return regions.regional_flood_events(exceedance_episodes(spark, data_dir), regions.gauge_positions(inputs.tide_readings(spark, data_dir)))


def monthly_exceedance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_exceedance_rates(inputs.prepare_tide(spark, data_dir).flagged)


def load_threshold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official levels per file and stripped gauge name."""
    return tf.threshold_entries(inputs.threshold_files(spark, data_dir))


def normalize_station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.normalize_station_keys(inputs.threshold_files(spark, data_dir))


def threshold_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.threshold_file_validation(inputs.threshold_files(spark, data_dir))



# The same results restated in SQL (DuckDB, tables registered as views under their names).

STATISTICAL_THRESHOLDS_SQL = S.with_ctes(S.READINGS, S.DAILY) + """
SELECT station_name, avg(value) + 1.5 * stddev_samp(value) AS fallback FROM daily GROUP BY 1"""

PERCENTILE_THRESHOLDS_SQL = S.with_ctes(S.READINGS, S.DAILY) + """
SELECT station_name, quantile_cont(value_max, 0.95) AS p95, count(value_max) AS n_days
FROM daily WHERE value_max IS NOT NULL GROUP BY 1"""

RESOLVE_THRESHOLDS_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED) + """
SELECT station_name, official, fallback, thr_used, source FROM resolved"""

FLAG_EXCEEDANCE_DAYS_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED) + """
SELECT station_name, date, value_max, thr_used, exceeded FROM flagged"""

HORIZON_LABELS_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED, S.WINDOWS) + """
SELECT station_name, hist_start, future_start, label FROM windows"""

THRESHOLD_SOURCE_REPORT_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED) + """
SELECT t.station_name, t.source, t.thr_used, count(*) AS days,
       count(*) FILTER (WHERE f.exceeded = 1) AS flagged_days,
       count(*) FILTER (WHERE f.exceeded = 1)::DOUBLE / count(*) AS flagged_share,
       CASE WHEN t.fallback IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE f.value_max > t.fallback) END AS fallback_flagged_days
FROM resolved t JOIN flagged f ON t.station_name = f.station_name
GROUP BY t.station_name, t.source, t.thr_used, t.fallback"""

EXCEEDANCE_EPISODES_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED) + """
, runs AS (
  SELECT station_name, date, value_max,
         date - CAST(row_number() OVER (PARTITION BY station_name ORDER BY date) AS INTEGER) AS grp
  FROM flagged WHERE exceeded = 1
)
SELECT station_name, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, max(value_max) AS peak_level,
       arg_min(date, (-value_max, date)) AS peak_date
FROM runs GROUP BY station_name, grp"""

REGIONAL_FLOOD_EVENTS_SQL = "WITH RECURSIVE episodes AS (" + EXCEEDANCE_EPISODES_SQL + """
), places AS (
  SELECT station_name, radians(avg(latitude)) AS lat, radians(avg(longitude)) AS lon FROM tide_readings
  WHERE NOT isnan(latitude) AND NOT isnan(longitude) GROUP BY 1
), placed AS (
  SELECT e.*, lat, lon, row_number() OVER (ORDER BY station_name, start_date) AS id FROM episodes e LEFT JOIN places USING (station_name)
), links AS (
  SELECT a.id AS a, b.id AS b FROM placed a JOIN placed b ON a.station_name <> b.station_name AND abs(a.peak_date - b.peak_date) <= 2
  WHERE 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 500
), reached AS (
  SELECT id, id AS other FROM placed UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a
), events AS (SELECT id, min(other) AS event FROM reached GROUP BY 1)
SELECT arg_min(station_name, (start_date, station_name)) AS first_station, min(start_date) AS start_date, max(end_date) AS end_date,
       count(*) AS episodes, count(DISTINCT station_name) AS stations
FROM placed JOIN events USING (id) GROUP BY event"""

MONTHLY_EXCEEDANCE_RATES_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED) + """
SELECT station_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS days, count(*) FILTER (WHERE exceeded = 1) AS flagged_days,
       count(*) FILTER (WHERE exceeded = 1)::DOUBLE / count(*) AS rate
FROM flagged GROUP BY 1, 2, 3"""

LOAD_THRESHOLD_FILES_SQL = S.with_ctes(S.ENTRIES) + "SELECT file_id, station_name, threshold FROM entries"

NORMALIZE_STATION_KEYS_SQL = S.with_ctes(S.NAME_LISTS) + f"""
SELECT file_id, CAST(i - 1 AS INTEGER) AS pos, name_list[i] AS raw_name,
       regexp_replace(name_list[i], {S.STRIP}, '', 'g') AS station_key
FROM (SELECT *, unnest(range(1, len(name_list) + 1)) AS i FROM files WHERE name_list IS NOT NULL)"""

THRESHOLD_FILE_VALIDATION_SQL = S.with_ctes(S.ENTRIES) + f"""
, counted AS (
  SELECT file_id, CAST(count(*) AS INTEGER) AS entries,
         CAST(count(*) FILTER (WHERE threshold IS NULL) AS INTEGER) AS unusable
  FROM entries GROUP BY 1
), stripped AS (
  SELECT file_id, regexp_replace(n, {S.STRIP}, '', 'g') AS k
  FROM (SELECT file_id, unnest(name_list) AS n FROM files) WHERE n IS NOT NULL
), repeats AS (
  SELECT file_id, CAST(count(k) - count(DISTINCT k) AS INTEGER) AS repeated_names
  FROM stripped GROUP BY 1
)
SELECT f.file_id, f.file_name, CAST(len(f.name_list) AS INTEGER) AS n_names,
       CAST(len(f.thresholds) AS INTEGER) AS n_thresholds,
       CASE WHEN f.name_list IS NULL OR len(f.name_list) = 0 THEN 'no_names'
            WHEN f.thresholds IS NULL THEN 'no_thresholds'
            WHEN len(f.name_list) <> len(f.thresholds) THEN 'length_mismatch'
            ELSE 'ok' END AS status,
       coalesce(c.entries, 0) AS entries, coalesce(c.unusable, 0) AS unusable,
       coalesce(r.repeated_names, 0) AS repeated_names
FROM files f LEFT JOIN counted c ON f.file_id = c.file_id LEFT JOIN repeats r ON f.file_id = r.file_id"""

FALLBACK_K_SENSITIVITY_SQL = S.with_ctes(S.READINGS, S.DAILY) + """
, st AS (SELECT station_name, avg(value) AS m, stddev_samp(value) AS s FROM daily GROUP BY 1)
, lv AS (
  SELECT st.station_name, k.k, st.m + k.k * st.s AS fallback
  FROM st, (VALUES (1.0::DOUBLE), (1.5::DOUBLE), (2.0::DOUBLE), (2.5::DOUBLE), (3.0::DOUBLE)) k(k))
SELECT lv.station_name, lv.k, lv.fallback, count(*) AS days,
       count(*) FILTER (WHERE d.value_max > lv.fallback) AS flagged_days,
       count(*) FILTER (WHERE d.value_max > lv.fallback)::DOUBLE / count(*) AS flagged_share
FROM lv JOIN daily d ON lv.station_name = d.station_name
GROUP BY lv.station_name, lv.k, lv.fallback"""
