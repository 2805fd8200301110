"""Feed and archive jobs: ingest, quarantine, data-quality reports, archive reshaping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise import schemas
from tidewise.operators import reports, spikes
from tidewise.plans import inputs
from tidewise.plans import sql_parts as S
from tidewise.session import run_folder, table_path
from tidewise.sources import archive as arch
from tidewise.sources import readings as rd


def ingest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean readings table (written, then read back); rows without a station are quarantined."""
    out_dir = out_dir or run_folder(spark, "ingest")
    clean, _ = rd.ingest_readings(spark, table_path(data_dir, "tide_readings"), out_dir)
    return clean


def quarantine_invalid_readings(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "quarantine")
    rd.write_table(rd.quarantine_readings(inputs.tide_readings(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir)


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_readings_report(inputs.tide_readings(spark, data_dir))


def data_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_coverage_report(inputs.tide_readings(spark, data_dir))


def station_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_gap_report(inputs.tide_readings(spark, data_dir))


def station_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_relocations(inputs.tide_readings(spark, data_dir))


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and day, how many clock hours carry a reading and a value."""
    return reports.hourly_completeness(inputs.tide_readings(spark, data_dir))


def archive_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauges in both the archive and the feed: valued days, shared days, boundary dates and
    the step between the archive's last and the feed's first week of daily means."""
    from tidewise.operators.rollup import daily_rollup
    return reports.source_overlap(daily_rollup(inputs.archive_long(spark, data_dir)),
                                  daily_rollup(inputs.tide_readings(spark, data_dir)))


def archive_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return arch.archive_timestamps(inputs.archive_series(spark, data_dir))


def unpivot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.archive_long(spark, data_dir)


def archive_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return arch.archive_coverage_report(inputs.archive_long(spark, data_dir))


def archive_from_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The readings feed as archive matrices, written beside their gauge lists so that new years can join the archive."""
    out_dir = out_dir or run_folder(spark, "archive")
    series, gauges = arch.archive_from_readings(inputs.tide_readings(spark, data_dir))
    rd.write_table(series, f"{out_dir}/archive_series.parquet")
    rd.write_table(gauges, f"{out_dir}/archive_gauges.parquet")
    return spark.read.parquet(f"{out_dir}/archive_series.parquet")


def spike_screening(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Days with sensor spikes and whether they alone made them flood days.

    Writes the readings without spikes, and the spikes on their own for inspection.
    """
    out_dir = out_dir or run_folder(spark, "spikes")
    marked = spikes.mark_spikes(inputs.tide_readings(spark, data_dir))
    rd.write_table(marked.where("NOT spike").drop("spike"), f"{out_dir}/readings")
    rd.write_table(marked.where("spike").drop("spike"), f"{out_dir}/spikes")
    marked = reduce(DataFrame.unionByName, [spark.read.schema(schemas.READINGS).parquet(f"{out_dir}/{part}").withColumn("spike", F.lit(part == "spikes"))
                                            for part in ("readings", "spikes")])
    prepared = inputs.prepare(marked, inputs.official(spark, data_dir))
    return spikes.spike_days(marked, prepared.flagged.select("station_name", "date", "value_max", "thr_used", "exceeded"))


# The same results restated in SQL (DuckDB, tables registered as views under their names).
INGEST_READINGS_SQL = """
SELECT obs_time, station_name, latitude, longitude,
       CASE WHEN isnan(sea_level) THEN NULL ELSE sea_level END AS sea_level
FROM tide_readings WHERE station_name IS NOT NULL AND obs_time IS NOT NULL"""

QUARANTINE_INVALID_READINGS_SQL = """
SELECT obs_time, station_name, latitude, longitude, sea_level,
       CASE WHEN obs_time IS NULL THEN 'no_time' ELSE 'no_station' END AS reason
FROM tide_readings WHERE station_name IS NULL OR obs_time IS NULL"""

DUPLICATE_READINGS_REPORT_SQL = """
WITH k AS (
  SELECT *, CASE WHEN isnan(sea_level) THEN NULL ELSE sea_level END AS lvl
  FROM tide_readings WHERE station_name IS NOT NULL)
SELECT station_name, obs_time, count(*) AS rows, count(DISTINCT lvl) AS distinct_levels,
       min(lvl) AS min_level, max(lvl) AS max_level,
       count(*) - count(DISTINCT (obs_time, station_name, latitude, longitude, sea_level)) AS exact_repeats
FROM k GROUP BY 1, 2 HAVING count(*) > 1"""

DATA_COVERAGE_REPORT_SQL = """
WITH k AS (
  SELECT *, CASE WHEN isnan(sea_level) THEN NULL ELSE sea_level END AS lvl
  FROM tide_readings WHERE station_name IS NOT NULL)
SELECT station_name, min(obs_time) AS first_time, max(obs_time) AS last_time, count(*) AS rows,
       count(lvl) AS present_values, count(*) - count(lvl) AS missing_values,
       count(DISTINCT CAST(obs_time AS DATE)) AS days,
       count(DISTINCT CAST(obs_time AS DATE)) FILTER (WHERE lvl IS NOT NULL) AS value_days,
       count(*) - count(DISTINCT obs_time) AS repeated_times
FROM k GROUP BY 1"""

STATION_GAP_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT station_name, CAST(obs_time AS DATE) AS date
  FROM tide_readings WHERE station_name IS NOT NULL),
n AS (SELECT *, lead(date) OVER (PARTITION BY station_name ORDER BY date) AS nxt FROM d)
SELECT station_name, date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date - 1 AS INTEGER) AS days
FROM n WHERE nxt - date > 1"""

STATION_RELOCATIONS_SQL = """
SELECT station_name, latitude, longitude, min(obs_time) AS first_time, max(obs_time) AS last_time,
       count(*) AS rows
FROM tide_readings
WHERE station_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3"""

ARCHIVE_TIMESTAMPS_SQL = """
SELECT file_id, t,
       CASE WHEN isfinite(t) THEN TIMESTAMP '1970-01-01 00:00:00'
            + to_days(CAST(floor(t) - 719529 AS INTEGER))
            + to_microseconds(CAST(round_even((t - floor(t)) * 86400000000.0, 0) AS BIGINT)) END AS obs_time
FROM archive_series"""

UNPIVOT_ARCHIVE_SQL = S.with_ctes(S.ARCHIVE_LONG) + """
SELECT file_id, pos, obs_time, station_name, latitude, longitude, v AS sea_level FROM arch"""

ARCHIVE_COVERAGE_REPORT_SQL = S.with_ctes(S.ARCHIVE_LONG) + """
, per AS (
  SELECT file_id, pos, any_value(station_name) AS station_name, count(*) AS cells,
         count(*) FILTER (WHERE v IS NULL) AS missing_cells,
         min(obs_time) FILTER (WHERE v IS NOT NULL) AS first_time,
         max(obs_time) FILTER (WHERE v IS NOT NULL) AS last_time
  FROM arch GROUP BY 1, 2)
SELECT p.file_id, p.pos, p.station_name, p.cells, p.missing_cells, p.first_time, p.last_time,
       count(*) FILTER (WHERE a.v IS NULL AND (p.first_time IS NULL OR a.obs_time < p.first_time))
         AS leading_missing
FROM per p JOIN arch a ON p.file_id = a.file_id AND p.pos = a.pos
GROUP BY 1, 2, 3, 4, 5, 6, 7"""

HOURLY_COMPLETENESS_SQL = """
WITH k AS (
  SELECT station_name, CAST(obs_time AS DATE) AS date, hour(obs_time) AS hr,
         NOT isnan(sea_level) AND sea_level IS NOT NULL AS valued
  FROM tide_readings WHERE station_name IS NOT NULL)
SELECT station_name, date, count(*) AS rows, CAST(count(DISTINCT hr) AS INTEGER) AS hours_with_rows,
       CAST(count(DISTINCT hr) FILTER (WHERE valued) AS INTEGER) AS hours_with_value,
       count(DISTINCT hr) FILTER (WHERE valued) = 24 AS complete
FROM k GROUP BY 1, 2"""

ARCHIVE_FEED_OVERLAP_SQL = S.with_ctes(S.ARCHIVE_LONG, S.daily_of("arch").replace("daily AS", "adaily AS"),
                                       S.READINGS, S.DAILY) + """
, a AS (
  SELECT station_name, date, value,
         row_number() OVER (PARTITION BY station_name ORDER BY date DESC) AS rn
  FROM adaily WHERE value IS NOT NULL)
, f AS (
  SELECT station_name, date, value,
         row_number() OVER (PARTITION BY station_name ORDER BY date ASC) AS rn
  FROM daily WHERE value IS NOT NULL)
, asum AS (SELECT station_name, count(*) AS archive_days, max(date) AS archive_last_day,
                  avg(value) FILTER (WHERE rn <= 7) AS archive_tail_mean FROM a GROUP BY 1)
, fsum AS (SELECT station_name, count(*) AS feed_days, min(date) AS feed_first_day,
                  avg(value) FILTER (WHERE rn <= 7) AS feed_head_mean FROM f GROUP BY 1)
, shared AS (SELECT a.station_name, count(*) AS n FROM a JOIN f
             ON a.station_name = f.station_name AND a.date = f.date GROUP BY 1)
SELECT x.station_name, x.archive_days, y.feed_days, coalesce(s.n, 0) AS shared_days,
       x.archive_last_day, y.feed_first_day, x.archive_tail_mean, y.feed_head_mean,
       y.feed_head_mean - x.archive_tail_mean AS boundary_jump
FROM asum x JOIN fsum y ON x.station_name = y.station_name
LEFT JOIN shared s ON x.station_name = s.station_name"""

ARCHIVE_FROM_FEED_SQL = """
WITH r AS (
  SELECT station_name, date_trunc('hour', obs_time + INTERVAL 30 MINUTE) AS obs_hour,
         CASE WHEN isnan(sea_level) THEN NULL ELSE sea_level END AS v
  FROM tide_readings WHERE station_name IS NOT NULL
),
g AS (SELECT station_name, row_number() OVER (ORDER BY station_name) - 1 AS n FROM (SELECT DISTINCT station_name FROM r)),
m AS (SELECT station_name, obs_hour, avg(v) AS v FROM r GROUP BY 1, 2),
h AS (SELECT DISTINCT n // 12 AS f, obs_hour FROM m JOIN g USING (station_name))
SELECT CAST(h.f + 1 AS BIGINT) AS file_id, CAST(h.obs_hour AS TIMESTAMP) AS obs_hour, epoch_us(h.obs_hour) / 86400000000.0::DOUBLE + 719529 AS t,
       list(coalesce(m.v, 'nan'::DOUBLE) ORDER BY g.n) AS sltg
FROM h JOIN g ON g.n // 12 = h.f LEFT JOIN m ON m.station_name = g.station_name AND m.obs_hour = h.obs_hour
GROUP BY h.f, h.obs_hour"""

# Neighbours by their rank among the distinct times of a gauge.
SPIKE_SCREENING_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED) + """
, k AS (SELECT *, dense_rank() OVER (PARTITION BY station_name ORDER BY obs_time) AS place FROM r WHERE v IS NOT NULL),
span AS (SELECT station_name, place, any_value(obs_time) AS at, min(v) AS low, max(v) AS high FROM k GROUP BY 1, 2),
marked AS (
  SELECT k.*, coalesce(k.obs_time - a.at <= INTERVAL 3 HOUR AND b.at - k.obs_time <= INTERVAL 3 HOUR
    AND ((k.v - a.high > 3 AND k.v - b.high > 3) OR (a.low - k.v > 3 AND b.low - k.v > 3)), false) AS spike
  FROM k LEFT JOIN span a ON a.station_name = k.station_name AND a.place = k.place - 1
  LEFT JOIN span b ON b.station_name = k.station_name AND b.place = k.place + 1
),
days AS (
  SELECT station_name, CAST(obs_time AS DATE) AS date, count(*) FILTER (WHERE spike) AS spikes, max(v) FILTER (WHERE NOT spike) AS clean_max
  FROM marked GROUP BY 1, 2
)
SELECT d.station_name, d.date, d.spikes, f.value_max, d.clean_max, f.thr_used, f.exceeded,
       CAST(CASE WHEN d.clean_max > f.thr_used THEN 1 ELSE 0 END AS INTEGER) AS clean_exceeded
FROM days d JOIN flagged f ON f.station_name = d.station_name AND f.date = d.date WHERE d.spikes > 0"""
