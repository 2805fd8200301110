"""Shared DuckDB CTE fragments for the SQL restatements of the jobs.

Each job module holds its SQL restatement as a constant beside its code; the
SQL restates the job's result declaratively over the raw tables (registered
as views under their table names), so tests can compare the two.
"""

from tidewise.functions.columns import WHITESPACE_CLASS

STRIP = f"'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$'"

READINGS = """
r AS (
  SELECT obs_time, station_name, latitude, longitude,
         CASE WHEN isnan(sea_level) THEN NULL ELSE sea_level END AS v
  FROM tide_readings WHERE station_name IS NOT NULL
)"""


def daily_of(source: str) -> str:
    return f"""
daily AS (
  SELECT station_name, CAST(obs_time AS DATE) AS date,
         avg(v) AS value, max(v) AS value_max, min(v) AS value_min,
         coalesce(stddev_samp(v), 0) AS value_std,
         arg_min(latitude, obs_time) AS latitude,
         arg_min(longitude, obs_time) AS longitude
  FROM {source} GROUP BY 1, 2
)"""


DAILY = daily_of("r")

FEATURES = """
feat AS (
  SELECT station_name, date, value, value_max, value_min, value_std,
    avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS value_3d_mean,
    avg(value) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS value_7d_mean,
    avg(value) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS value_14d_mean,
    coalesce(stddev_samp(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0) AS value_3d_std,
    coalesce(stddev_samp(value) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) AS value_14d_std,
    max(value) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS value_14d_max,
    min(value) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS value_14d_min,
    coalesce((value - lag(value, 6) OVER w) / 6.0, 0) AS value_trend7,
    coalesce(value - lag(value, 1) OVER w, 0) AS value_diff1,
    coalesce(value - lag(value, 7) OVER w, 0) AS value_diff7,
    CAST(dayofyear(date) AS INTEGER) AS doy,
    CAST(month(date) AS INTEGER) AS month,
    CAST(isodow(date) - 1 AS INTEGER) AS weekday,
    latitude, longitude,
    avg(value) OVER (PARTITION BY station_name) AS st_mean,
    coalesce(stddev_samp(value) OVER (PARTITION BY station_name), 0) AS st_std,
    value - min(value) OVER (PARTITION BY station_name) AS centred
  FROM daily
  WINDOW w AS (PARTITION BY station_name ORDER BY date)
),
features AS (
  SELECT station_name, date, value, value_max, value_min, value_std,
    value_3d_mean, value_7d_mean, value_14d_mean, value_3d_std, value_14d_std,
    value_14d_max, value_14d_min, value_14d_max - value_14d_min AS value_14d_range,
    value_trend7,
    (centred - avg(centred) OVER (PARTITION BY station_name)) / (st_std + 1e-9) AS value_anom,
    value_diff1, value_diff7, doy,
    sin(2 * pi() * doy / 365.25) AS doy_sin, cos(2 * pi() * doy / 365.25) AS doy_cos,
    weekday, month, latitude, longitude, st_mean, st_std
  FROM feat
)"""

NAME_LISTS = """
files AS (
  SELECT file_id, file_name, thresholds,
    CASE WHEN names IS NOT NULL THEN names
         ELSE list_transform(name_codes, lambda c: CASE WHEN c IS NULL THEN NULL
              ELSE array_to_string(list_transform(c, lambda x: chr(x)), '') END) END AS name_list
  FROM threshold_files
)"""

ENTRIES = NAME_LISTS + f""",
ok_files AS (
  SELECT * FROM files
  WHERE name_list IS NOT NULL AND len(name_list) > 0 AND thresholds IS NOT NULL
    AND len(name_list) = len(thresholds)
),
pairs AS (
  SELECT file_id, i AS pos,
    regexp_replace(name_list[i], {STRIP}, '', 'g') AS station_name,
    CASE WHEN isnan(thresholds[i]) THEN NULL ELSE thresholds[i] END AS threshold
  FROM (SELECT *, unnest(range(1, len(name_list) + 1)) AS i FROM ok_files)
),
entries AS (
  SELECT file_id, station_name, arg_max_null(threshold, pos) AS threshold
  FROM pairs WHERE station_name IS NOT NULL GROUP BY 1, 2
),
official AS (
  SELECT station_name, arg_max_null(threshold, file_id) AS official
  FROM entries GROUP BY 1
)"""

RESOLVED = """
stations AS (
  SELECT station_name, avg(value) + 1.5 * stddev_samp(value) AS fallback
  FROM daily GROUP BY 1
),
med AS (SELECT median(value) AS m FROM daily),
resolved AS (
  SELECT s.station_name, o.official, s.fallback,
    CASE WHEN o.station_name IS NOT NULL THEN coalesce(o.official, med.m)
         ELSE coalesce(s.fallback, med.m) END AS thr_used,
    CASE WHEN o.station_name IS NOT NULL AND o.official IS NOT NULL THEN 'official'
         WHEN o.station_name IS NOT NULL THEN 'median'
         WHEN s.fallback IS NOT NULL THEN 'fallback'
         ELSE 'median' END AS source
  FROM stations s LEFT JOIN official o ON s.station_name = o.station_name, med
),
flagged AS (
  SELECT d.*, t.thr_used,
    CAST(CASE WHEN d.value_max > t.thr_used THEN 1 ELSE 0 END AS INTEGER) AS exceeded
  FROM daily d LEFT JOIN resolved t ON d.station_name = t.station_name
)"""

# Windows anchored on their first history day.  A history block is finite
# exactly when all of its days have a daily mean: every other per-day feature
# is then defined (the rolling frames include the day itself) or zero-filled.
WINDOWS = """
framed AS (
  SELECT station_name, date,
    lead(date, 7) OVER w AS future_date,
    lead(date, 20) OVER w AS last_date,
    max(exceeded) OVER (w ROWS BETWEEN 7 FOLLOWING AND 20 FOLLOWING) AS label,
    count(value) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS valued,
    sum(exceeded) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS hist_flagged,
    list(exceeded) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS hist_flags
  FROM flagged
  WINDOW w AS (PARTITION BY station_name ORDER BY date)
),
windows AS (
  SELECT station_name, date AS start_date, strftime(date, '%Y-%m-%d') AS hist_start,
    strftime(future_date, '%Y-%m-%d') AS future_start, CAST(label AS INTEGER) AS label,
    valued = 7 AS finite, hist_flagged, hist_flags
  FROM framed WHERE last_date IS NOT NULL
),
examples AS (SELECT * FROM windows WHERE finite),
split AS (
  SELECT *,
    count(*) OVER (PARTITION BY station_name) >= 10
    AND row_number() OVER (PARTITION BY station_name ORDER BY future_start)
        > floor((1.0::DOUBLE - 0.15::DOUBLE) * count(*) OVER (PARTITION BY station_name)) AS is_val
  FROM examples
),
scored AS (
  SELECT station_name, hist_start, future_start, label, is_val, hist_flagged / 7.0 AS y_prob
  FROM split
)"""

# The 97-point cut-off grid, k * step + 0.02 with the last point exactly 0.98.
GRID = """
grid AS (
  SELECT CAST(k AS INTEGER) AS k,
    CASE WHEN k = 96 THEN 0.98::DOUBLE
         ELSE k * ((0.98::DOUBLE - 0.02::DOUBLE) / 96) + 0.02::DOUBLE END AS thr
  FROM range(0, 97) t(k)
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def metrics(tp: str = "tp", tn: str = "tn", fp: str = "fp", fn: str = "fn") -> str:
    """SQL select-list items for f1, accuracy and mcc from count columns."""
    d = "::DOUBLE"
    return f"""
    CASE WHEN 2 * {tp} + {fp} + {fn} > 0 THEN 2.0 * {tp} / (2 * {tp} + {fp} + {fn}) ELSE 0.0 END AS f1,
    ({tp} + {tn}){d} / greatest(1, {tp} + {tn} + {fp} + {fn}) AS accuracy,
    CASE WHEN ({tp} + {fp}){d} * ({tp} + {fn}){d} * ({tn} + {fp}){d} * ({tn} + {fn}){d} > 0
         THEN ({tp}{d} * {tn}{d} - {fp}{d} * {fn}{d}) /
              sqrt(({tp} + {fp}){d} * ({tp} + {fn}){d} * ({tn} + {fp}){d} * ({tn} + {fn}){d})
         ELSE 0.0 END AS mcc"""


ARCHIVE_LONG = """
cells AS (
  SELECT s.file_id, CAST(u.pos - 1 AS INTEGER) AS pos, s.t, u.cell
  FROM archive_series s, unnest(s.sltg) WITH ORDINALITY AS u(cell, pos)
),
arch AS (
  SELECT c.file_id, c.pos, c.t,
         CASE WHEN isfinite(c.t) THEN TIMESTAMP '1970-01-01 00:00:00'
              + to_days(CAST(floor(c.t) - 719529 AS INTEGER))
              + to_microseconds(CAST(round_even((c.t - floor(c.t)) * 86400000000.0, 0) AS BIGINT))
         END AS obs_time,
         g.sname AS station_name, g.lattg AS latitude, g.lontg AS longitude,
         CASE WHEN isnan(c.cell) THEN NULL ELSE c.cell END AS v
  FROM cells c JOIN archive_gauges g ON c.file_id = g.file_id AND c.pos = g.pos
)"""
