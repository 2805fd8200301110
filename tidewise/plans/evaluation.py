"""Evaluation jobs over persistence-baseline scores.

The persistence baseline scores an example by the share of flagged days in
its history.  It needs no model, so the whole evaluation chain (confusion
counts, sweep, trial ranking, ensembling, calibration) can run and be checked
on real examples; the training jobs reuse the same operators on model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.operators import evaluation as ev
from tidewise.plans import examples as ex
from tidewise.plans import sql_parts as S
from tidewise.session import cut_lineage

BASELINE_TRIALS = 7
SCORED_COLUMNS = ["station_name", "hist_start", "future_start", "label", "is_val", "y_prob"]


def _split_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    es = ex.example_set(spark, data_dir)
    return ex.split_set(es)


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example scored by the share of its 7 history days that were flagged."""
    split = _split_with_flags(spark, data_dir)
    return split.select(*SCORED_COLUMNS[:-1], ev.persistence_score(
        F.col("hist_flags"), BASELINE_TRIALS).alias("y_prob"))


def _validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_scores(spark, data_dir).where(F.col("is_val"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(_validation(spark, data_dir), 0.5)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(_validation(spark, data_dir), 0.5).select("n", "f1", "accuracy", "mcc")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_validation(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_threshold(ev.threshold_sweep(_validation(spark, data_dir)))


def per_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(_validation(spark, data_dir), 0.5, by=["station_name"]).select(
        "station_name", "n", "tp", "tn", "fp", "fn", "f1", "accuracy", "mcc")


def per_station_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    by = ["station_name"]
    return ev.best_threshold(ev.threshold_sweep(_validation(spark, data_dir), by=by), by=by)


def baseline_trial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of stand-in trial t (1..7): flagged share of the last t history days."""
    val = _split_with_flags(spark, data_dir).where(F.col("is_val"))
    trials = F.explode(F.sequence(F.lit(1), F.lit(BASELINE_TRIALS)))
    per = val.select("station_name", "hist_start", "label", "hist_flags", trials.alias("trial"))
    scores = per.select(F.col("trial").cast("int"), "station_name", "hist_start", "label",
                        ev.persistence_score(F.col("hist_flags"), F.col("trial")).alias("y_prob"))
    return cut_lineage(scores)


def baseline_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ev.trial_summary(baseline_trial_scores(spark, data_dir))
    return s.select("trial", "thr_best", "f1_best", "acc_best", "f1_05", "acc_05", "mcc_05", "score")


def top_k_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_k_trials(baseline_trials(spark, data_dir))


def _ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = baseline_trial_scores(spark, data_dir)
    kept = ev.top_k_trials(ev.trial_summary(scores))
    return cut_lineage(ev.ensemble_mean(scores, kept))


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ensemble(spark, data_dir).select("station_name", "hist_start", "label", "y_prob")


def calibration_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.calibration_shift(_ensemble(spark, data_dir))[0]


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ens = _ensemble(spark, data_dir)
    _, bias = ev.calibration_shift(ens)
    return ens.select("station_name", "hist_start", "label", F.col("y_prob").alias("y_prob_raw"),
                      ev.calibrate(F.col("y_prob"), bias).alias("y_prob_cal"))


# The same results restated in SQL (DuckDB, tables registered as views under their names).
_SCORED = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED, S.WINDOWS, S.GRID)

_VAL_COUNTS = """
, val AS (SELECT * FROM scored WHERE is_val)
, counts AS (
  SELECT count(*) FILTER (WHERE y_prob >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE NOT y_prob >= 0.5 AND label = 0) AS tn,
         count(*) FILTER (WHERE y_prob >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE NOT y_prob >= 0.5 AND label = 1) AS fn
  FROM val)
"""

_SWEEP = """
, val AS (SELECT * FROM scored WHERE is_val)
, sweep AS (
  SELECT g.k, g.thr,
         count(v.label) FILTER (WHERE v.y_prob >= g.thr AND v.label = 1) AS tp,
         count(v.label) FILTER (WHERE v.y_prob >= g.thr AND v.label = 0) AS fp,
         count(v.label) FILTER (WHERE NOT v.y_prob >= g.thr AND v.label = 0) AS tn,
         count(v.label) FILTER (WHERE NOT v.y_prob >= g.thr AND v.label = 1) AS fn
  FROM grid g, val v GROUP BY g.k, g.thr)
, swept AS (SELECT k, thr, tp, fp, tn, fn, """ + S.metrics() + """ FROM sweep)
"""

BASELINE_SCORES_SQL = _SCORED + "SELECT * FROM scored"

CONFUSION_COUNTS_SQL = _SCORED + _VAL_COUNTS + "SELECT tp, tn, fp, fn FROM counts"

BINARY_METRICS_SQL = _SCORED + _VAL_COUNTS + "SELECT tp + tn + fp + fn AS n, " + S.metrics() + " FROM counts"

THRESHOLD_SWEEP_SQL = _SCORED + _SWEEP + "SELECT * FROM swept"

BEST_F1_THRESHOLD_SQL = _SCORED + _SWEEP + """
SELECT thr, f1, accuracy FROM swept ORDER BY f1 DESC, k ASC LIMIT 1"""

PER_STATION_METRICS_SQL = _SCORED + """
, counts AS (
  SELECT station_name,
         count(*) FILTER (WHERE y_prob >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE NOT y_prob >= 0.5 AND label = 0) AS tn,
         count(*) FILTER (WHERE y_prob >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE NOT y_prob >= 0.5 AND label = 1) AS fn
  FROM scored WHERE is_val GROUP BY 1)
SELECT station_name, tp + tn + fp + fn AS n, tp, tn, fp, fn, """ + S.metrics() + " FROM counts"

PER_STATION_BEST_THRESHOLD_SQL = _SCORED + """
, sweep AS (
  SELECT v.station_name, g.k, g.thr,
         count(*) FILTER (WHERE v.y_prob >= g.thr AND v.label = 1) AS tp,
         count(*) FILTER (WHERE v.y_prob >= g.thr AND v.label = 0) AS fp,
         count(*) FILTER (WHERE NOT v.y_prob >= g.thr AND v.label = 0) AS tn,
         count(*) FILTER (WHERE NOT v.y_prob >= g.thr AND v.label = 1) AS fn
  FROM grid g, (SELECT * FROM scored WHERE is_val) v GROUP BY 1, 2, 3)
, swept AS (SELECT station_name, k, thr, tp, fp, tn, fn, """ + S.metrics() + """ FROM sweep)
SELECT station_name, thr, f1, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY f1 DESC, k ASC) AS rn FROM swept)
WHERE rn = 1"""

_TRIAL_SCORES = _SCORED + """
, trial_scores AS (
  SELECT t.trial, s.station_name, s.hist_start, s.label,
         list_sum(s.hist_flags[8 - t.trial:])::DOUBLE / t.trial AS y_prob
  FROM split s, (SELECT CAST(range AS INTEGER) AS trial FROM range(1, 8)) t
  WHERE s.is_val)
, tsweep AS (
  SELECT v.trial, g.k, g.thr,
         count(*) FILTER (WHERE v.y_prob >= g.thr AND v.label = 1) AS tp,
         count(*) FILTER (WHERE v.y_prob >= g.thr AND v.label = 0) AS fp,
         count(*) FILTER (WHERE NOT v.y_prob >= g.thr AND v.label = 0) AS tn,
         count(*) FILTER (WHERE NOT v.y_prob >= g.thr AND v.label = 1) AS fn
  FROM grid g, trial_scores v GROUP BY 1, 2, 3)
, tswept AS (SELECT trial, k, thr, tp, fp, tn, fn, """ + S.metrics() + """ FROM tsweep)
, tbest AS (
  SELECT trial, thr AS thr_best, f1 AS f1_best, accuracy AS acc_best FROM (
    SELECT *, row_number() OVER (PARTITION BY trial ORDER BY f1 DESC, k ASC) AS rn FROM tswept)
  WHERE rn = 1)
, t05 AS (
  SELECT trial,
         count(*) FILTER (WHERE y_prob >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE NOT y_prob >= 0.5 AND label = 0) AS tn,
         count(*) FILTER (WHERE y_prob >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE NOT y_prob >= 0.5 AND label = 1) AS fn
  FROM trial_scores GROUP BY 1)
, trials AS (
  SELECT b.trial, b.thr_best, b.f1_best, b.acc_best, m.f1 AS f1_05, m.accuracy AS acc_05,
         m.mcc AS mcc_05, b.f1_best + 0.03 * b.acc_best AS score
  FROM tbest b JOIN (SELECT trial, """ + S.metrics() + """ FROM t05) m ON b.trial = m.trial)
, kept AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, trial ASC) - 1 AS INTEGER) AS rank,
         trial, score FROM trials)
, ens AS (
  SELECT s.station_name, s.hist_start, s.label, avg(s.y_prob) AS y_prob
  FROM trial_scores s JOIN kept k ON s.trial = k.trial AND k.rank < 5
  GROUP BY 1, 2, 3)
"""

BASELINE_TRIALS_SQL = _TRIAL_SCORES + "SELECT * FROM trials"

TOP_K_TRIALS_SQL = _TRIAL_SCORES + "SELECT rank, trial, score FROM kept WHERE rank < 5"

ENSEMBLE_MEAN_SQL = _TRIAL_SCORES + "SELECT * FROM ens"

_CALIBRATION = """
, esweep AS (
  SELECT g.k, g.thr,
         count(*) FILTER (WHERE v.y_prob >= g.thr AND v.label = 1) AS tp,
         count(*) FILTER (WHERE v.y_prob >= g.thr AND v.label = 0) AS fp,
         count(*) FILTER (WHERE NOT v.y_prob >= g.thr AND v.label = 0) AS tn,
         count(*) FILTER (WHERE NOT v.y_prob >= g.thr AND v.label = 1) AS fn
  FROM grid g, ens v GROUP BY 1, 2)
, ebest AS (
  SELECT thr AS thr_best, f1 AS f1_best FROM (SELECT k, thr, """ + S.metrics() + """ FROM esweep)
  ORDER BY f1 DESC, k ASC LIMIT 1)
, bias AS (
  SELECT thr_best, f1_best,
         -ln(least(greatest(thr_best, 1e-6), 1 - 1e-6) / (1 - least(greatest(thr_best, 1e-6), 1 - 1e-6)))
           AS calib_bias
  FROM ebest)
, cal AS (
  SELECT e.station_name, e.hist_start, e.label, e.y_prob AS y_prob_raw,
         1.0 / (1.0 + exp(-(ln(least(greatest(e.y_prob, 1e-6), 1 - 1e-6)
                               / (1 - least(greatest(e.y_prob, 1e-6), 1 - 1e-6))) + b.calib_bias)))
           AS y_prob_cal
  FROM ens e, bias b)
"""

CALIBRATED_SCORES_SQL = _TRIAL_SCORES + _CALIBRATION + "SELECT * FROM cal"

CALIBRATION_SHIFT_SQL = _TRIAL_SCORES + _CALIBRATION + """
, cc AS (
  SELECT count(*) FILTER (WHERE y_prob_raw >= 0.5 AND label = 1) AS tp_r,
         count(*) FILTER (WHERE NOT y_prob_raw >= 0.5 AND label = 0) AS tn_r,
         count(*) FILTER (WHERE y_prob_raw >= 0.5 AND label = 0) AS fp_r,
         count(*) FILTER (WHERE NOT y_prob_raw >= 0.5 AND label = 1) AS fn_r,
         count(*) FILTER (WHERE y_prob_cal >= 0.5 AND label = 1) AS tp_c,
         count(*) FILTER (WHERE NOT y_prob_cal >= 0.5 AND label = 0) AS tn_c,
         count(*) FILTER (WHERE y_prob_cal >= 0.5 AND label = 0) AS fp_c,
         count(*) FILTER (WHERE NOT y_prob_cal >= 0.5 AND label = 1) AS fn_c
  FROM cal)
, raw_m AS (SELECT """ + S.metrics("tp_r", "tn_r", "fp_r", "fn_r") + """ FROM cc)
, cal_m AS (SELECT """ + S.metrics("tp_c", "tn_c", "fp_c", "fn_c") + """ FROM cc)
SELECT b.thr_best, b.f1_best, b.calib_bias, r.f1 AS f1_raw, r.accuracy AS acc_raw, r.mcc AS mcc_raw,
       c.f1 AS f1_cal, c.accuracy AS acc_cal, c.mcc AS mcc_cal
FROM bias b, raw_m r, cal_m c"""
