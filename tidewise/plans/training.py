"""Training and serving jobs.

Every job takes a :class:`SearchConfig`; its defaults are the recipe's own settings, 80 trials of
up to 15,000 rounds with a patience of 350.  MLlib grows one tree per round with several distributed
passes, so a full search takes hours.  A finished bundle is reused by every job that reads
the same inputs with the same settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.operators import analogs
from tidewise.operators import boosting as gb
from tidewise.operators import reports
from tidewise.operators.rollup import DAILY_COLUMNS, daily_rollup
from tidewise.plans import daily as daily_jobs
from tidewise.plans import forecaster as fc
from tidewise.plans import inputs
from tidewise.plans import sql_parts as S
from tidewise.plans.examples import example_set, split_set
from tidewise.session import cut_lineage, run_folder



def _readings_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.clean_tide(spark, data_dir)


def _archive_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_jobs.load_archive_hourly(spark, data_dir)


def readings_bundle(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()):
    return fc.trained_bundle(spark, "readings", data_dir, config, _readings_source)


def _manifest_frame(spark: SparkSession, forecaster: fc.Forecaster) -> DataFrame:
    return spark.read.schema(fc._manifest_schema()).json(f"{forecaster.bundle_dir}/manifest") \
        .select(*fc.MANIFEST_COLUMNS)


def train_forecaster_from_readings(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    """Train from hourly readings and official thresholds; the bundle's manifest row."""
    forecaster, _ = readings_bundle(spark, data_dir, config)
    return _manifest_frame(spark, forecaster)


def train_forecaster_from_archive(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    """Train from the unpivoted, gap-filled archive matrices; the bundle's manifest row."""
    forecaster, _ = fc.trained_bundle(spark, "archive", data_dir, config, _archive_source)
    return _manifest_frame(spark, forecaster)


def fit_single_trial(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    """One class-weighted fit (the first draw of the seeded search) scored on validation."""
    cfg = config
    split = split_set(example_set(spark, data_dir, vectors=True), cfg.val_frac)
    weights = reports.class_weights(split).first()
    train_ml = gb.ml_frame(split.where(~F.col("is_val")), weights["pos_weight_train"]).cache()
    val_ml = gb.ml_frame(split.where(F.col("is_val"))).cache()
    seed, params = gb.search_trials(cfg.seed, 1, cfg.space)[0]
    fit = gb.fit_trial(train_ml, val_ml, params, seed, 0, cfg.max_rounds, cfg.patience)
    return (fit.probability(val_ml, keep=["station_name", "hist_start", "label"])
            .withColumn("best_iter", F.lit(fit.best_iter).cast("int")))


def random_search_trials(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    forecaster, _ = readings_bundle(spark, data_dir, config)
    return forecaster.table(spark, "trials")


def trial_validation_scores(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    forecaster, _ = readings_bundle(spark, data_dir, config)
    return forecaster.table(spark, "trial_scores").select(
        F.col("trial").cast("int"), "station_name", "hist_start", "label", "y_prob")


def refit_full_ensemble(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    forecaster, _ = readings_bundle(spark, data_dir, config)
    return forecaster.table(spark, "refits")


def early_stopping_curve(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    forecaster, _ = readings_bundle(spark, data_dir, config)
    return forecaster.table(spark, "curves")


def ensemble_station_metrics(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    """Per gauge: validation confusion counts and F1, accuracy and MCC at 0.5 of the trained
    top-k ensemble after the calibration shift."""
    from tidewise.operators import evaluation as ev
    forecaster, _ = readings_bundle(spark, data_dir, config)
    scores = forecaster.table(spark, "trial_scores")
    kept = forecaster.table(spark, "refits").select("rank", "trial")
    ens = ev.ensemble_mean(scores, kept)
    cal = ens.withColumn("y_prob", ev.calibrate(F.col("y_prob"), forecaster.calib_bias))
    return ev.binary_metrics(cal, 0.5, by=["station_name"]).select(
        "station_name", "n", "tp", "tn", "fp", "fn", "f1", "accuracy", "mcc")


def scoring_window_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether recent readings hold a complete 7-row history window for each request."""
    recent_daily = daily_rollup(inputs.recent_readings(spark, data_dir)).select(*DAILY_COLUMNS)
    return fc.window_availability(recent_daily, inputs.scoring_index(spark, data_dir))


def analog_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forecast of each request that needs no training: what followed the ten most similar past weeks of its gauge."""
    recent_daily = daily_rollup(inputs.recent_readings(spark, data_dir))
    return analogs.analog_forecasts(inputs.scoring_index(spark, data_dir), recent_daily, inputs.prepare_tide(spark, data_dir).flagged)


def serving_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> fc.Forecaster:
    """The serving tables a bundle carries (vocabulary, gauge statistics, history rows),
    built from the readings feed alone."""
    out_dir = out_dir or run_folder(spark, "serving")
    daily = cut_lineage(daily_rollup(inputs.clean_tide(spark, data_dir)))
    from tidewise.operators import features as feat
    from tidewise.operators.windows import series_vocabulary
    feat.series_stats(daily).select("station_name", "st_mean", "st_std") \
        .write.mode("overwrite").parquet(f"{out_dir}/stats")
    fc._context_rows(daily, 21).write.mode("overwrite").parquet(f"{out_dir}/context")
    vocab = [r["station_name"] for r in series_vocabulary(daily).orderBy("idx").collect()]
    return fc.Forecaster(out_dir, {"hist_days": 7, "station_names": vocab})


def scoring_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of each scoring request in the bundle's layout (NULL without a window)."""
    state = serving_state(spark, data_dir)
    return fc.feature_vectors(state, spark, inputs.recent_readings(spark, data_dir),
                              inputs.scoring_index(spark, data_dir))


def score_requested_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    """Load the saved bundle, score every request and write ``id,y_prob`` as CSV."""
    trained, _ = readings_bundle(spark, data_dir, config)
    forecaster = fc.load(spark, trained.bundle_dir)
    preds = fc.score(forecaster, spark, inputs.recent_readings(spark, data_dir),
                     inputs.scoring_index(spark, data_dir))
    return fc.write_predictions(preds, out_dir or run_folder(spark, "predictions"))


def bundle_roundtrip(spark: SparkSession, data_dir: str, config: fc.SearchConfig = fc.SearchConfig()) -> DataFrame:
    """Save the bundle, load it back, and score with both the in-memory and loaded models."""
    trained, _ = readings_bundle(spark, data_dir, config)
    saved = fc.save(spark, trained, run_folder(spark, "bundle-copy"))
    loaded = fc.load(spark, saved.bundle_dir)
    if loaded.manifest != trained.manifest:
        raise AssertionError("the loaded manifest differs from the saved one")
    recent = inputs.recent_readings(spark, data_dir)
    index = inputs.scoring_index(spark, data_dir)
    a = fc.score(loaded, spark, recent, index).withColumnRenamed("y_prob", "y_prob_loaded")
    b = fc.score(trained, spark, recent, index).withColumnRenamed("y_prob", "y_prob_memory")
    return a.join(b, "id").select("id", "y_prob_loaded", "y_prob_memory")


# The same results restated in SQL (DuckDB, tables registered as views under their names).
SCORING_WINDOW_AVAILABILITY_SQL = S.with_ctes(
    S.READINGS.replace("tide_readings", "recent_readings"), S.DAILY, """
framed AS (
  SELECT station_name, date,
         lead(date, 6) OVER w AS window_end,
         count(value) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS valued
  FROM daily WINDOW w AS (PARTITION BY station_name ORDER BY date)
),
known AS (SELECT DISTINCT station_name FROM daily)""") + """
SELECT i.id, i.station_name, i.hist_start,
       CASE WHEN k.station_name IS NULL THEN 'unknown_station'
            WHEN f.date IS NULL THEN 'no_start_day'
            WHEN f.window_end IS NULL THEN 'short' ELSE 'ok' END AS status,
       CASE WHEN f.window_end IS NOT NULL THEN f.window_end END AS window_end,
       CAST(CASE WHEN f.window_end IS NOT NULL THEN f.valued ELSE 0 END AS INTEGER) AS valued_days
FROM scoring_index i
LEFT JOIN known k ON i.station_name = k.station_name
LEFT JOIN framed f ON i.station_name = f.station_name AND i.hist_start = f.date"""

_WEEKS = """
SELECT station_name, date AS start_date, list(mm) OVER w AS week, count(mm) OVER w AS valued
FROM (SELECT *, CASE WHEN isfinite(value_max) THEN round(value_max * 1000) END AS mm FROM {days})
WINDOW w AS (PARTITION BY station_name ORDER BY date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)"""

ANALOG_FORECASTS_SQL = S.with_ctes(S.READINGS, S.DAILY, S.ENTRIES, S.RESOLVED, S.WINDOWS, f"""
recent_days AS (
  SELECT station_name, CAST(obs_time AS DATE) AS date, max(sea_level) FILTER (WHERE NOT isnan(sea_level)) AS value_max
  FROM recent_readings WHERE station_name IS NOT NULL GROUP BY 1, 2
),
past_weeks AS ({_WEEKS.format(days="daily")}),
asked_weeks AS ({_WEEKS.format(days="recent_days")}),
compared AS (
  SELECT i.id, p.start_date, w.label, sqrt(list_sum(list_transform(list_zip(a.week, p.week), lambda x: (x[1] - x[2]) ** 2))) / 1000 AS distance
  FROM scoring_index i JOIN asked_weeks a ON i.station_name = a.station_name AND i.hist_start = a.start_date AND a.valued = 7
  JOIN past_weeks p ON p.station_name = i.station_name AND p.valued = 7
  JOIN windows w ON w.station_name = p.station_name AND w.start_date = p.start_date
),
nearest AS (SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, start_date) <= 10)""") + """
SELECT i.id, any_value(i.station_name) AS station_name, any_value(i.hist_start) AS hist_start, CAST(count(n.id) AS INTEGER) AS analogs,
       avg(n.label) AS y_prob, arg_min(n.start_date, (n.distance, n.start_date)) FILTER (WHERE n.id IS NOT NULL) AS nearest_start,
       min(n.distance) AS nearest_distance
FROM scoring_index i LEFT JOIN nearest n ON i.id = n.id GROUP BY i.id"""
