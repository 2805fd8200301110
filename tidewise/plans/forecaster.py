"""Train, persist, load and apply the exceedance forecaster.

Training runs the whole recipe as Spark jobs: daily features, labelled
windows, the chronological split, a seeded random search of boosted-tree
trials (several distributed fits at once), top-k selection, ensemble
calibration and full refits.  Every artifact lands in one bundle folder:

    manifest/       one-row manifest (feature layout, vocabulary, bias, metrics)
    models/rank_i/  refitted MLlib models
    examples/       the split examples that were fitted
    trial_scores/   every trial's validation probabilities, keyed by example
    trials/         one row per trial: draws, best_iter, metrics, score
    curves/         validation log-loss after every trained round
    refits/         rank, trial, rounds, seed and weight of each refit
    stats/          per-gauge mean and std of daily means, used when scoring
    context/        each gauge's last daily rows, history for serving-time features
    report/         class balance and split sizes
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidewise import __version__
from tidewise.operators import boosting as gb
from tidewise.operators import evaluation as ev
from tidewise.operators import features as feat
from tidewise.operators import reports
from tidewise.operators import windows as win
from tidewise.operators.rollup import daily_rollup
from tidewise.plans import inputs
from tidewise.plans.examples import build_example_set, split_set
from tidewise.schemas import PER_DAY_FEATURES, STATIC_FEATURES
from tidewise.session import checkpoint_root

log = logging.getLogger("tidewise.forecaster")

MODEL_TYPE = "boosted_tree_ensemble"
KEY_COLS = ["station_name", "hist_start"]


@dataclass(frozen=True)
class SearchConfig:
    """Settings of one training run; the defaults are the recipe's own."""

    hist_days: int = win.HIST_DAYS
    future_days: int = win.FUTURE_DAYS
    val_frac: float = win.VAL_FRAC
    trials: int = 80
    keep: int = ev.TOP_K
    seed: int = 42
    max_rounds: int = gb.MAX_ROUNDS
    patience: int = gb.PATIENCE
    parallelism: int = 8
    space: tuple[gb.Draw, ...] = gb.SEARCH_SPACE


@dataclass
class Forecaster:
    """A trained bundle: manifest, refitted models and serving tables."""

    bundle_dir: str
    manifest: dict
    models: list = field(default_factory=list)

    @property
    def calib_bias(self) -> float:
        return float(self.manifest["calib_bias"])

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.bundle_dir}/{name}")


def _manifest_schema() -> T.StructType:
    return T.StructType([
        T.StructField("model_type", T.StringType()), T.StructField("hist_days", T.IntegerType()),
        T.StructField("future_days", T.IntegerType()),
        T.StructField("per_day_features", T.ArrayType(T.StringType())),
        T.StructField("station_names", T.ArrayType(T.StringType())),
        T.StructField("calib_bias", T.DoubleType()), T.StructField("thr_best_on_val", T.DoubleType()),
        T.StructField("val_f1_raw", T.DoubleType()), T.StructField("val_acc_raw", T.DoubleType()),
        T.StructField("val_mcc_raw", T.DoubleType()), T.StructField("val_f1_cal", T.DoubleType()),
        T.StructField("val_acc_cal", T.DoubleType()), T.StructField("val_mcc_cal", T.DoubleType()),
        T.StructField("trials", T.IntegerType()), T.StructField("keep", T.IntegerType()),
        T.StructField("seed", T.IntegerType()), T.StructField("val_frac", T.DoubleType()),
        T.StructField("full_train_rounds", T.ArrayType(T.IntegerType())),
    ])


MANIFEST_COLUMNS = [f.name for f in _manifest_schema().fields]


@dataclass
class TrainingRun:
    """Everything a training run produced, for inspection and for the reports."""

    forecaster: Forecaster
    fits: list  # TrialFit per trial, trial order


def _context_rows(daily: DataFrame, rows: int) -> DataFrame:
    """Each gauge's last ``rows`` daily rows: history for features at serving time."""
    rn = F.row_number().over(Window.partitionBy("station_name").orderBy(F.desc("date")))
    return daily.withColumn("_rn", rn).where(F.col("_rn") <= rows).drop("_rn")


def train(spark: SparkSession, readings: DataFrame, official: DataFrame | None, bundle_dir: str,
          config: SearchConfig = SearchConfig()) -> TrainingRun:
    """Run the whole recipe on hourly ``readings`` and write the bundle to ``bundle_dir``."""
    started = time.time()
    prepared = inputs.prepare(readings, official)
    es = build_example_set(prepared, config.hist_days, config.future_days)
    split = split_set(es, config.val_frac).select(
        "station_name", "hist_start", "future_start", "features", "label", "is_val")
    split.write.mode("overwrite").parquet(f"{bundle_dir}/examples")
    examples = spark.read.parquet(f"{bundle_dir}/examples")

    balance = reports.class_balance(examples).first().asDict()
    sizes = examples.agg(F.count_if(~F.col("is_val")).alias("train"),
                         F.count_if(F.col("is_val")).alias("val")).first().asDict()
    weights = reports.class_weights(examples).first().asDict()
    log.info("examples: %s; split: %s; built in %.1f s", balance, sizes, time.time() - started)
    spark.createDataFrame([{**balance, **{f"n_{k}": v for k, v in sizes.items()}, **weights}]) \
        .coalesce(1).write.mode("overwrite").json(f"{bundle_dir}/report")

    train_ml = gb.ml_frame(examples.where(~F.col("is_val")), weights["pos_weight_train"]).cache()
    val_ml = gb.ml_frame(examples.where(F.col("is_val"))).cache()
    n_train = train_ml.count()
    val_ml.count()

    drawn = gb.search_trials(config.seed, config.trials, config.space)

    def run_trial(t: int) -> gb.TrialFit:
        seed, params = drawn[t]
        fit = gb.fit_trial(train_ml, val_ml, params, seed, t,
                           config.max_rounds, config.patience, n_train)
        scores = fit.probability(val_ml, keep=[*KEY_COLS, "label"])
        scores.write.mode("overwrite").parquet(f"{bundle_dir}/trial_scores/trial={t}")
        return fit

    started = time.time()
    with ThreadPoolExecutor(max_workers=max(1, config.parallelism)) as pool:
        fits = list(pool.map(run_trial, range(config.trials)))
    log.info("search: %d trials in %.1f s", config.trials, time.time() - started)

    scores = spark.read.parquet(f"{bundle_dir}/trial_scores")
    params_rows = [(f.trial, f.params, f.best_iter) for f in fits]
    meta = spark.createDataFrame(params_rows, "trial int, params map<string,double>, best_iter int")
    trials = (meta.join(ev.trial_summary(scores), "trial")
              .select("trial", "params", "best_iter", "score", "thr_best", "f1_best", "acc_best",
                      "f1_05", "acc_05", "mcc_05"))
    trials.write.mode("overwrite").parquet(f"{bundle_dir}/trials")
    trials = spark.read.parquet(f"{bundle_dir}/trials")
    curve_rows = [(f.trial, r, loss) for f in fits for r, loss in enumerate(f.curve, start=1)]
    spark.createDataFrame(curve_rows, "trial int, round int, val_logloss double") \
        .write.mode("overwrite").parquet(f"{bundle_dir}/curves")

    kept = ev.top_k_trials(trials, config.keep).orderBy("rank").collect()
    kept_df = spark.createDataFrame([(r["rank"], r["trial"], r["score"]) for r in kept],
                                    "rank int, trial int, score double")
    ensemble = ev.ensemble_mean(scores, kept_df).cache()
    cal_row, bias = ev.calibration_shift(ensemble)
    cal = cal_row.first().asDict()

    full_ml = gb.ml_frame(examples, weights["pos_weight_full"]).cache()
    n_full = full_ml.count()

    def refit(rank_row):
        rank, trial = rank_row["rank"], rank_row["trial"]
        fit = fits[trial]
        rounds, seed = gb.refit_rounds(fit.best_iter), gb.refit_seed(config.seed, rank)
        model = gb.classifier(fit.params, rounds, seed, n_full).fit(full_ml)
        model.write().overwrite().save(f"{bundle_dir}/models/rank_{rank}")
        return (rank, trial, rounds, seed, float(weights["pos_weight_full"])), model

    started = time.time()
    with ThreadPoolExecutor(max_workers=max(1, min(config.parallelism, len(kept)))) as pool:
        refits = list(pool.map(refit, kept))
    log.info("refits: %d models in %.1f s", len(kept), time.time() - started)
    spark.createDataFrame([r for r, _ in refits],
                          "rank int, trial int, rounds int, seed bigint, pos_weight double") \
        .write.mode("overwrite").parquet(f"{bundle_dir}/refits")

    feat.series_stats(prepared.daily).select("station_name", "st_mean", "st_std") \
        .write.mode("overwrite").parquet(f"{bundle_dir}/stats")
    _context_rows(prepared.daily, config.hist_days + 14) \
        .write.mode("overwrite").parquet(f"{bundle_dir}/context")

    vocab = [r["station_name"] for r in prepared.vocabulary.orderBy("idx").collect()]
    manifest = {
        "model_type": MODEL_TYPE, "hist_days": config.hist_days, "future_days": config.future_days,
        "per_day_features": list(PER_DAY_FEATURES), "station_names": vocab,
        "calib_bias": float(bias), "thr_best_on_val": float(cal["thr_best"]),
        "val_f1_raw": cal["f1_raw"], "val_acc_raw": cal["acc_raw"], "val_mcc_raw": cal["mcc_raw"],
        "val_f1_cal": cal["f1_cal"], "val_acc_cal": cal["acc_cal"], "val_mcc_cal": cal["mcc_cal"],
        "trials": config.trials, "keep": config.keep, "seed": config.seed,
        "val_frac": float(config.val_frac), "full_train_rounds": [r[2] for r, _ in refits],
    }
    spark.createDataFrame([manifest], _manifest_schema()).coalesce(1) \
        .write.mode("overwrite").json(f"{bundle_dir}/manifest")
    spark.createDataFrame([(json.dumps(asdict(config)),)], "config string").coalesce(1) \
        .write.mode("overwrite").json(f"{bundle_dir}/complete")
    for df in (train_ml, val_ml, full_ml, ensemble):
        df.unpersist()
    return TrainingRun(Forecaster(bundle_dir, manifest, [m for _, m in refits]), fits)


def load(spark: SparkSession, bundle_dir: str) -> Forecaster:
    """Read a bundle back: manifest row and every refitted model."""
    row = spark.read.schema(_manifest_schema()).json(f"{bundle_dir}/manifest").first()
    manifest = row.asDict()
    models = [GBTClassificationModel.load(f"{bundle_dir}/models/rank_{i}")
              for i in range(len(manifest["full_train_rounds"]))]
    return Forecaster(bundle_dir, manifest, models)


def save(spark: SparkSession, forecaster: Forecaster, bundle_dir: str) -> Forecaster:
    """Write a bundle's models and manifest (and its serving tables) to a new folder."""
    for i, model in enumerate(forecaster.models):
        model.write().overwrite().save(f"{bundle_dir}/models/rank_{i}")
    spark.createDataFrame([forecaster.manifest], _manifest_schema()).coalesce(1) \
        .write.mode("overwrite").json(f"{bundle_dir}/manifest")
    for name in ("stats", "context"):
        forecaster.table(spark, name).write.mode("overwrite").parquet(f"{bundle_dir}/{name}")
    return Forecaster(bundle_dir, dict(forecaster.manifest), list(forecaster.models))


def _is_complete(spark: SparkSession, bundle_dir: str) -> bool:
    try:
        return bool(spark.read.json(f"{bundle_dir}/complete").take(1))
    except AnalysisException:
        return False


def _input_fingerprint(spark: SparkSession, paths: list[str]) -> list:
    """Path, modification time and length of every input file, on any file system.

    The binary-file source lists files without reading them when their content
    is not selected.
    """
    files = (spark.read.format("binaryFile").load(paths)
             .select("path", F.col("modificationTime").cast("string").alias("mtime"), "length"))
    return sorted(tuple(r) for r in files.collect())


_TRAINED: dict[str, TrainingRun] = {}


def trained_bundle(spark: SparkSession, source: str, data_dir: str, config: SearchConfig,
                   readings_fn) -> tuple[Forecaster, TrainingRun | None]:
    """The bundle of one (source, inputs, settings), trained once and reused afterwards.

    The bundle folder under the checkpoint root is named by a hash of the library
    version, the input files and the settings, so a change to any of them trains
    a new bundle.
    """
    tables = {"readings": ["tide_readings", "threshold_files"],
              "archive": ["archive_series", "archive_gauges", "threshold_files"]}[source]
    paths = [os.path.join(data_dir, f"{t}.parquet") for t in tables]
    key = hashlib.sha1(json.dumps([__version__, source, _input_fingerprint(spark, paths), asdict(config)],
                                  default=str).encode()).hexdigest()[:16]
    bundle_dir = f"{checkpoint_root(spark).rstrip('/')}/bundles/{source}-{key}"
    if bundle_dir in _TRAINED:
        run = _TRAINED[bundle_dir]
        return run.forecaster, run
    if _is_complete(spark, bundle_dir):
        return load(spark, bundle_dir), None
    run = train(spark, readings_fn(spark, data_dir), inputs.official(spark, data_dir), bundle_dir, config)
    _TRAINED[bundle_dir] = run
    return run.forecaster, run


# ---------------------------------------------------------------- scoring

def scoring_daily(forecaster: Forecaster, spark: SparkSession, recent: DataFrame) -> DataFrame:
    """Daily rows to score: recent rows, preceded by the bundle's stored history rows
    that are older than each gauge's first recent day."""
    new = daily_rollup(recent)
    first_new = new.groupBy("station_name").agg(F.min("date").alias("_first"))
    ctx = (forecaster.table(spark, "context").select(*new.columns)
           .join(first_new, "station_name", "left")
           .where(F.col("_first").isNull() | (F.col("date") < F.col("_first"))).drop("_first"))
    return new.unionByName(ctx)


def window_availability(recent_daily: DataFrame, index: DataFrame, hist_days: int = win.HIST_DAYS
                        ) -> DataFrame:
    """Per request: ok / unknown_station / no_start_day / short, window end and valued days."""
    w = Window.partitionBy("station_name").orderBy("date")
    framed = recent_daily.select(
        "station_name", F.col("date").alias("hist_start"),
        F.lead("date", hist_days - 1).over(w).alias("_end"),
        F.count("value").over(w.rowsBetween(0, hist_days - 1)).alias("_valued"))
    known = recent_daily.select("station_name").distinct().withColumn("_known", F.lit(True))
    j = (index.join(known, "station_name", "left")
         .join(framed.withColumn("_start", F.lit(True)), ["station_name", "hist_start"], "left"))
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_station"))
              .when(F.col("_start").isNull(), F.lit("no_start_day"))
              .when(F.col("_end").isNull(), F.lit("short"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return j.select("id", "station_name", "hist_start", status.alias("status"),
                    F.when(ok, F.col("_end")).alias("window_end"),
                    F.when(ok, F.col("_valued")).otherwise(F.lit(0)).cast("int").alias("valued_days"))


def feature_vectors(forecaster: Forecaster, spark: SparkSession, recent: DataFrame,
                    index: DataFrame) -> DataFrame:
    """Model input of each request, laid out as in training; NULL without a complete window."""
    hist_days = int(forecaster.manifest["hist_days"])
    vocab = forecaster.manifest["station_names"]
    vocab_df = spark.createDataFrame(list(enumerate(vocab)), "idx int, station_name string")
    daily = scoring_daily(forecaster, spark, recent)
    stats = forecaster.table(spark, "stats")
    fallback = feat.series_stats(daily).select("station_name", F.col("st_mean").alias("_m"),
                                               F.col("st_std").alias("_s"))
    stats = (fallback.join(stats, "station_name", "left")
             .select("station_name", F.coalesce("st_mean", "_m").alias("st_mean"),
                     F.coalesce("st_std", "_s").alias("st_std")))
    feats = feat.daily_features(daily, stats=stats).join(vocab_df, "station_name", "left")
    w = Window.partitionBy("station_name").orderBy("date")
    hist = F.flatten(F.collect_list(win.day_vector("float")).over(w.rowsBetween(0, hist_days - 1)))
    statics = F.array(*[F.col(c).cast("float") for c in STATIC_FEATURES])
    vec = F.concat(hist, statics, win.one_hot_column(F.col("idx"), len(vocab)))
    built = feats.select("station_name", F.col("date").alias("hist_start"), vec.alias("features"))
    avail = window_availability(daily_rollup(recent), index, hist_days)
    return (avail.join(built, ["station_name", "hist_start"], "left")
            .select("id", "station_name", "hist_start",
                    F.when(F.col("status") == "ok", F.col("features")).alias("features")))


def score(forecaster: Forecaster, spark: SparkSession, recent: DataFrame, index: DataFrame
          ) -> DataFrame:
    """Calibrated ensemble probability per request id (NULL without a complete window).

    Each distinct (gauge, start day) is scored once; repeated requests share it.
    """
    vectors = feature_vectors(forecaster, spark, recent, index)
    todo = vectors.where(F.col("features").isNotNull()).select(
        "station_name", "hist_start", "features").distinct()
    frame = gb.ml_frame(todo.withColumn("label", F.lit(0)))
    cols = ["station_name", "hist_start", "features_vec"]
    scored = frame.select(*cols)
    for i, model in enumerate(forecaster.models):
        m = model.copy()
        m.setProbabilityCol(f"_prob{i}").setRawPredictionCol(f"_raw{i}").setPredictionCol(f"_pred{i}")
        m.setFeaturesCol("features_vec")
        scored = m.transform(scored).drop(f"_raw{i}", f"_pred{i}")
        cols.append(f"_prob{i}")
        scored = scored.select(*cols)
    probs = [F.col(f"_prob{i}") for i in range(len(forecaster.models))]
    from pyspark.ml.functions import vector_to_array
    mean = sum((vector_to_array(p)[1] for p in probs), F.lit(0.0)) / F.lit(float(len(probs)))
    per_window = scored.select("station_name", "hist_start",
                               ev.calibrate(mean, forecaster.calib_bias).alias("y_prob"))
    return (vectors.select("id", "station_name", "hist_start")
            .join(per_window, ["station_name", "hist_start"], "left")
            .select("id", "y_prob"))


def write_predictions(df: DataFrame, path: str) -> DataFrame:
    """Predictions as CSV with the header ``id,y_prob``; returns them read back."""
    df.select("id", "y_prob").write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.schema("id bigint, y_prob double").option("header", True).csv(path)
