"""Training, persistence and scoring on a planted signal.

The readings here are made up for the test: four gauges with an offset, a
12.42-hour tide, an annual cycle and seeded noise; official levels are set so
that only the annual peak exceeds them.  A model that learns the season beats
the majority class on validation.
"""

import math
import tempfile

import pytest
from pyspark.sql import functions as F
from tidewise.plans import forecaster as fc

START = "2020-07-01 00:00:00"
HOURS = 3 * 365 * 24
OFFSETS = {"gauge a": 1.0, "gauge b": 2.0, "gauge c": 0.5, "Gauge d": 3.0}


def planted(spark, start: str, hours: int, seed: int):
    gauges = F.array(*[F.struct(F.lit(n).alias("station_name"), F.lit(o).alias("offset"))
                       for n, o in OFFSETS.items()])
    hrs = spark.range(hours).withColumnRenamed("id", "h")
    t = F.expr(f"timestamp_ntz'{start}'") + F.make_dt_interval(F.lit(0), F.col("h").cast("int"))
    doy = F.dayofyear(t)
    level = (F.col("offset") + 0.5 * F.sin(F.lit(2 * math.pi) * F.col("h") / 12.42)
             + F.sin(F.lit(2 * math.pi) * doy / 365.25) + 0.15 * (F.rand(seed) - 0.5))
    return (hrs.select("h", F.explode(gauges).alias("g")).select("h", "g.station_name", "g.offset")
            .select(t.alias("obs_time"), "station_name", F.lit(40.0).alias("latitude"),
                    F.lit(-70.0).alias("longitude"), level.alias("sea_level")))


@pytest.fixture(scope="module")
def trained(spark):
    readings = planted(spark, START, HOURS, 1)
    official = spark.createDataFrame([(s, o + 1.42) for s, o in OFFSETS.items()],
                                     "station_name string, official double")
    config = fc.SearchConfig(trials=3, keep=2, max_rounds=6, parallelism=3)
    bundle = tempfile.mkdtemp(prefix="bundle-")
    return fc.train(spark, readings, official, bundle, config), config


def test_manifest(trained):
    run, config = trained
    m = run.forecaster.manifest
    assert m["station_names"] == sorted(OFFSETS)
    assert m["hist_days"] == 7 and m["future_days"] == 14 and m["trials"] == 3 and m["keep"] == 2
    assert len(m["full_train_rounds"]) == 2 and min(m["full_train_rounds"]) >= 52
    assert m["calib_bias"] == pytest.approx(-math.log(m["thr_best_on_val"] / (1 - m["thr_best_on_val"])))
    assert 0 <= m["val_f1_cal"] <= 1 and -1 <= m["val_mcc_cal"] <= 1


def test_learns_the_season(trained):
    run, _ = trained
    assert run.forecaster.manifest["val_mcc_cal"] > 0.2


def test_trial_tables(spark, trained):
    run, config = trained
    bundle = run.forecaster.bundle_dir
    examples = spark.read.parquet(f"{bundle}/examples")
    n_val = examples.where("is_val").count()
    scores = spark.read.parquet(f"{bundle}/trial_scores")
    per_trial = {r.trial: r["count"] for r in scores.groupBy("trial").count().collect()}
    assert per_trial == {t: n_val for t in range(config.trials)}
    assert scores.where((F.col("y_prob") < 0) | (F.col("y_prob") > 1)).count() == 0
    curves = spark.read.parquet(f"{bundle}/curves").groupBy("trial").agg(
        F.max("round").alias("rounds"), F.min_by("round", F.struct("val_logloss", "round")).alias("best"))
    trials = {r.trial: r.best_iter for r in spark.read.parquet(f"{bundle}/trials").collect()}
    for r in curves.collect():
        assert r.best == trials[r.trial] and r.rounds <= min(trials[r.trial] + config.patience, 15000)


def test_scoring_and_roundtrip(spark, trained):
    run, _ = trained
    recent = planted(spark, "2023-06-30 00:00:00", 40 * 24, 2)
    index = spark.createDataFrame(
        [(1, "gauge a", "2023-07-02"), (2, "gauge a", "2023-07-02"), (3, "nowhere", "2023-07-02"),
         (4, "gauge b", "2023-08-05"), (5, "Gauge d", "2023-07-10"), (6, "gauge c", "2021-01-01")],
        "id bigint, station_name string, hist_start string").withColumn("hist_start", F.to_date("hist_start"))
    mem = {r.id: r.y_prob for r in fc.score(run.forecaster, spark, recent, index).collect()}
    copy = fc.save(spark, run.forecaster, tempfile.mkdtemp(prefix="copy-"))
    loaded = fc.load(spark, copy.bundle_dir)
    assert loaded.manifest == run.forecaster.manifest
    got = {r.id: r.y_prob for r in fc.score(loaded, spark, recent, index).collect()}
    assert got == mem
    assert mem[1] is not None and mem[1] == mem[2] and 0 <= mem[1] <= 1 and mem[5] is not None
    assert mem[3] is None and mem[4] is None and mem[6] is None
    out = fc.write_predictions(fc.score(loaded, spark, recent, index), tempfile.mkdtemp(prefix="pred-"))
    assert out.columns == ["id", "y_prob"] and out.count() == 6


def test_estimator_api(spark, trained):
    from tidewise.plans.estimator import ExceedanceForecastModel
    run, _ = trained
    recent = planted(spark, "2023-06-30 00:00:00", 30 * 24, 3)
    index = spark.createDataFrame([(7, "gauge b", "2023-07-03")], "id bigint, station_name string, hist_start string") \
        .withColumn("hist_start", F.to_date("hist_start"))
    model = ExceedanceForecastModel(run.forecaster).setRecentReadings(recent)
    out = model.transform(index).collect()
    assert len(out) == 1 and 0 <= out[0].y_prob <= 1


def test_bundle_key_follows_input_files(spark):
    folder = tempfile.mkdtemp(prefix="inputs-")
    path = f"{folder}/t.parquet"
    spark.range(5).write.mode("overwrite").parquet(path)
    first = fc._input_fingerprint(spark, [path])
    spark.range(50).write.mode("overwrite").parquet(path)
    assert fc._input_fingerprint(spark, [path]) != first
