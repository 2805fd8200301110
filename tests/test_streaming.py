"""Streams stopped and restarted over a growing feed end with the batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import normalize
from tidewise import schemas
from tidewise.operators.rollup import DAILY_COLUMNS, daily_rollup
from tidewise.sources.readings import clean_readings, quarantine_readings
from tidewise.plans import streams
from tidewise.streaming import incremental, ingest, rollup, upsert
from tidewise.operators.features import daily_features
from tidewise.schemas import DAILY_FEATURE_COLUMNS


def _feed_parts(spark, root):
    """The dirty sample feed cut into three files; the last holds the earliest days (late data)."""
    raw = spark.read.schema(schemas.READINGS).parquet(os.path.join(root, "odd", "tide_readings.parquet"))
    day = F.datediff(F.to_date("obs_time"), F.lit("2000-01-01"))
    cut = raw.agg(F.percentile_approx(day, F.lit(0.2))).first()[0]
    late = raw.where(day < cut)
    rest = raw.where(day >= cut)
    first = rest.where(F.xxhash64("obs_time", "station_name") % 2 == 0)
    second = rest.where(F.xxhash64("obs_time", "station_name") % 2 != 0)
    return raw, [first, second, late]


def _add_file(df, feed_dir, n):
    part = tempfile.mkdtemp(prefix="part-")
    df.coalesce(1).write.mode("overwrite").parquet(part)
    name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
    os.rename(os.path.join(part, name), os.path.join(feed_dir, f"feed-{n}.parquet"))


def test_ingest_survives_restart(spark, root):
    raw, parts = _feed_parts(spark, root)
    work = tempfile.mkdtemp(prefix="ingest-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    for i, part in enumerate(parts[:2]):
        _add_file(part, feed, i)
    ingest.run_ingest(spark, feed, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    _add_file(parts[2], feed, 2)
    ingest.run_ingest(spark, feed, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    ingest.run_ingest(spark, feed, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    readings, quarantine = ingest.ingested(spark, f"{work}/out")
    assert normalize(readings.collect()) == normalize(clean_readings(raw).collect())
    assert quarantine.count() == quarantine_readings(raw).count()
    assert readings.count() + quarantine.count() == raw.count()


def test_daily_rollup_updates_late_days(spark, root):
    raw, parts = _feed_parts(spark, root)
    work = tempfile.mkdtemp(prefix="daily-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    for i, part in enumerate(parts[:2]):
        _add_file(part, feed, i)
    rollup.run_daily_rollup(spark, feed, f"{work}/daily", f"{work}/ckpt", max_files_per_trigger=1)
    _add_file(parts[2], feed, 2)
    rollup.run_daily_rollup(spark, feed, f"{work}/daily", f"{work}/ckpt", max_files_per_trigger=1)
    got = rollup.daily_table(spark, f"{work}/daily")
    want = daily_rollup(raw).select(*DAILY_COLUMNS)
    assert normalize(got.collect()) == normalize(want.collect())


def test_incremental_features_match_full_recompute(spark, root):
    raw, parts = _feed_parts(spark, root)
    state = tempfile.mkdtemp(prefix="incr-")
    for i, part in enumerate(parts):
        incremental.apply_increment(spark, state, f"part-{i}", part)
    incremental.apply_increment(spark, state, "part-1", parts[1])  # a rerun skips a done increment
    got = incremental.current_features(spark, state)
    want = daily_features(daily_rollup(raw)).select(*DAILY_FEATURE_COLUMNS)
    assert normalize(got.collect(), 8) == normalize(want.collect(), 8)


def test_feed_stored_as_a_folder_and_restart(spark, root, tmp_path):
    feed = spark.read.parquet(f"{root}/sf0.001/tide_readings.parquet").limit(3000).cache()
    folder, out = str(tmp_path / "tide_readings.parquet"), str(tmp_path / "out")
    feed.repartition(3).write.parquet(folder)
    assert streams.streaming_ingest_readings(spark, str(tmp_path)).count() == feed.where("station_name IS NOT NULL").count()
    rollup.run_daily_rollup(spark, folder, f"{out}/daily", f"{out}/state")
    feed.repartition(2).write.mode("append").parquet(folder)
    rollup.run_daily_rollup(spark, folder, f"{out}/daily", f"{out}/state")
    days = feed.where("station_name IS NOT NULL").selectExpr("station_name", "to_date(obs_time)").distinct().count()
    assert rollup.daily_table(spark, f"{out}/daily").count() == days


def test_batch_that_stopped_while_publishing_is_replayed_whole(spark, tmp_path):
    table, rows = str(tmp_path / "table"), "SELECT '{}' AS station_name, date'2024-01-0{}' AS date, {} AS v"
    upsert.upsert_by_day(spark.sql(rows.format("a", 1, 1)), table, f"{tmp_path}/staging/0")
    update = spark.sql(rows.format("a", 2, 2))
    upsert.upsert_by_day(update, table, f"{tmp_path}/staging/1")
    # As if the second batch had stopped with its month half replaced.
    update.limit(0).withColumn("month_part", F.lit("2024-01")).write.mode("overwrite").partitionBy("month_part").parquet(table)
    upsert.upsert_by_day(update, table, f"{tmp_path}/staging/1")
    assert sorted(r.v for r in upsert.read_table(spark, table).collect()) == [1, 2]
