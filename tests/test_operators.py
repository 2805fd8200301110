"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tidewise import schemas
from tidewise.functions.columns import datenum_to_timestamp, decode_code_points, strip_key
from tidewise.operators import features as feat
from tidewise.operators import reports
from tidewise.operators import thresholds as thr
from tidewise.operators import windows as win
from tidewise.operators.cleaning import _merge_copies, fill_forward_backward, fill_global_median
from tidewise.operators.rollup import daily_rollup
from tidewise.operators.stats import exact_median_value, exact_quantile_value

D0 = dt.date(2024, 1, 1)


def daily_rows(spark, values, station="a", start=D0, value_max=None):
    rows = [(station, start + dt.timedelta(days=i), v, (value_max[i] if value_max else v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station_name string, date date, value double, value_max double")


def test_datenum_to_timestamp(spark):
    df = spark.createDataFrame([(719529.0,), (730486.5,), (float("nan"),), (None,)], "t double")
    got = [r[0] for r in df.select(datenum_to_timestamp("t")).collect()]
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(2000, 1, 1, 12), None, None]


def test_decode_and_strip(spark):
    df = spark.createDataFrame([([32, 65, 66, 32],), ([321, 111],), (None,)], "c array<int>")
    got = [(r[0], r[1]) for r in df.select(decode_code_points("c").alias("n"))
           .select("n", strip_key("n")).collect()]
    assert got == [(" AB ", "AB"), ("Ło", "Ło"), (None, None)]


def test_daily_rollup_stats(spark):
    rows = [(dt.datetime(2024, 1, 1, h), "a", None if h == 0 else 10.0, 1.0, float(v))
            for h, v in [(0, 1), (1, 2), (2, 3)]]
    rows += [(dt.datetime(2024, 1, 2, 5), "a", 11.0, 1.0, 5.0),
             (dt.datetime(2024, 1, 3, 5), "a", 11.0, 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "obs_time timestamp_ntz, station_name string, latitude double, "
                                     "longitude double, sea_level double")
    got = {r["date"]: r for r in daily_rollup(df).collect()}
    d1 = got[dt.date(2024, 1, 1)]
    assert (d1.value, d1.value_max, d1.value_min, d1.value_std, d1.latitude) == (2.0, 3.0, 1.0, 1.0, 10.0)
    assert got[dt.date(2024, 1, 2)].value_std == 0.0
    d3 = got[dt.date(2024, 1, 3)]
    assert d3.value is None and d3.value_std == 0.0


def test_rolling_size_three(spark):
    df = daily_rows(spark, [1.0, None, 3.0, 4.0])
    cols = feat.rolling_columns()
    got = df.select("date", cols["value_3d_mean"].alias("m"), cols["value_3d_std"].alias("s")) \
        .orderBy("date").collect()
    assert [r.m for r in got] == [1.0, 1.0, 2.0, 3.5]
    assert [round(r.s, 6) for r in got] == [0.0, 0.0, 1.414214, 0.707107]


def test_trend_and_lags(spark):
    df = daily_rows(spark, [float(i) for i in range(1, 9)])
    cols = feat.trend_lag_columns()
    got = df.select("date", cols["value_trend7"].alias("t"), cols["value_diff7"].alias("d")) \
        .orderBy("date").collect()
    assert [r.t for r in got] == [0.0] * 6 + [1.0, 1.0]
    assert [r.d for r in got] == [0.0] * 7 + [7.0]


def test_calendar(spark):
    df = spark.createDataFrame([(D0,)], "date date")
    cal = feat.calendar_columns()
    r = df.select(*[c.alias(n) for n, c in cal.items()]).first()
    assert (r.doy, r.month, r.weekday) == (1, 1, 0)
    assert r.doy_sin == pytest.approx(math.sin(2 * math.pi / 365.25))


def test_resolve_thresholds_example(spark):
    daily = daily_rows(spark, [1.0, 2.0, 3.0], "a").unionByName(daily_rows(spark, [10.0], "b")) \
        .unionByName(daily_rows(spark, [8.0, 6.0], "c"))
    official = spark.createDataFrame([("c", None)], "station_name string, official double")
    got = {r.station_name: r for r in thr.resolve_thresholds(daily, official).collect()}
    assert got["a"].thr_used == pytest.approx(3.5) and got["a"].source == "fallback"
    assert got["b"].thr_used == 4.5 and got["b"].source == "median"
    assert got["c"].thr_used == 4.5 and got["c"].source == "median"


def test_flag_is_strict_and_null_safe(spark):
    daily = daily_rows(spark, [1.0, 2.0, None], value_max=[2.0, 2.5, None])
    resolved = spark.createDataFrame([("a", 2.0)], "station_name string, thr_used double")
    got = [r.exceeded for r in thr.flag_exceedance(daily, resolved).orderBy("date").collect()]
    assert got == [0, 1, 0]


@pytest.mark.parametrize("n,windows", [(20, 0), (21, 1), (30, 10)])
def test_window_count(spark, n, windows):
    flagged = daily_rows(spark, [1.0] * n).withColumn("exceeded", F.lit(0))
    assert win.horizon_windows(flagged).count() == windows


def test_horizon_label_example(spark):
    flags = [1 if i == 21 else 0 for i in range(30)]
    flagged = daily_rows(spark, [1.0] * 30).withColumn("_i", F.datediff("date", F.lit(D0))) \
        .withColumn("exceeded", F.when(F.col("_i") == 21, 1).otherwise(0))
    got = [r.label for r in win.horizon_windows(flagged).orderBy("hist_start").collect()]
    assert got == [0, 1, 1, 1, 1, 1, 1, 1, 1, 1] and sum(flags) == 1


def test_missing_day_drops_windows(spark):
    vals = [1.0 + i for i in range(30)]
    vals[1] = None
    daily = daily_rows(spark, vals)
    feats = feat.daily_features(daily.withColumn("value_min", F.col("value"))
                                .withColumn("value_std", F.lit(0.0))
                                .withColumn("latitude", F.lit(1.0)).withColumn("longitude", F.lit(2.0)))
    resolved = spark.createDataFrame([("a", 100.0)], "station_name string, thr_used double")
    vocab = spark.createDataFrame([("a", 0)], "station_name string, idx int")
    w = win.example_windows(feats, resolved, 1, vocab)
    assert w.count() == 10 and w.where("finite").count() == 8
    first = w.where("finite").orderBy("hist_start").first()
    assert len(first.features) == 20 * 7 + 4 + 1 and first.features[-1] == 1.0


def test_one_hot(spark):
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "station_name string, idx int")
    names = spark.createDataFrame([("b",), ("z",)], "station_name string")
    got = {r.station_name: r.one_hot for r in win.station_one_hot(names, vocab).collect()}
    assert got == {"b": [0.0, 1.0], "z": [0.0, 0.0]}


@pytest.mark.parametrize("n,val", [(9, 0), (10, 2), (20, 3)])
def test_split_sizes(spark, n, val):
    ex = spark.createDataFrame([("a", f"2024-01-{i + 1:02d}", f"2024-02-{i + 1:02d}", 0) for i in range(n)],
                               "station_name string, hist_start string, future_start string, label int")
    split = win.split_examples(ex)
    assert split.where("is_val").count() == val
    if val:
        last_train = split.where("not is_val").agg(F.max("future_start")).first()[0]
        first_val = split.where("is_val").agg(F.min("future_start")).first()[0]
        assert last_train < first_val


def test_class_weights_without_positives(spark):
    split = spark.createDataFrame([(0, False)] * 3, "label int, is_val boolean")
    r = reports.class_weights(split).first()
    assert r.pos_weight_train == 3.0 and r.pos_weight_full == 3.0


def scored(spark, rows):
    return spark.createDataFrame(rows, "label int, y_prob double")


def test_fill_example(spark):
    rows = [(dt.datetime(2024, 1, 1 + i), "a", v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    rows += [(dt.datetime(2024, 1, 1 + i), "b", None) for i in range(2)]
    df = spark.createDataFrame(rows, "obs_time timestamp_ntz, station_name string, sea_level double")
    filled = fill_global_median(fill_forward_backward(df))
    got = sorted((r.station_name, r.obs_time, r.filled_level) for r in filled.collect())
    assert [g[2] for g in got] == [1.0, 1.0, 1.0, 3.0, 3.0, 1.0, 1.0]


def test_fill_is_idempotent_and_keeps_present_values(spark):
    rows = [(dt.datetime(2024, 1, 1, h), "a", v) for h, v in [(0, None), (5, 2.0), (5, None), (9, None)]]
    df = spark.createDataFrame(rows, "obs_time timestamp_ntz, station_name string, sea_level double")
    once = fill_forward_backward(df)
    assert sorted(r.filled_level for r in once.collect()) == [2.0] * 4
    twice = fill_forward_backward(once.drop("sea_level").withColumnRenamed("filled_level", "sea_level"))
    assert sorted(r.filled_level for r in twice.collect()) == [2.0] * 4


def test_exact_median_and_quantile(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]], "v double")
    assert exact_median_value(df, "v") == 2.5
    assert exact_quantile_value(df, "v", 0.95) == pytest.approx(8.95)
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_median_value(empty, "v") is None


@pytest.fixture
def spread(spark):
    """Small shuffles keep all their partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("values", [
    [float(x % 17) for x in range(100)],
    [float(x) for x in range(101)],
    [2.0] * 60 + [1.0] * 40 + [9.0],
    [1.0] * 50 + [3.0] * 50,
    [-5.0, 1e300, float("inf"), 0.0],
])
def test_order_statistics_over_several_ranges(spread, values):
    df = spread.createDataFrame([(x,) for x in values] + [(None,)] * 3, "v double")
    ranked = sorted(values)
    n = len(ranked)
    assert exact_median_value(df, "v") == (ranked[(n - 1) // 2] + ranked[n // 2]) / 2
    at = 0.3 * (n - 1)
    low, high = ranked[math.floor(at)], ranked[math.ceil(at)]
    assert exact_quantile_value(df, "v", 0.3) == pytest.approx(low + (high - low) * (at - math.floor(at)))


def test_one_busy_day_is_filled_across_ranges(spread):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(seconds=i), "busy", float(i) if i % 97 == 50 else None) for i in range(2000)]
    rows += [(start + dt.timedelta(days=i), "calm", 7.0 if i == 2 else None) for i in range(4)]
    df = spread.createDataFrame(rows, "obs_time timestamp_ntz, station_name string, sea_level double")
    expected, last = {}, {"busy": 50.0, "calm": 7.0}
    for time, name, value in rows:
        last[name] = value if value is not None else last[name]
        expected[name, time] = last[name]
    got = {(r.station_name, r.obs_time): r.filled_level for r in fill_forward_backward(df).collect()}
    assert got == expected


def test_filling_shuffles_the_times_of_a_gauge_twice_at_most(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1 + i % 9, i % 24, i % 60), f"g{i % 3}", None if i % 7 else 1.0) for i in range(500)],
                               "obs_time timestamp_ntz, station_name string, sea_level double")
    filled = fill_forward_backward(df)
    filled.collect()
    plan = filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(dealt) == 2 and sum("ReusedExchange" in line for line in dealt) == 1


def test_filling_deals_out_unshuffled_times(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1 + i % 9, i % 24), f"g{i % 3}", None if i % 7 else 1.0) for i in range(500)],
                               "obs_time timestamp_ntz, station_name string, sea_level double")
    filled = fill_forward_backward(df)
    filled.collect()
    plan = filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    at = next(i for i, line in enumerate(plan) if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line)
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    below = list(itertools.takewhile(lambda i: depth[i] > depth[at], range(at + 1, len(plan))))
    assert below and not any("Exchange" in plan[i] for i in below)


def test_copies_are_merged_before_any_shuffle(spark):
    """Made-up copies of one reading, some of them without a level."""
    time = dt.datetime(2024, 1, 1)
    rows = [(time, "copies", None if i % 3 else float(i % 5), i % 3 > 0) for i in range(600)] + [(None, "other", None, True)] * 2
    df = spark.createDataFrame(rows, "obs_time timestamp_ntz, station_name string, level double, gap boolean").coalesce(1)
    merged = _merge_copies(df, ["station_name", "obs_time"])
    assert sorted(merged.collect(), key=lambda r: r.station_name) == [(time, "copies", 4.0, True), (None, "other", None, True)]
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()


def test_a_gauge_day_is_shuffled_as_one_row(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1 + i % 3, i % 24), f"g{i % 2}", None if i % 7 else 1.0) for i in range(2000)],
                               "obs_time timestamp_ntz, station_name string, sea_level double").coalesce(1)
    filled = fill_forward_backward(df)
    plan = filled._jdf.queryExecution().executedPlan().toString().splitlines()
    steps = [next(i for i, line in enumerate(plan) if step in line) for step in ("Generate inline", "REPARTITION_BY_COL", "MapInArrow")]
    assert steps == sorted(steps)
    days = df.select("station_name", F.to_date("obs_time").alias("day"), "obs_time", "sea_level")
    packed = _merge_copies(days, ["station_name", "day", "obs_time"], into=["station_name", "day"]).collect()
    assert len(packed) == len({(r.station_name, r.day) for r in packed}) == 6
    got = sorted((r.station_name, *pair) for r in packed for pair in zip(r.obs_time, r.sea_level, strict=True))
    assert got == sorted(map(tuple, df.groupBy("station_name", "obs_time").agg(F.max("sea_level")).collect()))


def test_repeated_times_are_counted_exactly(spark):
    """Made-up copies and corrections, with missing values among them."""
    rng, nan = random.Random(4), float("nan")
    rows = [(dt.datetime(2024, 1, 1, rng.randrange(12)), f"g{rng.randrange(6)}", rng.choice([1.0, None]), 2.0, rng.choice([0.0, -0.0, 1.5, nan, None]))
            for _ in range(150)] + [(dt.datetime(2024, 1, 2), "copies", 1.0, 2.0, nan)] * 5
    groups = {}
    for time, name, *values in rows:
        groups.setdefault((name, time), []).append(tuple("nan" if v != v else v for v in values))
    expected = {}
    for at, values in groups.items():
        levels = {v[2] for v in values} - {"nan", None}
        if len(values) > 1:
            expected[at] = (len(values), len(levels), min(levels, default=None), max(levels, default=None), len(values) - len(set(values)))
    got = reports.duplicate_readings_report(spark.createDataFrame(rows, schemas.READINGS)).collect()
    assert {(r.station_name, r.obs_time): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_reports_combine_rows_before_the_first_shuffle(spark):
    readings = spark.createDataFrame([], "obs_time timestamp_ntz, station_name string, latitude double, "
                                         "longitude double, sea_level double")
    for report in (reports.data_coverage_report, reports.duplicate_readings_report):
        plan = report(readings)._jdf.queryExecution().sparkPlan().toString()
        assert "partial_count" in plan and "RepartitionBy" not in report(readings)._jdf.queryExecution().optimizedPlan().toString()


def test_filter_short_series(spark):
    daily = daily_rows(spark, [1.0] * 20, "a").unionByName(daily_rows(spark, [1.0] * 21, "b"))
    kept = {r.station_name for r in win.filter_short_series(daily).select("station_name").distinct().collect()}
    assert kept == {"b"}
