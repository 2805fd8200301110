"""Plan properties: no Python in the data path, no unpartitioned window over big tables,
pruned scans, and results that do not depend on row order or partitioning."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import normalize
from tidewise.plans import daily, sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, root):
    text = plan_text(daily.series_stats(spark, os.path.join(root, "sf0.001")))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "sea_level" in schema and "latitude" not in schema and "longitude" not in schema
    pruned = plan_text(sources.station_gap_report(spark, os.path.join(root, "sf0.001")))
    assert "sea_level" not in pruned.split("ReadSchema:")[1].split("\n")[0]


def test_daily_rollup_ignores_partitioning(spark, root):
    data = os.path.join(root, "odd")
    a = daily.daily_rollup(spark, data).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = daily.daily_rollup(spark, data).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert normalize(a) == normalize(b)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 45), min_size=1, max_size=4))
def test_window_count_and_split_laws(spark, sizes):
    import datetime as dt

    from pyspark.sql import functions as F

    from tidewise.operators import windows as win
    rows = [(f"g{i}", dt.date(2024, 1, 1) + dt.timedelta(days=2 * d), 1.0, 1.0)
            for i, n in enumerate(sizes) for d in range(n)]
    if not rows:
        return
    daily = spark.createDataFrame(rows, "station_name string, date date, value double, value_max double")
    flagged = daily.withColumn("exceeded", F.lit(0))
    windows = win.horizon_windows(flagged)
    counts = {r.station_name: r["count"] for r in windows.groupBy("station_name").count().collect()}
    for i, n in enumerate(sizes):
        assert counts.get(f"g{i}", 0) == max(0, n - 20)
    split = win.split_examples(windows)
    for i, n in enumerate(sizes):
        part = split.where(F.col("station_name") == f"g{i}")
        m = max(0, n - 20)
        n_val = part.where("is_val").count()
        assert n_val == (0 if m < 10 else m - int((1.0 - 0.15) * m // 1))
        if n_val:
            assert (part.where("not is_val").agg(F.max("future_start")).first()[0]
                    < part.where("is_val").agg(F.min("future_start")).first()[0])
