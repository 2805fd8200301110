"""Approximate jobs against a brute-force check of their stated rank error."""

import math
import os

from pyspark.sql import functions as F

from tidewise.operators.rollup import daily_rollup
from tidewise.plans import daily, inputs, thresholds


def _rank_ok(value, ordered, q):
    n = len(ordered)
    ranks = [i + 1 for i, x in enumerate(ordered) if x == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_percentile_within_rank_error(spark, root):
    data = os.path.join(root, "odd")
    got = {r.station_name: (r.p95, r.n_days) for r in thresholds.approx_percentile_thresholds(spark, data).collect()}
    maxima = {}
    for r in daily_rollup(inputs.tide_readings(spark, data)).where(F.col("value_max").isNotNull()) \
            .select("station_name", "value_max").collect():
        maxima.setdefault(r.station_name, []).append(r.value_max)
    assert set(got) == set(maxima)
    for name, vals in maxima.items():
        vals.sort()
        p95, n = got[name]
        assert n == len(vals) and _rank_ok(p95, vals, 0.95), name


def test_approx_median_fill_within_rank_error(spark, root):
    data = os.path.join(root, "odd")
    exact = daily.fill_gaps_forward_backward(spark, data)
    approx = daily.approx_global_median_fill(spark, data)
    present = sorted(r[0] for r in exact.where(F.col("filled_level").isNotNull())
                     .select("filled_level").collect())
    was_null = exact.where(F.col("filled_level").isNull()).count()
    fills = approx.join(exact.where(F.col("filled_level").isNull())
                        .select("obs_time", "station_name").distinct(), ["obs_time", "station_name"])
    values = {r[0] for r in fills.select("filled_level").distinct().collect()}
    assert approx.count() == exact.count()
    if was_null:
        assert len(values) == 1
        m = values.pop()
        assert not math.isnan(m) and _rank_ok(m, present, 0.5)
    kept = exact.where(F.col("filled_level").isNotNull()).select(F.sum("filled_level")).first()[0]
    kept_after = approx.join(exact.where(F.col("filled_level").isNotNull())
                             .select("obs_time", "station_name", "sea_level").distinct(),
                             ["obs_time", "station_name", "sea_level"], "left_semi")
    assert kept_after.where(F.col("filled_level").isNull()).count() == 0 and kept is not None
