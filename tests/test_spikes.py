"""Spikes by hand-worked cases, and the archive round trip; all levels are made up."""

import datetime as dt
import random

from tidewise import schemas
from tidewise.operators.spikes import mark_spikes
from tidewise.sources.archive import archive_from_readings, unpivot_archive

START = dt.datetime(2020, 1, 1, 22)


def _spikes(spark, levels):
    """The levels that are spikes; ``levels`` are (hours after 22:00, level)."""
    rows = [(START + dt.timedelta(hours=h), "A", 1.0, 2.0, v) for h, v in levels]
    return sorted(r.sea_level for r in mark_spikes(spark.createDataFrame(rows, schemas.READINGS)).where("spike").collect())


def test_spikes(spark):
    assert _spikes(spark, [(0, 1.0), (1, 6.0), (2, 1.2)]) == [6.0]
    assert _spikes(spark, [(0, 1.0), (1, 6.0), (2, 6.0), (3, 1.0)]) == []
    assert _spikes(spark, [(0, 1.0), (1, 6.0), (1, 6.0), (1, 1.5), (2, 1.0)]) == [6.0, 6.0]  # repeated times
    assert _spikes(spark, [(0, 1.0), (3, -6.0), (6, 1.0)]) == [-6.0]  # 3 hours on both sides, across midnight
    assert _spikes(spark, [(0, 1.0), (3, -6.0), (6.01, 1.0)]) == []
    assert _spikes(spark, [(0, 1.0), (1, None), (2, 6.0), (3, float("nan")), (4, 1.0)]) == [6.0]
    assert _spikes(spark, [(0, 1.0), (0, 4.0), (1, 6.0), (2, 1.0)]) == []  # one neighbour is near
    assert _spikes(spark, [(0, 6.0), (1, 1.0)]) == []


def test_few_spikes_are_joined_without_shuffling_the_readings(spark):
    rows = [(START + dt.timedelta(hours=h), "A", 1.0, 2.0, 9.0 if h == 5 else 1.0) for h in range(40)]
    marked = mark_spikes(spark.createDataFrame(rows, schemas.READINGS))
    assert marked.where("spike").count() == 1
    assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()


def test_archive_round_trip(spark):
    rng = random.Random(3)
    rows = [(START + dt.timedelta(hours=h), f"gauge {g}", float(g), 2.0, rng.random()) for g in range(15) for h in range(6) if rng.random() < 0.8]
    series, gauges = archive_from_readings(spark.createDataFrame(rows, schemas.READINGS))
    back = unpivot_archive(series.select("file_id", "t", "sltg"), gauges)
    second = lambda t: (t + dt.timedelta(milliseconds=500)).replace(microsecond=0)  # serial days carry microseconds of rounding
    found = {(second(r.obs_time), r.station_name, r.latitude, r.longitude, r.sea_level) for r in back.collect() if r.sea_level is not None}
    assert found == set(rows)
    assert {len(r.sltg) for r in series.where("file_id = 1").collect()} == {12} and {len(r.sltg) for r in series.where("file_id = 2").collect()} == {3}
