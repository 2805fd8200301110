"""Regional flood events against a plain comparison of all pairs of made-up episodes."""

import datetime as dt
import math

import numpy as np
import pytest

from tidewise.operators.regions import gauge_positions, regional_flood_events

EPISODES = "station_name string, start_date date, end_date date, peak_date date"
POSITIONS = "station_name string, latitude double, longitude double"
DAY = dt.date(2020, 1, 1)


def km(p, q):
    a, b, c, d = (math.radians(v) for v in (*p, *q))
    return 6371 * math.acos(max(-1.0, min(1.0, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))))


def brute(episodes, places, max_km, max_days):
    event = list(range(len(episodes)))
    for i, one in enumerate(episodes):
        for j, two in enumerate(episodes[:i]):
            known = one[0] != two[0] and one[0] in places and two[0] in places
            if known and abs((one[3] - two[3]).days) <= max_days and km(places[one[0]], places[two[0]]) <= max_km:
                event = [event[j] if e == event[i] else e for e in event]
    groups = [[e for e, g in zip(episodes, event) if g == k] for k in set(event)]
    return sorted((min((e[1], e[0]) for e in g)[::-1] + (max(e[2] for e in g), len(g), len({e[0] for e in g}))) for g in groups)


@pytest.mark.parametrize("max_km, max_days, lat, lon", [(500.0, 2, (40, 60), (170, 190)), (300.0, 0, (80, 90), (0, 360)), (2500.0, 5, (-90, 90), (-180, 180))])
def test_same_events_as_all_pairs(spark, max_km, max_days, lat, lon):
    """Across the date line, around a pole and over the whole globe."""
    rng = np.random.default_rng(int(max_km))
    places = {f"g{k:02}": (float(rng.uniform(*lat)), float((rng.uniform(*lon) + 180) % 360 - 180)) for k in range(40)}
    episodes = []
    for name in [*places, "nowhere"]:
        at = DAY
        for _ in range(6):
            at += dt.timedelta(int(rng.integers(2, 25)))
            length = int(rng.integers(1, 4))
            episodes.append((name, at, at + dt.timedelta(length - 1), at + dt.timedelta(int(rng.integers(0, length)))))
            at += dt.timedelta(length)
    got = regional_flood_events(spark.createDataFrame(episodes, EPISODES), spark.createDataFrame([(k, *v) for k, v in places.items()], POSITIONS), max_km, max_days)
    want = brute(episodes, places, max_km, max_days)
    assert sorted(map(tuple, got.collect())) == want
    assert 1 < len(want) < len(episodes)


def test_one_gauge_is_not_linked_to_itself(spark):
    day = lambda n: DAY + dt.timedelta(n)
    episodes = spark.createDataFrame([("a", day(0), day(0), day(0)), ("a", day(2), day(2), day(2))], EPISODES)
    assert regional_flood_events(episodes, spark.createDataFrame([("a", 1.0, 1.0)], POSITIONS)).count() == 2
    assert regional_flood_events(episodes.limit(0), spark.createDataFrame([], POSITIONS)).collect() == []
    with pytest.raises(ValueError):
        regional_flood_events(episodes, episodes, max_km=0)


def test_positions_use_rows_that_state_both(spark):
    nan = float("nan")
    rows = [("a", 1.0, 3.0), ("a", 3.0, 5.0), ("a", nan, 9.0), ("a", 9.0, None), ("b", nan, nan), (None, 1.0, 1.0)]
    assert [tuple(r) for r in gauge_positions(spark.createDataFrame(rows, POSITIONS)).collect()] == [("a", 2.0, 4.0)]
