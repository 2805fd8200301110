"""Readings from CSV files; the gauges and rows are made up for the test."""

import datetime as dt
import math

from tidewise.sources.readings import ingest_readings_csv

ONE = '''time,station_name,latitude,longitude,sea_level
2020-01-01 00:00:00.123456,"Port ""A"", north",1.5,2.25,0.1
2020-01-01 01:00:00,"two
lines",1.5,,NaN
2020-01-01 02:00:00,"",1.5,2.25,
unknown,B,1,2,3
2020-01-01 03:00:00,,1,2,3
'''
TWO = '''time,station_name,latitude,longitude,sea_level
,C,1,2,3
2020-01-02 00:00:00,D,1,2
2020-01-02T00:00:00,  padded  ,high,2,1e-3
2020-01-02T00:00:00,  padded  ,high,2,1e-3
'''


def test_every_delivered_row_is_kept_or_set_aside(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text(ONE)
    (tmp_path / "in" / "two.csv").write_text(TWO)
    readings, aside = ingest_readings_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    day = dt.datetime(2020, 1, 1)
    padded = (day + dt.timedelta(days=1), "  padded  ", None, 2.0, 0.001)
    assert sorted(map(tuple, readings.collect()), key=str) == sorted([
        (day + dt.timedelta(microseconds=123456), 'Port "A", north', 1.5, 2.25, 0.1),
        (day + dt.timedelta(hours=1), "two\nlines", 1.5, None, None),
        (day + dt.timedelta(hours=2), "", 1.5, 2.25, None), padded, padded], key=str)
    assert sorted((r.reason, r.delivered_time or "", r.station_name or "") for r in aside.collect()) == [
        ("bad_row", "2020-01-02 00:00:00", "D"), ("bad_time", "", "C"), ("bad_time", "unknown", "B"), ("no_station", "2020-01-01 03:00:00", "")]
    assert not any(r.sea_level is not None and math.isnan(r.sea_level) for r in readings.collect())
