"""Analog forecasts on made-up daily levels, worked out by hand."""

import datetime as dt

from tidewise.operators.analogs import analog_forecasts

DAILY = "station_name string, date date, value_max double, exceeded int"


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def test_nearest_past_windows(spark):
    """Windows of two days, followed by a horizon of one."""
    levels = [1.0, 2.0, 1.0, 2.0, 5.0, 1.0, 2.3, 9.0, None, 1.0, 2.0, 3.0]
    past = [("a", day(n), v, int((v or 0) > 4)) for n, v in enumerate(levels)] + [("b", day(n), 1.0, 0) for n in range(2)]
    recent = [("a", day(100), 1.0004, 0), ("a", day(101), 2.0, 0), ("a", day(102), float("nan"), 0), ("b", day(100), 1.0, 0), ("b", day(101), 1.0, 0)]
    asked = [(1, "a", day(100)), (2, "a", day(100)), (3, "a", day(101)), (4, "a", day(102)), (5, "b", day(100)), (6, "c", day(100))]
    table = lambda rows: spark.createDataFrame(rows, DAILY)
    requests = spark.createDataFrame(asked, "id long, station_name string, hist_start date")
    got = {r["id"]: tuple(r)[3:] for r in analog_forecasts(requests, table(recent), table(past), k=4, hist_days=2, future_days=1).collect()}
    # at distance 0 the windows of days 0, 2 and 9, then that of day 5; floods followed those of days 2 and 5
    assert got == {1: (4, 0.5, day(0), 0.0), 2: (4, 0.5, day(0), 0.0), **{n: (0, None, None, None) for n in (3, 4, 5, 6)}}
    one = analog_forecasts(requests.where("id = 1"), table(recent), table(past[5:8]), hist_days=2, future_days=1).first()
    assert (one["analogs"], one["nearest_start"], round(one["nearest_distance"], 9)) == (1, day(5), 0.3)


def test_comparisons_are_ranked_without_becoming_rows(spark):
    """One row per request and one per gauge meet, so no shuffle or sort holds all pairs of weeks."""
    table = spark.createDataFrame([("a", day(0), 1.0, 0)], DAILY)
    requests = spark.createDataFrame([(1, "a", day(0))], "id long, station_name string, hist_start date")
    plan = analog_forecasts(requests, table, table)._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array" in plan and "row_number" not in plan
