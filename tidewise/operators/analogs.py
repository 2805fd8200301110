"""Forecasts by analogy: what followed the past weeks that looked most like the present one."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.operators.windows import FUTURE_DAYS, HIST_DAYS, horizon_windows


def _weeks(daily: DataFrame, days: int) -> DataFrame:
    """``(station_name, start, week)``: the highest levels, in whole millimetres, of each ``days`` rows that all have one."""
    level = F.col("value_max")
    finite = level.isNotNull() & ~F.isnan(level) & (F.abs(level) < float("inf"))
    frame = Window.partitionBy("station_name").orderBy("date").rowsBetween(0, days - 1)
    weeks = daily.select("station_name", F.col("date").alias("start"),
                         F.collect_list(F.when(finite, F.round(level * 1000))).over(frame).alias("week"))
    return weeks.where(F.size("week") == days)


def _distance(one: Column, two: Column, days: int) -> Column:
    """In metres.  Squares of whole millimetres add up exactly, so equal weeks tie whatever the order."""
    gaps = [one[k] - two[k] for k in range(days)]
    return F.sqrt(reduce(add, [gap * gap for gap in gaps])) / 1000


def analog_forecasts(requests: DataFrame, recent_daily: DataFrame, flagged: DataFrame, k: int = 10,
                     hist_days: int = HIST_DAYS, future_days: int = FUTURE_DAYS) -> DataFrame:
    """Per row of ``requests(id, station_name, hist_start)`` the share of its analogs that a flood followed.

    The analogs are the ``k`` past windows of the same gauge in ``flagged`` whose daily highest levels are
    nearest to those of the requested window in ``recent_daily``; ties go to the earlier one.  Columns: id,
    station_name, hist_start, analogs, y_prob, nearest_start, nearest_distance.  A request without a complete
    window, or of a gauge without comparable past ones, has 0 analogs and nulls.

    Equal requests are searched once.  A gauge has at most one window a day on either side, so its comparisons
    are bounded by the length of its record, however many readings or requests it has.  The past windows of a gauge
    come as one array, so the comparisons of a request are ranked in place and only its analogs become rows' values.
    """
    asked = requests.select("station_name", F.col("hist_start").alias("start")).distinct().join(_weeks(recent_daily, hist_days), ["station_name", "start"])
    labels = horizon_windows(flagged, hist_days, future_days).select("station_name", F.to_date("hist_start").alias("start"), "label")
    past = _weeks(flagged, hist_days).join(labels, ["station_name", "start"]).select(
        "station_name", F.struct("start", "week", "label").alias("window")).groupBy("station_name").agg(F.collect_list("window").alias("windows"))
    compared = F.transform("windows", lambda w: F.struct(
        _distance(F.col("week"), w["week"], hist_days).alias("distance"), w["start"].alias("past_start"), w["label"].alias("label")))
    nearest = asked.join(past, "station_name").select(
        "station_name", F.col("start").alias("hist_start"), F.slice(F.sort_array(compared), 1, k).alias("nearest"))
    share = F.aggregate("nearest", F.lit(0.0), lambda total, w: total + w["label"]) / F.size("nearest")
    found = nearest.select("station_name", "hist_start", F.size("nearest").alias("analogs"), share.alias("y_prob"), F.col("nearest")[0].alias("first"))
    return requests.select("id", "station_name", "hist_start").join(found, ["station_name", "hist_start"], "left").select(
        "id", "station_name", "hist_start", F.coalesce("analogs", F.lit(0)).alias("analogs"), "y_prob",
        F.col("first.past_start").alias("nearest_start"), F.col("first.distance").alias("nearest_distance"))
