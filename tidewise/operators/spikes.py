"""Sensor spikes: single levels far above or far below what the gauge reported just before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.functions.columns import nan_to_null
from tidewise.session import cut_lineage

SPIKE_METRES = 3.0
SPIKE_HOURS = 3
DAY = 24 * 3600 * 1_000_000


def _restless_days(valued: DataFrame, home: Column, metres: float) -> DataFrame:
    """``(station_name, day)``: the days with a level more than ``metres`` from another of the same or the next day on either side.

    Only these can hold spikes.  They are written first, so that Spark knows how few they are when it joins them.
    """
    days = valued.groupBy("station_name", home.alias("day")).agg(F.min("sea_level").alias("low"), F.max("sea_level").alias("high"))
    beside = Window.partitionBy("station_name").orderBy("day").rangeBetween(-1, 1)
    ranges = days.select("*", F.min("low").over(beside).alias("lowest"), F.max("high").over(beside).alias("highest"))
    return cut_lineage(ranges.where((F.col("high") - F.col("lowest") > metres) | (F.col("highest") - F.col("low") > metres)).select(
        "station_name", "day"), "restless")


def mark_spikes(readings: DataFrame, metres: float = SPIKE_METRES, hours: int = SPIKE_HOURS) -> DataFrame:
    """Keyed readings with NaN levels as NULL and a boolean ``spike``.

    Neighbours are all valued readings of the gauge at the nearest earlier and the nearest later time.  A reading is
    a spike if both times exist, each at most ``hours`` away, and its level is more than ``metres`` above every neighbour, or
    below every one.  Readings at the same time are not neighbours, and neighbours count even if they are spikes.

    A gauge's times are compared within days that also hold the last and first hours of the days beside them, so
    no task sorts the whole record of a busy gauge.
    """
    rows = readings.where(F.col("station_name").isNotNull() & F.col("obs_time").isNotNull()).withColumn("sea_level", nan_to_null("sea_level"))
    reach, width = hours * DAY // 24, DAY * max(1, -(-hours // 24))
    at = lambda time: F.unix_micros(time.cast("timestamp"))
    here = at(F.col("obs_time"))
    home = F.floor(here / F.lit(width))
    valued = rows.where(F.col("sea_level").isNotNull())
    around = F.array_distinct(F.array(home, F.floor((here - reach) / F.lit(width)), F.floor((here + reach) / F.lit(width))))
    dealt = valued.select("station_name", "obs_time", "sea_level", F.explode(around).alias("day")).join(
        _restless_days(valued, home, metres), ["station_name", "day"], "left_semi")
    dealt = dealt.groupBy("station_name", "day", "obs_time").agg(F.min("sea_level").alias("low"), F.max("sea_level").alias("high"))
    order = Window.partitionBy("station_name", "day").orderBy("obs_time")

    def beside(step: int) -> F.Column:
        other = F.lag(F.struct("obs_time", "low", "high"), step).over(order)
        return F.when(F.abs(at(other["obs_time"]) - here) <= reach, other)

    sides = dealt.select("*", beside(1).alias("before"), beside(-1).alias("after")).where(
        (home == F.col("day")) & F.col("before").isNotNull() & F.col("after").isNotNull())
    bounds = sides.select("station_name", "obs_time", "low", "high", F.least("before.low", "after.low").alias("floor"),
                          F.greatest("before.high", "after.high").alias("ceiling"))
    # Written first, so that Spark knows how few they are and need not shuffle all readings to join them.
    bounds = cut_lineage(bounds.where((F.col("high") - F.col("ceiling") > metres) | (F.col("floor") - F.col("low") > metres)).drop("low", "high"), "bounds")
    spike = (F.col("sea_level") - F.col("ceiling") > metres) | (F.col("floor") - F.col("sea_level") > metres)
    return rows.join(bounds, ["station_name", "obs_time"], "left").select(*rows.columns, F.coalesce(spike, F.lit(False)).alias("spike"))


def spike_days(marked: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per gauge and day with spikes: how many, the greatest level with and without them, and the flood flag of both.

    ``flagged`` has value_max, thr_used and exceeded per gauge and day; the threshold stays as it is.
    """
    days = marked.groupBy("station_name", F.to_date("obs_time").alias("date")).agg(
        F.count_if("spike").alias("spikes"), F.max(F.when(~F.col("spike"), F.col("sea_level"))).alias("clean_max")).where("spikes > 0")
    clean = F.when(F.col("clean_max") > F.col("thr_used"), 1).otherwise(0).cast("int")
    return days.join(flagged, ["station_name", "date"]).select(
        "station_name", "date", "spikes", "value_max", "clean_max", "thr_used", "exceeded", clean.alias("clean_exceeded"))
