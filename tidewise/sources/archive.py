"""Archived gauge matrices: one row per file and time step, one array slot per gauge.

The matrices are unpivoted into long readings by array position and joined to
each file's gauge list, so a file with thousands of gauges still spreads over
the cluster like any long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.functions.columns import datenum_to_timestamp, nan_to_null
from tidewise.operators.rollup import earliest_present
from tidewise.operators.windows import series_vocabulary


def archive_timestamps(series: DataFrame) -> DataFrame:
    return series.select("file_id", "t", datenum_to_timestamp("t").alias("obs_time"))


def unpivot_archive(series: DataFrame, gauges: DataFrame) -> DataFrame:
    """Long readings: one row per time step and gauge position that has a gauge row.

    Missing cells stay as rows with a NULL level; nothing is filled.
    """
    cells = series.select("file_id", datenum_to_timestamp("t").alias("obs_time"),
                          F.posexplode("sltg").alias("pos", "cell"))
    g = gauges.select("file_id", "pos", F.col("sname").alias("station_name"),
                      F.col("lattg").alias("latitude"), F.col("lontg").alias("longitude"))
    return (cells.join(g, ["file_id", "pos"], "inner")
            .select("file_id", F.col("pos").cast("int"), "obs_time", "station_name",
                    "latitude", "longitude", nan_to_null("cell").alias("sea_level")))


def archive_coverage_report(long: DataFrame) -> DataFrame:
    """Per file and gauge column: cells, missing cells, valued span and leading gap.

    Two skew-safe aggregations: the valued span per column first, then the count
    of missing cells before it, with the small span table joined back.
    """
    present = F.col("sea_level").isNotNull()
    per_col = long.groupBy("file_id", "pos").agg(
        F.first("station_name").alias("station_name"),
        F.count("*").alias("cells"),
        F.count_if(~present).alias("missing_cells"),
        F.min(F.when(present, F.col("obs_time"))).alias("first_time"),
        F.max(F.when(present, F.col("obs_time"))).alias("last_time"),
    )
    leading = (long.join(per_col.select("file_id", "pos", "first_time"), ["file_id", "pos"])
               .groupBy("file_id", "pos")
               .agg(F.count_if(F.col("sea_level").isNull() & (
                   F.col("first_time").isNull() | (F.col("obs_time") < F.col("first_time"))))
                   .alias("leading_missing")))
    return per_col.join(leading, ["file_id", "pos"]).select(
        "file_id", "pos", "station_name", "cells", "missing_cells", "first_time", "last_time",
        "leading_missing")


GAUGES_PER_FILE = 12


def archive_from_readings(readings: DataFrame, per_file: int = GAUGES_PER_FILE) -> tuple[DataFrame, DataFrame]:
    """Hourly archive matrices of readings, and the gauge list of each file, in the form of the archive tables.

    Gauges in code-point order fill one file after the other.  A reading counts for the nearest full hour, half hours up.
    ``sltg`` has the mean level of each of the file's gauges in that hour, by position; NaN where there is none.  An hour has a
    row if any of the file's gauges has a reading in it, even without a value.  ``obs_hour`` is the hour of ``t``.
    """
    keyed = readings.where(F.col("station_name").isNotNull() & F.col("obs_time").isNotNull())
    place = series_vocabulary(keyed).select("station_name", F.expr(f"bigint(idx div {per_file} + 1)").alias("file_id"), F.expr(f"int(idx % {per_file})").alias("pos"))
    hour = F.date_trunc("hour", F.col("obs_time") + F.expr("INTERVAL 30 MINUTES")).cast("timestamp_ntz")
    means = keyed.groupBy("station_name", hour.alias("obs_hour")).agg(F.avg(nan_to_null("sea_level")).alias("level")).join(place, "station_name")
    sizes = place.groupBy("file_id").agg(F.count("*").cast("int").alias("gauges"))
    levels = F.array(*(F.coalesce(F.max(F.when(F.col("pos") == k, F.col("level"))), F.lit(float("nan"))) for k in range(per_file)))
    t = F.unix_micros(F.col("obs_hour").cast("timestamp")) / F.lit(86_400_000_000.0) + F.lit(719_529.0)
    series = means.groupBy("file_id", "obs_hour").agg(levels.alias("all")).join(sizes, "file_id").select(
        "file_id", "obs_hour", t.alias("t"), F.slice("all", F.lit(1), F.col("gauges")).alias("sltg"))
    where = keyed.groupBy("station_name").agg(earliest_present("latitude").alias("lattg"), earliest_present("longitude").alias("lontg"))
    return series, place.join(where, "station_name").select("file_id", "pos", F.col("station_name").alias("sname"), "lattg", "lontg")
