"""Explicit schemas and shared column names.

Every source is read with a declared schema: no inference, no surprises when
a file arrives with a missing column or a differently typed one.
"""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("obs_time", T.TimestampNTZType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("sea_level", T.DoubleType()),
])

SCORING_INDEX = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("hist_start", T.DateType()),
])

THRESHOLD_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("name_codes", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("thresholds", T.ArrayType(T.DoubleType())),
])

ARCHIVE_SERIES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("sltg", T.ArrayType(T.DoubleType())),
])

ARCHIVE_GAUGES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("sname", T.StringType()),
    T.StructField("lattg", T.DoubleType()),
    T.StructField("lontg", T.DoubleType()),
])

KEY = "station_name"

# The twenty per-day model inputs, in the order they are laid out in each
# history block (feature f of history day d sits at position 20*d + f).
PER_DAY_FEATURES = [
    "value", "value_max", "value_min", "value_std",
    "value_3d_mean", "value_7d_mean", "value_14d_mean",
    "value_3d_std", "value_14d_std", "value_14d_max", "value_14d_min", "value_14d_range",
    "value_trend7", "value_anom", "value_diff1", "value_diff7",
    "doy_sin", "doy_cos", "weekday", "month",
]

# Per-station values appended after the history block, taken from its first day.
STATIC_FEATURES = ["st_mean", "st_std", "latitude", "longitude"]

DAILY_FEATURE_COLUMNS = [
    "station_name", "date", "value", "value_max", "value_min", "value_std",
    "value_3d_mean", "value_7d_mean", "value_14d_mean", "value_3d_std", "value_14d_std",
    "value_14d_max", "value_14d_min", "value_14d_range", "value_trend7", "value_anom",
    "value_diff1", "value_diff7", "doy", "doy_sin", "doy_cos", "weekday", "month",
    "latitude", "longitude", "st_mean", "st_std",
]
