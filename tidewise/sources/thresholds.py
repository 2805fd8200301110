"""Delivered flood-level files: decode names, validate, pair names with levels.

A file carries gauge names either as text or as character-code lists, padded
to a common width, plus a parallel list of levels.  Damaged files (lists of
different lengths) give no entries; a repeated name keeps its last level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.functions.columns import decode_code_points, nan_to_null, strip_key


def name_list(df: DataFrame) -> "F.Column":
    """The file's names: the text list when present, else the decoded code lists."""
    decoded = F.transform(F.col("name_codes"), lambda codes: decode_code_points(codes))
    return F.when(F.col("names").isNotNull(), F.col("names")).otherwise(decoded)


def normalize_station_keys(files: DataFrame) -> DataFrame:
    """One row per file and name position: raw name and stripped comparison key."""
    return (files.select("file_id", F.posexplode(name_list(files)).alias("pos", "raw_name"))
            .select("file_id", F.col("pos").cast("int"), "raw_name",
                    strip_key("raw_name").alias("station_key")))


def _with_status(files: DataFrame) -> DataFrame:
    files = files.select("file_id", "file_name", name_list(files).alias("name_list"), "thresholds")
    names = F.col("name_list")
    n_names = F.size(names)
    n_thr = F.size(F.col("thresholds"))
    status = (F.when(names.isNull() | (F.coalesce(n_names, F.lit(0)) == 0), F.lit("no_names"))
              .when(F.col("thresholds").isNull(), F.lit("no_thresholds"))
              .when(n_names != n_thr, F.lit("length_mismatch"))
              .otherwise(F.lit("ok")))
    return files.select(
        "file_id", "file_name", "name_list", "thresholds",
        F.when(names.isNotNull(), n_names).cast("int").alias("n_names"),
        F.when(F.col("thresholds").isNotNull(), n_thr).cast("int").alias("n_thresholds"),
        status.alias("status"))


def threshold_entries(files: DataFrame) -> DataFrame:
    """Official thresholds per file and stripped gauge name.

    A NaN or NULL level becomes NULL and still counts as an entry.
    """
    ok = _with_status(files).where(F.col("status") == "ok")
    pairs = ok.select("file_id", F.posexplode(F.arrays_zip(
        F.col("name_list").alias("name"), F.col("thresholds").alias("level"))).alias("pos", "pair"))
    named = pairs.select("file_id", "pos", strip_key(F.col("pair.name")).alias("station_name"),
                         nan_to_null(F.col("pair.level")).alias("threshold"))
    return (named.where(F.col("station_name").isNotNull())
            .groupBy("file_id", "station_name")
            .agg(F.max_by("threshold", "pos").alias("threshold")))


def official_thresholds(files: DataFrame) -> DataFrame:
    """One official level per gauge name: the entry of the greatest file_id."""
    return (threshold_entries(files).groupBy("station_name")
            .agg(F.max_by("threshold", "file_id").alias("official")))


def threshold_file_validation(files: DataFrame) -> DataFrame:
    """Per file: list lengths, status, entries, unusable levels and repeated names."""
    st = _with_status(files)
    entries = (threshold_entries(files).groupBy("file_id").agg(
        F.count("*").cast("int").alias("entries"),
        F.count_if(F.col("threshold").isNull()).cast("int").alias("unusable")))
    keys = F.filter(F.transform(F.col("name_list"), lambda n: strip_key(n)), lambda n: n.isNotNull())
    repeated = F.coalesce(F.size(keys) - F.size(F.array_distinct(keys)), F.lit(0)).cast("int")
    return (st.join(entries, "file_id", "left")
            .select("file_id", "file_name", "n_names", "n_thresholds", "status",
                    F.coalesce("entries", F.lit(0)).cast("int").alias("entries"),
                    F.coalesce("unusable", F.lit(0)).cast("int").alias("unusable"),
                    repeated.alias("repeated_names")))
