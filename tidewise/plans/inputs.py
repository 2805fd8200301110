"""Table loading and the shared first stages of the forecasting pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewise import schemas
from tidewise.operators import features as feat
from tidewise.operators import thresholds as thr
from tidewise.operators.rollup import daily_rollup
from tidewise.operators.stats import exact_median_value
from tidewise.operators.windows import series_vocabulary
from tidewise.session import cut_lineage
from tidewise.sources import archive as arch
from tidewise.sources import readings as rd
from tidewise.sources import thresholds as tf


def tide_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_table(spark, data_dir, "tide_readings", schemas.READINGS)


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_table(spark, data_dir, "recent_readings", schemas.READINGS)


def threshold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_table(spark, data_dir, "threshold_files", schemas.THRESHOLD_FILES)


def scoring_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_table(spark, data_dir, "scoring_index", schemas.SCORING_INDEX)


def archive_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_table(spark, data_dir, "archive_series", schemas.ARCHIVE_SERIES)


def archive_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_table(spark, data_dir, "archive_gauges", schemas.ARCHIVE_GAUGES)


def clean_tide(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.clean_readings(tide_readings(spark, data_dir))


def archive_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return arch.unpivot_archive(archive_series(spark, data_dir), archive_gauges(spark, data_dir))


def official(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.official_thresholds(threshold_files(spark, data_dir))


@dataclass
class Prepared:
    """Daily rollup (checkpointed), features, thresholds and flags of one readings source."""

    daily: DataFrame
    features: DataFrame
    resolved: DataFrame
    flagged: DataFrame
    vocabulary: DataFrame
    median: float | None


def prepare(readings: DataFrame, official_levels: DataFrame | None,
            k: float = thr.FALLBACK_K) -> Prepared:
    """Roll readings up once and derive everything later stages share.

    The daily table is checkpointed: it is far smaller than the readings and
    is read by the features, the thresholds, the median and the vocabulary.
    """
    return prepare_daily(cut_lineage(daily_rollup(readings)), official_levels, k)


def prepare_daily(daily: DataFrame, official_levels: DataFrame | None, k: float = thr.FALLBACK_K) -> Prepared:
    """What later stages share, from a written daily table."""
    median = exact_median_value(daily, "value")
    resolved = thr.resolve_thresholds(daily, official_levels, k=k, median=median)
    features = feat.daily_features(daily)
    flagged = thr.flag_exceedance(daily, resolved)
    return Prepared(daily, features, resolved, flagged, series_vocabulary(daily), median)


def prepare_tide(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare(clean_tide(spark, data_dir), official(spark, data_dir))
