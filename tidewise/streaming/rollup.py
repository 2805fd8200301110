"""Streaming daily rollup and exceedance flags.

A stateful aggregation keyed by (gauge, day) without a watermark keeps every
day's aggregate, so a reading arriving weeks late still updates its day.  In
update mode each micro-batch emits the new full value of the days it touched,
and those rows are upserted into a month-partitioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.functions.columns import nan_to_null
from tidewise.operators.rollup import DAILY_COLUMNS, earliest_present
from tidewise.operators.thresholds import exceeded
from tidewise.streaming.ingest import read_feed
from tidewise.streaming.upsert import read_table, upsert_by_day


def _daily_aggregate(feed: DataFrame) -> DataFrame:
    v = nan_to_null("sea_level")
    keyed = feed.where(F.col("station_name").isNotNull() & F.col("obs_time").isNotNull())
    return (keyed.groupBy("station_name", F.to_date("obs_time").alias("date"))
            .agg(F.avg(v).alias("value"), F.max(v).alias("value_max"), F.min(v).alias("value_min"),
                 F.stddev_samp(v).alias("_std"),
                 earliest_present("latitude").alias("latitude"),
                 earliest_present("longitude").alias("longitude")))


def run_daily_rollup(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    agg = _daily_aggregate(read_feed(spark, source_dir, file_glob, max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("value_std", F.coalesce("_std", F.lit(0.0))).select(*DAILY_COLUMNS)
        upsert_by_day(rows, table, f"{checkpoint}/staging/{batch_id}")

    (agg.writeStream.outputMode("update").foreachBatch(upsert)
     .option("checkpointLocation", f"{checkpoint}/stream").trigger(availableNow=True)
     .start().awaitTermination())


def daily_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table).select(*DAILY_COLUMNS)


def run_exceedance_flags(spark: SparkSession, source_dir: str, official: DataFrame, table: str,
                         checkpoint: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Daily maxima of gauges with a usable official level, flagged as they stream in."""
    levels = official.where(F.col("official").isNotNull()).select(
        "station_name", F.col("official").alias("threshold"))
    feed = read_feed(spark, source_dir, file_glob, max_files_per_trigger)
    keyed = (feed.where(F.col("station_name").isNotNull() & F.col("obs_time").isNotNull())
             .join(levels, "station_name"))
    agg = keyed.groupBy("station_name", F.to_date("obs_time").alias("date")).agg(
        F.max(nan_to_null("sea_level")).alias("value_max"), F.max("threshold").alias("threshold"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("station_name", "date", "value_max", "threshold",
                            exceeded("value_max", "threshold").alias("exceeded"))
        upsert_by_day(rows, table, f"{checkpoint}/staging/{batch_id}")

    (agg.writeStream.outputMode("update").foreachBatch(upsert)
     .option("checkpointLocation", f"{checkpoint}/stream").trigger(availableNow=True)
     .start().awaitTermination())


def flags_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table).select("station_name", "date", "value_max", "threshold", "exceeded")
