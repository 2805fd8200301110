"""Readings feed: read with a fixed schema, normalise missing values, write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise import schemas
from tidewise.functions.columns import nan_to_null
from tidewise.session import table_path

READING_COLUMNS = [f.name for f in schemas.READINGS.fields]


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Hourly readings from Parquet, read with the declared readings schema."""
    return spark.read.schema(schemas.READINGS).parquet(path)


CSV_COLUMNS = ["time", "station_name", "latitude", "longitude", "sea_level"]
# Stands for a missing value inside the CSV parser, which would otherwise take "" for one too.
MISSING = "\x1amissing\x1a"


def read_readings_csv(spark: SparkSession, path: str, time_format: str | None = None) -> DataFrame:
    """CSV files with the header time, station_name, latitude, longitude, sea_level, one row per delivered row.

    Quoted names may hold commas, doubled quotes and line breaks; an empty name in quotes is not a missing one.
    ``reason`` says why a row cannot be used: ``bad_row`` (it has too few or too many columns), ``bad_time`` or ``no_station``.
    ``delivered_time`` and ``delivered_row`` keep what was delivered of such rows.  Unreadable numbers are missing.
    """
    schema = ", ".join(f"{c} string" for c in (*CSV_COLUMNS, "delivered_row"))
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"').option("nullValue", MISSING)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "delivered_row").csv(path))
    time = F.try_to_timestamp("time", F.lit(time_format)).cast("timestamp_ntz") if time_format else F.col("time").try_cast("timestamp_ntz")
    reason = (F.when(F.col("delivered_row").isNotNull(), "bad_row").when(time.isNull(), "bad_time")
              .when(F.col("station_name").isNull(), "no_station"))
    return raw.select(time.alias("obs_time"), "station_name", *(F.col(c).try_cast("double").alias(c) for c in CSV_COLUMNS[2:]),
                      reason.alias("reason"), F.col("time").alias("delivered_time"), "delivered_row")


def ingest_readings_csv(spark: SparkSession, source: str, out_dir: str, time_format: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the usable rows of CSV files as the readings table, and the others with their reason beside it.

    Returns both tables, read back.  Each delivered row is in exactly one of them.
    """
    rows = read_readings_csv(spark, source, time_format)
    write_table(clean_readings(rows.where("reason IS NULL")), f"{out_dir}/readings")
    write_table(rows.where("reason IS NOT NULL"), f"{out_dir}/quarantine")
    return (spark.read.schema(schemas.READINGS).parquet(f"{out_dir}/readings"),
            spark.read.parquet(f"{out_dir}/quarantine"))


def read_table(spark: SparkSession, data_dir: str, table: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, table))


def valid_reading(df: DataFrame) -> "F.Column":
    return F.col("station_name").isNotNull() & F.col("obs_time").isNotNull()


def clean_readings(df: DataFrame) -> DataFrame:
    """Rows that can be keyed to a gauge and a time, with NaN levels as NULL.

    Repeated rows and corrections are all kept; names stay byte for byte.
    """
    return df.where(valid_reading(df)).select(
        "obs_time", "station_name", "latitude", "longitude",
        nan_to_null("sea_level").alias("sea_level"))


def quarantine_readings(df: DataFrame) -> DataFrame:
    """Rows that cannot be keyed, as read (NaN kept), with the reason.

    ``no_time`` wins over ``no_station`` when both apply.  Together with
    :func:`clean_readings` every input row appears exactly once.
    """
    reason = (F.when(F.col("obs_time").isNull(), F.lit("no_time"))
              .when(F.col("station_name").isNull(), F.lit("no_station")))
    return df.where(~valid_reading(df)).select(*READING_COLUMNS, reason.alias("reason"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_readings(spark: SparkSession, source: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw feed with its schema, write clean and quarantined rows.

    Returns the written tables read back.  Overwriting makes a rerun on the
    same input write the same rows.
    """
    raw = read_readings(spark, source)
    write_table(clean_readings(raw), f"{out_dir}/readings")
    write_table(quarantine_readings(raw), f"{out_dir}/quarantine")
    return (spark.read.schema(schemas.READINGS).parquet(f"{out_dir}/readings"),
            spark.read.parquet(f"{out_dir}/quarantine"))
