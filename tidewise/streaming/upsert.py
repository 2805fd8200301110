"""Upserts into a Parquet table partitioned by month.

A micro-batch carries the new full value of every (gauge, day) it touched.
Only the months it touches are rewritten: their current rows are merged with
the batch (the batch wins on equal keys), staged, and written back with
dynamic partition overwrite.  Replaying a batch gives the same table, also when the
first attempt stopped halfway through writing back: ``staging`` must be one folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.session import path_exists

KEYS = ["station_name", "date"]


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_part", F.date_format("date", "yyyy-MM"))


def upsert_by_day(updates: DataFrame, table: str, staging: str) -> None:
    spark = updates.sparkSession
    updates = _month(updates).persist()
    months = [r["month_part"] for r in updates.select("month_part").distinct().collect()]
    if not months:
        updates.unpersist()
        return
    # A complete staged copy means that an earlier run of this batch stopped while publishing it.
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        merged = updates
        if path_exists(spark, table):
            current = spark.read.parquet(table).where(F.col("month_part").isin(months))
            merged = current.join(updates.select(*KEYS), KEYS, "left_anti").unionByName(updates)
        merged.write.mode("overwrite").partitionBy("month_part").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month_part").parquet(table))
    updates.unpersist()


def read_table(spark, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("month_part")
