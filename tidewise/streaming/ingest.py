"""Continuous ingest of the readings feed.

Files are read as a stream with the declared schema.  Each micro-batch is
written with ``foreachBatch`` into a folder named by its batch id, replacing
that folder if it exists: a batch replayed after a failure rewrites the same
rows instead of appending them twice, and the stream's checkpoint records
which files each batch covered.  Nothing is dropped for arriving late.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidewise import schemas
from tidewise.session import is_file
from tidewise.sources.readings import READING_COLUMNS, clean_readings, quarantine_readings


def read_feed(spark: SparkSession, source_dir: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings files of ``source_dir`` as a stream (optionally only names matching a glob).

    A stream watches folders, so for a single file it watches the file's folder for that name.
    """
    if is_file(spark, source_dir):
        source_dir, _, name = source_dir.rpartition("/")
        source_dir, file_glob = source_dir or "/", re.sub(r"([\\*?\[\]{}])", r"\\\1", name)
    reader = spark.readStream.schema(schemas.READINGS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean_readings(batch).write.mode("overwrite").parquet(f"{out_dir}/readings/batch={batch_id}")
        quarantine_readings(batch).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()
    return write


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, then stop; rerunning resumes from the checkpoint."""
    feed = read_feed(spark, source_dir, file_glob, max_files_per_trigger)
    query = (feed.writeStream.foreachBatch(_write_batch(out_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The readings and quarantine tables written so far."""
    readings = spark.read.parquet(f"{out_dir}/readings").select(*READING_COLUMNS)
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").select(*READING_COLUMNS, "reason")
    return readings, quarantine
