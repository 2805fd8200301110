"""Session helpers: a sensible local session and the shared folder for durable state.

Jobs that cut lineage, write intermediate tables or keep streaming progress
store them under the folder named by ``spark.checkpoint.dir``.  On a cluster
that folder must be shared storage and is taken from the session as it is;
only a local session without the setting gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "tidewise", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with AQE on, UTC session time and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SCRATCH_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local
    session without one gets a new scratch folder; a cluster session without one
    is an error, because a machine-local folder would not survive lost executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _SCRATCH_ROOTS.get(sc.applicationId)
    current = sc.getCheckpointDir()
    if root is None and current is not None:
        root = current
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        root = tempfile.mkdtemp(prefix="tidewise-")
        _SCRATCH_ROOTS[sc.applicationId] = root
    if current is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    The plan runs once; lost executors then re-read the written files instead
    of recomputing the upstream plan, and later scans get column pruning and
    file statistics.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file, not a folder, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isFile()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a Spark path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
