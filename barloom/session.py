"""SparkSession defaults and shared storage for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Time series compress well and windowing is expensive, so small shuffles still need many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Stored tables are partitioned by date, and Spark defaults to one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the defaults in ``SETTINGS``.

    The library also works with any other session.
    """
    builder = SparkSession.builder.appName("barloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="barloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/barloom-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    The result survives executor loss and gives the optimizer accurate size statistics. Upstream
    shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
