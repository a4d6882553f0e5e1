"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_KEY = "spark.cohortlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum row count that may be sorted in one task or collected to the driver.

    Operators that rely on this limit switch to a partitioned plan when it is exceeded.
    """
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortlens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for outputs with no explicit path."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def snapshot(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def snapshot_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass.

    A result that fits in one task is coalesced to one partition to avoid downstream shuffles.
    """
    observation = Observation()
    snapshot_df = snapshot(df.observe(observation, F.count("*").alias("rows")))
    row_count = observation.get["rows"]
    return (
        snapshot_df.coalesce(1)
        if row_count <= get_rows_per_task(df.sparkSession)
        else snapshot_df
    ), row_count


def summary_snapshot(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregated DataFrame for reuse, coalescing it to one partition if small."""
    return snapshot_with_count(df)[0]
