"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import is_local_mode, overridden
from reeltally.sources import files, tables

Store = Callable[[DataFrame], DataFrame]


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory and truncate its lineage. The result survives executor loss."""
    spark = frame.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to the shared directory as Parquet and reads it back.

    Staged tables are deleted when the context exits, so ``materialize`` any result that is needed afterwards.
    """
    staging_dir = files.ScratchFolder(spark, shared_root(spark))
    try:
        yield lambda frame: tables.save(frame, f"{staging_dir.path}/{uuid.uuid4().hex}")
    finally:
        staging_dir.discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    # By default, Spark neither splits skewed partitions nor coalesces small ones in a cached plan's last stage.
    with overridden(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
