"""Helpers for Hadoop-compatible file systems, caching and reliable checkpointing."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting open.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickladder-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache `rows` for reuse across writes. Lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_local(spark: SparkSession, path: str) -> bool:
    file_system, _ = hadoop_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if `path` is not a single file."""
    file_system, jvm_path = hadoop_path(spark, path)
    return (
        file_system.getFileStatus(jvm_path).getLen()
        if file_system.isFile(jvm_path)
        else None
    )


def total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching `pattern`."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    statuses = file_system.globStatus(jvm_path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    file_system, jvm_path = hadoop_path(spark, path)
    statuses = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return [status.getPath().toString() for status in statuses if status.isDirectory()]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path
