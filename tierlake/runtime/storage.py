"""Path utilities that use the Hadoop FileSystem API, so they work on any cluster storage."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SCRATCH_SCOPE = "tierlake.scratch.scope"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path, or None if `path` is not on the local file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob. Both the pattern and the results are relative to `folder`."""
    fs, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches]


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits or, if there is none, when the application ends.
    """
    parent = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE) or _scratch_root(spark)
    path = f"{parent.rstrip('/')}/tierlake-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created within this context, including by its concurrent jobs."""
    sc = spark.sparkContext
    folder = create_scratch_folder(spark, "job")
    parent_scope = sc.getLocalProperty(_SCRATCH_SCOPE)
    sc.setLocalProperty(_SCRATCH_SCOPE, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE, parent_scope)
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-"))
    return sc.getCheckpointDir()
