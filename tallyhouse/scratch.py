"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import TemporaryFolder, escape_glob_path
from tallyhouse.session import is_local

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may go without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the application ends."""
    return TemporaryFolder(
        spark, _scope.get() or _get_scratch_root(spark), prefix
    ).location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Required for long-running jobs."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "scope")
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in shared storage and reading it back.

    The result survives executor loss, supports column pruning in downstream reads, and has
    accurate size statistics for join planning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob_path(folder))


def distribute_file(spark: SparkSession, prefix: str, content: bytes) -> str:
    """Ship a file to all current and future executors, and return its name for ``SparkFiles.get``.

    Spark cannot unregister an added file, so it outlives any ``scratch_scope``.
    """
    folder = TemporaryFolder(spark, _get_scratch_root(spark), prefix)
    file_name = f"{prefix}-{uuid.uuid4().hex}"
    folder.write_new(file_name, content)
    spark.sparkContext.addFile(folder / file_name)
    return file_name
