"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from candlework.session import is_local_mode
from candlework.sources.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be left unset only in local mode, which falls back to a temporary directory that is
    deleted on process exit.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="candlework-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/candlework-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame, truncating its lineage so that consumers do not recompute it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but backed by a temporary Parquet table that lasts until the application ends.

    This enables column pruning and predicate pushdown, and gives joins accurate size statistics: Spark
    broadcasts the table only if it is under the broadcast threshold, and otherwise uses a shuffle
    join in which adaptive query execution (AQE) can split skewed partitions.
    """
    return ScratchTable(frame).rows


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the temporary table when the ``with`` block exits."""
    with ScratchTable(frame) as table:
        yield table.rows


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


class ScratchDirectory(OwnedFolder):
    """A temporary subdirectory of the checkpoint directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, new_folder(spark, prefix))
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
        self._file_system.cancelDeleteOnExit(self._path)


class ScratchTable(ScratchDirectory):
    """A DataFrame written as Parquet to a scratch directory and read back as ``rows``."""

    def __init__(self, frame: DataFrame) -> None:
        super().__init__(frame.sparkSession, "table")
        # Dictionary encoding takes a third of the write time, which is not worth it for a short-lived table.
        frame.write.mode("append").option("parquet.enable.dictionary", False).parquet(
            self.path
        )
        self.rows = frame.sparkSession.read.schema(frame.schema).parquet(self.path)
