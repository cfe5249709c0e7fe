"""Scratch storage in the cluster's shared checkpoint directory, and lineage truncation that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallylake.session import is_local
from tallylake.sources.files import OwnedPath, SharedPath

# Scratch tables created by the RollingCheckpoint step running on this thread, if any.
_step_scratch_tables: ContextVar[list[OwnedPath]] = ContextVar("tables_of_step")


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedPath:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = OwnedPath(SharedPath(spark, _shared_root(spark)), label)
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``, but the copy is compressed, supports column pruning,
    and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    folder = create_scratch_folder(rows.sparkSession, "rows")
    _step_scratch_tables.get([]).append(folder)
    rows.write.mode("append").parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


class RollingCheckpoint:
    """A checkpoint that each step replaces, so a chain of any length needs disk space for only two results."""

    def __init__(self) -> None:
        self._held: list[OwnedPath] = []

    def advance(self, step: Callable[..., DataFrame], *arguments: object) -> DataFrame:
        """Materialize a step's result, then delete the previous checkpoint and the step's intermediate scratch tables.

        These must not be read afterwards. If the step fails, the previous checkpoint is kept so it can be retried.
        """
        scratch_folders: list[OwnedPath] = []
        token = _step_scratch_tables.set(scratch_folders)
        try:
            result_df = materialize(step(*arguments))
            scratch_folders, self._held = (
                self._held + scratch_folders[:-1],
                scratch_folders[-1:],
            )
        finally:
            _step_scratch_tables.reset(token)
            for folder in scratch_folders:
                folder.remove()
        _step_scratch_tables.get([]).extend(self._held)
        return result_df


def distil(step: Callable[..., DataFrame], *arguments: object) -> DataFrame:
    """Materialize a step's result and delete its intermediate scratch tables."""
    return RollingCheckpoint().advance(step, *arguments)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame on the executors and unpersist it on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()
