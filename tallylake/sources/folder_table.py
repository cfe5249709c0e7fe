"""Tables stored as plain partitioned Parquet directories, which any Spark installation can read and write."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter

from tallylake.sources.files import SharedPath
from tallylake.sources.lease import lease
from tallylake.sources.table import Table, TableSpec


class FolderTable(Table):
    """A table with Hive-style ``column=value`` partition directories. All writes go through Spark's writer."""

    def __init__(self, spec: TableSpec, folder: SharedPath):
        super().__init__(folder.spark, spec)
        self.folder = folder

    def create(self) -> FolderTable:
        if not self.folder.exists():
            self.folder.make_folder()
        return self

    def partitions(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self.folder.names(f"{self.partition_column}=*")
        ]

    @contextmanager
    def exclusive(self, partitions: Collection[str] | None = None) -> Iterator[None]:
        with lease(self.folder / "_lease", partitions):
            self._finish_interrupted_overwrites(partitions)
            yield

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        if self._staged_overwrites():
            with self.exclusive(partitions):
                return self._load(partitions)
        return self._load(partitions)

    def _load(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            paths = [str(self.folder)] if self.folder.exists() else []
        else:
            existing_partitions = sorted(
                set(partitions).intersection(self.partitions())
            )
            paths = [
                f"{self.folder}/{self._subfolder(value)}"
                for value in existing_partitions
            ]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self._stored_schema)
        return reader.options(
            basePath=str(self.folder), ignoreMissingFiles=False
        ).parquet(*paths)

    def _add(self, df: DataFrame) -> None:
        # A unique attempt ID prevents the commit from picking up task output left behind by a crashed job.
        attempt_id = uuid.uuid4().int % 2**31
        writer = self._writer(df, "append").option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(str(self.folder))

    def _overwrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        old_files = self._data_files(partitions)
        self._writer(df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(str(self.folder))
        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for partition_dir in {
            file.partition("/")[0] for file in old_files & self._data_files(partitions)
        }:
            truncate_writer = self._writer(self._no_rows(), "overwrite").option(
                "partitionOverwriteMode", "static"
            )
            truncate_writer.parquet(str(self.folder / partition_dir))

    def _data_files(self, partitions: Collection[str]) -> set[str]:
        partition_glob = self._subfolder("{" + ",".join(partitions) + "}")
        return (
            set(self.folder.names(f"{partition_glob}/*.parquet"))
            if partitions
            else set()
        )

    def _finish_interrupted_overwrites(
        self, locked_partitions: Collection[str] | None
    ) -> None:
        """Complete the commit of an application that crashed during a dynamic partition overwrite.

        Spark deletes each old partition and then renames the staged one into place. Only a partition
        interrupted between these two steps needs recovery; all others are intact, in their old or new state.
        Partitions outside ``locked_partitions`` are skipped, since a running application may be committing them.
        """
        for staging_dir in self._staged_overwrites():
            for name in staging_dir.names(f"{self.partition_column}=*"):
                if (
                    locked_partitions is None
                    or name.partition("=")[2] in locked_partitions
                ) and not (self.folder / name).exists():
                    (staging_dir / name).rename(self.folder / name)
            if locked_partitions is None:
                (staging_dir / "_RECOVERED").touch()

    def _staged_overwrites(self) -> list[SharedPath]:
        """Return the staging directories of overwrites that are fully written but not yet fully committed."""
        staging_dirs = (
            self.folder / name for name in self.folder.names(".spark-staging-*")
        )
        return [
            path
            for path in staging_dirs
            if path.names("_{SUCCESS,RECOVERED}") == ["_SUCCESS"]
        ]

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        # The data is mostly hex IDs and hashes, which Zstandard halves and Spark's default codec fails to compress.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return (
            df.write.mode(mode)
            .option("compression", codec)
            .partitionBy(self.partition_column)
        )

    def _subfolder(self, value: str) -> str:
        return f"{self.partition_column}={value}"

    def _no_rows(self) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so it can prune the surrounding joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._stored_schema
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)
