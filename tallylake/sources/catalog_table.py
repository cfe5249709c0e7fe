"""Tables registered in a Spark catalog, in any format it supports, such as Parquet or Iceberg."""

from __future__ import annotations

import threading
from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallylake.session import overridden
from tallylake.sources.files import SharedPath
from tallylake.sources.lease import lease
from tallylake.sources.table import TARGET_FILE_BYTES, Table, TableSpec

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# The partition overwrite mode is session-wide, so threads must hold this lock while overriding it.
_overwrite_mode_lock = threading.Lock()


class CatalogTable(Table):
    """A table named ``catalog.layer.table``. Parquet is stored in ``folder``; other formats use a managed location."""

    def __init__(
        self, spec: TableSpec, folder: SharedPath, catalog: str, table_format: str
    ):
        super().__init__(folder.spark, spec)
        self.catalog = catalog
        self.name = f"{catalog}.{spec.name}"
        self.format = table_format
        self._folder = folder

    def definition(self) -> str:
        """Return the CREATE TABLE statement. Formats ignore the table properties they do not support."""
        return f"""CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_schema.toDDL()})
            USING {self.format} PARTITIONED BY ({self.partition_column})
            TBLPROPERTIES ('format-version' = '2', 'write.target-file-size-bytes' = '{TARGET_FILE_BYTES}')"""

    def create(self) -> CatalogTable:
        if self.spark.catalog.tableExists(self.name):
            return self
        ddl = self.definition()
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        if self.format == "parquet":
            self.spark.sql(ddl + " LOCATION {folder}", folder=str(self._folder))
            self._folder.make_folder()
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.spark.sql(ddl)
        return self

    def partitions(self) -> list[str]:
        return self.partitions_of(self._scan(None))

    def exclusive(
        self, partitions: Collection[str] | None = None
    ) -> AbstractContextManager[None]:
        return lease(self._folder / "_lease", partitions)

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        self.spark.catalog.refreshTable(self.create().name)
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        partition_values = [
            lit(value).cast(self.spec.partitioning.kind) for value in partitions
        ]
        return df.filter(col(self.partition_column).isin(partition_values))

    def _add(self, df: DataFrame) -> None:
        self._in_table_order(df).write.insertInto(self.name)

    def _overwrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        partitions_to_truncate = set(partitions).difference(self.partitions_of(df))
        df = self._in_table_order(df)
        null_exprs = ", ".join(["NULL"] * (len(df.columns) - 1))
        with _overwrite_mode_lock:
            with overridden(df.sparkSession, _OVERWRITE_MODE, "dynamic"):
                df.write.insertInto(self.name, overwrite=True)
            # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
            with overridden(self.spark, _OVERWRITE_MODE, "static"):
                for value in partitions_to_truncate:
                    partition_clause = (
                        f"PARTITION ({self.partition_column} = '{value}')"
                    )
                    self.spark.sql(
                        f"INSERT OVERWRITE {self.name} {partition_clause} SELECT {null_exprs} WHERE false"
                    )

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        """Reorder columns to match the table: inserts are positional, and a catalog may move the partition column."""
        return df.select(self.spark.table(self.create().name).columns)
