"""Table definitions and the storage-independent table interface."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    make_dt_interval,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallylake.functions.clock import utc_date
from tallylake.operators.merge import upsert_rows
from tallylake.operators.versions import get_latest_records

Result = TypeVar("Result")

TARGET_FILE_BYTES = 128 * 2**20

# Every append takes this lock as well as its partition locks, because Spark appends to the same folder
# share a staging directory.
_APPENDING = "appending"
_MAX_READ_ATTEMPTS = 8


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column. Each partition is overwritten as a unit."""

    column: str
    kind: str
    derive: Callable[[], Column] | None = None
    hashed: str | None = None


def by_date(column: str) -> Partitioning:
    """Partition by an existing date column."""
    return Partitioning(column, "date")


def by_date_of(timestamp_col: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning("day", "date", lambda: utc_date(timestamp_col))


def by_hash(key: str, buckets: int = 32) -> Partitioning:
    """Hash-partition by ``key``, so all rows of a key share a partition. A warehouse can override ``buckets``."""
    return Partitioning(
        "bucket", "int", lambda: pmod(xxhash64(key), lit(buckets)).cast("int"), key
    )


# Use a single constant partition, because Spark only swaps a partition in once it is fully written.
UNPARTITIONED = Partitioning("part", "int", lambda: lit(0))


@dataclass(frozen=True)
class Versioning:
    """Merge-on-read settings.

    Upserts only append, readers see the row with the highest ``order`` per key, and compaction drops old versions.
    """

    key: str
    order: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    ``name`` has the form ``layer.table``. ``columns`` is a DDL schema whose ``NOT NULL`` constraints are enforced
    on every write. ``lineage`` declares optional metadata columns, which reads return only on request.
    """

    name: str
    columns: str
    partitioning: Partitioning = UNPARTITIONED
    lineage: str = ""
    versioning: Versioning | None = None

    def current(self, rows: DataFrame) -> DataFrame:
        """Return the latest record for each key, or all rows if the table is not versioned."""
        return (
            get_latest_records(rows, [self.versioning.key], self.versioning.order)
            if self.versioning
            else rows
        )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def view_name(self) -> str:
        return self.name.replace(".", "_")


@dataclass(frozen=True)
class Batch:
    """A load batch, numbered within its ``source`` (a log or a streaming checkpoint).

    ``may_repeat`` indicates that a previous attempt may already have written part of the batch.
    """

    number: int
    may_repeat: bool = True
    source: str | None = None


def run_with_retries(action: Callable[[], Result]) -> Result:
    """Run an action that lists and reads table files, retrying if a listed file is replaced concurrently."""
    for _ in range(_MAX_READ_ATTEMPTS - 1):
        try:
            return action()
        except (PySparkException, Py4JJavaError) as error:
            if "FILE_NOT_EXIST" not in str(error):
                raise
    return action()


class Table(ABC):
    """A partitioned table. Partitions are identified by their value as a string, such as ``2026-03-01``."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.partition_column = spec.partitioning.column
        self.columns = spec.schema.fieldNames()
        partition_ddl = (
            f"{self.partition_column} {spec.partitioning.kind}"
            if spec.partitioning.derive
            else ""
        )
        self._stored_schema = StructType.fromDDL(
            ", ".join(filter(None, [spec.columns, spec.lineage, partition_ddl]))
        )

    @abstractmethod
    def create(self) -> Table:
        """Create the table if it does not exist, leaving an existing table unchanged."""

    @abstractmethod
    def partitions(self) -> list[str]:
        """List the existing partitions."""

    @abstractmethod
    def exclusive(
        self, partitions: Collection[str] | None = None
    ) -> AbstractContextManager[None]:
        """Return a context manager that holds a write lock on the given partitions, or on the whole table."""

    @abstractmethod
    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        """Read all stored columns from the given partitions, or from the whole table."""

    @abstractmethod
    def _add(self, rows: DataFrame) -> None:
        """Append rows that already match the stored schema."""

    @abstractmethod
    def _overwrite(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``partitions``."""

    def read(
        self, partitions: Collection[str] | None = None, *, lineage: bool = False
    ) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table."""
        rows = self._scan(partitions)
        return rows if lineage else self.spec.current(rows).select(self.columns)

    def settled(
        self, partitions: Collection[str] | None = None, *, lineage: bool = False
    ) -> DataFrame:
        """Like :meth:`read`, but safe with concurrent writers because files are listed under the write lock.

        Files are immutable, so a consumer either sees a consistent snapshot or fails on a missing file.
        """
        with self.exclusive(partitions):
            return self.read(partitions, lineage=lineage)

    def inspect(
        self,
        action: Callable[[DataFrame], Result],
        partitions: Collection[str] | None = None,
        *,
        lineage: bool = False,
    ) -> Result:
        """Run an action on a consistent snapshot. Writers are blocked during file listing, not during the action."""
        return run_with_retries(
            lambda: action(self.settled(partitions, lineage=lineage))
        )

    def appending(
        self, partitions: Collection[str] | None
    ) -> AbstractContextManager[None]:
        """Return a context manager that blocks other appends to the table and all writes to the given partitions."""
        return self.exclusive(None if partitions is None else [_APPENDING, *partitions])

    def dates(self, first: date | None, last: date | None) -> list[str]:
        """List the existing date partitions from ``first`` to ``last`` inclusive. Either bound may be None."""
        return [
            day
            for day in self.partitions()
            if str(first or day) <= day <= str(last or day)
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``. The result is bounded by the number of dates or buckets."""
        if self.partition_column not in rows.columns:
            rows = rows.withColumn(
                self.partition_column, self.spec.partitioning.derive()
            )
        values_df = rows.select(self.partition_column).distinct().dropna()
        return sorted(
            row[0]
            for row in values_df.select(
                col(self.partition_column).cast("string")
            ).collect()
        )

    def partitions_among(self, condition: str = "true") -> Column:
        """Return an aggregate expression that collects the partition values of rows matching a SQL condition.

        Use it to find the partitions in the same pass as other aggregates.
        """
        derive = self.spec.partitioning.derive
        partition_value = derive() if derive else col(self.partition_column)
        return collect_set(when(F.expr(condition), partition_value)).cast(
            "array<string>"
        )

    def written_before(self, batch: Batch, reference_df: DataFrame) -> DataFrame:
        """Read the rows that earlier batches appended to the partitions present in ``reference_df``."""
        rows = self.read(
            self.partitions_of(reference_df) if batch.number else [], lineage=True
        )
        derived_cols = {self.partition_column}.difference(self.columns)
        return rows.filter(col("batch_id") < batch.number).drop(
            "batch_id", *derived_cols
        )

    def written_around(
        self, batch: Batch, rows: DataFrame, time_col: str, margin_seconds: int
    ) -> DataFrame:
        """Read the rows that earlier batches appended within ``margin_seconds`` of each day's time range in ``rows``.

        The margin must be under half a day. The bounds are inlined as literals so that predicate pushdown can
        skip files outside those ranges.
        """
        margin = make_dt_interval(secs=lit(margin_seconds))
        lower = col(time_col) - margin
        upper = col(time_col) + margin
        history_df = self.written_before(
            batch, rows.select(explode(array(lower, upper)).alias(time_col))
        )
        if not batch.number:
            return history_df
        ranges = (
            rows.groupBy(utc_date(time_col))
            .agg(unix_micros(F.min(lower)), unix_micros(F.max(upper)))
            .collect()
        )
        filters = (
            f"{time_col} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for _, start, end in ranges
        )
        return history_df.filter(" OR ".join(["false", *filters]))

    def append(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Append rows, writing no files for empty input. Pass their ``partitions`` to avoid locking the whole table."""
        with self.appending(partitions):
            self._add(self._arranged(rows))

    def append_once(
        self,
        rows: DataFrame,
        batch: Batch,
        key: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Append a batch idempotently, skipping rows that an interrupted attempt already wrote.

        ``key`` must be unique within the batch. Rows are compared rather than files, so this still works after
        a partial commit or a compaction. By default only the partitions present in ``rows`` are checked. If
        ``partitions`` is given, it must list every partition that any attempt may have written the rows to.
        """
        if partitions is None and batch.may_repeat:
            partitions = self.partitions_of(rows)
        with self.appending(partitions):
            if batch.may_repeat:
                existing_df = self.read(partitions, lineage=True).filter(
                    col("batch_id") == batch.number
                )
                if "source_id" in existing_df.columns:
                    existing_df = existing_df.filter(
                        col("source_id").eqNullSafe(batch.source)
                    )
                rows = rows.join(
                    existing_df,
                    [rows[name].eqNullSafe(existing_df[name]) for name in key],
                    "left_anti",
                )
            lineage_cols = {
                "batch_id": lit(batch.number),
                "source_id": lit(batch.source),
            }
            self.append(rows.withColumns(lineage_cols), partitions)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        keep_layout: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        Old files are kept until all new files are written, so a failed job leaves the table unchanged. With
        ``keep_layout`` the shuffle is skipped, and each task writes one file per table partition it holds.
        """
        rows = self._conformed(rows) if keep_layout else self._arranged(rows)
        with self.exclusive(partitions):
            self._overwrite(
                rows, self.partitions() if partitions is None else partitions
            )

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        keep_layout: bool = False,
    ) -> None:
        """Apply ``transform`` to the given partitions and :meth:`replace` them. Output must stay in those partitions."""
        if not partitions:
            return
        with self.exclusive(partitions):
            self.replace(
                transform(self.read(partitions, lineage=True)),
                partitions,
                keep_layout=keep_layout,
            )

    def upsert(self, updates_df: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by ``key``. The key must determine the partition."""
        if self.spec.versioning:
            self.append(updates_df)
        else:
            self.rewrite(
                self.partitions_of(updates_df),
                lambda existing_df: upsert_rows(existing_df, updates_df, key),
            )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files. Unlike a repartition, this splits skewed partitions."""
        rows = self._conformed(rows)
        return (
            rows
            if self.spec.partitioning is UNPARTITIONED
            else rows.hint("rebalance", self.partition_column)
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the stored schema, filling missing lineage columns with null and enforcing ``NOT NULL``."""
        if derive := self.spec.partitioning.derive:
            rows = rows.withColumn(self.partition_column, derive())
        expected_cols = {*self.columns, *rows.columns}

        def build_cast_expr(field: StructField) -> str:
            source = f"`{field.name}`" if field.name in expected_cols else "NULL"
            expr = f"CAST({source} AS {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('{self.spec.name}.{field.name} must not be null'))"
            return f"{expr} AS `{field.name}`"

        return rows.selectExpr(*map(build_cast_expr, self._stored_schema))
