"""Test helpers for collecting and comparing results."""

import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import DEFAULT, patch

import duckdb
import pyarrow as pa
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.extract import INPUT_COLUMNS
from tallylake.sources.table import TableSpec
from tallylake.sources.warehouse import Warehouse


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC rather than the local time zone."""
    return df.toArrow().to_pylist()


def values(data: DataFrame | pa.Table, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for several columns (all by default)."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_names = columns or table.column_names
    non_float_indices = [
        index
        for index, name in enumerate(column_names)
        if not pa.types.is_floating(table[name].type)
    ]
    float_indices = [
        index for index in range(len(column_names)) if index not in non_float_indices
    ]

    def sort_key(row: tuple) -> list:
        key_values = [row[index] for index in non_float_indices] + [
            row[index] and round(row[index], 5) for index in float_indices
        ]
        return [(value is not None, value) for value in key_values]

    sorted_rows = sorted(
        zip(*(_to_pylist(table[name]) for name in column_names)), key=sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def run_duckdb_sql(extract_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables of an extract."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_COLUMNS:
            connection.read_parquet(f"{extract_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def assert_rows_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, with a float tolerance for differences in summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if type(value) is float
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, extract_dir: str, query: str
) -> None:
    """Assert that the rows match the DuckDB query result as multisets, comparing only the query's columns."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_duckdb_sql(extract_dir, query)
    column_names = expected.column_names
    assert_rows_close(values(table.select(column_names)), values(expected))


def list_data_files(warehouse: Warehouse, spec: TableSpec) -> dict[str, set[str]]:
    """Return a table's Parquet file names, keyed by partition value."""
    partition_dirs = Path(str(warehouse.folder_of(spec))).glob("*=*")
    return {
        directory.name.partition("=")[2]: {
            file.name for file in directory.glob("*.parquet")
        }
        for directory in partition_dirs
    }


def get_unchanged_partitions(
    files_before: dict[str, set[str]], warehouse: Warehouse, spec: TableSpec
) -> list[str]:
    """Return the partitions whose files exactly match an earlier :func:`list_data_files` result."""
    return sorted(
        partition
        for partition, files in list_data_files(warehouse, spec).items()
        if files == files_before.get(partition)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the shuffle bytes written by its jobs, including any streams it starts."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows read from tables and scratch space, including by any streams it starts."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(
    spark: SparkSession, action: Callable[[], object]
) -> list[JavaObject]:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if sc.statusTracker().getStageInfo(stage_id)
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crashing(owner: object, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a method to raise :class:`SimulatedCrash` after ``after_calls`` calls, and assert the block raises it."""
    side_effects = [DEFAULT] * after_calls + [SimulatedCrash]
    with patch.object(
        owner, method, wraps=getattr(owner, method), side_effect=side_effects
    ), pytest.raises(SimulatedCrash):
        yield


def remove_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    for commits_dir in Path(str(warehouse.checkpoints)).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_concurrently(
    func: Callable[..., object], cases: Iterable[tuple[Hashable, ...]]
) -> dict[tuple, Future]:
    """Run ``func`` for each case in a thread pool, since a single small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(func, *case) for case in cases}


def get_selected_cases(
    request: pytest.FixtureRequest, *param_names: str
) -> list[tuple]:
    """Return the distinct value tuples of the given parameters across the module's selected tests."""
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    selected_params = (
        callspec.params
        for callspec in callspecs
        if callspec and set(param_names) <= callspec.params.keys()
    )
    return list(
        dict.fromkeys(
            tuple(params[name] for name in param_names) for params in selected_params
        )
    )


def _to_pylist(column: pa.ChunkedArray) -> list:
    is_timestamp = pa.types.is_timestamp(column.type)
    return (
        column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column
    ).to_pylist()
