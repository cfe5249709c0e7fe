"""Tests for path-based and catalog tables."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from tallylake.sources.files import SharedPath
from tallylake.sources.lease import EXPIRY_SECONDS, lease
from tallylake.sources.scratch import cached, materialize
from tallylake.sources.table import Batch, TableSpec, Versioning, by_date, by_hash
from tallylake.sources.warehouse import CatalogWarehouse, Warehouse
from tallylake.upkeep.compaction import compact
from tests.support import list_data_files, values

FIRST = "2026-03-01"
SECOND = "2026-03-02"
THIRD = "2026-03-03"


@pytest.fixture(params=[Warehouse, CatalogWarehouse])
def either(request, spark, tmp_path) -> Warehouse:
    return request.param(spark, str(tmp_path / "ware house"))


@pytest.fixture
def spec() -> TableSpec:
    return TableSpec(
        f"test.t{uuid4().hex}",
        "day date not null, id int not null",
        by_date("day"),
        "batch_id bigint",
    )


def rows(*pairs: tuple[str, int | None]) -> DataFrame:
    values_sql = ", ".join(
        f"(DATE '{day}', {'NULL' if row_id is None else row_id})"
        for day, row_id in pairs
    )
    return SparkSession.active().sql(f"VALUES {values_sql} AS t(day, id)")


def test_create_is_idempotent(either, spec):
    table = either[spec].create()
    assert table.read().dtypes == [("day", "date"), ("id", "int")]
    assert table.read().isEmpty()
    table.append(rows((FIRST, 1)))
    assert values(table.create().read()) == [(date(2026, 3, 1), 1)]


def test_empty_append_writes_no_files(either, spec):
    either[spec].append(rows((FIRST, 1)).filter("id > 1"))
    assert list_data_files(either, spec) == {}


@pytest.mark.parametrize("write", ["append", "replace"])
def test_not_null_violation_fails_entire_write(either, spec, write):
    table = either[spec]
    table.append(rows((FIRST, 1)))
    with pytest.raises(PySparkException, match="id must not be null"):
        getattr(table, write)(rows((FIRST, 2), (SECOND, None)))
    assert values(table.read(), "id") == [1]


def test_replace_clears_partitions_missing_from_input(either, spec):
    table = either[spec]
    table.append(rows((FIRST, 1), (SECOND, 2)))
    table.replace(rows((SECOND, 3), (THIRD, 4)))
    assert values(table.read(), "id") == [3, 4]
    table.replace(rows((FIRST, 1)).limit(0))
    assert table.read().isEmpty()


def test_rewrite_modifies_only_specified_partitions(either, spec):
    table = either[spec]
    table.append(rows((FIRST, 1), (SECOND, 1), (THIRD, 1), (THIRD, 2)))
    files_before = list_data_files(either, spec)
    table.rewrite([SECOND, THIRD], lambda df: df.filter("id > 1"))
    assert values(table.read()) == [(date(2026, 3, 1), 1), (date(2026, 3, 3), 2)]
    assert [
        day
        for day, files in list_data_files(either, spec).items()
        if files & files_before[day]
    ] == [FIRST]


def test_retry_completes_partially_written_batch_without_duplicates(either, spec):
    table = either[spec]
    table.append_once(rows((FIRST, 1)), Batch(0), ["day", "id"])
    table.append_once(rows((FIRST, 1), (SECOND, 2)), Batch(0), ["day", "id"])
    table.append_once(rows((FIRST, 1)), Batch(1), ["day", "id"])
    assert values(table.read(lineage=True), "batch_id", "id") == [
        (0, 1),
        (0, 2),
        (1, 1),
    ]
    assert values(table.written_before(Batch(1), rows((FIRST, 9))), "id") == [1]


def test_upsert_into_hash_partitioned_table(either):
    table = either[
        TableSpec(
            f"test.t{uuid4().hex}",
            "day date not null, id int not null",
            by_hash("id", 3),
        )
    ]
    table.upsert(rows((FIRST, 1), (FIRST, 2)), ["id"])
    table.upsert(rows((SECOND, 2), (SECOND, 3)), ["id"])
    assert values(table.read().select("id", dayofmonth("day"))) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_bucket_count_is_persisted_with_table(spark, tmp_path):
    hashed_spec = TableSpec("test.hashed", "id bigint not null", by_hash("id"))
    Warehouse(spark, str(tmp_path), buckets=3)[hashed_spec].append(spark.range(50))
    for num_buckets in (None, 7):
        table = Warehouse(spark, str(tmp_path), buckets=num_buckets)[hashed_spec]
        table.upsert(spark.range(60), ["id"])
        assert (table.partitions(), values(table.read(), "id")) == (
            ["0", "1", "2"],
            list(range(60)),
        )


def test_versioned_upserts_are_append_only_until_compaction(spark, warehouse):
    versioned_spec = TableSpec(
        "test.versioned",
        "day date not null, id int not null",
        versioning=Versioning("day", "id"),
    )
    table = warehouse[versioned_spec]
    table.upsert(rows((FIRST, 1), (SECOND, 2)), ["day"])
    files_before = list_data_files(warehouse, versioned_spec)["0"]
    table.upsert(rows((FIRST, 3)), ["day"])
    warehouse.register_views(versioned_spec)
    assert files_before < list_data_files(warehouse, versioned_spec)["0"]
    assert values(spark.table(versioned_spec.view_name), "id") == [2, 3]
    compact(warehouse, versioned_spec)
    assert values(table.read(lineage=True), "id") == [2, 3]


def test_reader_sees_new_data_when_files_are_replaced_mid_read(either, spec):
    table = either[spec]
    table.append(rows((FIRST, 1), (SECOND, 2)))
    pending_replacements = [rows((FIRST, 3), (SECOND, 4))]

    def read_during_replace(snapshot_df: DataFrame) -> list[int]:
        if pending_replacements:
            table.replace(pending_replacements.pop())
        return sorted(row.id for row in snapshot_df.collect())

    assert table.inspect(read_during_replace) == [3, 4]


def test_concurrent_appends_do_not_lose_rows(either, spec):
    batches = [rows((FIRST, row_id)) for row_id in range(6)]
    with ThreadPoolExecutor() as pool:
        list(pool.map(either[spec].append, batches))
    assert values(either[spec].read(), "id") == list(range(6))


def test_catalog_registers_existing_table_directory(spark, warehouse, spec):
    warehouse[spec].append(rows((FIRST, 1)))
    CatalogWarehouse(spark, str(warehouse.root)).create(spec)
    assert values(spark.table(spec.name), "id") == [1]


def test_interrupted_partition_swap_is_completed_on_read(warehouse, spec):
    table = warehouse[spec]
    table.append(rows((FIRST, 1)))
    # Simulate a crash after staging new files for two partitions and deleting the second partition's old files.
    rows((FIRST, 3), (SECOND, 4)).write.partitionBy("day").parquet(
        f"{warehouse.folder_of(spec)}/.spark-staging-x"
    )
    assert values(table.read(), "id") == [1, 4]


def test_append_does_not_commit_orphaned_task_output(warehouse, spec):
    orphaned_task_dir = f"{warehouse.folder_of(spec)}/_temporary/0/task_0001_m_000000"
    rows((FIRST, 1)).write.partitionBy("day").parquet(orphaned_task_dir)
    warehouse[spec].append(rows((FIRST, 2)))
    assert values(warehouse[spec].read(), "id") == [2]


def test_lease_blocks_until_marker_of_another_application_expires(spark, tmp_path):
    marker = tmp_path / "holder-of-another-application"
    acquired = threading.Event()
    marker.touch()

    def acquire_lease() -> None:
        with lease(SharedPath(spark, str(tmp_path))):
            acquired.set()

    threading.Thread(target=acquire_lease, daemon=True).start()
    assert not acquired.wait(0.7)
    expired_mtime = time.time() - 2 * EXPIRY_SECONDS
    os.utime(marker, (expired_mtime, expired_mtime))
    assert acquired.wait(20)
    assert marker.exists()


def test_lease_of_another_application_locks_only_partitions_in_its_marker(
    spark, tmp_path
):
    (tmp_path / "holder-of-another-application").write_text(f"{FIRST}\n{SECOND}")

    def acquire_lease(partition: str) -> None:
        with lease(SharedPath(spark, str(tmp_path)), [partition]):
            pass

    with ThreadPoolExecutor() as pool:
        unblocked_future = pool.submit(acquire_lease, THIRD)
        blocked_future = pool.submit(acquire_lease, SECOND)
        unblocked_future.result(timeout=20)
        assert wait([blocked_future], timeout=0.7).not_done
        os.utime(tmp_path / "holder-of-another-application", (0, 0))


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(rows((FIRST, 1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert values(materialized_df, "id") == [1]
    assert all(
        Path(checkpoint_dir).name in file for file in materialized_df.inputFiles()
    )


def test_cached_dataframe_is_unpersisted_on_error():
    df = rows((FIRST, 1))
    with pytest.raises(KeyError), cached(df):
        assert df.is_cached
        raise KeyError
    assert not df.is_cached
