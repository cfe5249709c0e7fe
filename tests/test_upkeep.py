"""Tests for compaction, erasure and remasking: which partitions they rewrite and how they resume after a failure."""

import math
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.ingest.payments import store_payments
from tallylake.ingest.run import Run
from tallylake.inventory import ALL_TABLES
from tallylake.models.refresh import ModelRefresher
from tallylake.quality.audit import audit_masking_by_run
from tallylake.session import overridden
from tallylake.sources.table import Batch
from tallylake.sources.warehouse import CatalogWarehouse
from tallylake.tables import (
    BRONZE_PAYMENTS,
    QUARANTINE,
    RISK_VERSIONS,
    SENDER_HASH_COLUMN,
    SILVER_CUSTOMERS,
)
from tallylake.upkeep.compaction import (
    compact,
    get_file_inventory,
    build_compaction_sql,
)
from tallylake.upkeep.erasure import (
    PENDING_RECEIPTS,
    RECEIPTS,
    IncompleteErasureError,
    erase,
    erase_with_receipts,
    get_derived_targets,
)
from tallylake.upkeep.redaction import rebuild_redacted_quarantine
from tallylake.upkeep.remasking import remask_bronze
from tests.rows import (
    ANN,
    BOB,
    NOON,
    SALT,
    after,
    make_erasure_request,
    make_df,
    hashed,
    make_message_log,
    make_payment,
    payments,
    reject,
    make_payment_payload,
    make_risk_version,
)
from tests.support import crashing, list_data_files, get_unchanged_partitions, values

MONDAY = "2026-03-02"
TUESDAY = "2026-03-03"
WEDNESDAY = "2026-03-04"


@pytest.fixture
def bronze(warehouse):
    return warehouse[BRONZE_PAYMENTS]


def requests(*national_ids):
    return make_df(
        "erasure_requests",
        [make_erasure_request(*request) for request in enumerate(national_ids)],
    )


def test_compaction_preserves_rows_and_skips_compacted_partitions(warehouse, bronze):
    bronze.append(payments(make_payment("a"), make_payment("alone", after(days=1))))
    bronze.append_once(
        payments(make_payment("a"), make_payment("b")),
        Batch(3, may_repeat=False),
        ["transaction_id"],
    )
    rows_before = values(bronze.read(lineage=True))
    files_before = list_data_files(warehouse, BRONZE_PAYMENTS)
    assert compact(warehouse, BRONZE_PAYMENTS) == [MONDAY]
    assert values(bronze.read(lineage=True)) == rows_before
    assert len(list_data_files(warehouse, BRONZE_PAYMENTS)[MONDAY]) == 1
    assert get_unchanged_partitions(files_before, warehouse, BRONZE_PAYMENTS) == [
        TUESDAY
    ]
    assert compact(warehouse, BRONZE_PAYMENTS) == []


@pytest.mark.parametrize("files_wanted", [3, 7])
def test_compaction_splits_large_partition_into_target_size_files(
    spark, warehouse, bronze, files_wanted
):
    with overridden(spark, "spark.sql.files.maxRecordsPerFile", "1000"):
        for batch in "ab":
            bronze.append(
                payments(*(make_payment(hashed(f"{batch}{i}")) for i in range(4000)))
            )
    target_bytes = math.ceil(
        get_file_inventory(warehouse, BRONZE_PAYMENTS).first().bytes / files_wanted
    )
    compact(warehouse, BRONZE_PAYMENTS, target_bytes)
    assert len(list_data_files(warehouse, BRONZE_PAYMENTS)[MONDAY]) == files_wanted
    assert (
        len(set(values(bronze.read(), "transaction_id")))
        == bronze.read().count()
        == 8000
    )
    assert compact(warehouse, BRONZE_PAYMENTS, target_bytes) == []


@pytest.mark.parametrize("fill", [0.5, 0.7, 0.9])
def test_compaction_merges_undersized_files_from_single_write(
    spark, warehouse, bronze, fill
):
    payments_df = payments(*(make_payment(hashed(str(i))) for i in range(8400)))
    with overridden(spark, "spark.sql.files.maxRecordsPerFile", "700"):
        bronze.replace(payments_df.coalesce(1), keep_layout=True)
    _, num_files, total_bytes = get_file_inventory(warehouse, BRONZE_PAYMENTS).first()
    target_bytes = math.ceil(total_bytes / num_files / fill)
    assert compact(warehouse, BRONZE_PAYMENTS, target_bytes) == [MONDAY]
    assert (
        len(list_data_files(warehouse, BRONZE_PAYMENTS)[MONDAY])
        <= math.ceil(total_bytes / target_bytes)
        < num_files
    )
    assert compact(warehouse, BRONZE_PAYMENTS, target_bytes) == []


def test_micro_batch_commits_during_compaction_of_older_partition(warehouse, bronze):
    for transaction_id in "ab":
        bronze.append(payments(make_payment(transaction_id)))
    incoming_batch = PAYMENT_FEED.triage(
        make_df(
            "payment_messages",
            make_message_log(make_payment_payload("new", after(days=1))),
        )
    )
    original_replace = bronze.replace

    def commit_batch_then_replace(*args, **kwargs):
        ThreadPoolExecutor().submit(
            store_payments, warehouse, incoming_batch, SALT, Run(), Batch(0)
        ).result(timeout=60)
        original_replace(*args, **kwargs)

    with patch.object(bronze, "replace", commit_batch_then_replace):
        assert compact(warehouse, BRONZE_PAYMENTS) == [MONDAY]
    assert values(bronze.read(), "transaction_id") == ["a", "b", "new"]


def test_interrupted_compaction_resumes_without_data_loss(warehouse, bronze):
    for _ in range(2):
        bronze.append(payments(make_payment("a"), make_payment("b", after(days=1))))
    with crashing(bronze, "rewrite", after_calls=1):
        compact(warehouse, BRONZE_PAYMENTS, files_per_commit=1)
    assert values(bronze.read(), "transaction_id") == list("aabb")
    assert compact(warehouse, BRONZE_PAYMENTS) == [TUESDAY]
    assert values(bronze.read(), "transaction_id") == list("aabb")


def test_iceberg_compaction_uses_rewrite_data_files(spark, tmp_path):
    table = CatalogWarehouse(
        spark, str(tmp_path), catalog="lake", table_format="iceberg"
    )[BRONZE_PAYMENTS]
    statement = build_compaction_sql(table, 1024)
    assert statement.startswith(
        "CALL lake.system.rewrite_data_files(table => 'lake.bronze.payments'"
    )
    assert "'1024'" in statement
    assert (
        "'format-version' = '2', 'write.target-file-size-bytes' = '134217728'"
        in table.definition()
    )


def test_erasure_rewrites_only_partitions_containing_data_subject(warehouse, bronze):
    unmasked_payment = make_payment(
        "clear", after(days=1), sender_national_id_hash=ANN, is_pii_masked=False
    )
    bronze.append(
        payments(
            make_payment("a"),
            make_payment("b", sender=BOB),
            unmasked_payment,
            make_payment("c", after(days=2), BOB),
        )
    )
    for expected_unchanged in ([WEDNESDAY], [MONDAY, TUESDAY, WEDNESDAY]):
        files_before = list_data_files(warehouse, BRONZE_PAYMENTS)
        erase(warehouse, requests(ANN, ANN, None, f" {BOB}"), SALT)
        assert (
            get_unchanged_partitions(files_before, warehouse, BRONZE_PAYMENTS)
            == expected_unchanged
        )
    assert values(bronze.read(), "transaction_id") == ["b", "c"]
    assert list_data_files(warehouse, BRONZE_PAYMENTS)[TUESDAY] == set()


def test_erasure_covers_all_tables_and_writes_receipts_without_national_ids(
    warehouse, bronze
):
    bronze.append(
        payments(make_payment("a"), make_payment("a"), make_payment("b", sender=BOB))
    )
    ModelRefresher(warehouse).silver_customers(bronze.read())
    risk_versions = [
        make_risk_version(1, ANN, "LOW", NOON),
        make_risk_version(2, BOB, "LOW", NOON),
    ]
    warehouse[RISK_VERSIONS].append(make_df("risk_versions", risk_versions))
    # Both records are synthetic: one is truncated, and the other contains the ID only as part of a longer number.
    warehouse[QUARANTINE].append(
        make_df(
            "bronze_quarantine",
            [reject(f'{{"a": "{ANN}", "b": {ANN}'), reject(f"{ANN}0")],
        )
    )
    receipts_df = erase_with_receipts(
        warehouse, requests(ANN, None), SALT, get_derived_targets(ALL_TABLES)
    )
    assert values(receipts_df) == [(0, 2, 1, 1, True), (1, 0, 0, 0, False)]
    assert values(warehouse[RECEIPTS].read().drop("erased_at")) == values(receipts_df)
    assert (
        values(bronze.read(), SENDER_HASH_COLUMN)
        == values(warehouse[SILVER_CUSTOMERS].read(), SENDER_HASH_COLUMN)
        == [hashed(BOB)]
    )
    assert values(warehouse[RISK_VERSIONS].read(), "version_id") == [2]
    assert values(warehouse[QUARANTINE].read(), "original_record") == [f"{ANN}0"]


def test_incomplete_erasure_raises_and_writes_no_receipt(
    warehouse, bronze, monkeypatch
):
    bronze.append(payments(make_payment("a")))
    monkeypatch.setattr(bronze, "rewrite", lambda *_: None)
    with pytest.raises(IncompleteErasureError, match="bronze.payments"):
        erase_with_receipts(warehouse, requests(ANN), SALT)
    assert list_data_files(warehouse, RECEIPTS) == {}


@pytest.mark.parametrize(
    ("spec", "step"), [(QUARANTINE, "rewrite"), (PENDING_RECEIPTS, "replace")]
)
def test_resumed_erasure_writes_same_receipts_as_uninterrupted_run(
    warehouse, bronze, spec, step
):
    bronze.append(payments(make_payment("a")))
    warehouse[QUARANTINE].append(make_df("bronze_quarantine", [reject(ANN)]))
    with crashing(warehouse[spec], step):
        erase_with_receipts(warehouse, requests(ANN), SALT)
    assert bronze.read().isEmpty()
    assert values(erase_with_receipts(warehouse, requests(ANN), SALT)) == [
        (0, 1, 0, 1, True)
    ]
    assert values(erase_with_receipts(warehouse, requests(ANN), SALT)) == [
        (0, 0, 0, 0, False)
    ]
    assert values(warehouse[RECEIPTS].read().drop("erased_at")) == [(0, 1, 0, 1, True)]


@pytest.mark.parametrize("name", [".spark-staging-killed", "_temporary"])
def test_erasure_raises_while_orphaned_staging_files_remain(warehouse, bronze, name):
    bronze.append(payments(make_payment("a"), make_payment("b", sender=BOB)))
    table_dir = Path(str(warehouse.folder_of(BRONZE_PAYMENTS)))
    payments(make_payment("a")).write.partitionBy("event_date").parquet(
        str(table_dir / name)
    )
    for erase_fn in (erase, erase_with_receipts):
        with pytest.raises(IncompleteErasureError, match=name):
            erase_fn(warehouse, requests(ANN), SALT)
    assert list_data_files(warehouse, RECEIPTS) == {}
    shutil.rmtree(table_dir / name)
    assert erase_with_receipts(warehouse, requests(ANN), SALT).count() == 1
    assert [
        pq.ParquetFile(file).read()[SENDER_HASH_COLUMN].to_pylist()
        for file in table_dir.rglob("*.parquet")
    ] == [[hashed(BOB)]]


def test_redaction_masks_malformed_records_and_erasure_covers_redacted_table(warehouse):
    # Synthetic records covering an unquoted number, an escaped quote, an empty value, a null and truncated JSON.
    raw_to_redacted = {
        f'{{"sender_national_id" :\n{ANN}, "sender_account":"a\\"🙂bc"}}': (
            f'{{"sender_national_id" :\n"{hashed(ANN)}", "sender_account":"****"🙂bc"}}'
        ),
        '{"sender_account":"","sender_national_id":null,"receiver_account": "TH12345\\': (
            '{"sender_account":"","sender_national_id":null,"receiver_account": "****345\\'
        ),
    }
    redacted_table = rebuild_redacted_quarantine(
        warehouse,
        make_df("bronze_quarantine", list(map(reject, raw_to_redacted))),
        SALT,
    )
    assert values(
        redacted_table.read(), "redacted_record", "redacted_values"
    ) == sorted(zip(raw_to_redacted.values(), [2, 1]))
    erase(warehouse, requests(ANN), SALT, get_derived_targets([redacted_table.spec]))
    assert values(redacted_table.read(), "redacted_values") == [1]


def test_remasking_passes_audit_without_double_hashing(warehouse, bronze):
    unmasked_payment = make_payment(
        "a", sender_national_id_hash=ANN, receiver_account_masked="TH0123456789"
    )
    bronze.append(
        payments(
            unmasked_payment,
            make_payment("b", is_pii_masked=False),
            make_payment("c", after(days=1)),
        )
    )
    assert remask_bronze(warehouse, SALT) == [MONDAY]
    assert set(values(bronze.read(), SENDER_HASH_COLUMN)) == {hashed(ANN)}
    assert values(audit_masking_by_run(bronze.read()), "is_compliant") == [True]
    assert remask_bronze(warehouse, SALT) == []
