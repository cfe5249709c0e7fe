"""Scalability tests: scan pruning, shuffle counts, skew handling and idempotent task retries."""

import re
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallylake.fraud.rules import AMOUNT_SPIKE, VELOCITY_BURST
from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.models import gold, silver
from tallylake.operators import onward
from tallylake.plans.extract import Extract
from tallylake.plans.listing import discover_jobs
from tallylake.session import apply_defaults
from tallylake.sources.scratch import materialize
from tallylake.sources.table import TableSpec, by_hash
from tallylake.tables import SENDER_HASH_COLUMN
from tests.support import values

NUM_ROWS = 20_000


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def miniature(spark):
    """Return a session with size thresholds low enough that a few thousand rows behave like a large table."""
    session = apply_defaults(spark.newSession())
    for key, value in {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(key, value)
    return session


def with_risk_tier(payments: DataFrame) -> DataFrame:
    return gold.build_payment_fact(
        payments,
        materialize(gold.build_customer_risk(silver.aggregate_customers(payments))),
    )


@pytest.mark.parametrize(
    "step", [AMOUNT_SPIKE.measure, VELOCITY_BURST.measure, with_risk_tier]
)
def test_skewed_sender_is_split_across_tasks(miniature, step):
    payments = miniature.range(NUM_ROWS, numPartitions=8).selectExpr(
        f"repeat('x', CAST(id >= 0 AS INT)) AS {SENDER_HASH_COLUMN}",
        "timestamp_seconds(id * 10) AS event_timestamp",
        "CAST(id AS DOUBLE) + 1 AS amount_thb",
        "CAST(id AS STRING) AS receiver_account_masked",
    )
    rows_per_task = (
        step(payments)
        .withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    assert sum(rows_per_task.to_pylist()) == NUM_ROWS
    assert max(rows_per_task.to_pylist()) < NUM_ROWS / 4


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("masking_audit", 1),
        ("late_payments", 1),
        ("silver_snapshot_changes", 1),
        ("velocity_bursts", 2),
    ],
)
def test_job_minimizes_shuffles_and_avoids_python_udfs_and_cross_joins(
    miniature, sample, job, shuffles
):
    plan = get_physical_plan(discover_jobs()[job](miniature, sample))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("job", "scans"),
    [("table_constraint_tests", 4), ("payment_lineage", 1), ("spike_factor_tuning", 0)],
)
def test_result_scans_each_input_table_at_most_once(miniature, sample, job, scans):
    plan_lines = get_physical_plan(discover_jobs()[job](miniature, sample)).splitlines()
    assert sum("FileScan" in line and sample in line for line in plan_lines) == scans


def test_traversal_hop_shuffles_frontier_but_not_cached_outgoing_transfers(miniature):
    edges_df = miniature.range(3000).selectExpr(
        "id", "id AS source", "if(id % 3 < 2, id + 1, -1) AS target"
    )
    transfers_df = edges_df.selectExpr(
        "*", "timestamp_seconds(id) AS time", "id = 0 AS is_origin"
    )
    plans = []

    def record_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return materialize(df)

    with patch.object(onward, "materialize", record_plan_and_materialize):
        assert values(onward.find_reachable_transfers(transfers_df, 60), "hops") == [
            0,
            1,
            2,
        ]
    plan_above_cache_scan = plans[-1].partition("InMemoryTableScan")[0]
    assert (
        "InMemoryTableScan" in plans[-1]
        and "Exchange" not in plan_above_cache_scan.rpartition("Join")[2]
    )


def test_masking_parses_only_pii_fields(miniature, sample):
    assert "amount_thb" not in get_physical_plan(
        discover_jobs()["mask_payment_pii"](miniature, sample)
    )


def test_partial_deduplication_precedes_shuffle_and_columns_are_pruned(
    miniature, sample
):
    plan = get_physical_plan(
        discover_jobs()["volume_anomaly_history"](miniature, sample)
    )
    assert re.search(
        r"Exchange hashpartitioning\(transaction_id.*\n.*WindowGroupLimit.*Partial",
        plan,
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "transaction_id",
        "event_timestamp",
        "ingestion_timestamp",
        "is_pii_masked",
    ]


def test_as_of_filter_is_pushed_down_to_scan(miniature, sample):
    plan = get_physical_plan(
        discover_jobs()["silver_snapshot_changes"](miniature, sample)
    )
    assert "LessThanOrEqual(ingestion_timestamp" in plan


def test_validation_rules_do_not_reparse_payload(miniature, sample):
    messages_df = Extract(miniature, sample).read("payment_messages")
    parse_counts = [
        get_physical_plan(transform(messages_df)).count("from_json")
        for transform in (PAYMENT_FEED.read, PAYMENT_FEED.valid)
    ]
    assert parse_counts[0] == parse_counts[1] > 0


def test_shuffle_partitions_scale_with_cores_unless_configured(spark):
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = spark.newSession()
    assert apply_defaults(session).conf.get(initial_partitions_key, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    assert apply_defaults(session).conf.get(initial_partitions_key) == str(
        4 * spark.sparkContext.defaultParallelism
    )


def test_task_retry_after_write_does_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        assert TaskContext.get().attemptNumber() > 0

    table = warehouse[TableSpec("test.retried", "id bigint not null", by_hash("id", 2))]
    table.append(spark.range(100))
    table.rewrite(
        ["0", "1"],
        lambda df: df.mapInArrow(fail_on_first_attempt, df.schema),
        keep_layout=True,
    )
    assert values(table.read(), "id") == list(range(100))
