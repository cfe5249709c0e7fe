"""Tests for the streaming velocity rule's sliding windows, using synthetic payments skewed toward one sender."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from tallylake.fraud.rules import VelocityBurst
from tallylake.streaming.alerts import _find_high_velocity_windows
from tallylake.tables import SENDER_HASH_COLUMN
from tests.support import values


def payments(slide_seconds):
    rng = random.Random(slide_seconds)
    uniform_events = [
        (rng.choice("ab"), slide_seconds * rng.randint(-300, 300)) for _ in range(600)
    ]
    return [
        (
            sender,
            second,
            f"t{rng.randrange(200)}",
            bytes([rng.randrange(12)]),
            rng.random() < 0.05,
        )
        for sender, second in [*uniform_events, *[("busy", 0)] * 300]
    ]


def make_observations_df(spark, rows):
    schema = f"{SENDER_HASH_COLUMN} string, second long, transaction_id string, receiver_hash binary, is_new boolean"
    return spark.createDataFrame(rows, schema).withColumn(
        "step_start", timestamp_seconds("second")
    )


@pytest.mark.parametrize(
    ("seconds", "step", "at_least"), [(90, 10, 8), (7, 7, 2), (200, 1, 60)]
)
def test_windows_count_distinct_transactions_and_receivers(
    spark, seconds, step, at_least
):
    payments_by_window = defaultdict(list)
    for sender, second, *payment in payments(step):
        for window_start in range(second, second - seconds, -step):
            payments_by_window[sender, window_start].append(payment)
    expected = []
    for window, rows in sorted(payments_by_window.items()):
        transactions, receivers, is_new_flags = map(set, zip(*rows))
        if any(is_new_flags) and len(transactions) >= at_least:
            expected.append((*window, len(transactions), len(receivers)))
    windows_df = _find_high_velocity_windows(
        make_observations_df(spark, payments(step)),
        VelocityBurst(seconds, at_least),
        step,
    )
    assert len(expected) > 5
    assert (
        values(windows_df.withColumn("window_start", unix_seconds("window_start")))
        == expected
    )


def test_partial_aggregation_precedes_every_shuffle(spark):
    windows_df = _find_high_velocity_windows(
        make_observations_df(spark, payments(10)), VelocityBurst(), 10
    )
    plan_lines = windows_df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle_inputs = [
        child
        for parent, child in zip(plan_lines, plan_lines[1:])
        if "Exchange" in parent
    ]
    assert len(shuffle_inputs) == 2 and all(
        "partial_" in line for line in shuffle_inputs
    )
