"""Risk tier history (SCD Type 2): building and merging versions, point-in-time lookups and validation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    pmod,
    struct,
    trunc,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tallylake.functions.clock import DAY, seconds_between, time_bucket_index, utc_date
from tallylake.functions.measures import settled, sum_if
from tallylake.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tallylake.operators.intervals import join_covering_versions
from tallylake.operators.ranks import with_row_number
from tallylake.operators.running import (
    SLICE_SECONDS,
    RunningMeasure,
    with_running_aggregates_by_time,
)
from tallylake.sources.scratch import materialize
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import RISK_VERSIONS, SENDER_HASH_COLUMN

_OPEN_END_SENTINEL = 2**63 - 1


def build_tier_history(
    payments: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build one version per interval in which a customer's tier, based on cumulative payments, is unchanged."""
    totals_by_timestamp = payments.groupBy(
        col(SENDER_HASH_COLUMN).alias("customer_hash"),
        col("event_timestamp").alias("valid_from"),
    ).agg(count("*").alias("payments"), F.sum("amount_thb").alias("amount"))
    running_totals = with_running_aggregates_by_time(
        totals_by_timestamp,
        ["customer_hash"],
        "valid_from",
        {
            "payments_before": RunningMeasure(F.sum, "payments"),
            "amount_before": RunningMeasure(F.sum, "amount"),
        },
        strictly_before=True,
    )
    running_count = zeroifnull("payments_before") + col("payments")
    running_amount = zeroifnull("amount_before") + col("amount")
    previous_tier = thresholds.tier(
        settled(col("amount_before") / col("payments_before")), "payments_before"
    )
    tier_changes = materialize(
        running_totals.withColumn(
            "risk_tier",
            thresholds.tier(settled(running_amount / running_count), running_count),
        )
        .filter(col("payments_before").isNull() | (col("risk_tier") != previous_tier))
        .select("customer_hash", "risk_tier", "valid_from")
    )
    versions = with_row_number(
        tier_changes,
        "number",
        ["valid_from"],
        time_bucket_index("valid_from", SLICE_SECONDS),
        ["customer_hash"],
    )
    version_ends = versions.selectExpr(
        "customer_hash", "number - 1 AS number", "valid_from AS valid_to"
    )
    return versions.join(version_ends, ["customer_hash", "number"], "left").select(
        "customer_hash",
        col("number").cast("int").alias("version_number"),
        "risk_tier",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def summarize_tier_migration(history: DataFrame) -> DataFrame:
    """Count transitions and customers, and average the days in the previous tier, per month and tier pair.

    ``history`` is the output of :func:`build_tier_history`.
    """
    previous_versions = history.select(
        "customer_hash",
        (col("version_number") + 1).alias("version_number"),
        col("risk_tier").alias("from_tier"),
        (seconds_between("valid_from", "valid_to") / DAY).alias("days_held"),
    )
    month = trunc(utc_date("valid_from"), "month").alias("month")
    return (
        history.join(previous_versions, ["customer_hash", "version_number"])
        .groupBy(month, "from_tier", col("risk_tier").alias("to_tier"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("customer_hash").alias("customer_count"),
            avg("days_held").alias("avg_days_in_from_tier"),
        )
    )


def merge_current_tiers(
    warehouse: Warehouse, tiers: DataFrame, effective_at: datetime
) -> int:
    """Merge the latest ``tiers``, which are rows of the customer dimension, into the stored history.

    If a customer's tier has changed, their current versions are closed at ``effective_at`` and a new one is
    inserted. A customer's versions share a partition, so the two changes are atomic. Returns the starting
    id for the new versions.
    """
    table = warehouse[RISK_VERSIONS]
    with table.exclusive():
        history = table.read()
        stored_tiers = history.groupBy("customer_hash").agg(
            max_by("risk_tier", when(col("is_current"), col("version_id"))).alias(
                "standing_tier"
            ),
            lit(effective_at).alias("reviewed_at"),
        )
        changed = materialize(
            tiers.join(stored_tiers, "customer_hash", "left")
            .filter(~col("risk_tier").eqNullSafe(col("standing_tier")))
            .select(
                "customer_hash",
                "risk_tier",
                coalesce("reviewed_at", "valid_from").alias("valid_from"),
            )
        )
        max_version_id = history.agg(F.max("version_id")).first()[0] or 0
        hash_bucket = pmod(xxhash64("customer_hash"), lit(4096))
        new_versions = with_row_number(
            changed, "version_id", [hash_bucket, "customer_hash"], hash_bucket
        ).withColumns(
            {"version_id": col("version_id") + max_version_id, "is_current": lit(True)}
        )

        def merge_versions(existing: DataFrame) -> DataFrame:
            should_close = col("is_current") & col("changes").isNotNull()
            return (
                existing.join(
                    changed.select("customer_hash", lit(True).alias("changes")),
                    "customer_hash",
                    "left",
                )
                .withColumn(
                    "valid_to",
                    when(should_close, effective_at).otherwise(col("valid_to")),
                )
                .withColumn("is_current", col("is_current") & ~should_close)
                .unionByName(new_versions, allowMissingColumns=True)
            )

        table.rewrite(table.partitions_of(changed), merge_versions)
    return max_version_id + 1


def join_tier_as_of_payment(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Add the sender's ``version_id`` and ``risk_tier`` as of each payment's event time.

    Each payment appears exactly once, even if the history is invalid. If several versions match (counted in
    ``covering_versions``), the one with the latest ``valid_from`` is used. If none match, both columns are null.
    """
    versions = history.select(
        col("customer_hash").alias("key"),
        "valid_from",
        "valid_to",
        struct("valid_from", "version_id", "risk_tier").alias("version"),
    )
    return join_covering_versions(
        payments, SENDER_HASH_COLUMN, "event_timestamp", versions
    ).select(
        *payments.columns,
        "version.version_id",
        "version.risk_tier",
        col("covering").alias("covering_versions")
    )


def find_invalid_histories(history: DataFrame) -> DataFrame:
    """Return customers whose history has an overlap, a gap, an empty interval or not exactly one current version."""
    start = unix_micros("valid_from")
    end = coalesce(unix_micros("valid_to"), lit(_OPEN_END_SENTINEL))
    versions_by_start = history.groupBy("customer_hash", "valid_from").agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current"),
        count_if(end > start).alias("lasting"),
        F.max(when(end > start, end)).alias("end"),
    )
    with_prior_end = with_running_aggregates_by_time(
        versions_by_start,
        ["customer_hash"],
        "valid_from",
        {"covered_to": RunningMeasure(F.max, "end")},
        strictly_before=True,
    )
    has_duration = col("lasting") > 0
    # Among versions with the same start, all but the first count as overlaps; only the first is compared with earlier ones.
    overlap_count = sum_if(has_duration, col("lasting") - 1) + count_if(
        has_duration & (start < col("covered_to"))
    )
    return (
        with_prior_end.groupBy("customer_hash")
        .agg(
            F.sum("versions").alias("version_count"),
            F.sum("current").alias("current_count"),
            F.sum(col("versions") - col("lasting")).alias("empty_count"),
            overlap_count.alias("overlap_count"),
            count_if(has_duration & (start > col("covered_to"))).alias("gap_count"),
        )
        .filter("current_count != 1 OR empty_count + overlap_count + gap_count > 0")
    )
