"""Incremental updates to Silver payments and customer profiles, and backfills of the payment fact."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tallylake.functions.clock import get_max_timestamp
from tallylake.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tallylake.models import gold, profiles, silver
from tallylake.operators.sieves import BloomFilter, compute_fingerprints
from tallylake.sources.scratch import materialize
from tallylake.sources.table import Table, TableSpec, by_hash
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import FCT_PAYMENTS, SENDER_HASH_COLUMN, SILVER_PAYMENTS

SILVER_PROGRESS = TableSpec(
    "silver.payments_progress", "ingested_through timestamp not null"
)
CUSTOMER_PROFILES = TableSpec(
    "gold.customer_profiles",
    f"{profiles.PROFILE_COLUMNS}, ingested_through timestamp not null",
    by_hash("customer_hash"),
)
TRANSACTION_DATES, SENDER_DATES = (
    TableSpec(
        f"state.{name}_dates",
        "fingerprint bigint not null, event_date date not null",
        by_hash("fingerprint"),
    )
    for name in ("transaction", "sender")
)


@dataclass(frozen=True)
class _DateIndex:
    """Index from the hash of a ``column`` value to the Silver date partitions that may contain it.

    The index is append-only. A stale entry only costs a scan of one extra partition.
    """

    table: Table
    column: str

    def entries_for(self, payments: DataFrame) -> DataFrame:
        return payments.select(xxhash64(self.column).alias("fingerprint"), "event_date")

    def add(self, payments: DataFrame) -> None:
        self.table.append(self.entries_for(payments).distinct())

    def dates_of(self, payments: DataFrame) -> DataFrame:
        fingerprints = compute_fingerprints(payments, self.column).distinct()
        return self.table.read(self.table.partitions_of(fingerprints)).join(
            fingerprints, "fingerprint", "left_semi"
        )


@dataclass(frozen=True)
class IncrementalSilver:
    """Merges newly ingested Bronze rows into Silver payments and, optionally, into customer profiles.

    Every step is idempotent and the watermark is written last, so after a failure at any point the next
    call reprocesses the same increment and completes it. Two date indexes prune Silver reads to the partitions
    of the increment's transactions and, when profiles are recomputed, those of the affected senders.
    Existing and new payments are matched by fingerprint first, and only candidate matches are joined as full rows.
    """

    warehouse: Warehouse
    keep_profiles: bool = False
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS

    def ingested_through(self) -> datetime | None:
        """Return Silver's ingestion-time watermark, or ``None`` before the first build."""
        return get_max_timestamp(
            self.warehouse[SILVER_PROGRESS].read(), "ingested_through"
        )

    def advance(self, bronze: DataFrame, before: datetime | None = None) -> None:
        """Merge the Bronze rows ingested after the watermark and, if given, earlier than ``before``."""
        if watermark := self.ingested_through():
            bronze = bronze.filter(col("ingestion_timestamp") > watermark)
        if before:
            bronze = bronze.filter(col("ingestion_timestamp") < before)
        self.apply(bronze)

    def apply(self, increment: DataFrame) -> None:
        """Merge Bronze rows that are at least as new as the stored ones.

        A masked record upserts its transaction, even if the event date changed; an unmasked record deletes it.
        """
        table = self.warehouse[SILVER_PAYMENTS]
        increment = self.warehouse.pinned(increment)
        stats = self._extent_of(increment)
        if not stats.rows:
            return
        changes = silver.deduplicate_payments_cached(increment)
        upserts = silver.select_masked_payments(changes)
        transaction_index = _DateIndex(
            self.warehouse[TRANSACTION_DATES], "transaction_id"
        )
        sender_index = _DateIndex(self.warehouse[SENDER_DATES], SENDER_HASH_COLUMN)
        with table.exclusive():
            candidate_keys = self._likely_restated(changes, stats, transaction_index)
            for index in (transaction_index, sender_index):
                index.add(
                    upserts if index.table.partitions() else upserts.union(table.read())
                )
            bloom_filter = BloomFilter(candidate_keys, "transaction_id")
            candidate_dates = table.partitions_of(candidate_keys)
            dates = {*candidate_dates, *stats.masked_dates}
            candidate_changes = (
                bloom_filter.suspect(changes) if candidate_dates else changes.limit(0)
            )
            changed_ids = candidate_changes.select(
                "transaction_id", lit(True).alias("is_replaced")
            )
            candidates = materialize(
                bloom_filter.suspect(table.read(dates)).join(
                    changed_ids, "transaction_id", "left"
                )
            )
            replaced = candidates.filter("is_replaced")
            false_positives = candidates.filter("is_replaced IS NULL").drop(
                "is_replaced"
            )

            def drop_replaced(existing: DataFrame) -> DataFrame:
                return bloom_filter.clear(existing).unionByName(false_positives)

            if self.keep_profiles:
                sender_dates = set(table.partitions_of(sender_index.dates_of(replaced)))
                retained = drop_replaced(table.read(sender_dates & dates)).unionByName(
                    table.read(sender_dates - dates)
                )
                self._update_profiles(
                    upserts, stats.profile_buckets, replaced, retained
                )
            table.rewrite(
                sorted(dates),
                lambda existing: drop_replaced(existing).unionByName(upserts),
            )
            watermark = timestamp_micros(lit(stats.newest_micros).cast("bigint")).alias(
                "ingested_through"
            )
            self.warehouse[SILVER_PROGRESS].replace(
                table.spark.range(1, numPartitions=1).select(watermark)
            )

    def _extent_of(self, increment: DataFrame) -> Row:
        """Compute an increment's row count, latest ingestion time and affected partitions in a single pass."""
        payments = self.warehouse[SILVER_PAYMENTS]
        aggregates = [
            count("*").alias("rows"),
            unix_micros(F.max("ingestion_timestamp")).alias("newest_micros"),
            payments.partitions_among().alias("dates"),
            payments.partitions_among("is_pii_masked").alias("masked_dates"),
            self.warehouse[TRANSACTION_DATES].partitions_among().alias("index_buckets"),
        ]
        if self.keep_profiles:
            aggregates.append(
                self.warehouse[CUSTOMER_PROFILES]
                .partitions_among("is_pii_masked")
                .alias("profile_buckets")
            )
        keyed = increment.withColumns(
            {
                "fingerprint": xxhash64("transaction_id"),
                "customer_hash": col(SENDER_HASH_COLUMN),
            }
        )
        return keyed.agg(*aggregates).first()

    def _likely_restated(
        self, changes: DataFrame, stats: Row, index: _DateIndex
    ) -> DataFrame:
        """Return the fingerprint and date of every stored payment that the changes may replace."""
        table = self.warehouse[SILVER_PAYMENTS]
        if index.table.partitions():
            # A full refresh may have written any record from this increment without updating the index.
            same_date_entries = index.entries_for(table.read(stats.dates))
            other_date_entries = index.table.read(stats.index_buckets).filter(
                ~col("event_date").isin(stats.dates)
            )
            entries = same_date_entries.unionByName(other_date_entries)
        else:
            entries = index.entries_for(table.read())
            if entries.isEmpty():
                return entries
        # Use an inner join: Spark would run a semi join once per branch of the union and sort the changes twice.
        return materialize(
            entries.join(compute_fingerprints(changes, "transaction_id"), "fingerprint")
        )

    def _update_profiles(
        self,
        upserts: DataFrame,
        upsert_buckets: Collection[str],
        replaced: DataFrame,
        retained: DataFrame,
    ) -> None:
        """Add new payments to customer totals, and recompute the profiles of customers with a replaced payment.

        First and last timestamps cannot be subtracted, so those profiles are recomputed and ``retained`` must contain
        their other stored payments. Each profile has its own ingestion watermark, which prevents double counting.
        """
        table = self.warehouse[CUSTOMER_PROFILES]
        ingestion_time = col("ingestion_timestamp").alias("ingested_through")
        recompute_keys = materialize(
            replaced.select(col(SENDER_HASH_COLUMN).alias("customer_hash")).distinct()
        )
        max_ingested = F.max("ingested_through").alias("ingested_through")
        deltas = profiles.to_partial_totals(upserts, ingestion_time)
        # Payments later than every profile's watermark are all new, so pre-aggregate them before joining the profiles.
        max_watermark = lit(
            get_max_timestamp(table.read(upsert_buckets), "ingested_through")
        ).cast("timestamp")
        replay_key = when(
            col("ingested_through") <= max_watermark, col("ingested_through")
        )
        deltas = materialize(
            profiles.aggregate_profiles(
                deltas, self.thresholds, max_ingested, per=[replay_key]
            ).select(deltas.columns)
        )
        affected_keys = materialize(
            deltas.select("customer_hash").union(recompute_keys).distinct()
        )
        recomputed = profiles.aggregate_profiles(
            profiles.to_partial_totals(retained, ingestion_time).unionByName(deltas),
            self.thresholds,
            max_ingested,
        )
        recomputed = recomputed.select(deltas.columns).join(
            recompute_keys, "customer_hash"
        )

        def merge_profiles(existing: DataFrame) -> DataFrame:
            watermarks = existing.select(
                "customer_hash", col("ingested_through").alias("included")
            )
            new_deltas = deltas.join(watermarks, "customer_hash", "left").filter(
                "included IS NULL OR ingested_through > included"
            )
            affected_profiles = existing.join(
                affected_keys, "customer_hash", "left_semi"
            )
            combined = affected_profiles.select(deltas.columns).union(
                new_deltas.select(deltas.columns)
            )
            totals = combined.join(
                recompute_keys, "customer_hash", "left_anti"
            ).unionByName(recomputed)
            updated = profiles.aggregate_profiles(totals, self.thresholds, max_ingested)
            return (
                existing.join(affected_keys, "customer_hash", "left_anti")
                .select(table.columns)
                .unionByName(updated)
            )

        table.rewrite(table.partitions_of(affected_keys), merge_profiles)


def build_payment_fact_from_bronze(
    bronze: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the payment fact directly from Bronze, without touching the stored Silver tables or dimension.

    Bronze is read several times and must return the same rows each time. If it is partitioned by date, so is the fact.
    """
    payments = silver.select_masked_payments(silver.deduplicate_payments_cached(bronze))
    customer_risk = materialize(
        gold.build_customer_risk(silver.aggregate_customers(payments), thresholds)
    )
    return gold.build_partitioned_payment_fact(payments, customer_risk)


def backfill_payment_fact(
    warehouse: Warehouse,
    bronze: DataFrame,
    first: date,
    last: date,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Rebuild the stored fact for event dates ``first`` to ``last`` inclusive, with tiers computed from all of Bronze.

    A partition in the range that has no payments left is emptied. Files in other partitions are not touched.
    """
    if last < first:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    table = warehouse[FCT_PAYMENTS]
    fact = build_payment_fact_from_bronze(warehouse.pinned(bronze), thresholds).filter(
        col("event_date").between(first, last)
    )
    with table.exclusive():
        table.replace(fact, table.dates(first, last))
