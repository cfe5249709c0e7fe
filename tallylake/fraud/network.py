"""Graph-based fraud analysis of payments between accounts.

Masked account numbers are not unique, so these jobs take validated raw messages. Accounts are hashed
before any intermediate result is persisted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from tallylake.fraud.review import has_anomaly_label
from tallylake.functions.clock import HOUR
from tallylake.functions.masking import salted_hash
from tallylake.functions.measures import sum_if
from tallylake.operators.components import connected_components
from tallylake.operators.onward import find_reachable_transfers
from tallylake.operators.versions import get_earliest_records
from tallylake.sources.scratch import distil, materialize


def find_account_rings(payments: DataFrame, salt: str) -> DataFrame:
    """Group accounts linked by anomalous payments into connected components, with the minimum hash as ``ring_id``."""
    edges = materialize(
        payments.filter("is_anomaly")
        .select(
            _hash_account("sender_account", salt).alias("a"),
            _hash_account("receiver_account", salt).alias("b"),
        )
        .filter(col("a") != col("b"))
        .distinct()
    )
    components = distil(connected_components, edges)
    senders = edges.select(col("a").alias("node"), lit(True).alias("sends")).distinct()
    rings = materialize(
        components.join(senders, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            count("*").alias("ring_size"),
            count("sends").alias("ring_senders"),
        )
    )
    return components.join(rings, "component").select(
        col("node").alias("account_hash"), "ring_id", "ring_size", "ring_senders"
    )


def trace_spikes(payments: DataFrame, salt: str, within_hours: int = 72) -> DataFrame:
    """Return amount spikes and all downstream payments reachable from them, using each transaction's first delivery."""
    transfers = materialize(
        get_earliest_records(payments, ["transaction_id"], "message_id").select(
            col("transaction_id").alias("id"),
            _hash_account("sender_account", salt).alias("source"),
            _hash_account("receiver_account", salt).alias("target"),
            col("event_timestamp").alias("time"),
            has_anomaly_label("amount_spike").alias("is_origin"),
            "amount_thb",
        )
    )
    return transfers.join(
        find_reachable_transfers(transfers, within_hours * HOUR), "id"
    ).select(
        col("id").alias("transaction_id"),
        "hops",
        col("origin").alias("origin_transaction_id"),
        "amount_thb",
        col("time").alias("event_timestamp"),
    )


def collecting_accounts(
    payments: DataFrame, salt: str, min_senders: int = 3
) -> DataFrame:
    """Find accounts with anomalous payments from at least ``min_senders`` others, using each transaction's first delivery.

    ``anomalous_share``, the anomalous fraction of incoming payments, separates likely mules from popular merchants.
    """
    sender = col("sender_account")
    receiver = col("receiver_account")
    is_anomaly = col("is_anomaly")
    return (
        get_earliest_records(payments, ["transaction_id"], "message_id")
        .filter((sender != receiver) & (sender != "") & (receiver != ""))
        .groupBy(salted_hash(receiver, salt).alias("account_hash"))
        .agg(
            count_distinct(when(is_anomaly, sender)).alias("anomalous_senders"),
            count_if(is_anomaly).alias("anomalous_payments"),
            sum_if(is_anomaly, "amount_thb").alias("anomalous_amount_thb"),
            avg(is_anomaly.cast("int")).alias("anomalous_share"),
        )
        .filter(col("anomalous_senders") >= min_senders)
    )


def _hash_account(col_name: str, salt: str) -> Column:
    """Return the account's salted hash, or null for an empty account so that it creates no edges."""
    return salted_hash(nullif(col_name, lit("")), salt)
