"""Monitors for raw feeds and rejected records, which detect problems before they reach downstream tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, isnull, lit, sha2, unhex

from tallylake.functions import payload
from tallylake.functions.clock import utc_date
from tallylake.ingest.feeds import PAYMENT_FEED, Feed
from tallylake.operators.baselines import TWO_SIGMA, Baseline
from tallylake.quality.gate import RAW_MESSAGE_RULES, build_quality_report


def daily_gate(messages: DataFrame) -> DataFrame:
    """Evaluate the quality rules per arrival date on all payment messages, including invalid ones."""
    report = build_quality_report(
        _parse_with_arrival_date(PAYMENT_FEED, messages),
        RAW_MESSAGE_RULES,
        per=["arrival_date"],
    )
    return report.drop("message").withColumnRenamed("checked_rows", "message_count")


def compute_null_rates(
    feed: Feed, messages: DataFrame, baseline: Baseline = TWO_SIGMA
) -> DataFrame:
    """Compute the daily null rate of each required field and score it against a baseline of preceding days."""
    null_rates = (
        _parse_with_arrival_date(feed, messages)
        .groupBy("arrival_date")
        .agg(
            count("*").alias("message_count"),
            *(count_if(isnull(name)).alias(name) for name in feed.required)
        )
        .unpivot(
            ["arrival_date", "message_count"], feed.required, "field_name", "null_count"
        )
        .withColumn("null_rate", col("null_count") / col("message_count"))
    )
    return baseline.score(
        null_rates, ["field_name"], "arrival_date", "null_rate"
    ).select(
        lit(feed.topic).alias("source_topic"),
        "arrival_date",
        "field_name",
        "message_count",
        "null_count",
        "null_rate",
        "baseline_mean",
        "is_anomalous",
    )


def profile_schema_drift(feed: Feed, messages: DataFrame) -> DataFrame:
    """List each top-level field and JSON type in the feed, with its message count and first and last arrival times."""
    return (
        messages.select("arrived_at", inline(payload.top_level_types("payload")))
        .groupBy(
            lit(feed.topic).alias("source_topic"),
            col("key").alias("field_name"),
            "json_type",
        )
        .agg(
            count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("is_declared", col("field_name").isin(*feed.fields))
    )


def compute_reject_trends(quarantine: DataFrame) -> DataFrame:
    """Count rejected rows per day, topic and reason, along with the distinct records first seen on that day."""
    group_keys = ["source_topic", "rejection_reason"]
    rejects = quarantine.withColumn("rejected_date", utc_date("rejected_at"))
    totals = rejects.groupBy("rejected_date", *group_keys).agg(
        count("*").alias("row_count")
    )
    # Group by a hash of the record to keep long strings and PII out of the shuffle.
    new_record_counts = (
        rejects.groupBy(*group_keys, unhex(sha2("original_record", 256)))
        .agg(F.min("rejected_date").alias("rejected_date"))
        .groupBy("rejected_date", *group_keys)
        .agg(count("*").alias("new_records"))
    )
    daily_total = F.sum("row_count").over(
        Window.partitionBy("rejected_date", "source_topic")
    )
    return (
        totals.join(new_record_counts, ["rejected_date", *group_keys], "left")
        .fillna({"new_records": 0})
        .withColumn("share_of_day", col("row_count") / daily_total)
    )


def _parse_with_arrival_date(feed: Feed, messages: DataFrame) -> DataFrame:
    return feed.read(
        messages.select("payload", utc_date("arrived_at").alias("arrival_date"))
    )
