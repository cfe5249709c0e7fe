"""Compare each built-in job with its reference SQL on the sample, edge-case and empty extracts."""

import pytest

from tallylake.plans import (
    detection_sql,
    drills_sql,
    ingestion_sql,
    live_sql,
    modelling_sql,
    monitoring_sql,
    operations_sql,
    privacy_sql,
)
from tallylake.plans.listing import discover_jobs
from tests.support import assert_matches_sql, run_concurrently, get_selected_cases

REFERENCE_SQL = {
    "ingest_payments_stream": ingestion_sql.INGESTED_PAYMENTS,
    "ingest_prices_stream": ingestion_sql.UPSERTED_PRICES,
    "ingest_prices_overwrite": ingestion_sql.RELOADED_PRICES,
    "ingest_both_feeds": ingestion_sql.INGESTED_ROW_COUNTS,
    "payment_quarantine": ingestion_sql.REJECTED_PAYMENTS,
    "price_quarantine": ingestion_sql.REJECTED_PRICES,
    "quarantine_failed_records": ingestion_sql.SOFT_RULE_FAILURES,
    "quarantine_replay": ingestion_sql.RECOVERED_PAYMENTS,
    "mask_payment_pii": ingestion_sql.MASKED_MESSAGES,
    "merge_price_corrections": ingestion_sql.CORRECTED_PRICES,
    "price_merge_conflicts": ingestion_sql.COMPETING_CORRECTIONS,
    "publish_payment_messages": ingestion_sql.PUBLISHED_PAYMENTS,
    "publish_price_messages": ingestion_sql.PUBLISHED_PRICES,
    "compact_bronze_payments": drills_sql.STORED_DAILY_TOTALS,
    "compact_during_ingestion": drills_sql.DAILY_TOTALS_AFTER_INGESTION,
    "ingest_payments_restart": drills_sql.DAILY_TOTALS_AFTER_INGESTION,
    "silver_payments": modelling_sql.SILVER_PAYMENTS,
    "silver_customers": modelling_sql.SILVER_CUSTOMERS,
    "silver_prices": modelling_sql.SILVER_PRICES,
    "dim_customer_risk": modelling_sql.CUSTOMER_DIMENSION,
    "dim_ticker": modelling_sql.TICKER_DIMENSION,
    "fct_payments": modelling_sql.PAYMENT_FACT,
    "fct_daily_returns": modelling_sql.RETURNS_FACT,
    "hourly_refresh": modelling_sql.REFRESH_SUMMARY,
    "payment_feed_to_gold": modelling_sql.PAYMENT_FACT_AFTER_FEED,
    "price_feed_to_gold": modelling_sql.RETURNS_FACT_AFTER_FEED,
    "incremental_silver_payments": modelling_sql.SILVER_PAYMENTS,
    "incremental_customer_risk": modelling_sql.UPDATED_PROFILES,
    "backfill_fct_payments": modelling_sql.BACKFILLED_FACT,
    "risk_tier_history": modelling_sql.TIER_HISTORY,
    "risk_tier_migration": modelling_sql.TIER_MIGRATION,
    "merge_risk_versions": modelling_sql.MERGED_RISK_VERSIONS,
    "payments_point_in_time_risk": modelling_sql.TIERS_ON_RECORD,
    "risk_versions_audit": modelling_sql.INVALID_RISK_HISTORIES,
    "daily_risk_summary": modelling_sql.DAILY_RISK_SUMMARY,
    "sector_returns": modelling_sql.SECTOR_RETURNS,
    "corrected_daily_returns": modelling_sql.RETURNS_WITH_CORRECTIONS,
    "quality_gate": monitoring_sql.QUALITY_REPORT,
    "feed_quality_gate": monitoring_sql.DAILY_FEED_QUALITY,
    "table_constraint_tests": monitoring_sql.CONSTRAINT_FAILURES,
    "freshness_monitor": monitoring_sql.FRESHNESS,
    "source_freshness": monitoring_sql.FRESHNESS_BY_SOURCE,
    "ingestion_outages": monitoring_sql.OUTAGES,
    "late_payments": monitoring_sql.LATE_ARRIVALS,
    "watermark_losses": monitoring_sql.WATERMARK_LOSSES,
    "volume_anomaly_check": monitoring_sql.LATEST_VOLUME,
    "volume_anomaly_history": monitoring_sql.VOLUME_HISTORY,
    "volume_alerts": monitoring_sql.VOLUME_ALERTS,
    "silent_days": monitoring_sql.ZERO_VOLUME_DAYS,
    "weekday_baseline_comparison": monitoring_sql.BASELINE_COMPARISON,
    "segment_metric_anomalies": monitoring_sql.SEGMENT_SCORES,
    "volume_forecast": monitoring_sql.VOLUME_FORECAST,
    "feed_null_rates": monitoring_sql.NULL_RATES,
    "feed_schema_drift": monitoring_sql.FIELD_TYPES,
    "quarantine_trends": monitoring_sql.REJECT_TRENDS,
    "price_quality_checks": monitoring_sql.INVALID_BARS,
    "stray_price_closes": monitoring_sql.OUTLIER_CLOSES,
    "missing_price_days": monitoring_sql.MISSING_DAYS,
    "price_feed_latency": monitoring_sql.FETCH_LATENCY,
    "masking_audit": monitoring_sql.MASKING_BY_RUN,
    "payment_lineage": monitoring_sql.LINEAGE,
    "layer_reconciliation": monitoring_sql.RECONCILIATION,
    "silver_snapshot_changes": monitoring_sql.SILVER_CHANGES,
    "erase_customer_payments": privacy_sql.PAYMENTS_AFTER_ERASURE,
    "erase_across_tables": privacy_sql.ERASURE_RECEIPTS,
    "stream_erasure_filter": privacy_sql.DAILY_SCREENING,
    "remask_exposed_payments": privacy_sql.REMASKED_PAYMENTS,
    "redact_quarantine": privacy_sql.REDACTED_QUARANTINE,
    "operate_warehouse": operations_sql.TABLES_AFTER_EACH_CYCLE,
    "scheduled_checks": operations_sql.DAILY_CHECKS,
    "warehouse_audit_trail": operations_sql.AUDIT_TRAIL,
    "velocity_bursts": detection_sql.VELOCITY_BURSTS,
    "amount_spikes": detection_sql.AMOUNT_SPIKES,
    "dormant_spikes": detection_sql.DORMANT_SPIKES,
    "fraud_rule_scorecard": detection_sql.RULE_SCORECARD,
    "spike_factor_tuning": detection_sql.SPIKE_FACTOR_SCORES,
    "fraud_cases": detection_sql.FRAUD_CASES,
    "clipped_amount_baselines": detection_sql.CLIPPED_BASELINES,
    "anomaly_account_rings": detection_sql.ACCOUNT_RINGS,
    "trace_spike_funds": detection_sql.TRACED_FUNDS,
    "collecting_accounts": detection_sql.COLLECTING_ACCOUNTS,
    "stream_dedup_payments": live_sql.FIRST_DELIVERIES,
    "stream_dedup_within_watermark": live_sql.TIMELY_DELIVERIES,
    "stream_late_routing": live_sql.OUT_OF_ORDER_PAYMENTS,
    "stream_window_totals": live_sql.WINDOW_TOTALS,
    "stream_feed_health": live_sql.FEED_HEALTH,
    "stream_velocity_alerts": live_sql.VELOCITY_ALERTS,
    "stream_dormant_alerts": live_sql.DORMANT_ALERTS,
    "stream_amount_alerts": live_sql.AMOUNT_ALERTS,
    "stream_customer_risk": live_sql.LIVE_PROFILES,
    "stream_correction_audit": live_sql.CORRECTION_TRAIL,
}


@pytest.fixture(scope="module")
def extracts(sample, awkward, empty):
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    def run_job(job, extract):
        return discover_jobs()[job](spark.newSession(), extracts[extract]).toArrow()

    return run_concurrently(run_job, get_selected_cases(request, "job", "extract"))


@pytest.mark.parametrize("extract", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(job, extract, extracts, results):
    result = results[job, extract].result()
    assert_matches_sql(result, extracts[extract], REFERENCE_SQL[job])
    assert (
        result.num_rows or extract == "empty"
    ), "the extract gives this job nothing to find"


@pytest.mark.parametrize("extract", ["awkward", "empty"])
@pytest.mark.parametrize(
    "job", [name for name in discover_jobs() if name not in REFERENCE_SQL]
)
def test_job_without_reference_sql_handles_edge_cases(job, extract, results):
    result = results[job, extract].result()
    assert (result.num_rows == 0) == (extract == "empty")
    assert [name for name in result.column_names if result[name].null_count] in (
        [],
        ["anomaly_type"],
    )
