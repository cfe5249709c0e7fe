"""Scheduled data quality and volume checks that run on a date range without scanning the full history."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode_outer,
    greatest,
    lit,
    nullifzero,
    reverse,
    stddev_samp,
    try_divide,
    when,
)

from tallylake.functions.clock import iso_weekday
from tallylake.functions.measures import settled
from tallylake.operators.baselines import TWO_SIGMA, Baseline
from tallylake.quality import gate
from tallylake.quality.alerts import record_alerts
from tallylake.sources.scratch import materialize
from tallylake.sources.table import Table, TableSpec
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import BRONZE_PAYMENTS, FCT_PAYMENTS

_RULES = {
    "null_id_rows": gate.NULL_ID,
    "duplicate_rows": gate.DUPLICATE_ID,
    "unmasked_rows": gate.UNMASKED,
    "bad_amount_rows": gate.AMOUNT_RANGE,
    "bad_category_rows": gate.CATEGORY,
}
_RULE_COLUMNS = ", ".join(f"{name} bigint not null" for name in _RULES)
_CRITICAL_RULE_COLUMNS = [
    name for name, rule in _RULES.items() if rule.severity == gate.CRITICAL
]

DAILY_CHECKS = TableSpec(
    "ops.daily_checks",
    f"""event_date date not null, bronze_rows bigint not null, {_RULE_COLUMNS},
    gate_passed boolean not null, payment_count bigint not null, deviation_sigma double,
    is_anomalous boolean not null""",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DateCheckResults:
    """Check results, with one row per date in ``results`` and the dates that failed a critical rule."""

    results: DataFrame
    failed_dates: list[date]

    def enforce(self) -> None:
        """Raise :class:`gate.QualityGateError` if any date failed a critical rule."""
        if self.failed_dates:
            raise gate.QualityGateError(
                f"critical failures on {', '.join(map(str, self.failed_dates))}"
            )


def check_dates(
    warehouse: Warehouse, first: date, last: date, baseline: Baseline = TWO_SIGMA
) -> DateCheckResults:
    """Run the quality gate rules and volume check on every date from ``first`` to ``last``, including empty dates.

    Overwrites the stored results for the range. Gate failures and volume anomalies each alert once per date.
    """
    if last < first:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    bronze_table = warehouse[BRONZE_PAYMENTS]
    checks_table = warehouse[DAILY_CHECKS]
    partitions = bronze_table.dates(first, last)
    in_range = col("event_date").between(first, last)
    agg_exprs = [
        F.count("*").alias("bronze_rows"),
        *(rule.failures().alias(name) for name, rule in _RULES.items()),
    ]
    quality_df = bronze_table.inspect(
        lambda df: materialize(df.groupBy("event_date").agg(*agg_exprs)), partitions
    )
    results_df = materialize(
        _scored(
            _count_daily_payments(
                warehouse[FCT_PAYMENTS], first, last, baseline.length
            ),
            baseline,
        )
        .filter(in_range)
        .join(quality_df, "event_date", "left")
        .fillna(0, ["bronze_rows", *_RULES])
        .withColumn("gate_passed", greatest(*_CRITICAL_RULE_COLUMNS) == 0)
        .select(checks_table.columns)
    )
    with checks_table.exclusive():
        checks_table.replace(checks_table.read().filter(~in_range).union(results_df))
    failed_df = results_df.filter(~col("gate_passed")).select(
        "event_date", *_CRITICAL_RULE_COLUMNS
    )
    anomalies_df = results_df.filter("is_anomalous").select(
        "event_date", "payment_count", "deviation_sigma"
    )
    record_alerts(warehouse, "daily_gate", failed_df, once_per="event_date")
    record_alerts(warehouse, "daily_volume", anomalies_df, once_per="event_date")
    result_rows = sorted(results_df.collect())
    for name, rule in _RULES.items():
        if rule.severity == gate.SOFT and (
            failure_count := sum(row[name] for row in result_rows)
        ):
            log.warning(
                "soft quality failure: %d records have %s", failure_count, rule.phrase
            )
    return DateCheckResults(
        results_df, [row.event_date for row in result_rows if not row.gate_passed]
    )


def _count_daily_payments(
    fact_table: Table, first: date, last: date, lookback_weeks: int
) -> DataFrame:
    """Count fact rows for each date in the range, plus the earlier non-empty dates needed for the baselines."""
    days = [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
    counts, pending_partitions = dict.fromkeys(days, 0), fact_table.dates(first, last)
    unread_dates = sorted(
        map(date.fromisoformat, fact_table.dates(None, first - timedelta(days=1))),
        reverse=True,
    )
    while True:
        # A partition may exist but be empty, in which case the next iteration looks further back.
        samples_per_weekday = Counter(day.weekday() for day in counts if day < first)
        for weekday in {day.weekday() for day in days}:
            pending_partitions += [
                str(day) for day in unread_dates if day.weekday() == weekday
            ][: lookback_weeks - samples_per_weekday[weekday]]
        if not pending_partitions:
            values_sql = ", ".join(
                f"(DATE '{day}', {count}L)" for day, count in counts.items()
            )
            return fact_table.spark.sql(f"VALUES {values_sql}").toDF(
                "event_date", "payment_count"
            )
        counts |= fact_table.inspect(
            lambda df: dict(df.groupBy("event_date").count().collect()),
            pending_partitions,
        )
        unread_dates, pending_partitions = [
            day for day in unread_dates if str(day) not in pending_partitions
        ], []


def _scored(counts_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute each date's z-score and anomaly flag against the latest prior same-weekday dates with payments."""
    day = col("event_date")
    count = col("payment_count")
    lookback_window = (
        Window.partitionBy(iso_weekday(day))
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_counts = F.slice(
        reverse(collect_list(nullifzero(count)).over(lookback_window)),
        1,
        baseline.length,
    )
    z_score = try_divide(
        count - avg("usual"),
        when(F.min("usual") < F.max("usual"), stddev_samp("usual")),
    )
    return (
        counts_df.withColumn("usual", baseline_counts)
        .withColumn("usual", explode_outer("usual"))
        .groupBy(day, count)
        .agg(z_score.alias("deviation_sigma"))
        .withColumn(
            "is_anomalous",
            coalesce(settled(F.abs("deviation_sigma")) > baseline.sigmas, lit(False)),
        )
    )
