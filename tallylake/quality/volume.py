"""Payment volume anomaly detection, alerting and forecasting with weekly seasonality.

Payments are first aggregated to daily grain, so window sizes do not grow with payment volume.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    map_from_entries,
    posexplode,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    reverse,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from tallylake.functions.clock import iso_weekday, utc_date
from tallylake.functions.measures import whole_number_text
from tallylake.operators.baselines import TWO_SIGMA, Baseline
from tallylake.operators.versions import get_latest_records
from tallylake.quality.alerts import record_alerts
from tallylake.sources.scratch import materialize
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import FCT_PAYMENTS

_SATURDAY = 6


@dataclass(frozen=True)
class VolumeMonitor:
    """Detects volume anomalies by comparing each day's payment count with prior days of the same weekday.

    Mondays are much busier than Saturdays, so a baseline over all recent days would be biased for both.
    Days with no payments are skipped rather than counted as zero.
    """

    baseline: Baseline = TWO_SIGMA
    suggested_action: str = "Check the payment stream and the last hourly refresh"
    dashboard_url: str = "https://dashboards.example.com/payment-volume"

    def history(self, payments_df: DataFrame) -> DataFrame:
        """Return daily payment counts, each scored against its same-weekday baseline."""
        return self._scored(count_daily_payments(payments_df))

    def alerts(self, payments_df: DataFrame) -> DataFrame:
        """Return an alert record for each anomalous day."""
        return self._as_alerts(_with_recent_counts(self.history(payments_df)))

    def check(self, warehouse: Warehouse, payments_df: DataFrame) -> DataFrame:
        """Return the latest scored day for each weekday, and record alerts for the anomalous ones."""
        latest_df = materialize(
            get_latest_records(
                _with_recent_counts(self.history(payments_df)),
                ["weekday"],
                "event_date",
            )
        )
        record_alerts(warehouse, "volume", self._as_alerts(latest_df))
        return latest_df.select(
            "weekday", *latest_df.drop("weekday", "last_7_days").columns
        )

    def silent_days(self, payments_df: DataFrame, first: date, last: date) -> DataFrame:
        """Return the days from ``first`` to ``last`` with no payments, which anomaly scoring never flags.

        Days before the earliest payment are excluded. Days after the latest one are included as an ongoing outage.
        """
        day = col("event_date")
        gap_end_date = coalesce(
            date_sub(lead(day).over(Window.orderBy(day)), 1), lit(last)
        )
        calendar_df = (
            count_daily_payments(payments_df)
            .filter(day <= last)
            .withColumn("until", gap_end_date)
            .select(
                "row_count",
                posexplode(sequence(day, "until")).alias(
                    "days_since_payment", "event_date"
                ),
            )
        )
        observed_count = when(col("days_since_payment") == 0, col("row_count"))
        lookback_window = (
            Window.partitionBy(iso_weekday(day))
            .orderBy(day)
            .rowsBetween(-self.baseline.length, -1)
        )
        return calendar_df.select(
            day,
            iso_weekday(day).alias("weekday"),
            "days_since_payment",
            avg(observed_count).over(lookback_window).alias("usual_row_count"),
        ).filter((col("days_since_payment") > 0) & (day >= first))

    def compare_baselines(self, payments_df: DataFrame) -> DataFrame:
        """Return each weekday's average volume and its alert counts under non-seasonal and seasonal baselines."""
        non_seasonal_df = self.baseline.score(
            count_daily_payments(payments_df), [], "event_date", "row_count"
        )
        comparison_df = self._scored(
            non_seasonal_df.withColumnRenamed("is_anomalous", "plain")
        )
        weekday_stats_df = comparison_df.groupBy("weekday").agg(
            count("*").alias("day_count"),
            avg("row_count").alias("avg_row_count"),
            count_if("plain").alias("plain_alerts"),
            count_if("is_anomalous").alias("seasonal_alerts"),
            count_if(col("plain") & col("is_anomalous")).alias("shared_alerts"),
        )
        saturday_avg = F.max(
            when(col("weekday") == _SATURDAY, col("avg_row_count"))
        ).over(Window.partitionBy())
        ratio = (col("avg_row_count") / saturday_avg).alias("ratio_to_saturday")
        return weekday_stats_df.select(
            "weekday",
            "day_count",
            "avg_row_count",
            ratio,
            "plain_alerts",
            "seasonal_alerts",
            "shared_alerts",
        )

    def by_segment(self, payments_df: DataFrame) -> DataFrame:
        """Score the daily count and amount of each merchant category and channel against a same-weekday baseline."""
        segment_cols = ["merchant_category", "channel"]
        metrics_df = (
            payments_df.groupBy(
                *segment_cols, utc_date("event_timestamp").alias("event_date")
            )
            .agg(
                count("*").cast("double").alias("row_count"),
                F.round(F.sum("amount_thb"), 2).alias("amount_thb"),
            )
            .unpivot(
                [*segment_cols, "event_date"],
                ["row_count", "amount_thb"],
                "metric",
                "metric_value",
            )
            .select(*segment_cols, "metric", "event_date", "metric_value")
        )
        partition_cols = [*segment_cols, "metric", iso_weekday("event_date")]
        return self.baseline.score(
            metrics_df, partition_cols, "event_date", "metric_value"
        ).drop("deviation_sigma")

    def _scored(self, counts_df: DataFrame) -> DataFrame:
        return self.baseline.score(counts_df, ["weekday"], "event_date", "row_count")

    def _as_alerts(self, scored_df: DataFrame) -> DataFrame:
        mean = col("baseline_mean")
        margin = self.baseline.sigmas * col("baseline_stddev")
        bounds = map(whole_number_text, (mean - margin, mean + margin))
        return scored_df.filter("is_anomalous").select(
            "event_date",
            lit(FCT_PAYMENTS.name).alias("table_name"),
            lit("row_count").alias("metric"),
            col("row_count").alias("current_value"),
            concat_ws("-", *bounds).alias("expected_range"),
            bround("deviation_sigma", 1).alias("deviation_sigma"),
            "last_7_days",
            lit(self.suggested_action).alias("suggested_action"),
            lit(self.dashboard_url).alias("dashboard_url"),
        )


def count_daily_payments(payments_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``row_count`` and ``weekday`` per ``group_cols`` and UTC ``event_date``, omitting empty dates."""
    counts_df = payments_df.groupBy(
        *group_cols, utc_date("event_timestamp").alias("event_date")
    ).count()
    weekday = iso_weekday("event_date").alias("weekday")
    return counts_df.select(
        *group_cols, "event_date", weekday, col("count").alias("row_count")
    )


def forecast_daily_counts(
    payments_df: DataFrame, first: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast each channel's daily count from ``first`` onward, training on earlier dates, and include the actuals.

    The model is a per-weekday intercept plus a shared linear trend. Its least-squares fit has a closed form: the
    slope is pooled across weekdays, and each weekday's line passes through that weekday's means.
    Channels with fewer than two training days for any weekday are omitted.
    """
    last = first + timedelta(days=horizon_days - 1)
    training_day = when(col("event_date") < first, unix_date("event_date"))
    actual_entry = when(
        col("event_date").between(first, last), struct("event_date", "row_count")
    )
    weekday_stats_df = (
        count_daily_payments(payments_df, "channel")
        .groupBy("channel", "weekday")
        .agg(
            count(training_day).alias("training_days"),
            regr_avgx("row_count", training_day).alias("mean_day"),
            regr_avgy("row_count", training_day).alias("mean_count"),
            regr_sxy("row_count", training_day).alias("sxy"),
            regr_sxx("row_count", training_day).alias("sxx"),
            map_from_entries(collect_list(actual_entry)).alias("actuals"),
        )
    )
    channel_window = Window.partitionBy("channel")
    fitted_df = weekday_stats_df.withColumns(
        {
            "slope": try_divide(
                F.sum("sxy").over(channel_window), F.sum("sxx").over(channel_window)
            ),
            "has_enough": count_if(col("training_days") >= 2).over(channel_window) == 7,
        }
    )
    prediction = col("mean_count") + col("slope") * (
        unix_date("forecast_date") - col("mean_day")
    )
    return (
        fitted_df.filter("has_enough")
        .withColumn("forecast_date", explode(sequence(lit(first), lit(last))))
        .filter(iso_weekday("forecast_date") == col("weekday"))
        .select(
            "channel",
            "forecast_date",
            prediction.alias("predicted_count"),
            zeroifnull(try_element_at("actuals", "forecast_date")).alias(
                "actual_count"
            ),
        )
    )


def _with_recent_counts(daily_df: DataFrame) -> DataFrame:
    """Add ``last_7_days``: the day's count and up to six prior counts for the same weekday, newest first."""
    trailing_window = (
        Window.partitionBy("weekday")
        .orderBy("event_date")
        .rowsBetween(-6, Window.currentRow)
    )
    return daily_df.withColumn(
        "last_7_days", reverse(collect_list("row_count").over(trailing_window))
    )
