"""Anomaly scoring of a daily metric against a rolling baseline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tallylake.functions import ColumnOrName
from tallylake.functions.measures import settled


@dataclass(frozen=True)
class Baseline:
    """A rolling baseline of ``length`` preceding values, with an anomaly threshold of ``sigmas`` standard deviations."""

    length: int = 13
    sigmas: float = 2

    def score(
        self,
        daily_df: DataFrame,
        series_keys: Sequence[ColumnOrName],
        date_col: str,
        value_col: str,
    ) -> DataFrame:
        """Compute each value's z-score against the preceding values in its series, which must have one row per day.

        Adds ``baseline_days``, ``baseline_mean``, ``baseline_stddev``, ``deviation_sigma`` and
        ``is_anomalous``. A baseline that is too short or constant gives a null deviation and no anomaly.
        """
        baseline_window = (
            Window.partitionBy(*series_keys)
            .orderBy(date_col)
            .rowsBetween(-self.length, -1)
        )
        day_count = count(value_col).over(baseline_window)
        is_constant = (day_count > 1) & (
            F.min(value_col).over(baseline_window)
            == F.max(value_col).over(baseline_window)
        )
        return (
            daily_df.withColumns(
                {
                    "baseline_days": day_count.cast("int"),
                    "baseline_mean": avg(value_col).over(baseline_window),
                    "baseline_stddev": when(is_constant, 0.0).otherwise(
                        stddev_samp(value_col).over(baseline_window)
                    ),
                }
            )
            .withColumn(
                "deviation_sigma",
                try_divide(col(value_col) - col("baseline_mean"), "baseline_stddev"),
            )
            .withColumn(
                "is_anomalous",
                coalesce(settled(F.abs("deviation_sigma")) > self.sigmas, lit(False)),
            )
        )


TWO_SIGMA = Baseline()
