"""Running aggregates over a key's full history, without shuffling that history to a single task.

A plain window sorts all rows of a key in a single task. Here the history is split into slices, as in a
parallel prefix sum: each slice is pre-aggregated, only those partial aggregates are accumulated per key,
and the slices are then processed in parallel, each starting from the aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, unix_micros

from tallylake.functions import ColumnOrName, as_column
from tallylake.functions.clock import time_bucket_index

# This gives a key at most 52,560 slices per year, and even the hottest key has few rows per slice.
SLICE_SECONDS = 600


@dataclass(frozen=True)
class RunningMeasure:
    """A value column and the aggregate function that accumulates it: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[str], Column]
    value: ColumnOrName


def with_running_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    slice_col: ColumnOrName,
    measures: Mapping[str, RunningMeasure],
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Add one column per measure, aggregated over the key's rows up to and including the current row.

    ``slice_col`` must be non-decreasing along ``order_cols``, which must not be null. The frame includes rows
    that tie with the current row. Setting ``strictly_before`` excludes the current row and its ties, and
    requires a single integer order column.
    """
    position_cols = [f"_position_{index}" for index in range(len(order_cols))]
    df = df.withColumns(
        {
            "_slice": as_column(slice_col),
            "_own": lit(True),
            **{
                name: as_column(column)
                for name, column in zip(position_cols, order_cols)
            },
            **{name: as_column(measure.value) for name, measure in measures.items()},
        }
    )
    prior_slices_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        df.groupBy(*key_cols, "_slice")
        .agg(*(measure.combine(name).alias(name) for name, measure in measures.items()))
        .withColumns(
            {
                name: measure.combine(name).over(prior_slices_window)
                for name, measure in measures.items()
            }
        )
        .dropna(how="all", subset=list(measures))
    )
    # The carryover row has a null position, so it sorts first in its slice.
    running_window = (
        Window.partitionBy(*key_cols, "_slice")
        .orderBy(*position_cols)
        .rangeBetween(
            Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
        )
    )
    return (
        df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {
                name: measure.combine(name).over(running_window)
                for name, measure in measures.items()
            }
        )
        .filter("_own")
        .drop("_slice", "_own", *position_cols)
    )


def with_running_aggregates_by_time(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    measures: Mapping[str, RunningMeasure],
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Apply :func:`with_running_aggregates` ordered by a timestamp column."""
    slice_col = time_bucket_index(time_col, SLICE_SECONDS)
    return with_running_aggregates(
        df,
        key_cols,
        [unix_micros(time_col)],
        slice_col,
        measures,
        strictly_before=strictly_before,
    )


def with_quantile_slices(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add quantile-based slices for a numeric order column with no natural bucket size. Triggers one scan of ``df``."""
    num_slices = 4 * df.sparkSession.sparkContext.defaultParallelism
    quantiles = df.approxQuantile(
        input_col,
        [index / num_slices for index in range(num_slices)],
        0.25 / num_slices,
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col, handleInvalid="keep"
    ).transform(df)
