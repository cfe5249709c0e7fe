"""Per-key sums and distinct counts over sliding time windows.

Spark re-evaluates a sliding frame for every row, which is quadratic for a hot key, and it does not support
distinct counts over a frame. Here each aggregate is derived from two cumulative sums, which is linear.
A key's rows are partitioned into time slices, each padded with the boundary rows of adjacent slices, so a
single shuffle distributes even the hottest key across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tallylake.functions import ColumnOrName, as_column
from tallylake.functions.clock import MICROS_PER_SECOND, floor_div
from tallylake.operators.running import SLICE_SECONDS


@dataclass(frozen=True)
class RangeMeasure:
    """The sum of ``value``, or its distinct count if ``distinct`` is set, over a sliding time window.

    The window runs from ``back`` seconds before the row to ``ahead`` seconds after it, inclusive.
    """

    value: ColumnOrName
    back: int
    ahead: int = 0
    distinct: bool = False


def with_range_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    measures: Mapping[str, RangeMeasure],
) -> DataFrame:
    """Add one sliding-window aggregate column per measure."""
    max_lookback = (
        max(measure.back for measure in measures.values()) * MICROS_PER_SECOND
    )
    max_lookahead = (
        max(measure.ahead for measure in measures.values()) * MICROS_PER_SECOND
    )
    slice_width = max(
        SLICE_SECONDS * MICROS_PER_SECOND, 6 * (max_lookback + max_lookahead)
    )
    ts = col("_at")
    sliced_df = (
        df.withColumn("_at", unix_micros(time_col))
        .withColumn(
            "_slice",
            explode(
                sequence(
                    floor_div(ts - max_lookahead, slice_width),
                    floor_div(ts + max_lookback, slice_width),
                )
            ),
        )
        .repartition(*key_cols, "_slice")
    )
    slice_window = Window.partitionBy(*key_cols, "_slice").orderBy(ts)
    measure_cols = []
    for name, measure in measures.items():
        entry_value = exit_value = as_column(measure.value)
        if not measure.distinct and df.select(entry_value).dtypes[0][1] in (
            "float",
            "double",
        ):
            sliced_df = _with_blockwise_sum(sliced_df, key_cols, name, measure)
            measure_cols.append(name)
            continue
        if measure.distinct:
            is_first, is_last = _run_boundary_flags(
                Window.partitionBy(*key_cols, "_slice", measure.value).orderBy(ts),
                measure,
            )
            sliced_df = sliced_df.withColumns(
                {f"_first_{name}": is_first, f"_last_{name}": is_last}
            )
            entry_value = col(f"_first_{name}")
            exit_value = col(f"_last_{name}")
        entry_total = _cumulative_sum(
            entry_value, slice_window, measure.ahead * MICROS_PER_SECOND
        )
        exit_total = _cumulative_sum(
            exit_value, slice_window, -measure.back * MICROS_PER_SECOND - 1
        )
        measure_cols.append((entry_total - exit_total).alias(name))
    is_original = (col("_slice") == floor_div(ts, slice_width)).alias("_own")
    return (
        sliced_df.select(*df.columns, *measure_cols, is_original)
        .filter("_own")
        .drop("_own")
    )


def _with_blockwise_sum(
    sliced_df: DataFrame,
    key_cols: Sequence[str],
    output_col: str,
    measure: RangeMeasure,
) -> DataFrame:
    """Add a floating-point window sum without subtracting cumulative sums.

    With subtraction, one very large value would cause precision loss in all later windows. Instead, time is
    split into blocks as long as the window, so each window is a suffix of one block plus a prefix of the next.
    """
    lookback = measure.back * MICROS_PER_SECOND
    lookahead = measure.ahead * MICROS_PER_SECOND
    ts = col("_at")
    block_width = lookback + lookahead + 1
    last_block = floor_div(ts + lookahead, block_width)
    sliced_df = sliced_df.withColumns(
        {"_block": floor_div(ts, block_width), output_col: lit(0.0)}
    )
    for sort_key, offset, block in (
        (ts, lookahead, last_block),
        (-ts, lookback, last_block - 1),
    ):
        block_sum = F.sum(measure.value).over(
            Window.partitionBy(*key_cols, "_slice", "_block").orderBy(sort_key)
        )
        boundary_window = (
            Window.partitionBy(*key_cols, "_slice")
            .orderBy(sort_key)
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        sliced_df = (
            sliced_df.withColumn("_part", struct("_block", block_sum.alias("total")))
            .withColumn("_part", last("_part").over(boundary_window))
            .withColumn(
                output_col,
                col(output_col)
                + zeroifnull(when(col("_part._block") == block, col("_part.total"))),
            )
        )
    return sliced_df


def _run_boundary_flags(
    value_window: WindowSpec, measure: RangeMeasure
) -> tuple[Column, Column]:
    """Flag the first and last row of each run in which a value recurs with no gap longer than the window.

    The value counts as present from when the run's first row enters the window until its last row leaves.
    """
    window_micros = (measure.back + measure.ahead) * MICROS_PER_SECOND
    ts = col("_at")
    gaps = (ts - lag(ts).over(value_window), lead(ts).over(value_window) - ts)
    is_first, is_last = (
        when(as_column(measure.value).isNull() | (gap <= window_micros), 0).otherwise(1)
        for gap in gaps
    )
    return is_first, is_last


def _cumulative_sum(value: Column, window: WindowSpec, offset: int) -> Column:
    return coalesce(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset)),
        lit(0),
    )
