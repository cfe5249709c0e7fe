"""Row numbers and exact medians for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, ceil, col, count, floor, lit

from tallylake.functions import ColumnOrName
from tallylake.operators.running import RunningMeasure, with_running_aggregates


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[ColumnOrName],
    slice_col: ColumnOrName,
    key_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per key. The ordering must be unique, and ``slice_col`` non-decreasing along it."""
    return with_running_aggregates(
        df, key_cols, order_cols, slice_col, {output_col: RunningMeasure(F.sum, lit(1))}
    )


def compute_rank_ranges(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and distinct value, with the ``first_rank`` and ``last_rank`` of its occurrences."""
    counts_df = (
        df.filter(col(value_col).isNotNull()).groupBy(*key_cols, value_col).count()
    )
    # Log-scale slices, each about 1% wide, work for values of any magnitude.
    slice_col = floor(asinh(value_col) * 100)
    ranked_df = with_running_aggregates(
        counts_df,
        key_cols,
        [value_col],
        slice_col,
        {"last_rank": RunningMeasure(F.sum, "count")},
    )
    return ranked_df.withColumn("first_rank", col("last_rank") - col("count") + 1).drop(
        "count"
    )


def exact_median(
    df: DataFrame, key_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per key, averaging the two middle values when the count is even.

    Spark's built-in ``median`` collects all distinct values of a group in a single task's memory.
    """
    ranked_df = compute_rank_ranges(df, key_cols, value_col)
    median_ranks_df = df.groupBy(*key_cols).agg(
        ((count(value_col) + 1) / 2).alias("middle")
    )
    return (
        ranked_df.join(median_ranks_df, list(key_cols))
        .filter(
            (col("first_rank") <= ceil("middle"))
            & (col("last_rank") >= floor("middle"))
        )
        .groupBy(*key_cols)
        .agg(avg(value_col).alias(output_col))
    )
