"""One-sided sigma clipping: iteratively remove each key's high outliers until none remain."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    first,
    inline,
    lit,
    nanvl,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallylake.functions.measures import settled
from tallylake.sources.scratch import materialize

_RESULT_COLUMNS = ("total", "kept", "mean", "highest", "passes")


def clip_high_outliers(
    df: DataFrame,
    key_col: str,
    value_col: str,
    sigmas: float = 3,
    values_per_task: int = 200_000,
) -> DataFrame:
    """Return each key's ``total`` and ``kept`` counts, the ``mean`` and ``highest`` kept value, and clipping ``passes``.

    Keys with at most ``values_per_task`` distinct values are clipped in a single scan. Larger keys get the
    same result from one distributed aggregation per iteration.
    """
    value_counts = materialize(
        df.groupBy(key_col, col(value_col).alias("value")).count()
    )
    large_keys = materialize(
        value_counts.groupBy(key_col)
        .agg(
            F.count("*").alias("values"),
            F.min("value").alias("lowest"),
            F.sum("count").alias("total"),
        )
        .filter(col("values") > values_per_task)
    )
    if large_keys.isEmpty():
        return _clip_single_pass(value_counts, key_col, sigmas)
    small_key_results = _clip_single_pass(
        value_counts.join(large_keys, key_col, "left_anti"), key_col, sigmas
    )
    return small_key_results.unionByName(
        _clip_iteratively(
            materialize(value_counts.join(large_keys, key_col)), key_col, sigmas
        )
    )


def _clip_single_pass(
    value_counts: DataFrame, key_col: str, sigmas: float
) -> DataFrame:
    """Clip using running aggregates, since every iteration retains a prefix of the sorted values.

    Folds over the prefixes from longest to shortest, advancing to the first one with no outliers under the current statistics.
    """
    prefix_window = (
        Window.partitionBy(key_col)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_stats = (
        value_counts.withColumn("lowest", first("value").over(prefix_window))
        .select(key_col, _summary_stats(prefix_window).alias("outcome"))
        .groupBy(key_col)
        .agg(sort_array(collect_list("outcome"), asc=False).alias("outcomes"))
    )

    def advance_state(state: Column, candidate: Column) -> Column:
        current = state["outcome"]
        is_cutoff = _is_outlier(current["highest"], current, sigmas) & ~_is_outlier(
            candidate["highest"], current, sigmas
        )
        next_state = struct(
            candidate.alias("outcome"), (state["passes"] + 1).alias("passes")
        )
        return when(is_cutoff, next_state).otherwise(state)

    initial_stats = col("outcomes")[0]
    final_state = F.aggregate(
        "outcomes",
        struct(initial_stats.alias("outcome"), lit(0).alias("passes")),
        advance_state,
    )
    return _flatten_results(
        prefix_stats.select(
            key_col, initial_stats["kept"].alias("total"), inline(array(final_state))
        ),
        key_col,
    )


def _clip_iteratively(
    value_counts: DataFrame, key_col: str, sigmas: float
) -> DataFrame:
    stats = col("outcome")
    stats_agg = _summary_stats().alias("outcome")
    has_outliers = _is_outlier(stats["highest"], stats, sigmas)
    is_retained = (col("value") <= stats["highest"]) & ~_is_outlier(
        col("value"), stats, sigmas
    )
    remaining, converged = value_counts, []
    while True:
        state = materialize(remaining.groupBy(key_col, "total").agg(stats_agg))
        converged.append(
            state.filter(~has_outliers).withColumn("passes", lit(len(converged)))
        )
        active_keys = state.filter(has_outliers).select(key_col, "outcome")
        if active_keys.isEmpty():
            return _flatten_results(reduce(DataFrame.unionByName, converged), key_col)
        remaining = value_counts.join(active_keys, key_col).filter(is_retained)


def _summary_stats(window: WindowSpec | None = None) -> Column:
    """Compute statistics from value counts, shifting by the minimum to avoid catastrophic cancellation in the variance."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    shifted = col("value") - col("lowest")
    count = apply_window(F.sum("count"))
    shifted_sum = apply_window(F.sum(col("count") * shifted))
    sum_of_squares = apply_window(F.sum(col("count") * shifted * shifted))
    return struct(
        apply_window(F.max("value")).alias("highest"),
        count.alias("kept"),
        (apply_window(F.min("lowest")) + shifted_sum / count).alias("mean"),
        sqrt(
            try_divide(sum_of_squares - shifted_sum * shifted_sum / count, count - 1)
        ).alias("stddev"),
    )


def _is_outlier(value: Column, stats: Column, sigmas: float) -> Column:
    z_score = nanvl(try_divide(value - stats["mean"], stats["stddev"]), lit(0.0))
    return coalesce(settled(z_score) > sigmas, lit(False))


def _flatten_results(results: DataFrame, key_col: str) -> DataFrame:
    return results.select(key_col, "total", "outcome.*", "passes").select(
        key_col, *_RESULT_COLUMNS
    )
