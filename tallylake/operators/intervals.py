"""Point-in-time lookup against possibly overlapping versions, without a range join.

Joining a key's events to its versions and filtering by time costs O(events * versions). For a key with few
versions, they are collected into one array row, which each event joins once. For any other key, they are
flattened into a timeline of changes, and each event takes the latest change at or before its timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tallylake.functions.clock import MICROS_PER_SECOND, floor_div
from tallylake.operators.running import (
    SLICE_SECONDS,
    RunningMeasure,
    with_running_aggregates,
)
from tallylake.sources.scratch import materialize

_OPEN_END_MICROS = 2**63 - 1


def join_covering_versions(
    events_df: DataFrame,
    key_col: str,
    time_col: str,
    versions_df: DataFrame,
    max_array_size: int = 64,
) -> DataFrame:
    """Add the count (``covering``) and maximum (``version``) of the versions valid for each event's key and time.

    ``versions_df`` has the columns ``key``, ``valid_from``, ``valid_to`` and ``version``, which may be of any
    orderable type. Both bounds are inclusive, and a null ``valid_to`` is open-ended. ``max_array_size`` is the
    maximum number of versions collected into one row; it affects only performance.
    """
    hot_keys_df = materialize(
        versions_df.groupBy("key")
        .count()
        .filter(col("count") > max_array_size)
        .select("key")
    )
    if hot_keys_df.isEmpty():
        return _join_via_version_arrays(events_df, key_col, time_col, versions_df)

    def filter_inputs(how: str) -> tuple[DataFrame, str, str, DataFrame]:
        return (
            events_df.join(hot_keys_df.toDF(key_col), key_col, how),
            key_col,
            time_col,
            versions_df.join(hot_keys_df, "key", how),
        )

    combined_df = _join_via_version_arrays(*filter_inputs("left_anti")).unionByName(
        _join_via_timeline(*filter_inputs("left_semi"))
    )
    return combined_df.select(*events_df.columns, "covering", "version")


def _join_via_version_arrays(
    events_df: DataFrame, key_col: str, time_col: str, versions_df: DataFrame
) -> DataFrame:
    def covers_event(interval: Column) -> Column:
        return col(time_col).between(
            interval["valid_from"], coalesce(interval["valid_to"], time_col)
        )

    intervals = collect_list(struct("valid_from", "valid_to", "version")).alias(
        "_spans"
    )
    version_arrays_df = materialize(
        versions_df.groupBy(col("key").alias(key_col)).agg(intervals)
    )
    matched_df = events_df.join(version_arrays_df, key_col, "left").withColumn(
        "_spans", F.filter("_spans", covers_event)
    )
    covering_count = zeroifnull(array_size("_spans")).cast("bigint")
    max_version = array_max("_spans.version")
    return matched_df.select(
        *events_df.columns,
        covering_count.alias("covering"),
        max_version.alias("version")
    )


def _join_via_timeline(
    events_df: DataFrame, key_col: str, time_col: str, versions_df: DataFrame
) -> DataFrame:
    changes_df = _build_timeline(versions_df).select(
        col("key").alias(key_col),
        col("at").alias("_at"),
        struct("at", "covering", "version").alias("_change"),
    )
    combined_df = events_df.withColumns(
        {"_at": unix_micros(time_col), "_is_event": lit(True)}
    ).unionByName(changes_df, allowMissingColumns=True)
    as_of_df = with_running_aggregates(
        combined_df,
        [key_col],
        ["_at"],
        _time_slice("_at"),
        {"_last": RunningMeasure(F.max, "_change")},
    )
    return as_of_df.filter("_is_event").select(
        *events_df.columns,
        coalesce("_last.covering", lit(0)).alias("covering"),
        "_last.version"
    )


def _build_timeline(versions_df: DataFrame) -> DataFrame:
    """Return one row per key and interval boundary, with the version count and maximum until the next boundary.

    The boundaries of a key are ranked, so a version covers a range of ranks. As in a segment tree, that
    range is split into a few aligned blocks of 1, 2, 4, ... ranks, and each rank looks up one block per size.
    """
    exclusive_end = coalesce(unix_micros("valid_to") + 1, lit(_OPEN_END_MICROS))
    intervals_df = (
        versions_df.groupBy(
            "key", unix_micros("valid_from").alias("start"), exclusive_end.alias("stop")
        )
        .agg(count("*").alias("copies"), F.max("version").alias("version"))
        .filter(col("start") < col("stop"))
    )
    deltas_df = intervals_df.select(
        "key",
        stack(lit(2), "start", "copies", "stop", -col("copies")).alias("at", "step"),
    )
    boundaries_df = materialize(
        with_running_aggregates(
            deltas_df.groupBy("key", "at").agg(F.sum("step").alias("step")),
            ["key"],
            ["at"],
            _time_slice("at"),
            {
                "covering": RunningMeasure(F.sum, "step"),
                "rank": RunningMeasure(F.sum, lit(1)),
            },
        )
    )
    ranks_df = boundaries_df.select("key", "at", "rank")
    block_max_df = (
        intervals_df.join(ranks_df.toDF("key", "start", "low"), ["key", "start"])
        .join(ranks_df.toDF("key", "stop", "high"), ["key", "stop"])
        .withColumn("level", _explode_levels(col("high") - col("low")))
        .withColumn("block", explode(_covering_blocks(col("low"), col("high"))))
        .groupBy("key", "level", "block")
        .agg(F.max("version").alias("version"))
    )
    return (
        boundaries_df.withColumn("level", _explode_levels(col("rank")))
        .withColumn("block", _block_index(col("rank")))
        .join(block_max_df, ["key", "level", "block"], "left")
        .groupBy("key", "at", "covering")
        .agg(F.max("version").alias("version"))
    )


def _time_slice(micros_col: str) -> Column:
    return floor_div(micros_col, SLICE_SECONDS * MICROS_PER_SECOND)


def _explode_levels(size: Column) -> Column:
    """Generate one row per tree level whose block size, ``2 ** level``, is at most ``size``."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))


def _block_index(rank: Column) -> Column:
    return call_function("shiftright", rank, col("level"))


def _covering_blocks(low: Column, high: Column) -> Column:
    """Return the current level's blocks that lie within ranks ``[low, high)`` while their parent block does not."""
    start_block = _block_index(low - 1) + 1
    end_block = _block_index(high)
    edge_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    return when(start_block < end_block, array_compact(edge_blocks))
