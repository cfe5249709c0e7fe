"""Breadth-first search over time-ordered chains of transfers.

Joining every transfer into a node (arrival) with every later transfer out of it (departure) is quadratic at a
high-degree node, so a hop uses a plain join only when every node has few arrivals. Otherwise it uses a sweep
line: each arrival opens a time window, and each departure takes the minimum origin among the open windows.

Departures are partitioned once, by source and time block, and cached. Each hop shuffles only its frontier
to those partitions, and a hot source is distributed across as many tasks as it has blocks.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, stack, unix_micros

from tallylake.functions.clock import MICROS_PER_SECOND, floor_div
from tallylake.operators.joins import aggregate_for_skew_join
from tallylake.operators.running import (
    SLICE_SECONDS,
    RunningMeasure,
    with_running_aggregates,
)
from tallylake.sources.scratch import RollingCheckpoint, cached, materialize

_PARTITION_KEY = ["source", "block"]
# Checkpoint the accumulated hops periodically to keep query plans small on long chains.
_HOPS_PER_MATERIALIZATION = 8


def find_reachable_transfers(
    transfers_df: DataFrame, within_seconds: int, max_join_arrivals: int = 32
) -> DataFrame:
    """Find all transfers reachable from an origin through a chain of any length.

    ``transfers_df`` has a unique ``id``, ``source``, ``target``, ``time`` and ``is_origin``. A transfer follows
    another if it leaves that transfer's target strictly later, by at most ``within_seconds``. The result has
    ``id``, the minimum ``hops`` from any origin, and the smallest ``origin`` id at that distance.
    ``max_join_arrivals`` caps the number of arrivals a departure is joined with; it affects only performance.
    """
    period = within_seconds * MICROS_PER_SECOND
    transfers_df = transfers_df.select(
        "id", "source", "target", unix_micros("time").alias("at"), "is_origin"
    )
    receivers_df = aggregate_for_skew_join(
        transfers_df.select(col("target").alias("source")), ["source"]
    )
    departures = materialize(
        transfers_df.filter("NOT is_origin")
        .drop("is_origin")
        .join(receivers_df, "source", "left_semi")
    )
    frontier_df = materialize(
        transfers_df.filter("is_origin").select(
            "id", "target", "at", col("id").alias("origin")
        )
    )
    visited_df = frontier_df.withColumn("hops", lit(0))
    checkpoint = RollingCheckpoint()
    with cached(_partition_departures(departures, period)) as partitioned_df:
        for hops in count(1):
            arrivals = frontier_df.selectExpr(
                "target AS source", "at", "origin"
            ).dropna(subset="source")
            source_stats_df = arrivals.groupBy("source").agg(
                F.count("*").alias("arrivals"), F.min("at").alias("at")
            )
            max_arrivals, earliest_ts = source_stats_df.agg(
                F.max("arrivals"), F.min("at")
            ).first()
            if not max_arrivals:
                return visited_df.select("id", "hops", "origin")
            next_hops_df = (
                _next_hops_by_join
                if max_arrivals <= max_join_arrivals
                else _next_hops_by_sweep
            )(arrivals, partitioned_df, period)
            frontier_df = materialize(
                next_hops_df.join(
                    visited_df.filter(col("at") > earliest_ts), "id", "left_anti"
                )
            )
            newly_visited_df = frontier_df.withColumn("hops", lit(hops))
            if hops % _HOPS_PER_MATERIALIZATION:
                visited_df = visited_df.unionByName(newly_visited_df)
            else:
                visited_df = checkpoint.advance(
                    visited_df.unionByName, newly_visited_df
                )


def _partition_departures(departures: DataFrame, period: int) -> DataFrame:
    return (
        departures.withColumn("block", floor_div("at", period))
        .repartition(*_PARTITION_KEY)
        .sortWithinPartitions(_PARTITION_KEY)
    )


def _explode_to_time_blocks(arrivals: DataFrame, period: int) -> DataFrame:
    """Replicate each arrival into the two time blocks that its window can overlap."""
    return arrivals.withColumn(
        "block",
        explode(array(*(floor_div("at", period) + offset for offset in (0, 1)))),
    )


def _next_hops_by_join(
    arrivals: DataFrame, departures: DataFrame, period: int
) -> DataFrame:
    """Return the departures within ``period`` after an arrival, each with the minimum origin of those arrivals."""
    joined_df = departures.join(
        _explode_to_time_blocks(arrivals, period).withColumnRenamed("at", "arrived"),
        _PARTITION_KEY,
    )
    return _aggregate_min_origin(
        joined_df.filter(f"at - arrived BETWEEN 1 AND {period}")
    )


def _next_hops_by_sweep(
    arrivals: DataFrame, departures: DataFrame, period: int
) -> DataFrame:
    """Return the same rows as :func:`_next_hops_by_join`, using a sweep line instead of a pairwise join.

    Time is split into blocks of length ``period``, so each window covers a suffix of one block and a prefix of
    the next. The suffix is handled by a running minimum forward in time, and the prefix by a backward one.
    """

    def stack_directions(forward: Column, backward: Column) -> Column:
        return stack(lit(2), lit(1), forward, lit(-1), backward).alias(
            "direction", "edge"
        )

    ts = col("at")
    candidates_df = departures.join(
        aggregate_for_skew_join(
            _explode_to_time_blocks(arrivals, period), _PARTITION_KEY
        ),
        _PARTITION_KEY,
        "left_semi",
    )
    sweep_events_df = arrivals.select(
        "source", "origin", stack_directions(ts + 1, ts + period)
    ).unionByName(
        candidates_df.select("*", stack_directions(ts, ts)), allowMissingColumns=True
    )
    position = col("direction") * col("edge")
    running_min_df = with_running_aggregates(
        sweep_events_df.withColumn("block", floor_div("edge", period)),
        ["source", "block", "direction"],
        [position],
        floor_div(position, SLICE_SECONDS * MICROS_PER_SECOND),
        {"origin": RunningMeasure(F.min, "origin")},
    )
    return _aggregate_min_origin(running_min_df.dropna(subset=["id", "origin"]))


def _aggregate_min_origin(paths_df: DataFrame) -> DataFrame:
    return paths_df.groupBy("id", "target", "at").agg(F.min("origin").alias("origin"))
