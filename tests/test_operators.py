"""Compare each distributed operator with a brute-force implementation on random data with ties and a hot key."""

import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds

from tallylake.operators.baselines import Baseline
from tallylake.operators.clipping import clip_high_outliers
from tallylake.operators.components import connected_components
from tallylake.operators.intervals import join_covering_versions
from tallylake.operators.merge import MergeConflictError, merge_rows, upsert_rows
from tallylake.operators.nearby import RangeMeasure, with_range_aggregates
from tallylake.operators.onward import find_reachable_transfers
from tallylake.operators.ranks import exact_median
from tallylake.operators.running import (
    RunningMeasure,
    with_running_aggregates,
    with_running_aggregates_by_time,
    with_quantile_slices,
)
from tallylake.operators.sessions import with_session_start
from tallylake.operators.versions import get_latest_records, get_earliest_records
from tests.rows import after
from tests.support import assert_rows_close, values


def table(column_names: str, rows: list[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*rows))))
    )


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return ``(id, key, second, value)`` tuples, many of them on slice and window boundaries."""
    rng = random.Random(3)
    seconds = [30 * step + offset for step in range(-40, 80) for offset in (0, 0, 1)]
    return [
        (
            event_id,
            rng.choice("aaaaabbcdef"),
            rng.choice(seconds),
            rng.choice([None, *range(8)]),
        )
        for event_id in range(500)
    ]


def make_events_df(events: list[tuple]) -> DataFrame:
    return table(
        "id key time value",
        [
            (event_id, key, after(second), value)
            for event_id, key, second, value in events
        ],
    )


def values_between(
    events: list[tuple], key: str, first: float, last: float
) -> list[int]:
    return [
        value
        for _, event_key, ts, value in events
        if event_key == key and first <= ts <= last and value is not None
    ]


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_aggregates_cover_full_history(events, strictly_before):
    measures = {
        "sum": RunningMeasure(F.sum, "value"),
        "min": RunningMeasure(F.min, "value"),
        "max": RunningMeasure(F.max, "value"),
    }
    result_df = with_running_aggregates_by_time(
        make_events_df(events),
        ["key"],
        "time",
        measures,
        strictly_before=strictly_before,
    )
    histories = [
        values_between(events, key, -1e9, second - strictly_before)
        for _, key, second, _ in events
    ]
    expected = [
        (sum(history), min(history), max(history)) if history else (None,) * 3
        for history in histories
    ]
    assert [row[1:] for row in values(result_df, "id", *measures)] == expected


def test_running_aggregates_support_no_partition_key_and_ids_beyond_float_precision():
    ids = sorted([-(2**60), *range(-5, 60), *range(2**62, 2**62 + 40)])
    sliced_df = with_quantile_slices(
        table("id", [(row_id,) for row_id in ids]), "id", "slice"
    )
    result_df = with_running_aggregates(
        sliced_df,
        [],
        ["id"],
        "slice",
        {"previous": RunningMeasure(F.max, "id")},
        strictly_before=True,
    )
    assert values(result_df, "id", "previous") == list(zip(ids, [None, *ids]))


@pytest.mark.parametrize(("back", "ahead"), [(0, 0), (90, 0), (30, 60), (900, 1)])
def test_range_sums_and_distinct_counts_use_inclusive_bounds(events, back, ahead):
    measures = {
        "sum": RangeMeasure("value", back, ahead),
        "distinct": RangeMeasure("value", back, ahead, distinct=True),
    }
    result_df = with_range_aggregates(make_events_df(events), ["key"], "time", measures)
    windows = [
        values_between(events, key, second - back, second + ahead)
        for _, key, second, _ in events
    ]
    assert [row[1:] for row in values(result_df, "id", *measures)] == [
        (sum(window), len(set(window))) for window in windows
    ]


def test_session_ends_when_inactivity_gap_is_exceeded(events):
    def find_session_start(key: str, second: int) -> int:
        earlier_times = [
            ts
            for _, event_key, ts, _ in events
            if event_key == key and second - 60 <= ts < second
        ]
        return find_session_start(key, min(earlier_times)) if earlier_times else second

    result_df = with_session_start(make_events_df(events), ["key"], "time", 60, "start")
    assert values(result_df, "id", "start") == [
        (event_id, after(find_session_start(key, ts)))
        for event_id, key, ts, _ in events
    ]


def test_exact_median(events):
    rows = [(key, second / 7) for _, key, second, _ in events] + [
        ("one", 5.0),
        ("two", -1e9),
        ("two", 3.0),
    ]
    expected = {
        key: statistics.median(value for row_key, value in rows if row_key == key)
        for key, _ in rows
    }
    assert_rows_close(
        values(exact_median(table("key value", rows), ["key"], "value", "median")),
        sorted(expected.items()),
    )


@pytest.mark.parametrize("few", [0, 20, 1000], ids=["timeline", "mixed", "packed"])
def test_point_in_time_join_handles_overlaps_gaps_and_inverted_intervals(events, few):
    rng = random.Random(5)
    starts = [
        (rng.choice("aaaaaaabcx"), 30 * rng.randrange(-30, 80)) for _ in range(120)
    ]
    lengths = [None, -30, *[0, 30, 90, 900] * 5]
    intervals = [
        (key, start, None if (n := rng.choice(lengths)) is None else start + n)
        for key, start in starts
    ]
    rows = [
        (key, after(start), None if end is None else after(end), n)
        for n, (key, start, end) in enumerate(intervals)
    ]
    result_df = join_covering_versions(
        make_events_df(events),
        "key",
        "time",
        table("key valid_from valid_to version", rows),
        few,
    )
    matches_per_event = [
        [
            n
            for n, (version_key, start, end) in enumerate(intervals)
            if version_key == key and start <= ts and (end is None or ts <= end)
        ]
        for _, key, ts, _ in events
    ]
    expected = [
        (event_id, len(matches), max(matches, default=None))
        for event_id, matches in enumerate(matches_per_event)
    ]
    assert values(result_df, "id", "covering", "version") == expected


@pytest.mark.parametrize(
    "values_per_task", [0, 100, 10_000], ids=["pass by pass", "mixed", "one sweep"]
)
def test_sigma_clipping_iterates_until_no_high_outliers_remain(values_per_task):
    rng = random.Random(7)
    groups = {
        "heavy tail": [round(rng.lognormvariate(5, 1), 1) for _ in range(300)],
        "ladder": [1.0] * 20 + [10.0**power for power in range(1, 6)],
        "low outlier": [1000.0] * 30 + [1.0],
        "large and close": [1e9 + 0.25] * 30 + [1e9 + 0.5],
        "equal": [0.1] * 25,
        "single": [5.0],
    }
    expected = []
    for key, amounts in sorted(groups.items()):
        inliers, iterations = amounts, 0
        while len(set(inliers)) > 1:
            mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
            remaining = [
                amount for amount in inliers if round((amount - mean) / stddev, 6) <= 3
            ]
            if remaining == inliers:
                break
            inliers, iterations = remaining, iterations + 1
        expected.append(
            (
                key,
                len(amounts),
                len(inliers),
                statistics.mean(inliers),
                max(inliers),
                iterations,
            )
        )
    df = table(
        "key amount",
        [(key, amount) for key, amounts in groups.items() for amount in amounts],
    )
    assert_rows_close(
        values(
            clip_high_outliers(df, "key", "amount", values_per_task=values_per_task)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "few_edges", [0, 10_000], ids=["contraction alone", "remainder in one task"]
)
def test_connected_components_on_chain_star_and_random_graphs(few_edges):
    rng = random.Random(9)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = chain_edges + star_edges + random_edges + [(5000, 5000), (1, 0)]
    expected: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(*(group for group in expected if group & edge))
        expected = [group for group in expected if not group & edge] + [merged]
    actual = defaultdict(list)
    for node, component in values(
        connected_components(table("a b", edges), few_edges), "node", "component"
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())


@pytest.mark.parametrize("few", [0, 1000], ids=["by sweep", "by join"])
def test_reachable_transfers_report_fewest_hops_and_lowest_origin_id(few):
    rng = random.Random(13)
    nodes = [None, *"hhhh", *"abcdefgijklm"]
    max_gap_seconds = 1500
    transfers = [
        (
            transfer_id,
            rng.choice(nodes),
            rng.choice(nodes),
            300 * rng.randrange(24),
            rng.random() < 0.03,
        )
        for transfer_id in range(250)
    ]
    shortest_paths = {
        transfer_id: (0, transfer_id)
        for transfer_id, *_, is_origin in transfers
        if is_origin
    }
    for transfer_id, source, _, second, _ in sorted(
        transfers, key=lambda transfer: transfer[3]
    ):
        candidate_paths = [
            (shortest_paths[previous_id][0] + 1, shortest_paths[previous_id][1])
            for previous_id, _, target, arrival, _ in transfers
            if previous_id in shortest_paths
            and source
            and target == source
            and 0 < second - arrival <= max_gap_seconds
        ]
        if candidate_paths:
            shortest_paths.setdefault(transfer_id, min(candidate_paths))
    rows = [
        (transfer_id, source, target, after(second), is_origin)
        for transfer_id, source, target, second, is_origin in transfers
    ]
    result_df = find_reachable_transfers(
        table("id source target time is_origin", rows), max_gap_seconds, few
    )
    assert values(result_df, "id", "hops", "origin") == sorted(
        (transfer_id, *path) for transfer_id, path in shortest_paths.items()
    )
    assert max(shortest_paths.values())[0] >= 3


def test_latest_and_earliest_records_keep_one_row_per_key_despite_duplicates():
    df = table(
        "key at",
        [("a", 1), ("a", 2), ("a", 2), ("a", None), ("A", 1), (None, 1), (None, 3)],
    )
    assert values(get_latest_records(df, ["key"], "at")) == [
        (None, 3),
        ("A", 1),
        ("a", 2),
    ]
    assert values(get_earliest_records(df, ["key"], "at")) == [
        (None, 1),
        ("A", 1),
        ("a", 1),
    ]


def test_upsert_deduplicates_matched_target_keys_but_merge_does_not():
    target_df = table("key value", [("a", 1), ("a", 2), ("b", 3)])
    source_df = table("key value", [("a", None), ("c", 9)])
    assert values(upsert_rows(target_df, source_df, ["key"])) == [
        ("a", None),
        ("b", 3),
        ("c", 9),
    ]
    assert values(merge_rows(target_df, source_df, ["key"])) == [
        ("a", None),
        ("a", None),
        ("b", 3),
        ("c", 9),
    ]


def test_merge_rejects_duplicate_source_keys():
    with pytest.raises(MergeConflictError, match="2 source rows"):
        merge_rows(
            table("key value", [("a", 1)]),
            table("key value", [("b", 2), ("b", 2)]),
            ["key"],
        )


def test_short_or_constant_baseline_gives_null_score():
    daily_df = table(
        "day value", list(enumerate([0.1, 0.1, 0.1, 9.0, 1.0, 2.0, 3.0, 4.0, 5.01]))
    )
    scored = values(
        Baseline(length=3).score(daily_df, [], "day", "value"),
        "day",
        "deviation_sigma",
        "is_anomalous",
    )
    assert scored[:4] == [(day, None, False) for day in range(4)]
    assert_rows_close(scored[-2:], [(7, 2.0, False), (8, 2.01, True)])


@pytest.mark.parametrize(("back", "ahead"), [(90, 0), (20, 45)])
def test_range_sums_keep_precision_with_large_value_outside_window(spark, back, ahead):
    rng = random.Random(back)
    points = [
        (100, 1e18),
        *((rng.randrange(1300), float(rng.randrange(100))) for _ in range(300)),
    ]
    df = spark.createDataFrame(points, "second int, value double").withColumn(
        "time", timestamp_seconds("second")
    )
    result_df = with_range_aggregates(
        df, [], "time", {"total": RangeMeasure("value", back, ahead)}
    )
    expected = [
        (
            ts,
            sum(value for other_ts, value in points if -back <= other_ts - ts <= ahead),
        )
        for ts, _ in points
    ]
    assert_rows_close(values(result_df, "second", "total"), sorted(expected))
