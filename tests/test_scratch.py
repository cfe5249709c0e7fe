"""Tests that iterative and chained steps delete scratch tables they no longer need."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallylake.operators.components import connected_components
from tallylake.sources import scratch
from tallylake.sources.scratch import RollingCheckpoint, distil, materialize
from tests.support import SimulatedCrash, values


@pytest.fixture
def tables(tmp_path, monkeypatch):
    """Return a function that lists the test's remaining scratch tables."""
    monkeypatch.setattr(scratch, "_shared_root", lambda spark: str(tmp_path))
    return lambda: list(tmp_path.glob("rows-*"))


def doubled(rows):
    return materialize(rows).selectExpr("2 * id AS id")


def test_rolling_checkpoint_keeps_only_latest_result_and_preserves_input(spark, tables):
    checkpoint = RollingCheckpoint()
    input_df = materialize(spark.range(3))
    result_df = checkpoint.advance(doubled, checkpoint.advance(doubled, input_df))
    assert len(tables()) == 2
    assert (values(input_df, "id"), values(result_df, "id")) == ([0, 1, 2], [0, 4, 8])


def test_outer_step_cleans_up_nested_step_result(spark, tables):
    assert values(distil(distil, doubled, spark.range(2)), "id") == [0, 2]
    assert len(tables()) == 1


def test_failed_step_is_cleaned_up_and_can_be_retried(spark, tables):
    def materialize_then_fail(rows):
        materialize(rows)
        raise SimulatedCrash

    checkpoint = RollingCheckpoint()
    initial_df = checkpoint.advance(spark.range, 2)
    tables_before = tables()
    with pytest.raises(SimulatedCrash):
        checkpoint.advance(materialize_then_fail, initial_df)
    assert tables() == tables_before
    assert values(checkpoint.advance(doubled, initial_df), "id") == [0, 2]


def test_step_does_not_delete_scratch_tables_of_other_threads(spark, tables):
    other_thread_dfs = []

    def materialize_in_other_thread():
        with ThreadPoolExecutor() as pool:
            other_thread_dfs.append(pool.submit(materialize, spark.range(2)).result())
        return spark.range(1)

    distil(materialize_in_other_thread)
    assert values(other_thread_dfs[0], "id") == [0, 1]


def test_graph_contraction_retains_edges_of_only_one_iteration(spark, tables):
    labels_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b"), few_edges=4
    )
    table_columns = [spark.read.parquet(str(path)).columns for path in tables()]
    assert table_columns.count(["a", "b"]) == 1
    assert table_columns.count(["node", "component"]) == len(table_columns) - 1 > 2
    assert len(set(values(labels_df, "component"))) == 1
