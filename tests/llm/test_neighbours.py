import math

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm.dimension_scan import DimensionScan
from tallylake.llm.neighbours import VectorIndex
from tests.llm.support import has_same_rows, table


def make_embeddings_df(spark, rows):
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )


def clustered(draw, count, dimensions):
    """Generate clustered vectors with widely varying norms, a third of which are identical."""
    vectors = draw.normal(size=(30, dimensions))[
        draw.integers(30, size=count)
    ] + draw.normal(size=(count, dimensions))
    vectors *= draw.lognormal(size=(count, 1)) ** 0.5
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    "make",
    [clustered, lambda draw, count, dimensions: draw.normal(size=(count, dimensions))],
)
def test_recall_is_high_and_scores_are_exact(spark, make):
    vectors = make(np.random.default_rng(1), 6000, 48).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df, block_rows=200)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    result_df = index.search(queries_df, 10).cache()
    scores = np.array(
        [
            (vectors * vectors[query_id].astype(float)).sum(axis=1)
            for query_id in range(0, 6000, 20)
        ]
    )
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true_neighbours = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    result_rows = result_df.orderBy("query_id", "rank").collect()
    assert [row.rank for row in result_rows] == [*range(1, 11)] * 300
    assert result_rows == sorted(
        result_rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    exact_scores = [scores[row.query_id // 20, row.vec_id] for row in result_rows]
    assert [row.score for row in result_rows] == pytest.approx(exact_scores, rel=1e-12)
    recall = np.mean(
        [row.vec_id in true_neighbours[row.query_id // 20] for row in result_rows]
    )
    assert recall >= 0.93
    assert index.measure_recall(queries_df, result_df, 10) == pytest.approx(
        recall, abs=0.02
    )
    assert index.list_sizes.sum() == 6000
    assert index.blocks.filter("size(ids) > 200").isEmpty()


def test_dimension_scan_keeps_near_vectors_and_prunes_distant_ones_early():
    rng = np.random.default_rng(2)
    scan = DimensionScan.create(256, 32, significance=0.002)
    query = rng.normal(size=(1, 256))
    vectors = np.vstack(
        [query + 0.5 * rng.normal(size=(1000, 256)), rng.normal(size=(1000, 256))]
    )
    min_score = (vectors[:1000] @ query.T).min(axis=0)
    rotated_query = scan.rotated(np.array([-1]), query)
    block = scan.rotated(np.arange(2000), vectors)
    assert (
        np.count_nonzero(scan.survivors(rotated_query, min_score, block)[1] < 1000)
        >= 990
    )
    first_block_candidates = scan.survivors(
        rotated_query, min_score, block._replace(columns=block.columns[:1])
    )[1]
    assert np.count_nonzero(first_block_candidates >= 1000) < 50


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 1.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors, 10), *valid_vector_rows]
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)"), 20
    )
    first_query_rows = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (1, 4, 4, -1.0),
    ]
    assert has_same_rows(
        result_df, [*first_query_rows, (4, 1, 3, 3.0), (4, 2, 1, -1.0), (4, 3, 2, -2.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_query_without_candidates_returns_no_neighbours(spark, rows):
    assert (
        VectorIndex.build(make_embeddings_df(spark, rows))
        .search(make_embeddings_df(spark, rows), 5)
        .isEmpty()
    )
