"""Approximate nearest neighbours by inner product: inverted lists, each searched by an adaptive dimension scan.

Every vector goes into the list of its nearest centroid. A list is stored as blocks of bounded size, with
the rotated vectors in blocks of columns, so a list that holds a third of the table is simply many blocks.

A search has two waves. The first scans each query's nearest lists and gives it a floor, the score of its
k-th neighbour so far. The second scans its other lists, where that floor abandons most candidates after a
part of their dimensions. How many lists are enough depends on the data, so it is measured: a sample of the
queries is searched by brute force, and as many lists are probed as hold the wanted share of their neighbours.

A table has ``vec_id`` and ``embedding``. A row takes no part if its id is null, or its vector is null, all zero
or has a component that is null or not finite. Shorter vectors are padded with zeros. Every row is a candidate,
repeats too, but not for a query of the same id. Of queries that share an id, the least vector is searched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    row_number,
    struct,
)

from tallylake.llm.dimension_scan import DimensionScan, best, directions, inner_products
from tallylake.llm.fitting import bounded_sample
from tallylake.llm.workers import Batches, map_batches, map_column
from tallylake.sources.scratch import materialize

_QUERIES_PER_TASK = 1024
_QUERIES_PER_GROUP = 256
# The first wave probes lists until they hold this many candidates per neighbour wanted.
_FIRST_WAVE = 40
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    blocks: DataFrame
    scan: DimensionScan
    centroids: np.ndarray
    list_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_values: int = 2**22,
        block_rows: int = 1024,
        block_columns: int = 16,
        significance: float = 0.002,
    ) -> "VectorIndex":
        """Index every row. The centroids are fitted on a sample of at most ``sample_values`` components.

        There are as many lists as the square root of the rows, if the sample has 32 vectors for each.
        """
        vectors = _usable(vectors)
        rows, dimensions = vectors.agg(
            count("*"), coalesce(F.max(F.size("embedding")), lit(1))
        ).first()
        sample = bounded_sample(
            vectors,
            struct("vec_id", "embedding"),
            max(sample_values // dimensions, 1),
            rows,
        )
        sample = directions(
            _matrix(sample.toArrow()["embedding"].combine_chunks(), dimensions)
        )
        centroids = _centroids(sample, max(min(math.isqrt(rows), len(sample) // 32), 1))
        scan = DimensionScan.create(dimensions, block_columns, significance)

        nearest = map_column(
            vectors.sparkSession,
            partial(_nearest_list, centroids),
            "int",
            col("embedding"),
        )
        # Ranges of list and id are even, however uneven the lists are.
        listed = materialize(vectors.withColumn("list_id", nearest)).repartitionByRange(
            "list_id", "vec_id"
        )
        columns = f"list_id int, ids array<long>, originals {dict(vectors.dtypes)['embedding']}, columns array<float>"
        pack = partial(_pack, scan, block_rows)
        blocks = materialize(
            map_batches(listed.sortWithinPartitions("list_id", "vec_id"), pack, columns)
        )
        sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in (
            blocks.groupBy("list_id").agg(F.sum(F.size("ids"))).collect()
        ):
            sizes[list_id] = size
        return cls(blocks, scan, centroids, sizes)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        probes: int | None = None,
    ) -> DataFrame:
        """Each query's ``k`` nearest rows found: ``query_id``, ``rank`` from 1, ``vec_id`` and the exact ``score``.

        Ties go to the smaller id. ``probes`` is the number of lists per query; by default it is measured.
        """
        queries = materialize(_once(queries))
        probes = self.probes_for(queries, k, recall) if probes is None else probes
        tasks = max(math.ceil(queries.count() / _QUERIES_PER_TASK), 1)

        def wave(floored: DataFrame, first: bool) -> DataFrame:
            route = partial(
                _route, self.centroids, self.list_sizes, _FIRST_WAVE * k, probes, first
            )
            columns = f"query_ids array<long>, queries {dict(queries.dtypes)['embedding']}, floors array<double>"
            groups = map_batches(
                floored.repartition(tasks), route, f"list_id int, {columns}"
            )
            return map_batches(
                groups.join(self.blocks, "list_id"),
                partial(_scan, self.scan, k),
                _FOUND,
            )

        near = materialize(
            _ranked(wave(queries.withColumn("floor", lit(-math.inf)), True), k)
        )
        floors = near.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), col("score").alias("floor")
        )
        return _ranked(
            wave(queries.join(floors, "vec_id"), False).unionByName(near.drop("rank")),
            k,
        )

    def probes_for(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> int:
        """The fewest lists per query that hold this share of the true neighbours of a sample of the queries."""
        ids, vectors, truth = self._brute_force(queries, k, sample_queries)
        if not len(truth):
            return 1
        places = np.argsort(
            np.argsort(-directions(vectors) @ self.centroids.T, axis=1), axis=1
        )
        needed = places[
            np.searchsorted(ids, truth["query_id"].to_numpy()),
            truth["list_id"].to_numpy(),
        ]
        return int(np.quantile(needed, recall, method="higher")) + 1

    def measure_recall(
        self, queries: DataFrame, found: DataFrame, k: int, sample_queries: int = 256
    ) -> float:
        """The share of the true neighbours of a sample of the queries that a search has found."""
        ids, _, truth = self._brute_force(queries, k, sample_queries)
        true_pairs = set(
            zip(truth["query_id"].to_pylist(), truth["vec_id"].to_pylist())
        )
        sampled = (
            found.filter(col("query_id").isin(ids.tolist()))
            .select("query_id", "vec_id")
            .collect()
        )
        return (
            len(true_pairs & set(map(tuple, sampled))) / len(true_pairs)
            if true_pairs
            else 1.0
        )

    def _brute_force(
        self, queries: DataFrame, k: int, at_most: int
    ) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        queries = _once(queries)
        sample = (
            bounded_sample(queries, col("vec_id"), at_most, queries.count())
            .toArrow()
            .sort_by("vec_id")
        )
        ids = sample["vec_id"].to_numpy()
        vectors = _matrix(sample["embedding"].combine_chunks(), len(self.scan.rotation))
        compare = partial(_compare_with_all, ids, vectors, k)
        found = map_batches(
            self.blocks.drop("columns"), compare, f"{_FOUND}, list_id long"
        )
        return ids, vectors, _ranked(found, k).toArrow()


def _usable(vectors: DataFrame) -> DataFrame:
    single = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if single else "array<double>")
    finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return vectors.select(col("vec_id").cast("long"), embedding).filter(
        col("vec_id").isNotNull()
        & finite
        & exists("embedding", lambda component: component != 0)
    )


def _once(queries: DataFrame) -> DataFrame:
    return _usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return found.select("query_id", rank, *found.drop("query_id").columns).filter(
        col("rank") <= k
    )


def _matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Vectors as the rows of a matrix, padded with zeros."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > dimensions:
        raise ValueError(
            f"a vector has {lengths.max()} components, but the index has {dimensions}"
        )
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def _centroids(sample: np.ndarray, lists: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means."""
    if not len(sample):
        return np.ones((1, sample.shape[1]))
    centroids = sample[
        np.random.default_rng(0).choice(len(sample), lists, replace=False)
    ]
    for _ in range(steps):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign(centroids, sample), sample)
        centroids = directions(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _assign(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    parts = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate([(part @ centroids.T).argmax(axis=1) for part in parts])


def _nearest_list(centroids: np.ndarray, vectors: pa.Array) -> pa.Array:
    return pa.array(
        _assign(centroids, _matrix(vectors, centroids.shape[1])), pa.int32()
    )


def _pack(scan: DimensionScan, block_rows: int, batches: Batches) -> Batches:
    for batch in batches:
        for list_id, first, size in zip(
            *np.unique(
                batch["list_id"].to_numpy(), return_index=True, return_counts=True
            )
        ):
            for start in range(first, first + size, block_rows):
                rows = batch.slice(start, min(block_rows, first + size - start))
                block = scan.rotated(
                    rows["vec_id"].to_numpy(),
                    _matrix(rows["embedding"], len(scan.rotation)),
                )
                columns = np.concatenate(block.columns, axis=None)
                yield _row(
                    list_id, ids=block.ids, originals=block.originals, columns=columns
                )


def _route(
    centroids: np.ndarray,
    sizes: np.ndarray,
    first_wave: int,
    probes: int,
    first: bool,
    batches: Batches,
) -> Batches:
    """Group the queries by the lists that they probe in one of the waves."""
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        floors = batch["floor"].to_numpy()
        vectors = _matrix(batch["embedding"], centroids.shape[1])
        order = np.argsort(-directions(vectors) @ centroids.T, axis=1)
        near = np.cumsum(sizes[order], axis=1) - sizes[order] < first_wave
        probed = np.zeros(order.shape, bool)
        np.put_along_axis(
            probed,
            order,
            near if first else ~near & (np.arange(len(sizes)) < probes),
            axis=1,
        )
        for list_id in np.flatnonzero(probed.any(axis=0) & (sizes > 0)):
            visitors = np.flatnonzero(probed[:, list_id])
            for group in np.array_split(
                visitors, math.ceil(len(visitors) / _QUERIES_PER_GROUP)
            ):
                yield _row(
                    list_id,
                    query_ids=ids[group],
                    queries=vectors[group],
                    floors=floors[group],
                )


def _scan(scan: DimensionScan, k: int, batches: Batches) -> Batches:
    for query_ids, queries, floors, *block in _arrays(
        batches, "query_ids queries floors ids originals columns"
    ):
        group = scan.rotated(query_ids, queries.reshape(len(query_ids), -1))
        found = scan.nearest(group, floors, scan.stored(*block), k)
        yield pa.record_batch(list(found), ["query_id", "vec_id", "score"])


def _compare_with_all(
    query_ids: np.ndarray, queries: np.ndarray, k: int, batches: Batches
) -> Batches:
    found = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0),
        np.zeros(0, np.int64),
    )
    for batch in batches:
        for list_id, (ids, originals) in zip(
            batch["list_id"].to_pylist(), _arrays([batch], "ids originals")
        ):
            originals = originals.reshape(len(ids), -1)
            own = query_ids[:, None] == ids
            columns = np.argsort(
                np.where(own, np.inf, -queries.astype(float) @ originals.T),
                axis=1,
                kind="stable",
            )
            rows = np.repeat(np.arange(len(query_ids)), min(k, len(ids)))
            columns = columns[:, :k].ravel()
            rows, columns = rows[~own[rows, columns]], columns[~own[rows, columns]]
            scores = inner_products(queries, rows, originals, columns)
            more = (query_ids[rows], ids[columns], scores, np.full(len(rows), list_id))
            *ranked, lists = map(np.concatenate, zip(found, more))
            found = best(*ranked, k, lists)
    yield pa.record_batch(list(found), ["query_id", "vec_id", "score", "list_id"])


def _row(list_id: int, **arrays: np.ndarray) -> pa.RecordBatch:
    lists = {
        name: pa.ListArray.from_arrays([0, array.size], array.ravel())
        for name, array in arrays.items()
    }
    return pa.record_batch({"list_id": pa.array([list_id], pa.int32()), **lists})


def _arrays(batches: Batches, names: str) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.select(names.split()).columns):
            yield [cell.values.to_numpy() for cell in row]
