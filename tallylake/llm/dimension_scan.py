"""The adaptive dimension scan of one block of vectors by one group of queries.

A candidate can enter a query's result only if its inner product reaches the query's floor, which is to say
only if the distance between their directions is within some reach. After a random rotation, the share of a
squared distance that lies in the first ``d`` of ``D`` dimensions has the distribution Beta(d/2, (D-d)/2),
whatever the data. So after each block of columns, the hypothesis that a candidate is within reach is tested
on its partial distance, and the candidate is abandoned if the hypothesis is rejected.

The test is that of Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations" (2023), with exact quantiles in place of their bound.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Covers the rounding of distances between directions in single precision.
_SLACK = 1e-5
# While more than this share of the pairs is left, one matrix product is cheaper than picking them out.
_DENSE_SHARE = 0.03


class Vectors(NamedTuple):
    """``columns`` are the rotated directions of the ``originals``, one contiguous array per block of columns."""

    ids: np.ndarray
    originals: np.ndarray
    columns: list[np.ndarray]


@dataclass(frozen=True)
class DimensionScan:
    """``cuts`` are where blocks of columns end, and ``limits`` the shares beyond which the test rejects there."""

    rotation: np.ndarray
    cuts: np.ndarray
    limits: np.ndarray

    @classmethod
    def create(
        cls, dimensions: int, block_columns: int, significance: float
    ) -> "DimensionScan":
        """``significance`` is the chance that one test abandons a candidate that is only just within reach."""
        basis, triangle = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimensions, dimensions))
        )
        cuts = np.arange(block_columns, dimensions, block_columns)
        limits = [_share_quantile(cut, dimensions, 1 - significance) for cut in cuts]
        return cls(
            basis * np.sign(np.diag(triangle)), cuts, np.array([*limits, 1], np.float32)
        )

    def rotated(self, ids: np.ndarray, originals: np.ndarray) -> Vectors:
        turned = (directions(originals) @ self.rotation).astype(np.float32)
        return Vectors(
            ids,
            originals,
            [
                np.ascontiguousarray(block)
                for block in np.split(turned, self.cuts, axis=1)
            ],
        )

    def stored(
        self, ids: np.ndarray, originals: np.ndarray, columns: np.ndarray
    ) -> Vectors:
        """Vectors from flat arrays, in which one block of columns follows the other."""
        blocks = [
            block.reshape(len(ids), -1)
            for block in np.split(columns, self.cuts * len(ids))
        ]
        return Vectors(ids, originals.reshape(len(ids), -1), blocks)

    def survivors(
        self, queries: Vectors, floors: np.ndarray, block: Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of query and candidate that no test abandons."""
        lengths = np.outer(norms(queries.originals), norms(block.originals))
        reach = (
            np.clip(2 - 2 * floors[:, None] / lengths, -1, 5).astype(np.float32).ravel()
        )
        pairs = np.flatnonzero(queries.ids[:, None] != block.ids)
        partial = np.zeros(len(pairs), np.float32)
        for left, right, limit in zip(queries.columns, block.columns, self.limits):
            if len(pairs) > _DENSE_SHARE * lengths.size:
                squares = (left * left).sum(axis=1)[:, None] + (right * right).sum(
                    axis=1
                )
                partial += (squares - 2 * left @ right.T).ravel()[pairs]
            else:
                gaps = left[pairs // len(right)] - right[pairs % len(right)]
                partial += np.einsum("ij,ij->i", gaps, gaps)
            alive = np.flatnonzero(partial <= limit * reach[pairs] + _SLACK)
            pairs, partial = pairs[alive], partial[alive]
        return np.divmod(pairs, len(block.ids))

    def nearest(
        self, queries: Vectors, floors: np.ndarray, block: Vectors, k: int
    ) -> tuple[np.ndarray, ...]:
        """Query ids, candidate ids and exact scores: for each query, the best ``k`` that reach its floor."""
        rows, columns = _most_promising(
            queries, np.flatnonzero(np.isneginf(floors)), block, k
        )
        scores = inner_products(queries.originals, rows, block.originals, columns)
        # A query without a floor takes one from its k most promising candidates. If there are fewer, that was all.
        floors = np.where(np.isneginf(floors), np.inf, floors)
        np.minimum.at(floors, rows, scores)
        seeds = rows * len(block.ids) + columns
        rows, columns = self.survivors(queries, floors, block)
        rows, columns = np.divmod(
            np.union1d(seeds, rows * len(block.ids) + columns), len(block.ids)
        )
        scores = inner_products(queries.originals, rows, block.originals, columns)
        reaching = scores >= floors[rows]
        return best(
            queries.ids[rows[reaching]],
            block.ids[columns[reaching]],
            scores[reaching],
            k,
        )


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / norms(vectors)[:, None]


def inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """In double precision, and summed alike for every pair, so that equal vectors tie exactly."""
    scores = np.empty(len(rows))
    step = 2**20 // left.shape[1] + 1
    for start in range(0, len(rows), step):
        some = slice(start, start + step)
        scores[some] = np.multiply(
            left[rows[some]], right[columns[some]], dtype=np.float64
        ).sum(axis=1)
    return scores


def best(
    query_ids: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    *more: np.ndarray,
) -> tuple:
    """The same columns, cut to each query's ``k`` greatest scores, with ties going to the smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return tuple(column[order] for column in (query_ids, ids, scores, *more))


def _most_promising(
    queries: Vectors, chosen: np.ndarray, block: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the chosen queries, the ``k`` candidates that look best in the first half of the columns."""
    halves = list(zip(queries.columns, block.columns))[: (len(block.columns) + 1) // 2]
    promise = sum(left[chosen] @ right.T for left, right in halves) * norms(
        block.originals
    )
    promise[queries.ids[chosen, None] == block.ids] = -np.inf
    columns = np.argsort(-promise, axis=1)[:, :k]
    others = np.isfinite(np.take_along_axis(promise, columns, axis=1))
    return np.broadcast_to(chosen[:, None], columns.shape)[others], columns[others]


def _share_quantile(seen: int, dimensions: int, level: float) -> float:
    """A quantile of Beta(seen / 2, (dimensions - seen) / 2), by summing the density of the angle."""
    angles = np.linspace(0, np.pi / 2, 20_001)[1:-1]
    log_density = (seen - 1) * np.log(np.sin(angles)) + (
        dimensions - seen - 1
    ) * np.log(np.cos(angles))
    mass = np.cumsum(np.exp(log_density - log_density.max()))
    return np.sin(angles[np.searchsorted(mass, level * mass[-1])]) ** 2
