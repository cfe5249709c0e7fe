"""Shared model training utilities: bounded sampling and a small optimizer."""

from collections.abc import Callable
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

_HASH_BUCKETS = 2**40


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``total_rows`` by hashing ``key``, so the result is independent of partitioning."""
    return _sample_by_hash(df, key, lit(max_rows / max(total_rows, 1)), max_rows)


def balanced_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Like :func:`bounded_sample`, but stratified equally over the low-cardinality ``label`` column."""
    label_counts = df.groupBy("label").count().collect()
    rates = chain.from_iterable(
        (lit(label), lit(max_rows / len(label_counts) / count))
        for label, count in label_counts
    )
    return (
        _sample_by_hash(df, key, create_map(*rates)[col("label")], max_rows)
        if label_counts
        else df.limit(0)
    )


def collect_texts(sample_df: DataFrame, max_bytes: int) -> tuple[list[str], list]:
    """Collect distinct ``text`` and ``label`` pairs from a bounded sample, up to ``max_bytes`` of text.

    The byte budget is split equally among labels. Texts that would use much of a label's budget are considered last.
    """
    text_bytes = octet_length("text")
    distinct_df = sample_df.select("text", "label").distinct()
    distinct_df = distinct_df.withColumn(
        "share", max_bytes / size(collect_set("label").over(Window.partitionBy()))
    )
    window = Window.partitionBy("label").orderBy(
        greatest(text_bytes, col("share") / 64), xxhash64("text")
    )
    capped_df = distinct_df.withColumn("used", F.sum(text_bytes).over(window)).filter(
        col("used") <= col("share")
    )
    table = (
        capped_df.select("text", "label", "used")
        .toArrow()
        .sort_by([("label", "ascending"), ("used", "ascending")])
    )
    return table["text"].to_pylist(), table["label"].to_pylist()


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
) -> np.ndarray:
    """Minimize a smooth convex function with Rprop: each weight's step size grows until its gradient changes sign."""
    weights = initial_weights.astype(float)
    step_sizes = np.full(len(initial_weights), 0.1)
    prev_sign = np.zeros(len(initial_weights))
    for _ in range(num_steps):
        sign = np.sign(gradient_fn(weights))
        sign_changed = sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes
            * np.where(sign_changed, 0.5, np.where(sign * prev_sign > 0, 1.2, 1.0)),
            1.0,
        )
        prev_sign = np.where(sign_changed, 0, sign)
        weights -= prev_sign * step_sizes
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sample_by_hash(
    df: DataFrame, key: Column, rate: Column, max_rows: int
) -> DataFrame:
    # The filter keeps roughly max_rows during the scan, so the exact limit only has to gather about that many.
    scaled_hash = pmod(xxhash64(key), lit(_HASH_BUCKETS)) / _HASH_BUCKETS / rate
    return df.filter(scaled_hash < 1).orderBy(scaled_hash).limit(max_rows)
