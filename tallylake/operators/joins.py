"""Helpers for joining against a DataFrame with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def aggregate_for_skew_join(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with any given aggregates, keeping the plan eligible for skew join optimization.

    Spark splits a skewed partition only if both join sides come directly from a shuffle, and it omits the shuffle
    for a side that is grouped by exactly the join key. Also grouping by the key's hash preserves that shuffle.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*key_cols))
    grouped_df = (
        hashed_df.groupBy(*key_cols, "_hash").agg(*aggregates)
        if aggregates
        else hashed_df.select(*key_cols, "_hash").distinct()
    )
    return grouped_df.drop("_hash")
