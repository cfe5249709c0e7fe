"""Deduplication to the latest or earliest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return one row per key, with the highest ``order_cols`` values."""
    return _first_row_per_key(df, key_cols, [desc(name) for name in order_cols])


def get_earliest_records(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return one row per key, with the lowest ``order_cols`` values."""
    return _first_row_per_key(
        df, key_cols, [asc_nulls_last(name) for name in order_cols]
    )


def _first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: list[Column]
) -> DataFrame:
    # Spark also applies the rank 1 filter before the shuffle, so a heavily duplicated key
    # shuffles only one row per input task.
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
