"""Upsert and merge operations on DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


class MergeConflictError(ValueError):
    """Raised when multiple source rows share a key, which would make the merge nondeterministic."""


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Replace all target rows that match a source row's key with that row, and insert unmatched source rows."""
    return target_df.join(source_df, list(key_cols), "left_anti").unionByName(
        source_df, allowMissingColumns=True
    )


def merge_rows(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Update every matched target row and insert unmatched source rows, like SQL ``MERGE``.

    Unlike :func:`upsert_rows`, this never reduces the row count of a key. The source is validated eagerly.

    :raises MergeConflictError: if two source rows share a key.
    """
    conflict = source_df.groupBy(*key_cols).count().filter(col("count") > 1).first()
    if conflict:
        raise MergeConflictError(
            f"{conflict['count']} source rows have the key {tuple(conflict[: len(key_cols)])}"
        )
    value_cols = source_df.drop(*key_cols).columns
    change = col("_change")
    joined_df = target_df.join(
        source_df.select(*key_cols, struct(*value_cols).alias("_change")),
        list(key_cols),
        "left",
    )
    updates = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in value_cols
    }
    inserts_df = source_df.join(
        target_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )
    return (
        joined_df.withColumns(updates)
        .drop("_change")
        .unionByName(inserts_df, allowMissingColumns=True)
    )
