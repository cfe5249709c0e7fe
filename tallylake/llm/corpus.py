"""Shared helpers for reading, keying and selecting rows of a documents table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from tallylake.operators.versions import get_earliest_records


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64(sanitize_text()).alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def select_rows_by_key(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full document row for each :func:`row_key` in the ``key`` column of ``keys_df``.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept. Duplicates are
    reduced within each task, then the texts are shuffled once, on a key that duplicate texts do not skew.
    """
    # Match the other side's key type exactly so the join needs no cast, which would add a shuffle.
    keyed_df = documents_df.select(
        row_key().cast(keys_df.schema["key"].dataType).alias("key"),
        struct("*").alias("row"),
    )
    deduped_df = get_earliest_records(
        keyed_df.withColumn("rest", to_json(col("row").dropFields("text"))),
        ["key"],
        "rest",
    )
    return deduped_df.join(keys_df, "key", "left_semi").select("row.*")
