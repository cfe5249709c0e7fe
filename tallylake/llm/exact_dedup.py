"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition produces a sorted run of text digests, each with its smallest id and its count. Runs are
then merged along a binomial tree: step ``s`` merges those whose numbers differ only in bit ``s``. One shuffle
round covers several steps at once, making it a multiway merge.

To guard against hash collisions, two entries with equal digests are merged only if their text lengths and an
independent checksum also match. This applies at every level, and the smaller id is kept.

The merge shuffles no text. Each merged run is partitioned across all tasks by digest, so the root of the tree
is as parallel as its leaves, and a heavily duplicated text enters each merge only once per run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from tallylake.llm.corpus import select_rows_by_key, row_key, sanitize_text
from tallylake.sources.scratch import materialize

# Matches runs of ASCII whitespace, except a single space, which needs no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_DEDUP_KEY_COLUMNS = ["digest", "length", "checksum"]


def exact_duplicates(documents_df: DataFrame, steps_per_round: int = 4) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Exactly one row per group is kept: the one with the smallest id. Null ids sort last, and identical rows
    count as duplicates of each other. Each round merges ``2 ** steps_per_round`` runs into one.
    """
    digests_df = _compute_digests(documents_df)
    return digests_df.join(
        _merge_tree(digests_df, steps_per_round), _DEDUP_KEY_COLUMNS
    ).select(
        col("member.key.doc_id"),
        col("keeper.key.doc_id").alias("keep_id"),
        "group_size",
        (col("member.row") == col("keeper.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents_df: DataFrame, steps_per_round: int = 4
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` marks as kept, with all their columns."""
    return select_rows_by_key(
        documents_df,
        _merge_tree(_compute_digests(documents_df), steps_per_round).select(
            "keeper.key"
        ),
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _compute_digests(documents_df: DataFrame) -> DataFrame:
    """Hash each text once. Materializing the result also keeps run and row numbers stable across task retries."""
    texts_df = documents_df.select(
        row_key().alias("key"),
        regexp_replace(sanitize_text(), _WHITESPACE_PATTERN, " ").alias("text"),
    )
    has_null_id = col("key.doc_id").isNull().alias("unnamed")
    return materialize(
        texts_df.select(
            spark_partition_id().alias("run"),
            _digest(col("text")).alias("digest"),
            octet_length("text").alias("length"),
            xxhash64("text").alias("checksum"),
            struct(
                has_null_id, "key", monotonically_increasing_id().alias("row")
            ).alias("member"),
        )
    )


def _merge_tree(digests_df: DataFrame, steps_per_round: int) -> DataFrame:
    """Merge all runs into one, with a row per distinct text holding its ``keeper`` and ``group_size``."""
    max_run_id = digests_df.agg(F.max("run")).first()[0] or 1
    runs_df = digests_df.select(
        "run",
        *_DEDUP_KEY_COLUMNS,
        col("member").alias("keeper"),
        lit(1).alias("group_size")
    )
    for _ in range(0, max_run_id.bit_length(), steps_per_round):
        # Spark uses sort-based aggregation for min over a struct: each task sorts and pre-aggregates its part of
        # a run, the parts are shuffled, and the reducer merges them in digest order, holding one entry at a time.
        runs_df = runs_df.groupBy(
            shiftright("run", steps_per_round).alias("run"), *_DEDUP_KEY_COLUMNS
        ).agg(F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
    return runs_df
