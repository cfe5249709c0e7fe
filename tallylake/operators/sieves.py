"""Bloom filters that identify the few rows that need a shuffle, so that all other rows can skip it.

Each filter is stored as a table with a bounded number of 64-bit words, which also bounds its broadcast size.
A filter can return false positives but never false negatives. Possible matches are resolved by an exact
step, so more keys increase the shuffle volume but never affect correctness.

The input is read once to build a filter and again to probe it, and must be identical both times.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tallylake.sources.scratch import materialize

# With three million keys in a filter, the false positive rate is about 2%.
_WORDS = 2**19


def compute_fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """Hash each row's key to a 64-bit ``fingerprint``. Different keys may collide."""
    return rows.select(xxhash64(key).alias("fingerprint"))


class BloomFilter:
    """Probabilistic membership test on ``key``, built from the output of :func:`compute_fingerprints`."""

    def __init__(self, fingerprints_df: DataFrame, key: str):
        self._fingerprint = xxhash64(key)
        self._words = _build_bloom_filters(
            fingerprints_df, col("fingerprint"), [lit(True)]
        )

    def clear(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._where(rows, ~_might_contain(0))

    def suspect(self, rows: DataFrame) -> DataFrame:
        """Return the complement of :meth:`clear`: all true matches, plus all rows of any false positive keys."""
        return self._where(rows, _might_contain(0))

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column that is true for the rows :meth:`suspect` would return."""
        is_possible_match = _might_contain(0).alias(name)
        return _join_filter_words(rows, self._fingerprint, self._words).select(
            *rows.columns, is_possible_match
        )

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        return (
            _join_filter_words(rows, self._fingerprint, self._words)
            .filter(condition)
            .select(rows.columns)
        )


def repeats(rows: DataFrame, key: str) -> BloomFilter:
    """Build a Bloom filter of the duplicate keys. Only fingerprints are shuffled."""
    return BloomFilter(
        compute_fingerprints(rows, key)
        .groupBy("fingerprint")
        .count()
        .filter(col("count") > 1),
        key,
    )


DuplicateFinder = Callable[[DataFrame, str], BloomFilter]


def make_cached_duplicate_finder() -> DuplicateFinder:
    """Return a memoized :func:`repeats` for steps that each read one whole table, cached by key and input files."""
    cache: dict[tuple[str, frozenset[str]], BloomFilter] = {}

    def find_duplicates(rows: DataFrame, key: str) -> BloomFilter:
        input_files = frozenset(rows.inputFiles())
        if not input_files or (key, input_files) not in cache:
            cache[key, input_files] = repeats(rows, key)
        return cache[key, input_files]

    return find_duplicates


def with_label(
    rows: DataFrame, labels_df: DataFrame, key: str, name: str, labels: Sequence[str]
) -> DataFrame:
    """Add the column ``name`` from ``labels_df``, which must have one row for every key in ``rows``.

    Each of the ``labels`` has its own Bloom filter, and all other values share one. Since there are no false
    negatives, a key that matches exactly one filter belongs to it. The column is null for a key that matches
    several filters, or whose value is not in ``labels``.
    """
    fingerprint = xxhash64(key)
    label_conditions = [col(name).eqNullSafe(label) for label in labels]
    words = _build_bloom_filters(
        labels_df,
        fingerprint,
        [*label_conditions, ~reduce(lambda a, b: a | b, label_conditions)],
    )
    matches = [_might_contain(index) for index in range(len(labels) + 1)]
    matched_label = coalesce(
        *(when(is_match, label) for is_match, label in zip(matches, labels))
    )
    is_unambiguous = sum(is_match.cast("int") for is_match in matches) == 1
    return _join_filter_words(rows, fingerprint, words).select(
        *rows.columns, when(is_unambiguous, matched_label).alias(name)
    )


def _build_bloom_filters(
    keys_df: DataFrame, fingerprint: Column, conditions: Sequence[Column]
) -> DataFrame:
    """Build one Bloom filter per condition, as a table with a row per used word and a bitmask column per filter."""
    bitmask_cols = (
        bit_or(when(condition, _bit_mask(fingerprint))).alias(f"_bits_{index}")
        for index, condition in enumerate(conditions)
    )
    return materialize(
        keys_df.groupBy(pmod(fingerprint, lit(_WORDS)).alias("_word")).agg(
            *bitmask_cols
        )
    )


def _join_filter_words(
    rows: DataFrame, fingerprint: Column, words: DataFrame
) -> DataFrame:
    """Broadcast join each row to its word in every filter, and add the bitmask of the row's own key."""
    hashed_df = rows.withColumn("_fingerprint", fingerprint).withColumn(
        "_own_bits", _bit_mask(col("_fingerprint"))
    )
    return hashed_df.join(
        broadcast(words), pmod("_fingerprint", lit(_WORDS)) == col("_word"), "left"
    )


def _might_contain(filter_index: int) -> Column:
    return (
        col(f"_bits_{filter_index}")
        .bitwiseAND(col("_own_bits"))
        .eqNullSafe(col("_own_bits"))
    )


def _bit_mask(fingerprint: Column) -> Column:
    """Build a mask from four bit positions taken from the fingerprint's upper half. The lower half selects the word."""
    positions = (
        shiftright(fingerprint, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48, 56)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
