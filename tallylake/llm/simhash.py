"""SimHash near-duplicate detection using an inverted index of positional bytes and a count filter.

Two 64-bit fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` positions.
Each distinct fingerprint is indexed by its (position, byte) pairs. Fingerprints in the same posting list are
candidate pairs, which are filtered by their number of shared bytes and then verified by Hamming distance.

Posting lists grow with the corpus, so a long list is first intersected with the lists of later positions,
until it is short or its members already share the minimum number of bytes. A matching pair has at most ``d``
mismatches before its next shared byte, which bounds the positions to probe without losing any match. A list
that is still long is a dense cluster and is compared in tiles. Tasks emit only a spanning forest of the
matching pairs, so the full set of pairs is never shuffled.
"""

import re
from functools import partial, reduce
from itertools import chain, count, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallylake.llm.characters import split_text
from tallylake.llm.corpus import select_rows_by_key, row_key, sanitize_text
from tallylake.llm.workers import Batches, map_batches, map_column, iter_strings
from tallylake.operators.components import connected_components
from tallylake.operators.joins import aggregate_for_skew_join
from tallylake.sources.scratch import distil, materialize

_FINGERPRINT_BYTES = 8
_SEED = 42
_WHITESPACE = re.compile(r"[\x20\x09-\x0D]")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_POSTING_KEY_COLUMNS = ["mask", "bytes"]
_LISTS_PER_BATCH = 2048


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest ``doc_id``
    in the connected component, or null if all of its ids are null. Text with no words has fingerprint 0.
    """
    members_df = distil(_assign_components, documents, shingle_words, max_distance)
    component_ids_df = aggregate_for_skew_join(
        members_df, ["component"], F.min("key.doc_id").alias("component_id")
    )
    return members_df.join(component_ids_df, "component").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row per connected component, choosing the smallest ``doc_id`` with nulls last."""
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    members_df = _assign_components(documents, shingle_words, max_distance)
    return select_rows_by_key(
        documents,
        members_df.groupBy("component").agg(min_key.alias("key")).select("key"),
    )


def compute_fingerprint(text: str, shingle_words: int) -> int:
    """Return the SimHash of the text as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Only ASCII letters are lowercased.
    """
    words = chain.from_iterable(
        part.encode().lower().split() for _, part in split_text(text, _WHITESPACE)
    )
    first_shingle = list(islice(words, shingle_words))
    shifted = (
        islice(stream, shift, None)
        for shift, stream in enumerate(
            tee(chain(first_shingle, words), len(first_shingle))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    byte_counts = [
        np.bincount(column, minlength=256)
        for column in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ]
    majority_bits = 2 * (np.array(byte_counts) @ _BYTE_TO_BITS) > len(hashes)
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little").tobytes(), "little", signed=True
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_list_size: int = 64,
    tile_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``max_distance``.

    The fingerprints must be distinct. ``max_list_size`` and ``tile_size`` bound the work of comparing one list
    and do not affect the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    short_df, long_df = _build_posting_lists(fingerprints, max_distance, max_list_size)
    # Hash each long list into buckets. Each pair of buckets forms a tile, so any two members share a tile.
    num_buckets = ceil(col("count") / tile_size)
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    other_bucket = col("other")
    tiled_df = long_df.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
    tiled_df = tiled_df.select(
        *_POSTING_KEY_COLUMNS,
        "fingerprint",
        (
            least(bucket, other_bucket) * num_buckets + greatest(bucket, other_bucket)
        ).alias("tile"),
    )
    tiles = tiled_df.unionByName(short_df.withColumn("tile", lit(0))).groupBy(
        *_POSTING_KEY_COLUMNS, "tile"
    )
    posting_lists_df = (
        tiles.agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )
    return map_batches(
        posting_lists_df, partial(_link_posting_lists, max_distance), "a long, b long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in iter_strings(texts)],
            pa.int64(),
        )

    fingerprint_col = map_column(
        documents.sparkSession, compute_fingerprints, "long", sanitize_text()
    )
    fingerprints_df = materialize(
        documents.select(row_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    edges_df = distil(
        lambda: build_similarity_edges(
            materialize(fingerprints_df.select("fingerprint").distinct()), max_distance
        )
    )
    labeled_df = fingerprints_df.join(
        connected_components(edges_df).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return labeled_df.withColumn("component", coalesce("component", "fingerprint"))


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the postings of the short lists, and the postings of the lists that remain long with their ``count``.

    A posting list is keyed by a ``mask`` and the ``bytes`` that its members share under that mask.
    """
    num_fingerprints = fingerprints.count()
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    short_dfs = []
    long_df = fingerprints.select(
        "fingerprint", expr("0L AS mask"), lit(-1).alias("position")
    )
    for shared_bytes in range(1, min_shared_bytes + 1):
        next_positions = sequence(
            col("position") + 1, lit(shared_bytes - 1 + max_distance)
        )
        long_df = (
            long_df.select(
                "fingerprint", "mask", explode(next_positions).alias("position")
            )
            .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", expr("fingerprint & mask"))
        )
        # While the average list is still too long, skip the count and intersect all lists further.
        if (
            shared_bytes < min_shared_bytes
            and num_fingerprints > max_list_size * 256**shared_bytes
        ):
            continue
        long_keys_df = materialize(
            long_df.groupBy(_POSTING_KEY_COLUMNS)
            .count()
            .filter(col("count") > max_list_size)
        )
        if long_keys_df.isEmpty():
            short_dfs.append(long_df.select(*_POSTING_KEY_COLUMNS, "fingerprint"))
            long_df = long_df.limit(0).join(long_keys_df, _POSTING_KEY_COLUMNS)
            break
        short_dfs.append(
            long_df.join(long_keys_df, _POSTING_KEY_COLUMNS, "left_anti").select(
                *_POSTING_KEY_COLUMNS, "fingerprint"
            )
        )
        long_df = materialize(long_df.join(long_keys_df, _POSTING_KEY_COLUMNS))
    return reduce(DataFrame.union, short_dfs), long_df


def _link_posting_lists(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _LISTS_PER_BATCH):
            yield _spanning_forest(
                batch["members"].slice(start, _LISTS_PER_BATCH), max_distance
            )


def _spanning_forest(posting_lists: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    members = posting_lists.flatten().to_numpy()
    list_ids = posting_lists.value_parent_indices().to_numpy()
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(members))
    for offset in count(1):
        left = left[left + offset < len(members)]
        left = left[list_ids[left] == list_ids[left + offset]]
        if not len(left):
            break
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        roots = _union_components(
            roots, node_ids[verified], node_ids[verified + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
