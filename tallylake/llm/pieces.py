"""Distributed SentencePiece encoding using a max-plus parallel scan, and the corresponding decoding.

A text's encoding is the best path through a lattice, and the piece at any position can depend on text arbitrarily
far away. Long documents are still split at fixed positions into chunks that are processed by separate tasks:

1. Compute each chunk's transfer matrix: the best path weight from each entry state to each exit state.
2. Combine each document's small matrices associatively to resolve the state at every chunk boundary.
3. Backtrace each chunk independently between its entry and exit states.

A single-chunk document has only one state at each end, so it goes straight to step 3 and needs no shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tallylake.llm.characters import lengths_to_offsets
from tallylake.llm.corpus import sanitize_text
from tallylake.llm.lattice import find_best_states, load_lattice
from tallylake.llm.tokenizer import ID_BYTES
from tallylake.llm.workers import (
    Batches,
    map_batches,
    map_column,
    slice_batches,
    iter_strings,
)

# Maximum piece length allowed by the SentencePiece trainer.
_MARGIN_CHARACTERS = 512
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"


def encode(
    documents: DataFrame, model_path: str, chunk_characters: int = 16_384
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the token ``ids`` and ``text_hash`` (the ``xxhash64`` of the text).

    A null or empty text yields no ids. For any chunk size, the ids match SentencePiece's output without BOS and
    EOS tokens, except that ties between equally scored unigram segmentations may be broken differently.
    """
    if chunk_characters < 4 * _MARGIN_CHARACTERS:
        raise ValueError(
            f"chunks must have at least {4 * _MARGIN_CHARACTERS} characters"
        )
    model = Path(model_path).read_bytes()
    key = struct(
        col("doc_id").cast("long"), xxhash64(sanitize_text()).alias("text_hash")
    )
    texts_df = documents.select(key.alias("key"), sanitize_text().alias("text"))
    is_short = length("text") <= chunk_characters
    short_df = map_batches(
        texts_df.filter(is_short),
        partial(_backtrace, model, True),
        f"{_KEY_SCHEMA}, ids array<int>",
    )
    encoded_df = short_df.unionByName(
        _encode_in_chunks(texts_df.filter(~is_short), model, chunk_characters)
    )
    lattice, ids = load_lattice(model), col("ids")
    if not lattice.has_byte_pieces:
        # Collapse consecutive unknown pieces into one, including across chunk boundaries.
        ids = F.filter(
            "ids",
            lambda piece, i: (piece != lattice.unknown)
            | ~piece.eqNullSafe(get("ids", i - 1)),
        )
    return encoded_df.select("key.doc_id", ids.alias("ids"), "key.text_hash")


def decode(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode a column of token ids to text. Null is treated as an empty list, and invalid UTF-8 becomes U+FFFD.

    The result is the normalized text, so a ``▁`` in the original decodes to a space, as in SentencePiece.
    """
    model = Path(model_path).read_bytes()

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        slices = (id_lists.slice(start, 256) for start in range(0, len(id_lists), 256))
        return pa.concat_arrays(
            [load_lattice(model).decode(id_slice) for id_slice in slices]
        )

    return make_valid_utf8(
        map_column(spark, decode_batch, "binary", coalesce(ids, array())).cast("string")
    )


def _encode_in_chunks(
    texts_df: DataFrame, model: bytes, chunk_characters: int
) -> DataFrame:
    chunk_schema = "number int, text string, start int, end int"
    split_df = map_batches(
        texts_df,
        partial(_split_into_chunks, model, chunk_characters),
        f"{_KEY_SCHEMA}, {chunk_schema}",
    )
    # Otherwise the join below would infer this filter for only one of the two branches, preventing shuffle reuse.
    split_df = split_df.filter("key IS NOT NULL AND number IS NOT NULL")
    # Deduplicate so repeated rows are encoded once. The shuffle also spreads a document's chunks across tasks.
    chunks_df = split_df.groupBy("key", "number").agg(
        *(any_value(name).alias(name) for name in ("text", "start", "end")),
        count("*").alias("copies"),
    )
    matrices_df = map_batches(
        chunks_df,
        partial(_compute_transfer_matrices, model),
        f"{_KEY_SCHEMA}, number int, matrix binary, ahead array<long>",
    )
    states_df = matrices_df.groupBy("key").applyInArrow(
        _resolve_chunk_boundaries, f"{_KEY_SCHEMA}, number int, entry long, exit long"
    )
    aligned_text = substring(
        "text", col("start") + col("entry") + 1, expr("end + exit - start - entry")
    )
    aligned_df = chunks_df.join(states_df, ["key", "number"]).select(
        "key", "number", "copies", aligned_text.alias("text")
    )
    chunk_ids_df = map_batches(
        aligned_df,
        partial(_backtrace, model, False),
        f"{_KEY_SCHEMA}, number int, copies long, ids array<int>",
    )
    ids = flatten(sort_array(collect_list(struct("number", "ids")))["ids"])
    merged_df = chunk_ids_df.groupBy("key", "copies").agg(ids.alias("ids"))
    return merged_df.withColumn("copies", explode(sequence(lit(1), "copies"))).select(
        "key", "ids"
    )


def _split_into_chunks(
    model: bytes, chunk_characters: int, batches: Batches
) -> Batches:
    """Normalize each text and split it evenly. A chunk is ``text[start:end]``, with a one-piece margin on each side."""
    lattice = load_lattice(model)

    def iter_chunks(texts: pa.Array) -> Iterator[tuple]:
        for row_index, text in enumerate(map(lattice.normalize, iter_strings(texts))):
            num_chunks = max(math.ceil(len(text) / chunk_characters), 1)
            for chunk_index, (start, end) in enumerate(
                pairwise(len(text) * i // num_chunks for i in range(num_chunks + 1))
            ):
                margin_start = max(start - lattice.longest, 0)
                yield row_index, chunk_index, text[
                    margin_start : end + lattice.longest
                ], start - margin_start, end - margin_start

    for batch in slice_batches(batches):
        chunk_iter = iter_chunks(batch["text"])
        while chunk_batch := list(islice(chunk_iter, 128)):
            row_indices, chunk_indices, texts, starts, ends = zip(*chunk_batch)
            chunk_indices, starts, ends = (
                pa.array(column, pa.int32()) for column in (chunk_indices, starts, ends)
            )
            columns = [
                batch["key"].take(list(row_indices)),
                chunk_indices,
                pa.array(texts),
                starts,
                ends,
            ]
            yield pa.record_batch(columns, ["key", "number", "text", "start", "end"])


def _compute_transfer_matrices(model: bytes, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        chunks = zip(*batch.select(["text", "start", "end"]).to_pydict().values())
        results = load_lattice(model).transfer_matrices(list(chunks))
        yield (
            batch.select(["key", "number"])
            .append_column(
                "matrix", pa.array(matrix.tobytes() for matrix, _ in results)
            )
            .append_column(
                "ahead",
                pa.array(
                    [state.ahead for state in exit_states] for _, exit_states in results
                ),
            )
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Compute how far the best path's pieces extend past the start and end of each chunk of one document."""
    chunks = chunks.sort_by("number")
    buffers = chunks["matrix"].to_pylist()
    ahead_lists = chunks["ahead"].to_pylist()
    matrices = [
        np.frombuffer(buffer).reshape(-1, len(ahead))
        for buffer, ahead in zip(buffers, ahead_lists)
    ]
    exit_offsets = [
        ahead[state]
        for ahead, state in zip(ahead_lists, find_best_states(matrices)[1:])
    ]
    return (
        chunks.select(["key", "number"])
        .append_column("entry", [[0, *exit_offsets[:-1]]])
        .append_column("exit", [exit_offsets])
    )


def _backtrace(model: bytes, normalize: bool, batches: Batches) -> Batches:
    lattice = load_lattice(model)
    for batch in slice_batches(batches):
        texts = iter_strings(batch["text"])
        packed_ids = lattice.encode(
            map(lattice.normalize, texts) if normalize else texts
        )
        offsets = lengths_to_offsets([len(ids) // ID_BYTES for ids in packed_ids])
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), "<i4")
        )
        yield batch.drop_columns("text").append_column("ids", ids)
