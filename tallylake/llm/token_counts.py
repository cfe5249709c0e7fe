"""Count tokens per document without materializing its token ids.

A tokenizer splits each pre-token into subword pieces independently of its neighbors. Pieces are therefore
counted once per distinct pre-token in the corpus, and a document's token count is the sum of frequency times
piece count over its pre-tokens.

The join between frequencies and piece counts is split to avoid skew. The most frequent pre-tokens, which would be
hot keys and most of the rows, are broadcast and summed map-side. The rest go through a shuffle join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from tallylake.llm.characters import blocks, lengths_to_offsets
from tallylake.llm.corpus import sanitize_text
from tallylake.llm.tokenizer import ID_BYTES
from tallylake.llm.vocabularies import load_tokenizer, read_tokenizer_definition
from tallylake.llm.workers import (
    Batches,
    map_batches,
    map_column,
    slice_batches,
    iter_strings,
)
from tallylake.sources.scratch import materialize

_BLOCK_CHARACTERS = 2**21
_MAX_BROADCAST_TOKEN_BYTES = 32


def count_tokens(
    documents: DataFrame, tokenizer_path: str, broadcast_pre_tokens: int = 500_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8 length) and ``n_tokens``. Both counts are 0 for null text.

    The tokenizer must be a byte-level BPE in JSON, or a SentencePiece model with byte pieces.
    At most ``broadcast_pre_tokens`` pre-tokens of up to 32 bytes are broadcast. This does not affect the counts.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    vocabulary_df = materialize(count_pieces(documents, tokenizer_path))
    frequent = documents.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(vocabulary_df, broadcast_pre_tokens)
    )
    partial_counts_df = map_batches(
        texts_df,
        partial(_count_frequent_tokens, definition, frequent),
        "doc_id long, n_bytes long, frequent_tokens long, rare array<struct<pre_token string, frequency long>>",
    )
    partial_counts_df = materialize(
        partial_counts_df.withColumn("row", monotonically_increasing_id())
    )
    rare_counts_df = (
        partial_counts_df.select("row", inline("rare"))
        .join(vocabulary_df, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("frequent_tokens") + coalesce("rare_tokens", lit(0))
    return partial_counts_df.join(rare_counts_df, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def count_pieces(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and its number of ``pieces``."""
    definition = read_tokenizer_definition(tokenizer_path)

    def count_occurrences(batches: Batches) -> Batches:
        tokenizer = load_tokenizer(definition)
        texts = (
            tokenizer.normalize(text)
            for batch in batches
            for text in iter_strings(batch["text"])
        )
        for block in blocks(texts, tokenizer.boundary, _BLOCK_CHARACTERS):
            words, _ = tokenizer.words(block)
            yield pa.record_batch(
                {
                    "pre_token": words.dictionary,
                    "times": np.bincount(words.indices.to_numpy()),
                }
            )

    def compute_piece_counts(pre_tokens: pa.Array) -> pa.Array:
        encoded = load_tokenizer(definition).encode_words(pre_tokens.to_pylist())
        return pa.array([len(ids) // ID_BYTES for ids in encoded], pa.int32())

    block_counts_df = map_batches(
        documents.select(sanitize_text().alias("text")),
        count_occurrences,
        "pre_token string, times long",
    )
    vocabulary_df = block_counts_df.groupBy("pre_token").agg(
        F.sum("times").alias("occurrences")
    )
    return vocabulary_df.withColumn(
        "pieces",
        map_column(
            documents.sparkSession, compute_piece_counts, "int", col("pre_token")
        ),
    )


def _collect_most_frequent(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent pre-tokens that are short enough to broadcast.

    Taking whole buckets from a log-frequency histogram avoids sorting the vocabulary.
    """
    eligible_df = vocabulary_df.filter(
        octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    )
    eligible_df = eligible_df.withColumn("level", floor(4 * log2("occurrences")))
    histogram = sorted(eligible_df.groupBy("level").count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    levels = [
        level for (level, _), size in zip(histogram, cumulative_sizes) if size <= limit
    ]
    return (
        eligible_df.filter(col("level").isin(levels))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_frequent_tokens(
    definition: bytes, frequent: Broadcast, batches: Batches
) -> Batches:
    tokenizer = load_tokenizer(definition)
    for batch in slice_batches(batches):
        frequent_tokens = np.zeros(len(batch), np.int64)
        rare_counts = np.zeros(len(batch), np.int64)
        rare_arrays = []
        for block in blocks(
            map(tokenizer.normalize, iter_strings(batch["text"])),
            tokenizer.boundary,
            _BLOCK_CHARACTERS,
        ):
            words, bounds = tokenizer.words(block)
            row_word_keys = (
                np.repeat(block.rows, np.diff(bounds)) << 32 | words.indices.to_numpy()
            )
            distinct_keys, frequencies = np.unique(row_word_keys, return_counts=True)
            rows = distinct_keys >> 32
            word_indices = distinct_keys & 0xFFFFFFFF
            piece_counts = _lookup_piece_counts(words.dictionary, frequent.value)[
                word_indices
            ]
            np.add.at(frequent_tokens, rows, frequencies * piece_counts)
            is_rare = piece_counts == 0
            rare_counts += np.bincount(rows[is_rare], minlength=len(batch))
            columns = [
                words.dictionary.take(word_indices[is_rare]),
                frequencies[is_rare],
            ]
            rare_arrays.append(
                pa.StructArray.from_arrays(columns, ["pre_token", "frequency"])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "frequent_tokens": frequent_tokens,
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(rare_counts), pa.concat_arrays(rare_arrays)
                ),
            }
        )


def _lookup_piece_counts(pre_tokens: pa.Array, frequent: pa.Table) -> np.ndarray:
    """Return the piece count of each pre-token, or 0 if it is not in ``frequent``. The pre-tokens must be distinct."""
    piece_counts = np.zeros(len(pre_tokens), np.int64)
    indices = pc.index_in(frequent["pre_token"], pre_tokens)
    piece_counts[indices.drop_null().to_numpy()] = (
        frequent["pieces"].filter(indices.is_valid()).to_numpy()
    )
    return piece_counts
