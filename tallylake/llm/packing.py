"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum over the
partition totals then gives every token a global offset, and the second pass splits that token stream into
fixed-size windows. Neither pass shuffles text or token ids, and only the last sequence can be short.
"""

from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from tallylake.llm.characters import lengths_to_offsets
from tallylake.llm.corpus import sanitize_text
from tallylake.llm.tokenizer import ID_BYTES
from tallylake.llm.vocabularies import load_tokenizer, read_tokenizer_definition
from tallylake.llm.workers import Batches, map_batches, slice_batches, iter_strings
from tallylake.sources.scratch import materialize


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Assign documents to sequences, returning one row per document segment in a sequence.

    Each document is terminated with ``end_id``, so a null or empty text yields only that id. Duplicate rows are
    packed separately. A segment holds ``length`` of the document's ``doc_tokens`` ids, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    tokenize = partial(_tokenize, read_tokenizer_definition(tokenizer_path), end_id)
    tokenized_df = materialize(
        map_batches(
            texts_df,
            tokenize,
            "doc_id long, ids binary, doc_tokens long, part int, local long",
        )
    )
    # One small row per partition regardless of corpus size, so the global window and broadcast are cheap.
    totals_df = tokenized_df.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    offsets_df = totals_df.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("base"),
    )
    positioned_df = tokenized_df.join(broadcast(offsets_df), "part").withColumn(
        "first", col("base") + col("local")
    )

    sequence_ids = expr(
        f"sequence(first div {sequence_tokens}, (first + doc_tokens - 1) div {sequence_tokens})"
    )
    sequence_start = col("sequence_id") * sequence_tokens
    global_start = greatest("first", sequence_start)
    length = (
        least(col("first") + col("doc_tokens"), sequence_start + sequence_tokens)
        - global_start
    )
    start = global_start - col("first")
    return positioned_df.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (global_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments_df: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from :func:`pack_documents` into one row per ``sequence_id``.

    Each row has ``ids``, the unpadded token count ``tokens`` and the document ``boundaries``. A short sequence
    is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    boundary = struct("offset", "doc_id", "start", "length").alias("boundary")
    grouped_df = segments_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(
        sequence_tokens - col("tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length.cast("int"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    return grouped_df.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "tokens",
        col("pieces.boundary").alias("boundaries"),
    )


def _tokenize(definition: bytes, end_id: int, batches: Batches) -> Batches:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    tokenizer = load_tokenizer(definition)
    for batch in slice_batches(batches):
        ids = [
            text_ids + end_bytes
            for text_ids in tokenizer.encode(
                map(tokenizer.normalize, iter_strings(batch["text"]))
            )
        ]
        token_counts = [len(token_ids) // ID_BYTES for token_ids in ids]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pa.array(ids, pa.binary()),
                "doc_tokens": token_counts,
                "part": pa.repeat(pa.scalar(partition_id, pa.int32()), len(ids)),
                "local": token_offset + lengths_to_offsets(token_counts)[:-1],
            }
        )
        token_offset += sum(token_counts)
