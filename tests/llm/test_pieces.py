import random
import struct
import tracemalloc
from functools import reduce
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallylake.llm.lattice import find_best_states, load_lattice
from tallylake.llm.pieces import decode, encode
from tallylake.llm.tokenizer import resolve_tokenizer_path
from tallylake.llm.vocabularies import read_tokenizer_definition
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)

# These texts have no word boundaries, so the segmentation at each chunk boundary depends on all preceding chunks.
LONG_UNBROKEN_TEXTS = [
    "b" + "a" * 9001,
    " " * 7003 + "x",
    "=" * 6001 + "-" * 3000,
    "".join(random.Random(1).choices("ab", k=9000)),
    "".join(random.Random(2).choices(["in", "er", "te", "re", "an"], k=5000)),
    "\U0001f9ff" * 5000,
]


@pytest.fixture(scope="module")
def bpe():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """Write a tiny unigram model without byte fallback in SentencePiece's protobuf format and return its path."""

    def serialize_piece(text, score, piece_type=1):
        body = (
            b"\x0a"
            + bytes([len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return b"\x0a" + bytes([len(body) + 2]) + body + b"\x18" + bytes([piece_type])

    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.5,
        "c": -4,
        "ab": -2,
        "ba": -2.0625,
        "ac": -1,
        "▁a": -9,
        "cab": -3.25,
    }
    pieces = serialize_piece("<unk>", 0, piece_type=2) + b"".join(
        serialize_piece(*item) for item in scores.items()
    )
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(pieces + b"\x12\x02\x18\x01")
    return str(path)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text("aeinrst  \n.=-é日🧿▁") | st.text(), max_size=4))
def test_best_path_matches_sentencepiece_encoding(bpe, texts):
    lattice = load_lattice(Path(bpe).read_bytes())
    actual_ids = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in lattice.encode(map(lattice.normalize, texts))
    ]
    assert actual_ids == [lattice._library.encode(text) for text in texts]


@pytest.mark.parametrize(("chunk", "long_words"), [(2048, 3000), (16_384, 250_000)])
def test_chunked_encoding_matches_full_text_encoding_and_round_trips(
    spark, bpe, chunk, long_words
):
    rows = [
        *make_edge_case_rows(long_words),
        *enumerate(LONG_UNBROKEN_TEXTS, 100),
        *[(200, generate_text(5, 4000))] * 2,
        (None, generate_text(6, 4000)),
    ]
    processor = SentencePieceProcessor(model_file=bpe)
    result_df = encode(make_documents_df(spark, rows), bpe, chunk).select(
        "doc_id", "ids", decode(spark, col("ids"), bpe)
    )
    assert has_same_rows(
        result_df,
        [(doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows],
    )


def test_unigram_segmentation_is_optimal_when_prefix_depends_on_suffix(spark, unigram):
    texts = ["ab" * 3000, "ab" * 3000 + "ac", "b" + "ab" * 3000]
    texts += ["cab " * 2000, "a" + "?" * 6000 + "b", " " * 5000, "c?"]
    processor = SentencePieceProcessor(model_file=unigram)
    ids_by_doc = dict(
        encode(make_documents_df(spark, enumerate(texts)), unigram, 2048)
        .select("doc_id", "ids")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        expected = processor.encode(text)
        assert processor.decode(ids_by_doc[doc_id]) == processor.decode(expected)
        assert sum(map(processor.get_score, ids_by_doc[doc_id])) == sum(
            map(processor.get_score, expected)
        )


def test_memory_is_bounded_for_chunks_with_many_entry_states(bpe):
    lattice = load_lattice(Path(bpe).read_bytes())
    chunks = [("▁" * (2100 + i), 16, 2084 + i) for i in range(30)]
    tracemalloc.start()
    try:
        results = lattice.transfer_matrices(chunks)
        assert tracemalloc.get_traced_memory()[1] < 300e6
    finally:
        tracemalloc.stop()
    assert all(len(matrix) > 100 for matrix, _ in results)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_pairwise_reduction_matches_brute_force_best_path(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 5, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states):
        return reduce(
            float.__add__,
            (float(matrix[a, b]) for matrix, a, b in zip(matrices, states, states[1:])),
        )

    assert tuple(find_best_states(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


def test_decode_handles_control_tokens_invalid_utf8_and_null(spark, bpe):
    processor = SentencePieceProcessor(model_file=bpe)
    rows = [
        ([1, *processor.encode("hi"), 2],),
        ([processor.piece_to_id("<0xC3>")],),
        (None,),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode(spark, col("ids"), bpe)
    )
    assert has_same_rows(decoded_df, [("hi",), ("�",), ("",)])


def test_empty_input_returns_no_token_ids(spark, bpe):
    assert encode(make_documents_df(spark, []), bpe).isEmpty()


def test_tokenizer_definition_rejects_model_without_byte_fallback(unigram):
    with pytest.raises(ValueError, match="byte pieces"):
        read_tokenizer_definition(unigram)
