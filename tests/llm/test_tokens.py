"""Tests for tokenization, token counting and packing, checked against the reference tokenizers on full texts."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallylake.llm.packing import pack_documents, assemble_sequences
from tallylake.llm.token_counts import count_tokens, count_pieces
from tallylake.llm.tokenizer import ByteLevelTokenizer, resolve_tokenizer_path
from tallylake.llm.vocabularies import load_tokenizer, read_tokenizer_definition
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    has_same_rows,
)
from tests.support import collect_records

FRAGMENTS = [
    *"ab Z09'.!\n\t\r\x1c\x85\xa0 ᠎é²٣日🙂́",
    "  ",
    "'s",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition(vocabulary):
    return read_tokenizer_definition(vocabulary)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    reference_tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module", params=[1, 7])
def narrow(definition, request):
    """Return a tokenizer with a tiny per-call character limit, so nearly every word is encoded in windows."""
    return ByteLevelTokenizer(definition, call_characters=request.param)


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_reference_tokenizer(definition, ids_of, texts):
    assert list(map(unpacked, load_tokenizer(definition).encode(texts))) == list(
        map(ids_of, texts)
    )


@settings(max_examples=150, deadline=None)
@given(
    runs=st.lists(
        st.tuples(
            st.sampled_from([*FRAGMENTS, *"-=*_", "in", "er", "tion"]),
            st.integers(1, 70),
        )
    )
)
def test_windowed_encoding_matches_reference_tokenizer(narrow, ids_of, runs):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert unpacked(*narrow.encode([text])) == ids_of(text)


@pytest.mark.parametrize("alphabet", [" ", "=", "ACGT", "日本語"])
def test_oversized_pre_token_is_encoded_in_chunks(definition, ids_of, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=70_001))
    tokenizer = load_tokenizer(definition)
    with patch.object(tokenizer, "_merged", wraps=tokenizer._merged) as merge_spy:
        assert unpacked(*tokenizer.encode([text])) == ids_of(text)
    assert (
        0
        < max(sum(map(len, call.args)) for call in merge_spy.call_args_list)
        < len(text.encode()) / 4
    )


def test_sentencepiece_counts_and_packing_match_reference_tokenizer(spark):
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    rows = make_edge_case_rows(400_000)
    encode = SentencePieceProcessor(model_file=model_path).encode
    expected_counts = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert has_same_rows(
        count_tokens(
            make_documents_df(spark, rows), model_path, broadcast_pre_tokens=100
        ),
        expected_counts,
    )
    expected_ids = [
        (doc_id, np.array([*encode(text or ""), 2], "<u4").tobytes())
        for doc_id, text in make_edge_case_rows(50)
    ]
    assert has_same_rows(
        pack_documents(
            make_documents_df(spark, make_edge_case_rows(50)),
            model_path,
            10**6,
            end_id=2,
        ).select("doc_id", "ids"),
        expected_ids,
    )


def test_rejects_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("broadcast", [0, 100, 500_000])
def test_token_counts_are_independent_of_broadcast_size(
    spark, vocabulary, ids_of, broadcast
):
    rows = make_edge_case_rows(400_000 if broadcast == 100 else 500)
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]
    assert has_same_rows(
        count_tokens(make_documents_df(spark, rows), vocabulary, broadcast), expected
    )


def test_count_pieces_returns_one_row_per_distinct_pre_token(spark, vocabulary, ids_of):
    counts_df = count_pieces(
        make_documents_df(spark, [(1, "go go, zxqv go"), (2, "go zxqv"), (3, None)]),
        vocabulary,
    )
    assert has_same_rows(
        counts_df,
        [("go", 2, 1), (" go", 2, 1), (",", 1, 1), (" zxqv", 2, len(ids_of(" zxqv")))],
    )


@pytest.mark.parametrize(("window", "long_words"), [(2048, 250_000), (7, 50), (1, 5)])
def test_packed_pieces_are_contiguous_and_reconstruct_documents(
    spark, vocabulary, ids_of, window, long_words
):
    rows = [
        *make_edge_case_rows(long_words),
        *((100 + seed, generate_text(seed, seed)) for seed in range(30)),
    ]
    pieces = collect_records(
        pack_documents(make_documents_df(spark, rows, 5), vocabulary, window).orderBy(
            "sequence_id", "offset"
        )
    )
    rebuilt_docs, position = [], 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, window)
        assert 0 < piece["length"] == len(piece["ids"]) // 4 <= window - piece["offset"]
        position += piece["length"]
        if piece["start"] == 0:
            rebuilt_docs.append((piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["doc_id"], piece["start"]) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(unpacked(piece["ids"]))
    expected = [
        (doc_id, len(ids) + 1, [*ids, 1])
        for doc_id, ids in ((row[0], ids_of(row[1])) for row in rows)
    ]
    assert sorted(map(repr, rebuilt_docs)) == sorted(map(repr, expected))


def test_packing_shuffles_only_partition_totals(spark, vocabulary):
    plan = get_physical_plan(
        pack_documents(make_documents_df(spark, make_edge_case_rows(5)), vocabulary)
    )
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]


@pytest.mark.parametrize(
    ("words", "tail"), [(8, [467, 467, 1, 9, 9, 9]), (9, [467, 467, 467, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, words, tail
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(5, " go" * words)]), vocabulary, 6
    )
    first, last = collect_records(
        assemble_sequences(pieces_df, 6, pad_id=9).orderBy("sequence_id")
    )
    assert (unpacked(first["ids"]), unpacked(last["ids"])) == ([467] * 6, tail)
    assert last["boundaries"] == [
        {"offset": 0, "doc_id": 5, "start": 6, "length": words - 5}
    ]


def test_empty_input_produces_no_counts_or_sequences(spark, vocabulary):
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()
    assert assemble_sequences(
        pack_documents(make_documents_df(spark, []), vocabulary)
    ).isEmpty()
