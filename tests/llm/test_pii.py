"""Test PII detection and redaction. All personal data and credentials here are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm.pii import PiiModel, estimate_labeler_accuracies
from tallylake.llm.pii_labelers import find_candidates
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)

FRAGMENTS = [
    *"a@.+- ()\né",
    "1",
    "25",
    "256",
    "007",
    "b.c",
    "1.2.3.4",
    "4111 1111",
    "1111",
    "+66",
    "a@b.c",
]


def is_luhn_valid(digits):
    return (
        sum(
            sum(map(int, str(int(digit) << i % 2)))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    def extract_digits(value):
        return re.sub(r"\D", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (pii_type, match, is_valid)
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (pii_type, *match.span())
        for pii_type, match, is_valid in matches
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(make_documents_df(spark, []))


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_base_spans_match_reference_regexes(texts):
    actual_spans = [
        (row_idx, span.kind.name, span.start, span.end)
        for row_idx, span in find_candidates(pa.array(texts))
        if span.kind.base
    ]
    assert sorted(actual_spans) == sorted(
        (row_idx, *span)
        for row_idx, text in enumerate(texts)
        for span in reference_pii_spans(text)
    )


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "1 ", "a@", "+1", "Ab ", "a1-", "a.", "a-"]
)
def test_scans_long_repetitive_text_in_linear_time(model, run):
    text = run * (100_000 // len(run)) + " é me@example.com (at) 1.2.3.4 x9"
    (spans,) = model.spans(pa.array([text]))
    assert {"me@example.com", "1.2.3.4"} <= {
        text[start:end] for _, start, end, *_ in spans
    }


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.9, 0.8, 0.6])
    labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < true_accuracies, labels, -labels) * (
        rng.random((50_000, 4)) < 0.6
    )
    assert estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True), 0.3
    ) == pytest.approx(true_accuracies, abs=0.015)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (
            "🙂 mail jo.1@mail.example.com\nor +1 (202) 555-0100",
            "🙂 mail [EMAIL]\nor [PHONE]",
        ),
        ("card 4111-1111-1111-1111 from root@10.0.0.1.", "card [CARD] from [EMAIL]."),
        (
            "call 202-555-0100 or jo [at] example [dot] com",
            "call [LOCAL_PHONE] or [SPELLED_EMAIL]",
        ),
        (
            "Dear Maria Exampleton, you live at 12 Made Up Street",
            "Dear [NAME], you live at [ADDRESS]",
        ),
        (
            "iban DE89 3704 0044 0532 0130 00, ssn 123-45-6789",
            "iban [IBAN], ssn [SOCIAL_SECURITY]",
        ),
        (
            'password=hunter22x, token = "0a1b2c3d4e5f6a7b8c9d"',
            'password=[CREDENTIAL], token = "[CREDENTIAL]"',
        ),
        ("national id 1-2345-67890-12-1", "national id [NATIONAL_ID]"),
        (
            "commit 0a1b2c3d4e5f6a7b8c9d, password=xxxxxxxx, 4111 1111 1111 1112, 1.2.3.256",
            None,
        ),
        ("The General Public License was read in New Somewhere", None),
    ],
)
def test_redacts_pii_without_false_positives(spark, model, text, masked):
    assert model.redact(make_documents_df(spark, [(1, text)], 1)).first().text == (
        masked or text
    )


def test_classifier_learns_contexts_not_covered_by_labelers(spark, model):
    training_rows = [
        (
            seed,
            f"{generate_text(seed, 5)} beneficiary is Maria Ex{'abcdefghij'[seed % 10]}",
        )
        for seed in range(200)
    ]
    texts = pa.array(["beneficiary is Zorbo Quenk, as told in Lower Vale"])
    assert model.spans(texts) == [[]]
    assert [
        span[:3]
        for span in PiiModel.fit(make_documents_df(spark, training_rows)).spans(texts)[
            0
        ]
    ] == [("name", 15, 26)]


def test_edge_case_rows_are_unchanged(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    model = PiiModel.fit(docs_df)
    assert has_same_rows(
        model.find(docs_df), [(doc_id, []) for doc_id, _ in make_edge_case_rows(1)]
    )
    assert has_same_rows(model.redact(docs_df), map(tuple, docs_df.collect()))
    assert model.find(make_documents_df(spark, [])).isEmpty()


def test_updates_n_chars_only_for_redacted_texts(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "é jo@example.com"), (2, "clean"), (3, None)]
    ).selectExpr("*", "99L AS n_chars")
    assert has_same_rows(
        model.redact(docs_df).select("text", "n_chars"),
        [("é [EMAIL]", 9), ("clean", 99), (None, 99)],
    )
