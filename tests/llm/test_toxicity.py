"""Tests for the CRF and the toxicity model. All insults are made-up words."""

import random
from itertools import product

import numpy as np
import pytest

from tallylake.llm.crf import TokenSequences, Crf
from tallylake.llm.toxicity import ToxicityModel
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)

INSULTS = ["blurgwit", "snorkface", "wuzzhead", "grox"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def generate_corpus(seeds):
    return [
        (seed, generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 60))
        for seed in seeds
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return ToxicityModel.fit(
        make_documents_df(
            spark, [*generate_corpus(range(300)), (1, None), (None, "grox")]
        ),
        make_labels_df(spark, labels),
    )


def test_forward_backward_matches_brute_force_marginals():
    is_sequence_start = np.array([1, 0, 0, 0, 1, 1, 0, 0], bool)
    crf = Crf(np.random.default_rng(0).normal(size=8), bias=-0.5, coupling=1.7)
    paths = np.array(list(product([0, 1], repeat=8)))
    adjacent_pair_counts = (paths[:, 1:] * paths[:, :-1] * ~is_sequence_start[1:]).sum(
        axis=1
    )
    path_probs = np.exp(
        paths @ (crf.weights + crf.bias) + crf.coupling * adjacent_pair_counts
    )
    path_probs /= path_probs.sum()
    marginals, pairs = crf.forward_backward(
        TokenSequences(is_sequence_start, np.arange(8), np.arange(8))
    )
    assert marginals == pytest.approx(path_probs @ paths)
    assert pairs == pytest.approx(path_probs @ adjacent_pair_counts)


def test_crf_learns_positive_coupling_from_consecutive_tags():
    tags = np.repeat(np.random.default_rng(0).random(400) < 0.3, 5)
    no_features = np.zeros(0, int)
    assert (
        Crf.fit(
            TokenSequences(np.arange(2000) % 50 == 0, no_features, no_features),
            tags,
            features=0,
        ).coupling
        > 3
    )


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    rows = generate_corpus(range(1000, 1100))
    for prediction in model.score(make_documents_df(spark, rows)).collect():
        text = dict(rows)[prediction.doc_id]
        assert (prediction.score >= 0.5) == (prediction.doc_id % 4 == 0)
        flagged_words = " ".join(
            text[span.start : span.end] for span in prediction.spans
        ).split()
        assert flagged_words == [word for word in text.split() if word in INSULTS]


def test_detects_toxic_spans_at_end_of_long_document(spark, model):
    text = "🙂 " + generate_text(7, 250_000) + "GROX snorkface. " * 3
    (prediction,) = model.score(make_documents_df(spark, [(1, text)])).collect()
    assert prediction.score >= 0.5
    assert [text[span.start : span.end] for span in prediction.spans] == [
        "GROX snorkface"
    ] * 3


def test_edge_case_rows_are_non_toxic_and_kept_unchanged(spark, model):
    clean_df = make_documents_df(spark, make_edge_case_rows(500))
    assert has_same_rows(
        model.score(clean_df.filter("nvl(trim(text), '') = ''")).select(
            "score", "spans"
        ),
        [(0.0, [])] * 4,
    )
    assert has_same_rows(
        model.drop_toxic(
            clean_df.union(make_documents_df(spark, generate_corpus([400])))
        ),
        map(tuple, clean_df.collect()),
    )


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_labels_drops_nothing(spark, marks):
    documents_df = make_documents_df(spark, generate_corpus(range(8)))
    fitted_model = ToxicityModel.fit(documents_df, make_labels_df(spark, marks))
    assert fitted_model.drop_toxic(documents_df).count() == 8
    assert fitted_model.score(make_documents_df(spark, [])).isEmpty()
