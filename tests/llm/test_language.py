import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallylake.llm.fitting import balanced_sample, collect_texts
from tallylake.llm.language import LanguageModel
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
    table,
)

# Synthetic languages that share most of their syllables.
SYLLABLES = {
    "aa": "ta ke mi so lu ren dor",
    "bb": "ta ke mi so lü sch ren",
    "cc": "ta ke ni so lu ço dor",
}


def make_labelled_df(spark, rows):
    return table(
        spark, {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}, rows
    )


def generate_labelled_rows(seeds, num_words):
    languages = ["aa"] * 8 + ["bb", "cc"]
    return [
        (
            seed,
            generate_text(seed, num_words, SYLLABLES[languages[seed % 10]]),
            languages[seed % 10],
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (900, None, "aa"),
        (901, "123", "dd"),
        (902, "no language", None),
        (None, "take", "aa"),
    ]
    return LanguageModel.fit(
        make_labelled_df(
            spark, [*generate_labelled_rows(range(400), 80), *edge_case_rows]
        )
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        *generate_labelled_rows(range(1000, 1200), 40),
        *generate_labelled_rows([2009], 250_000),
    ]
    result_df = model.identify(make_labelled_df(spark, rows)).select(
        "doc_id", "language"
    )
    assert has_same_rows(
        result_df, [(doc_id, language) for doc_id, _, language in rows]
    )


def test_confidence_is_calibrated_and_rejection_improves_precision(model):
    labels = np.array(list(SYLLABLES) * 700)
    predictions = model.predict(
        pa.array(
            generate_text(seed, 2, SYLLABLES[language])
            for seed, language in enumerate(labels)
        )
    )
    top_language, scores, language = (
        np.array(column.to_pylist()) for column in predictions.flatten()
    )
    assert scores.mean() == pytest.approx(np.mean(top_language == labels), abs=0.05)
    assert (
        np.mean(top_language == labels)
        < 0.9
        < np.mean((language == labels)[language != "und"])
    )


def test_rejects_unknown_script(model):
    (prediction,) = model.predict(pa.array(["совсем другой язык " * 500])).to_pylist()
    assert (prediction["likeliest"] in SYLLABLES, prediction["language"]) == (
        True,
        "und",
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(50), (50, "12 + 3 = 15 ́")]
    result_df = model.identify(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "likeliest = 'und'", "score = 0", "score <= 1"
    )
    no_letter_flags = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert has_same_rows(
        result_df,
        [
            (doc_id, has_no_letters, has_no_letters, True)
            for doc_id, has_no_letters in no_letter_flags
        ],
    )


def test_model_without_training_data_predicts_undetermined(spark):
    untrained_model = LanguageModel.fit(make_labelled_df(spark, []))
    assert has_same_rows(
        untrained_model.identify(make_documents_df(spark, [(1, "words")])),
        [(1, "und", 0.0, "und")],
    )
    assert untrained_model.identify(make_documents_df(spark, [])).isEmpty()


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    labelled_df = make_labelled_df(
        spark, generate_labelled_rows(range(2000), 20)
    ).select("doc_id", "text", col("lang").alias("label"))
    sample_a, sample_b = (
        collect_texts(
            balanced_sample(labelled_df.repartition(n), col("doc_id"), 300), 15_000
        )
        for n in (2, 7)
    )
    assert sample_a == sample_b
    assert 14_000 < sum(len(text.encode()) for text in sample_a[0]) <= 15_000
    assert sample_a[1].count("aa") == pytest.approx(sample_a[1].count("bb"), rel=0.3)
