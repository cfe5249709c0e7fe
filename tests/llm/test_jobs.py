"""Test the built-in jobs and the pipeline against the sample corpus, edge-case rows and empty tables."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from tallylake.llm import jobs, jobs_sql
from tallylake.llm.packing import pack_documents
from tallylake.llm.tokenizer import resolve_tokenizer_path
from tallylake.llm.warc import read_records, write_archives
from tallylake.sources import scratch
from tallylake.sources.scratch import materialize
from tests.llm.support import make_documents_df, make_edge_case_rows, has_same_rows
from tests.support import assert_rows_close, run_concurrently, values

JOBS = [
    jobs.archived_pages,
    jobs.packed_documents,
    jobs.nearest_neighbours,
    jobs.document_token_counts,
    jobs.simhash_components,
    jobs.toxicity_scores,
    jobs.document_languages,
    jobs.sentencepiece_ids,
    jobs.personal_data,
    jobs.exact_duplicates,
    corpus_pipeline.run,
]


def run_all_jobs(spark, data_dir):
    futures = run_concurrently(
        lambda job: job(spark.newSession(), str(data_dir)).toArrow(),
        [(job,) for job in JOBS],
    )
    return lambda job: futures[job,].result()


def index_by_doc_id(arrow_table):
    return {row["doc_id"]: row for row in arrow_table.to_pylist()}


@pytest.fixture(scope="module")
def result(spark, sample):
    return run_all_jobs(spark, sample)


@pytest.fixture(scope="module")
def texts(sample):
    return index_by_doc_id(pq.read_table(f"{sample}/documents.parquet"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_LEVEL_VOCABULARY))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.archived_pages, jobs_sql.ARCHIVED_PAGES),
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES),
    ],
    ids=["archived_pages", "exact_duplicates"],
)
def test_job_matches_reference_sql(result, sample, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(statement))
    assert result(job).column_names == expected.column_names
    assert_rows_close(values(result(job)), values(expected))


def test_token_counts_and_checksums_match_reference_tokenizer(result, texts, library):
    ids_by_doc = {
        doc_id: library.encode(row["text"], add_special_tokens=False).ids
        for doc_id, row in texts.items()
    }
    expected_counts = [
        (doc_id, len(ids), len(ids) > 512) for doc_id, ids in sorted(ids_by_doc.items())
    ]
    assert (
        values(result(jobs.document_token_counts), "doc_id", "n_tokens", "over_limit")
        == expected_counts
    )
    for doc_id, start, length, checksum, *_ in values(result(jobs.packed_documents)):
        assert checksum == zlib.crc32(
            np.array([*ids_by_doc[doc_id], 1], "<u4")[start : start + length]
        )


def test_sentencepiece_round_trips_all_texts(result, texts):
    assert values(result(jobs.sentencepiece_ids), "round_trip") == [True] * len(texts)


def test_language_predictions_are_accurate_on_held_out_documents(result, texts):
    predictions = index_by_doc_id(result(jobs.document_languages))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        row["lang_pred"] == texts[doc_id]["lang"]
        for doc_id, row in predictions.items()
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_held_out_toxic_documents_score_higher_than_clean_documents(result, sample):
    predictions = index_by_doc_id(result(jobs.toxicity_scores))
    labels = index_by_doc_id(pq.read_table(f"{sample}/labels.parquet"))
    held_out = [
        (predictions[doc_id]["score"], row["toxic"])
        for doc_id, row in labels.items()
        if predictions[doc_id]["held_out"]
    ]
    scores, toxic = np.array(held_out).T
    assert np.mean(scores[toxic == 1, None] > scores[toxic == 0]) > 0.9
    assert np.mean((scores >= 0.5) == toxic) > 0.95


def test_job_outputs_match_documented_formats(result, texts):
    assert all(
        re.fullmatch("[0-9a-f]{16}", fingerprint)
        for fingerprint in values(result(jobs.simhash_components), "fingerprint")
    )
    assert values(result(jobs.nearest_neighbours), "rank") == sorted(
        [*range(1, 21)] * 25
    )
    for doc_id, row in index_by_doc_id(result(jobs.personal_data)).items():
        base_spans = re.findall(r"\b(?:email|ip|card|phone):\d+:\d+", row["spans"])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["n_email"] == texts[doc_id]["text"].count("@")


def test_pipeline_packs_non_toxic_deduplicated_redacted_documents(result, library):
    packed = {}
    for doc_id, _, ids in values(result(corpus_pipeline.run), "doc_id", "start", "ids"):
        packed.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    non_toxic_ids = {
        doc_id
        for doc_id, row in index_by_doc_id(result(jobs.toxicity_scores)).items()
        if not row["predicted"]
    }
    components = index_by_doc_id(result(jobs.simhash_components))
    assert (
        {
            doc_id
            for doc_id in non_toxic_ids
            if components[doc_id]["component_id"] == doc_id
        }
        <= packed.keys()
        <= non_toxic_ids
    )
    assert len({components[doc_id]["fingerprint"] for doc_id in packed}) == len(packed)
    corpus = "".join(library.decode(ids[:-1]) for ids in packed.values())
    assert "[EMAIL]" in corpus and "@" not in corpus


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample):
    docs_df = input_df = make_documents_df(spark, make_edge_case_rows(500))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample))
        assert docs_df.dtypes == input_df.dtypes
    expected_ids = [(doc_id,) for doc_id in (0, 4, 4, 5, 6, 7, 8, 9, 10, 11, None, -7)]
    assert has_same_rows(
        corpus_pipeline.pack_sequences(spark, docs_df, sample)
        .filter("start = 0")
        .select("doc_id"),
        expected_ids,
    )


def test_pipeline_cleans_up_intermediate_scratch_data(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda spark: str(tmp_path))
    assert not corpus_pipeline.run(spark, sample).isEmpty()
    assert len(list(tmp_path.glob("rows-*"))) == 1


def test_empty_inputs_return_empty_results(spark, sample, result, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    empty_result = run_all_jobs(spark, tmp_path)
    for job in JOBS:
        assert (empty_result(job).num_rows, empty_result(job).column_names) == (
            0,
            result(job).column_names,
        )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    docs_df = make_documents_df(
        spark, enumerate(f"text {i % 7}" for i in range(30))
    ).select("doc_id", "text")
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_LEVEL_VOCABULARY)
    assert values(pack_documents(flaky_df, tokenizer_path, 8)) == values(
        pack_documents(docs_df, tokenizer_path, 8)
    )
    index_df = write_archives(
        flaky_df.selectExpr("doc_id AS page_id", "text AS url", "text AS html"),
        str(tmp_path),
    )
    assert values(read_records(index_df), "page_id") == list(range(30))
