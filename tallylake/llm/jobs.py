"""Predefined jobs that each apply one operator to a full table in a corpus directory and return per-row results.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from tallylake.llm import exact_dedup, packing, pieces, simhash, token_counts, warc
from tallylake.llm.corpus import in_fold
from tallylake.llm.language import LanguageModel
from tallylake.llm.neighbours import VectorIndex
from tallylake.llm.pii import PiiModel
from tallylake.llm.pii_labelers import ENTITY_TYPES
from tallylake.llm.tokenizer import resolve_tokenizer_path
from tallylake.llm.toxicity import ToxicityModel
from tallylake.session import apply_defaults
from tallylake.sources.files import SharedPath
from tallylake.sources.scratch import create_scratch_folder

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_VOCABULARY = "piece_bpe_32k.model"

# Spark's minimum file split size per task.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning it if it is too small for the scan to use all cores."""
    path = SharedPath(spark, data_dir) / f"{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = apply_defaults(spark).read.parquet(str(path))
    is_small = (
        path.size() < num_cores * _MIN_SPLIT_BYTES and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if is_small else df


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one fifth of the documents."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~in_fold(5, 0))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels_df)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, with revisit records for duplicate payloads, and read the records back."""
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        output or str(create_scratch_folder(spark, "warc")),
    )
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each chunk."""
    documents_df = read_table(spark, data_dir, "documents")
    return boundary_report(
        packing.pack_documents(
            documents_df, resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY, tokenizer_dir)
        )
    )


def boundary_report(packed_df: DataFrame) -> DataFrame:
    """Return the packed chunks with their token ids replaced by a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by ``query_every``."""
    embeddings_df = apply_defaults(spark).read.parquet(f"{data_dir}/embeddings.parquet")
    return VectorIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % query_every == 0), k
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens of every document and flag those that exceed the context length ``limit``."""
    vocab_path = resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY, tokenizer_dir)
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocab_path
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    components_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and return the offsets of its toxic spans."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and predict the language of all of them."""
    documents_df = read_table(spark, data_dir, "documents")
    predictions_df = LanguageModel.fit(documents_df.filter(~in_fold(4, 2))).identify(
        documents_df
    )
    return predictions_df.select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        col("likeliest").alias("lang_pred"),
        "score",
        (col("language") != col("likeliest")).alias("rejected"),
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check whether decoding reproduces the original text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_VOCABULARY, tokenizer_dir)
    encoded_df = pieces.encode(read_table(spark, data_dir, "documents"), model_path)
    round_trip = xxhash64(pieces.decode(spark, col("ids"), model_path)) == col(
        "text_hash"
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
        "ids",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document. Return counts per base entity type, a digest of the base spans, and all spans."""
    documents_df = read_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = _format_spans(
        F.filter("spans", lambda span: span["base"]), "kind", "start", "end"
    )
    pii_df = PiiModel.fit(documents_df).find(documents_df)
    return pii_df.select(
        "doc_id",
        *(
            count_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.base
        ),
        sha2(base_spans, 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for every document, which row of its exact-duplicate group is kept."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
