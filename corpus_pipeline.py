"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes exact duplicates and near duplicates, redacts PII, then tokenizes and
packs the result. Each stage takes the Spark session, the previous stage's output, and the corpus
directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallylake.llm import jobs
from tallylake.llm.exact_dedup import drop_exact_duplicates
from tallylake.llm.packing import pack_documents
from tallylake.llm.pii import PiiModel
from tallylake.llm.simhash import drop_near_duplicates
from tallylake.llm.tokenizer import resolve_tokenizer_path
from tallylake.sources.scratch import RollingCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop ``docs`` scoring 0.5 or more."""
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by a SimHash Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return PiiModel.fit(docs).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids and their checksum."""
    return pack_documents(
        docs, resolve_tokenizer_path(jobs.BYTE_LEVEL_VOCABULARY)
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet.

    Once a stage's output is written, its scratch tables and the previous checkpoint are deleted.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage, spark, docs, sf_dir)
    return docs
