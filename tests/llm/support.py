"""Test helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally and that may also appear in their input.
COLLIDING_COLUMN_NAMES = (
    "key row rest run digest ids part local first start offset score found spans label component fingerprint"
    " content payload refers_to file rank query_id list_id floor"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "It's 12,5 °C... isn't it?\n\n  They'LL see  ",
    "a<|endoftext|> b  <|endoftext|><|endoftext|",
    "no break em\u0085next \x1c\x00end",
    "ภาษาไทยไม่เว้นวรรค 日本語のテキスト 🙂🙃 é İß",
    "x" * 5000,
]


def table(
    spark: SparkSession,
    schema: dict[str, pa.DataType],
    rows: Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    """Build a repartitioned DataFrame with extra columns whose names collide with the operators' internal columns."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in COLLIDING_COLUMN_NAMES
        if name not in schema
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows, partitions)


def make_edge_case_rows(long_words: int = 250_000) -> list[tuple]:
    """Return edge-case texts, a long text (over 1M characters by default), null IDs, a duplicate ID and a duplicate row."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, long_words)]))
    return [
        *rows,
        (None, "no id"),
        (None, None),
        (4, "same id, other text"),
        (-7, "twice"),
        (-7, "twice"),
    ]


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ke mi so lu ren dor fa ni go"
) -> str:
    """Generate sentences of random pseudo-words from the given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) + separator
        for separator in separators
    )


def has_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> bool:
    """Return whether the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = (tuple(row.values()) for row in actual_df.toArrow().to_pylist())
    return sorted(map(repr, actual_rows)) == sorted(map(repr, expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
