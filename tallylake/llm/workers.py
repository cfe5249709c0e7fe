"""Helpers for running this library's NumPy and Arrow code in the executors' Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import tallylake
from tallylake.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 2**21
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
) -> Column:
    """Apply a function to a column as an Arrow UDF, one array at a time."""
    _prepare_session(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(apply, return_type)(column)


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches at row boundaries into slices that each hold a few megabytes of a text column."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def iter_strings(texts: Iterable[pa.Scalar]) -> Iterator[str]:
    """Lazily decode the values of an Arrow column to Python strings."""
    return (text.as_py() for text in texts)


def _prepare_session(spark: SparkSession) -> None:
    # Limit the batch size: a worker holds several copies of a batch, which can reach 64 MB by default with full texts.
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * _SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors without installing it there."""
    sc = spark.sparkContext
    package = Path(tallylake.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if sc.applicationId in _shipped_to or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = create_scratch_folder(spark, package.name)
        zip_path = folder / f"{folder.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(str(zip_path))
        _shipped_to.add(sc.applicationId)
