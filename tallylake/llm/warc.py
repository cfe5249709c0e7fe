"""Indexed reading and writing of web archive (WARC) files.

Writing pages returns an index with the ``file``, ``offset``, ``length``, ``url`` and ``payload_digest`` of every
record. The index is an ordinary table, so records can be selected without opening any archive. Reading sorts
the selected entries and coalesces nearby ones into a single range request, so a dense selection reads its
files sequentially and a sparse one skips the gaps.

Tasks access the archives through PyArrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, sha2, struct, unhex, when

from tallylake.llm.corpus import sanitize_text
from tallylake.llm.warc_format import Record, iter_gzip_members, parse, serialize
from tallylake.llm.workers import Batches, map_batches, slice_batches, iter_strings
from tallylake.sources.files import SharedPath
from tallylake.sources.scratch import materialize

_PAGE_COLUMNS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
_PAGE_TYPES = [
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.int64(),
]
INDEX_COLUMNS = f"file string, offset long, length long, {_PAGE_COLUMNS}"
_INDEX_SCHEMA = pa.schema(
    zip(
        ("file", "offset", "length", *Record._fields),
        [pa.string(), *[pa.int64()] * 2, *_PAGE_TYPES],
    )
)
RECORD_COLUMNS = f"{_PAGE_COLUMNS}, payload binary"
_RECORD_SCHEMA = pa.schema(zip(Record._fields, [*_PAGE_TYPES, pa.binary()]))


class Extent(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    compression: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new WARC files, and return their index.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID is a response and the rest are revisits.
    Null IDs sort lowest, and rows tied for the largest ID are all responses. A missing URL is written as
    ``about:blank``; whitespace, control characters and non-ASCII characters in a URL are percent-encoded.

    A file is renamed to its final name only once complete, and the index lists only files from committed tasks.
    A lost executor can therefore leave an orphan file, but no missing or duplicate entries. Save the returned index.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    # Materialize so Spark knows the size: with few duplicates it can broadcast them and avoid shuffling the pages.
    duplicates = materialize(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    refers_to = when(
        ~col("original").eqNullSafe(col("page_id")), col("original")
    ).alias("refers_to")
    records = payloads.join(duplicates, "content", "left").select(
        "page_id", "url", "payload", refers_to
    )
    target = SharedPath(pages.sparkSession, folder)
    target.make_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, target.qualified(), date, file_bytes, compression)
    return materialize(map_batches(records, write, INDEX_COLUMNS))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index for the existing ``.warc.gz`` files in a folder, including records of every type."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )
    return map_batches(files, _scan, INDEX_COLUMNS)


def read_records(
    index: DataFrame, max_gap_bytes: int = 2**18, request_bytes: int = 2**22
) -> DataFrame:
    """Read the record for each index entry as stored in its archive. A corrupt record fails the job.

    Entries are partitioned by file and by byte range of size ``request_bytes``, so a large file is read in
    parallel. Entries in the same range that are at most ``max_gap_bytes`` apart share a request.
    """
    extents = index.select(*Extent._fields).repartition(
        "file", expr(f"offset div {request_bytes}")
    )
    read = partial(_read, max_gap_bytes, request_bytes)
    return map_batches(
        extents.sortWithinPartitions("file", "offset"), read, RECORD_COLUMNS
    )


def read_pages(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each entry, resolving revisits to their response in ``index``."""
    source_key = struct(
        coalesce("refers_to", "page_id").alias("page_id"), "payload_digest"
    ).alias("source")
    pages = entries.select("page_id", "url", source_key)
    responses = index.filter(col("record_type") == "response").select(
        *Extent._fields, source_key
    )
    extents = responses.dropDuplicates(["source"]).join(
        pages.select("source").distinct(), "source", "left_semi"
    )
    bodies = read_records(extents).select(
        source_key, sanitize_text("payload").alias("html")
    )
    return pages.join(bodies, "source", "left").select("page_id", "url", "html")


def coalesce_extents(
    extents: Iterable[Extent], max_gap_bytes: int, request_bytes: int
) -> Iterator[list[Extent]]:
    """Split sorted extents into groups that can each be fetched with a single range request."""
    request: list[Extent] = []
    for extent in extents:
        if request and (
            extent.file != request[0].file
            or extent.offset - request[-1].end > max_gap_bytes
            or extent.offset - request[0].offset >= request_bytes
        ):
            yield request
            request = []
        request.append(extent)
    if request:
        yield request


def _write_partition(
    folder: str, date: str, file_bytes: int, compression: int, batches: Batches
) -> Batches:
    def write_records() -> Iterator[tuple]:
        records = (
            Record.of_page(*row)
            for row in _iter_rows(slice_batches(batches, "payload"))
        )
        for first_record in records:
            file = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            fs, path = _resolve_file(file)
            offset = 0
            with fs.open_output_stream(
                f"{path}.open", compression=None, buffer_size=2**20
            ) as archive:
                for record in chain([first_record], records):
                    length = archive.write(serialize(record, date, compression))
                    yield file, offset, length, *record[:-1]
                    offset += length
                    if offset >= file_bytes:
                        break
            fs.move(f"{path}.open", path)

    return _to_batches(write_records(), _INDEX_SCHEMA)


def _scan(batches: Batches) -> Batches:
    def iter_index_entries(file: str) -> Iterator[tuple]:
        fs, path = _resolve_file(file)
        offset = 0
        with fs.open_input_stream(path, compression=None, buffer_size=2**22) as archive:
            for member in iter_gzip_members(archive):
                yield file, offset, len(member), *parse(member)[:-1]
                offset += len(member)

    for batch in batches:
        for uri in iter_strings(batch["path"]):
            yield from _to_batches(iter_index_entries(uri), _INDEX_SCHEMA)


def _read(max_gap_bytes: int, request_bytes: int, batches: Batches) -> Batches:
    for request in coalesce_extents(
        map(Extent._make, _iter_rows(batches)), max_gap_bytes, request_bytes
    ):
        fs, path = _resolve_file(request[0].file)
        base = request[0].offset
        with fs.open_input_file(path) as archive:
            content = archive.read_at(request[-1].end - base, base)
        yield from _to_batches(
            (
                parse(content[extent.offset - base : extent.end - base])
                for extent in request
            ),
            _RECORD_SCHEMA,
        )


def _resolve_file(file: str) -> tuple[FileSystem, str]:
    folder, _, name = file.rpartition("/")
    fs, path = _get_filesystem(folder)
    return fs, f"{path}/{name}"


@lru_cache(maxsize=16)
def _get_filesystem(folder: str) -> tuple[FileSystem, str]:
    # Hadoop does not escape the paths in its local URIs.
    return FileSystem.from_uri(
        "/" + folder[5:].lstrip("/") if folder.startswith("file:") else folder
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, 1024)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
