import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tallylake.llm.warc import (
    Extent,
    coalesce_extents,
    index_archives,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.support import generate_text, has_same_rows, table

PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (9, "http://example.com/b", "<p>same</p>"),
    (None, "http://example.com/c", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    # Synthetic URL and body that attempt to inject extra WARC headers and records.
    (
        4,
        "http://example.com/é x\r\nWARC-Type: revisit",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00ü",
    ),
    (-5, "http://example.com/long", generate_text(1, 400_000)),
    *[(6, "http://example.com/twice", "twice")] * 2,
    *(
        (100 + i, f"http://example.com/{i}", generate_text(i % 25, 200))
        for i in range(40)
    ),
]


def make_pages_df(spark, rows=PAGES):
    return table(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


def expected_records(min_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if canonical_id == page_id or len(payload) < min_bytes:
            yield page_id, "response", None, digest, len(payload), payload
        else:
            yield page_id, "revisit", canonical_id, digest, len(payload), None


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my archives"
    return archive_dir, write_archives(
        make_pages_df(spark), str(archive_dir), file_bytes=3000
    )


@pytest.mark.parametrize("min_bytes", [0, 12])
def test_pages_round_trip_as_response_or_revisit_records(spark, tmp_path, min_bytes):
    index_df = write_archives(make_pages_df(spark), str(tmp_path), min_bytes)
    assert has_same_rows(
        read_records(index_df, request_bytes=2000).drop("url"),
        expected_records(min_bytes),
    )


def test_index_offsets_point_to_valid_warc_records(archived):
    archive_dir, index_df = archived
    assert (
        len(list(archive_dir.iterdir()))
        == index_df.select("file").distinct().count()
        > 3
    )
    for entry in index_df.collect():
        compressed_record = (archive_dir / Path(entry.file).name).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        header, _, block = gzip.decompress(compressed_record).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, len(fields), int(fields["Content-Length"]) + 4) == (
            "WARC/1.1",
            len(lines),
            len(block),
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Payload-Digest"]) == (
            entry.url,
            f"sha1:{entry.payload_digest}",
        )
        assert ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")


def test_rebuilt_index_matches_written_index(spark, archived):
    archive_dir, index_df = archived
    assert has_same_rows(
        index_archives(spark, str(archive_dir)), map(tuple, index_df.collect())
    )


def test_read_pages_resolves_revisits_to_response_html(archived):
    _, index_df = archived
    selected_ids = [1, 2, 6, 101, 126]
    pages_df = read_pages(
        index_df.filter(col("page_id").isin(selected_ids)), index_df
    ).drop("url")
    assert has_same_rows(
        pages_df,
        [
            (page_id, html or "")
            for page_id, _, html in PAGES
            if page_id in selected_ids
        ],
    )


def test_coalesces_nearby_extents_within_a_file():
    extents = [
        Extent("a", offset, 10) for offset in (0, 10, 25, 41, 51, 61, 71, 81, 91)
    ] + [Extent("b", 101, 10)]
    requests = coalesce_extents(extents, max_gap_bytes=5, request_bytes=50)
    offsets = [[extent.offset for extent in request] for request in requests]
    assert offsets == [[0, 10, 25], [41, 51, 61, 71, 81], [91], [101]]


def test_corrupt_record_raises_on_read(spark, tmp_path):
    index_df = write_archives(make_pages_df(spark, PAGES[:1]), str(tmp_path))
    (archive,) = tmp_path.iterdir()
    archive.write_bytes(archive.read_bytes()[:-9] + b"123456789")
    with pytest.raises(PythonException, match="CorruptArchive"):
        read_records(index_df).collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    assert read_records(
        write_archives(make_pages_df(spark, []), str(tmp_path))
    ).isEmpty()
    assert not list(tmp_path.iterdir())
