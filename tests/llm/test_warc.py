"""Round-trip tests for WARC archives with arbitrary split boundaries. All pages are synthetic."""

import gzip
import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest

from geopanel.llm.warc.members import Archive
from geopanel.llm.warc.reader import read_archives
from geopanel.llm.warc.writer import write_archives
from geopanel.operators import skew
from tests.llm.support import prose, with_clashing_columns
from tests.support import sort_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"


def member(block: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_ranges(data: bytes, split_bytes: int) -> list[bytes]:
    archive = Archive("test.warc.gz", pa.BufferReader(data))
    ranges = pairwise(range(0, len(data) + split_bytes, split_bytes))
    return [
        record.payload
        for start, stop in ranges
        for record in archive.records(start, stop)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 50, 1_000])
def test_reads_each_record_exactly_once_across_splits(split_bytes):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        b"WARC/1.0\r\n\r\n",
        gzip.compress(b"no record"),
        b"last",
    ]
    assert (
        read_in_ranges(
            b"".join(member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [8_191, 100_000])
def test_nested_archive_is_not_parsed_as_records(split_bytes):
    rng = random.Random(4)
    nested_archive = b"".join(member(rng.randbytes(3_000)) for _ in range(70))
    blocks = [b"first", nested_archive, rng.randbytes(90_000), nested_archive[:20_000]]
    assert (
        read_in_ranges(
            b"".join(member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


def test_truncated_member_raises_at_any_position():
    rng = random.Random(5)
    members = [member(rng.randbytes(20_000)) for _ in range(12)]
    for corrupt_index in range(len(members)):
        # Truncate one gzip member to simulate corruption.
        parts = [
            data[:-9] if i == corrupt_index else data for i, data in enumerate(members)
        ]
        with pytest.raises(ValueError, match="test.warc.gz has no whole WARC record"):
            read_in_ranges(b"".join(parts), 15_000)


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_html = f"<p>\r\n\r\n{prose(0, 200_000)}"
    pages = [
        (9, at_threshold, 2),
        (2, at_threshold, None),
        (5, at_threshold, 2),
        (5, at_threshold, 2),
        (None, at_threshold, None),
        (3, below_threshold, None),
        (4, below_threshold, None),
        (6, None, None),
        (7, "", None),
        (-8, long_html, None),
    ]
    urls = {3: None, 4: "http://example.org/\r\nWARC-Type: forged"}
    rows = [
        (key, urls.get(key, "http://example.org/ü"), html) for key, html, _ in pages
    ]
    output_dir = tmp_path / "with space"
    pages_df = with_clashing_columns(table(spark, PAGE_SCHEMA, rows)).coalesce(2)
    assert write_archives(pages_df, str(output_dir)) == len(pages)

    records = read_archives(spark, str(output_dir), split_bytes=100_000).collect()
    records_by_id = {row.headers["warc-record-id"]: row for row in records}
    actual = []
    for row in records:
        original = records_by_id[
            row.headers.get("warc-refers-to", row.headers["warc-record-id"])
        ]
        digest = hashlib.sha256(original.payload).hexdigest()
        assert row.headers["warc-payload-digest"] == f"sha256:{digest}"
        raw_ids = (
            row.headers.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
        )
        page_id, refers_to = (raw_id and int(raw_id) for raw_id in raw_ids)
        assert row.headers["warc-type"] == ("revisit" if refers_to else "response")
        assert not (refers_to and row.payload)
        actual.append((page_id, original.payload.decode(), refers_to))
    assert sort_rows(actual) == sort_rows(
        (key, html or "", first_id) for key, html, first_id in pages
    )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n")
        == decompressed.count(b"\r\nWARC-Type: ")
        == len(pages)
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path / "archives")) == 0
    )
    assert read_archives(spark, str(tmp_path / "archives")).collect() == []
