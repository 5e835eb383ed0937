"""Round-trip tests for WARC archives. All pages and file corruption are synthetic."""

import hashlib
import struct
from datetime import datetime

import pytest
import zstandard

from sheetlake.llm.warc import ArchiveLayout, read_archives, write_archives
from sheetlake.llm.warc_format import Capture, build_record, parse_record
from tests.llm.corpus import row_multiset, random_text, table, with_clashing_columns

NOON = datetime(2025, 5, 1, 12)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def make_site_pages(n_pages: int) -> list[tuple]:
    menu = random_text(150, "menu")
    return [
        (n, f"http://example.com/{n}", f"<nav>{menu}</nav><p>{random_text(20, n)}</p>")
        for n in range(n_pages)
    ]


def test_files_start_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    rows = make_site_pages(600)
    manifest_df = write_archives(
        make_pages_df(spark, rows).coalesce(1),
        str(tmp_path),
        NOON,
        layout=ArchiveLayout(file_bytes=500_000),
    )
    assert manifest_df.count() == 2 and all(
        file.file_bytes < 0.25 * file.record_bytes for file in manifest_df.collect()
    )

    records = read_archives(spark, str(tmp_path)).collect()
    assert row_multiset(
        (record.page_id, record.url, record.payload.decode()) for record in records
    ) == row_multiset(rows)
    for record in records[::50]:
        content = (tmp_path / record.file).read_bytes()
        magic, size = struct.unpack("<II", content[:8])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = zstandard.get_frame_parameters(content[record.offset :])
        assert (
            magic == 0x184D2A5D
            and frame.dict_id == dictionary.dict_id() != 0
            and frame.has_checksum
        )
        decompressed = (
            zstandard.ZstdDecompressor(dictionary)
            .decompressobj()
            .decompress(content[record.offset :])
        )
        assert (
            decompressed.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and b"WARC-Date: 2025-05-01T12:00:00Z" in decompressed
        )
        assert (
            decompressed.endswith(b"\r\n\r\n" + record.payload + b"\r\n\r\n")
            and len(decompressed) == frame.content_size
        )


def test_round_trips_revisit_records_and_edge_case_pages(spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "a" * 999
    special_chars = "\r\n\r\nWARC/1.1\r\n\x00😀"
    huge = random_text(500_000, 1)
    cases = [
        *[
            (1, at_threshold, 3),
            (3, at_threshold, None),
            (3, at_threshold, None),
            (None, at_threshold, 3),
            (2, at_threshold, 3),
        ],
        *[
            (4, below_threshold, None),
            (5, below_threshold, None),
            (6, None, None),
            (7, "", None),
        ],
        *[(8, special_chars, None), (9, huge, None)],
    ]
    urls = [None, "", "http://example.com/a b\r\nWARC-Type: x"]
    rows = [(page_id, urls[n % 3], html) for n, (page_id, html, _) in enumerate(cases)]
    write_archives(make_pages_df(spark, rows), str(tmp_path), NOON)
    records = read_archives(spark, str(tmp_path)).collect()

    def expected_record(
        page_id: int | None, html: str | None, original_id: int | None
    ) -> tuple:
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        return (
            page_id,
            original_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_payload,
        )

    actual = (
        (
            r.page_id,
            r.refers_to,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.payload,
        )
        for r in records
    )
    assert row_multiset(actual) == row_multiset(
        expected_record(*case) for case in cases
    )
    assert {r.url for r in records} == {
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20x",
    }
    assert {r.refers_to_record for r in records if r.refers_to} <= {
        r.record_id for r in records if r.page_id == 3
    }


def test_reads_only_manifest_files_and_fails_on_truncation(spark, tmp_path):
    name = (
        write_archives(
            make_pages_df(spark, make_site_pages(50)).coalesce(1), str(tmp_path), NOON
        )
        .first()
        .file
    )
    content = (tmp_path / name).read_bytes()
    (tmp_path / "left-by-a-lost-task.warc.zst").write_bytes(content)
    offsets = [
        record.offset for record in read_archives(spark, str(tmp_path)).collect()
    ]
    assert len(offsets) == 50
    for end, expected_error in (
        (len(content) - 9, "ends within the record"),
        (max(offsets), "49 of its 50"),
    ):
        (tmp_path / name).write_bytes(content[:end])
        with pytest.raises(Exception, match=expected_error):
            read_archives(spark, str(tmp_path)).collect()


def test_rejects_payload_digest_or_length_mismatch():
    record = build_record(Capture(1, None), b"payload", "2025-05-01T12:00:00Z")
    for corrupt_payload in (b"paylord", b"pay"):
        with pytest.raises(ValueError):
            parse_record(record.replace(b"payload", corrupt_payload))


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path), NOON).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
