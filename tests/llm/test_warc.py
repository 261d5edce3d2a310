"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import struct
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from smeltery.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

PAGES = "page_id bigint, url string, html string"
CAPTURED = datetime(2026, 1, 1)


def make_warc_record(
    block: bytes = b"hello", version: str = "WARC/1.0", **overrides: object
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:test:1>",
        "WARC_Date": "2026-01-01T00:00:00Z",
        "WARC_Block_Digest": f"sha1:{digest}",
        "Content_Length": len(block),
    } | overrides
    header_lines = [
        f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value
    ]
    return "\r\n".join([version, *header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_round_trip_deduplicates_payloads(spark, rng, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        (n, f"https://site.test/{n}", f"<p>{random_text(rng, 60)}</p>")
        for n in range(100, 400)
    ]
    pages += [
        (n, "https://site.test/", html)
        for n, html in [
            (7, large_html),
            (3, large_html),
            (3, large_html),
            (None, large_html),
        ]
    ]
    pages += [
        (8, None, small_html),
        (9, "a b\r\nWARC-Type: x", small_html),
        (10, "", None),
        (11, "u:", ""),
    ]
    pages += [
        (12, "u:", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (13, "u:", "y" * 10**6 + random_text(rng, 100_000)),
    ]
    output_dir = tmp_path / "crawl 100%"
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, pages), "digest", "id", "original"
    )
    assert write_warc(pages_df, str(output_dir), CAPTURED) == len(pages)
    assert {file.read_bytes()[:4] for file in output_dir.glob("*.warc.zst")} == {
        b"\x5d\x2a\x4d\x18"
    }

    records_df = read_warc(spark, str(output_dir))
    id_exprs = ["int(fields['page-id'])", "int(fields['refers-to-page-id'])"]
    revisits_df = records_df.where("record_type = 'revisit'").selectExpr(
        *id_exprs, "payload_bytes", "payload"
    )
    assert_rows_equal(revisits_df, [(7, 3, 100, None), (None, 3, 100, None)])
    resolved_df = resolve_revisits(records_df).selectExpr(
        id_exprs[0], "http_status", "payload"
    )
    assert_rows_equal(
        resolved_df, [(n, 200, (html or "").encode()) for n, _, html in pages]
    )
    uris_df = records_df.where(f"{id_exprs[0]} IN (8, 9)").select("target_uri")
    assert_rows_equal(uris_df, [("about:blank",), ("a%20b%0D%0AWARC-Type:%20x",)])
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir), CAPTURED)


@pytest.mark.parametrize("pages", [[], [(1, "u:", "too little for a dictionary")]])
def test_round_trip_of_empty_and_single_row_tables(spark, tmp_path, pages):
    assert write_warc(create_df(spark, PAGES, pages), str(tmp_path), CAPTURED) == len(
        pages
    )
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("payload"),
        [(html.encode(),) for *_, html in pages],
    )


def test_reports_corrupt_records_with_byte_offsets(spark, rng, tmp_path):
    dictionary = zstandard.train_dictionary(
        2_000, [make_warc_record(random_text(rng, 9).encode()) for _ in range(200)]
    )
    compress = zstandard.ZstdCompressor(
        3, dictionary, write_checksum=True, write_content_size=False
    ).compress
    frames = [
        (struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes(), None),
        (compress(make_warc_record(Folded="one\r\n two")), "hello"),
        (struct.pack("<II", 0x184D2A50, 3) + b"ext", None),
        (compress(make_warc_record(version="WARC/9.9")), "WARC header"),
        (compress(make_warc_record(WARC_Date=None)), "lacks warc-date"),
        (compress(make_warc_record(Content_Length=4)), "Content-Length"),
        (compress(make_warc_record(Content_Length="five")), "Content-Length"),
        (compress(make_warc_record() + make_warc_record()), "one record"),
        (
            compress(make_warc_record(WARC_Block_Digest="sha256:00")),
            "warc-block-digest",
        ),
        (compress(make_warc_record())[:-4] + bytes(4), "checksum"),
        (compress(make_warc_record(bytes(10**6))), "longer than"),
        (compress(make_warc_record(b"still read")), "still read"),
        (compress(make_warc_record())[:-7], "ends inside"),
    ]
    expected, content = [], b""
    for frame, expected_text in frames:
        expected += [(len(content), expected_text)] if expected_text else []
        content += frame
    (tmp_path / "a.warc.zst").write_bytes(content)
    (tmp_path / "b.warc.zst").write_bytes(compress(make_warc_record()) + b"plain text")
    expected += [
        (0, "ictionary"),
        (len(compress(make_warc_record())), "no Zstandard frame"),
    ]

    rows = sorted(
        read_warc(spark, str(tmp_path), "report", max_record_bytes=10**5).collect()
    )
    for row, (offset, expected_text) in zip(rows, expected, strict=True):
        assert row.offset == offset and expected_text in (
            row.error or row.payload.decode()
        )
    with pytest.raises(PythonException, match="a.warc.zst, offset"):
        read_warc(spark, str(tmp_path / "a.warc.zst")).collect()
