"""Test WARC archives: lossless round trips, on-disk format and indexed reads."""

import datetime as dt
import gzip
import re
from hashlib import sha256

import pytest

from flowgauge.llm import plans, warc
from flowgauge.session import create_local_df
from tests.builders import collect_sorted_rows, write_table
from tests.llm.corpus import sort_rows, generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SHARED, SMALL = "é" * 50, "x" * 99
# (page_id, url, html, expected revisit target). The second URL attempts header injection.
CASES = [
    (5, "http://a.example/é ü", SHARED, 2),
    (2, "http://a.example/\r\nWARC-Type: revisit", SHARED, None),
    (5, "http://a.example/é ü", SHARED, 2),
    (None, "http://a.example/none", SHARED, 2),
    (3, None, SMALL, None),
    (4, "", SMALL, None),
    (6, "http://b.example/", None, None),
    (7, "http://b.example/", "", None),
    (8, "http://c.example/", "\r\n\r\nWARC/1.1\r\n\r\n\0" * 20, None),
    (8, "http://c.example/tie", "\r\n\r\nWARC/1.1\r\n\r\n\0" * 20, None),
    (9, "http://d.example/", generate_prose(1, 400_000), None),
    *((n, f"http://e.example/{n}", generate_prose(n, 60), None) for n in range(10, 60)),
]


def _encode_html(html):
    return (html or "").encode()


@pytest.fixture(scope="module")
def archive(spread_spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc") / "100% odd"
    pages_df = with_conflicting_columns(
        create_local_df(spread_spark, [case[:3] for case in CASES], PAGES_SCHEMA)
    )
    captured_at = dt.datetime(2024, 5, 6, 12, tzinfo=dt.UTC)
    return warc_dir, warc.write_warc(
        pages_df, str(warc_dir), captured_at=captured_at, file_bytes=3_000
    )


def test_round_trip_reports_every_page(spark, tmp_path):
    write_table(tmp_path / "pages.parquet", PAGES_SCHEMA, [case[:3] for case in CASES])
    assert collect_sorted_rows(
        plans.warc_round_trip(spark, str(tmp_path))
    ) == sort_rows(
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in CASES
        for payload in [_encode_html(html)]
    )


def test_round_trip_preserves_payload_bytes(archive):
    warc_dir, index_df = archive
    pages_df = warc.resolve_revisits(
        warc.read_records(index_df, str(warc_dir)), "payload"
    )
    expected = sort_rows((page_id, _encode_html(html)) for page_id, _, html, _ in CASES)
    assert collect_sorted_rows(pages_df.select("page_id", "payload")) == expected
    urls = dict(pages_df.select("page_id", "url").collect())
    assert (urls[3], urls[4], urls[5]) == (
        None,
        None,
        "http://a.example/%C3%A9%20%C3%BC",
    )


def test_index_references_valid_records_and_covers_all_bytes(archive):
    warc_dir, index_df = archive
    entries, headers = index_df.collect(), []
    for entry in entries:
        member = (warc_dir / "archives" / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, body = gzip.decompress(member).split(b"\r\n\r\n", 1)
        headers.append(
            fields := dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        )
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and fields["WARC-Date"] == "2024-05-06T12:00:00Z"
        )
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert fields["WARC-Type"] == entry.record_type
        assert fields["WARC-Payload-Digest"] == f"sha256:{entry.payload_digest}"
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids
    files = list((warc_dir / "archives").iterdir())
    assert sum(path.stat().st_size for path in files) == sum(
        entry.length for entry in entries
    )
    assert len(files) > 5


def test_parses_only_selected_records_and_raises_on_corruption(spark, tmp_path):
    pages_df = create_local_df(
        spark, [case[:3] for case in CASES[-3:]], PAGES_SCHEMA
    ).coalesce(1)
    index_df = warc.write_warc(pages_df, str(tmp_path))
    # Corrupt one record, and add an orphan file to simulate a failed write attempt.
    corrupt_entry = index_df.filter("page_id = 58").first()
    with open(tmp_path / "archives" / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"damage")
    (tmp_path / "archives" / "stray.warc.gz").write_bytes(b"half a record")
    valid_df = warc.read_records(index_df.filter("url NOT LIKE '%/58'"), str(tmp_path))
    assert collect_sorted_rows(valid_df.select("page_id")) == [(57,), (59,)]
    with pytest.raises(Exception, match="while decompressing"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_coalesce_ranges_respects_gap_and_size_limits():
    ranges = [(0, 10), (0, 10), (10, 20), (25, 30), (36, 40), (40, 200), (200, 210)]
    groups = list(warc.coalesce_ranges(ranges, max_gap=5, max_bytes=100))
    assert groups == [ranges[:4], [(36, 40)], [(40, 200)], [(200, 210)]]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path / "pages.parquet", PAGES_SCHEMA, [])
    assert plans.warc_round_trip(spark, str(tmp_path)).collect() == []
