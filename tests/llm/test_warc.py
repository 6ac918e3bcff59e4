import hashlib
import os

import pytest

from claimscope.llm.warc import file_count, read_archives, records, write_archives

LONG = "<p>é " + "payload " * 200
# Made up for the test: payloads that look like archive records, line breaks in addresses, copies.
PAGES = [
    (1, "http://a/1", LONG), (5, "http://a/5", LONG), (3, None, LONG), (7, "http://a b\r\nX: y", LONG + "!"), (8, "u", "short"), (9, "u", "short"),
    (10, "u", None), (11, "u", ""), (12, "u", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" + "x" * 1000),
    (13, "u", "a\rb\nc\r\n" * 300), (14, "u", "a\rb\nc\r\n" * 300),
]


def expected(pages, least=1000):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        last = max(i for i, _, h in pages if (h or "") == (html or ""))
        revisit = len(payload) >= least and last != page_id
        rows.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    return sorted(rows, key=str)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, scratch_dir, compression):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    folder = os.path.join(scratch_dir, "archives")
    write_archives(pages, folder, file_bytes=3000, compression=compression)
    assert sorted((tuple(r) for r in read_archives(spark, folder).collect()), key=str) == expected(PAGES)
    stored = {}
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), "rb") as f:
                for headers, block in records(f.read()):
                    stored[headers["warc-record-id"]] = block.partition(b"\r\n\r\n")[2]
    assert stored["<urn:page:5>"] == LONG.encode() and stored["<urn:page:1>"] == b""
    assert stored["<urn:page:13>"] == b"" and stored["<urn:page:12>"] == PAGES[8][2].encode()


def test_repeated_rows_and_missing_ids(spark, scratch_dir):
    rows = [(1, "u", LONG), (1, "u", LONG), (None, "u", "x"), (None, "u", "x")]
    folder = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = read_archives(spark, folder).collect()
    assert sorted((r.page_id or 0, r.record_type) for r in got) == [(0, "response"), (0, "response"), (1, "response"), (1, "response")]


def test_no_pages(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def test_a_very_long_page(spark, scratch_dir):
    text = "é<p>\r\n\r\n" * 1_000_000
    folder = os.path.join(scratch_dir, "archives")
    pages = [(1, "u", text), (2, "u", text), (3, "u", text + ".")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    assert sorted((tuple(r) for r in read_archives(spark, folder).collect()), key=str) == expected(pages)


def test_files_stay_small_and_then_few():
    assert file_count(0) == 1 and file_count(10 * 48_000_000) == 11
    assert file_count(10**14) == 100_001 and file_count(2 * 10**12) < 42_000
