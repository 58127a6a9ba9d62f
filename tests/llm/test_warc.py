"""Web archives: round trips, and what other tools see in the files."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from pathlib import Path

import pytest
import zstandard

from tarmac.llm import queries, warc
from tarmac.session import work_folder
from tarmac.sources.tables import read_named


def expected(pages):
    """Per row: id, size, digest, type and the row it refers to."""
    largest = defaultdict(list)
    for page, _, html in pages:
        largest[html or ""].append(page)
    found = []
    for page, _, html in pages:
        payload = (html or "").encode()
        kept = max((i for i in largest[html or ""] if i is not None), default=None)
        revisit = len(payload) >= 1000 and page is not None and page < kept
        found.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", kept if revisit else None))
    return sorted(found, key=str)


@pytest.fixture
def pages():
    """Made-up pages: copies, a very long one, and ones at the size from which copies are shared."""
    long, at_bound = "<p>é\r\n\r\n" * 200, "x" * 1000
    return ([(i, f"http://host.example/{i}?a=b c\r\nX: y", f"<p>{i % 40}</p>" * (i % 150)) for i in range(300)]
            + [(300 + i, None, long) for i in range(50)] + [(400, "", None), (401, "u", ""), (402, "u", at_bound), (403, "u", at_bound),
               (404, "u", at_bound[1:]), (405, "u", at_bound[1:]), (406, "u", "WARC/1.1\r\n\r\n" * 300_000), (None, "u", long), (None, None, None)]
            + [(349, None, long)] * 2)


def test_round_trip(spark, monkeypatch, pages):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    monkeypatch.setattr(warc, "FRAME_BYTES", 4000)
    table = spark.createDataFrame([(*page, "clash") for page in pages], "page_id long, url string, html string, content string").repartition(3)
    folder = warc.write_archives(table, work_folder(spark, "archives"))
    read = warc.read_archives(spark, folder).collect()

    def number(text):
        return None if text is None else int(text)

    assert sorted(((number(r.id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in read), key=str) == expected(pages)
    assert sorted(bytes(r.payload).decode() for r in read if r.payload is not None and r.id is not None and len(r.id) == 3 and r.id >= "400") == \
        sorted(html or "" for page, _, html in pages if page is not None and page >= 400 and page != 402)

    one = warc.read_record(spark, folder, 17)
    assert one.startswith(b"WARC/1.1\r\n") and one.endswith(b"\r\n\r\n" + pages[17][2].encode() + b"\r\n\r\n")
    assert b"\r\nX: y" not in one
    assert warc.read_record(spark, folder, 9999) is None

    # A plain Zstandard reader takes each file for one stream of records.
    count = 0
    for path in Path(folder.removeprefix("file:")).glob("archives/*.zst"):
        with path.open("rb") as stream:
            content = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True).read()
        count += len(re.findall(rb"^WARC-Record-ID: ", content, re.M))
    assert count == len(pages)


def test_no_pages(spark):
    folder = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), work_folder(spark, "archives"))
    assert warc.read_archives(spark, folder).count() == 0


def test_registered_job(spark, sf0001):
    pages = [tuple(row) for row in read_named(spark, sf0001, "pages").select("page_id", "url", "html").collect()]
    found = queries.web_archives(spark, sf0001)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted((tuple(row) for row in found.collect()), key=str) == expected(pages)
