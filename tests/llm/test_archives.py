"""Web archives: an exact round trip, and the ZIP reader on packages of another writer."""

import base64
import hashlib
import io
import zipfile

import pytest

from tracelink.llm.archives import read_archives, write_archives, zip_members

# Invented pages: equal payloads, null and empty ones, a repeated row, odd addresses, a missing ID.
PAGES = [
    (1, "http://a.example/", "<p>one</p>"),
    (2, None, "<p>one</p>"),
    (3, "http://a.example/ü x\n", "<p>two\r\n\r\n</p>"),
    (4, "http://a.example/4", None),
    (5, "http://a.example/5", ""),
    (6, "http://a.example/6", "é" * 100_000),
    (7, "u", "twice"),
    (7, "u", "twice"),
    (None, "u", "no id"),
]


@pytest.mark.parametrize("smallest", [0, 8])
def test_round_trip(spark, tmp_path, smallest):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = read_archives(write_archives(pages, str(tmp_path / "out"), smallest), with_payload=True).collect()
    want, stored = [], {}
    for page_id, _, html in PAGES:
        stored[html or ""] = max(page_id or 0, stored.get(html or "", 0)) or None
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        revisit = len(data) >= smallest and stored[html or ""] != page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page_id, len(data), digest, "revisit" if revisit else "response", stored[html or ""] if revisit else None, None if revisit else data))
    plain = lambda rows: sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows), key=str)
    assert plain(got) == plain(want)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path / "out"))).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_other_packages(wide, monkeypatch):
    if wide:  # makes the writer use ZIP64 fields for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("a.txt", b"x" * 50)
        package.writestr("b/c.txt", b"second member")
        package.comment = b"PK and more"
    found = zip_members(buffer, len(buffer.getvalue()))
    read = {k: buffer.getvalue()[a : a + n] for k, (a, n) in found.items()}
    assert read == {"a.txt": b"x" * 50, "b/c.txt": b"second member"}


def test_compressed_members_are_refused():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a.txt", b"x" * 50)
    with pytest.raises(ValueError):
        zip_members(buffer, len(buffer.getvalue()))
