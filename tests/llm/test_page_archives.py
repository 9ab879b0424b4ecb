import hashlib
import io
import zipfile

import pytest

from attrforge.llm import page_archives
from attrforge.llm.page_archives import read_packages, write_packages
from attrforge.llm.zip_members import content_start, read_directory


def members(data: bytes):
    source = io.BytesIO(data)
    return source, read_directory(source, len(data))


def test_directories_beyond_the_old_limit_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(66_000):
            package.writestr(zipfile.ZipInfo(f"m{i}"), str(i))
        package.comment = b"a comment"
    source, found = members(out.getvalue())
    assert len(found) == 66_000
    source.seek(content_start(source, found[65_999]))
    assert source.read(found[65_999].size) == b"65999"


def test_only_stored_members_can_be_read_in_parts():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("é.txt", "text " * 100)
    source, found = members(out.getvalue())
    assert found[0].name == "é.txt"
    with pytest.raises(ValueError, match="compressed as a whole"):
        content_start(source, found[0])
    with pytest.raises(ValueError, match="no end record"):
        members(b"not a package")


def test_pages_come_back_from_their_packages(spark, monkeypatch):
    monkeypatch.setattr(page_archives, "RANGE_BYTES", 300)
    long, other = "<p>é</p>" * 40, "<b>x</b>\r\n\r\n" * 30
    rows = [(5, "http://a.test/ b\r\nX: y", long), (2, None, long), (9, "u", long), (3, "u", "short"), (4, "u", "short"),
            (6, "u", None), (7, "u", ""), (None, "u", long), (8, "u", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = read_packages(write_packages(pages))
    assert read.rdd.getNumPartitions() > 1
    got = {r.page_id: r for r in read.collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        content, row = (html or "").encode(), got[page_id]
        first = 2 if html == long and page_id != 2 else None
        assert (row.record_type, row.refers_to) == ("revisit" if first else "response", first)
        assert (row.payload_bytes, row.payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        assert row.payload is None if first else bytes(row.payload) == content
    assert read_packages(write_packages(pages.limit(0))).collect() == []
