"""Web pages as WARC records inside ZIP packages, written and read in parallel.

A package holds two stored members: ``archive/data.warc.gz``, in which each record is a gzip
member of its own, and ``indexes/index.jsonl``, which says where each record lies. Readers
take the index from the package's directory and then fetch ranges of records, so that many
tasks share one large package and nothing is unpacked.

A page whose content another page already has is a revisit record without the content.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.llm.sharedfiles import existing_file, new_file
from attrforge.llm.storage import dealt_out, stored
from attrforge.llm.zip_members import content_start, read_directory
from attrforge.workspace import run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES, RANGE_BYTES = 1 << 30, 4 << 20
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload binary, "
          "payload_digest string, payload_bytes long")


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None) -> bytes:
    """One WARC record; with ``first_id`` a revisit that leaves out the payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if first_id is None else b"")
    fields = {"WARC-Type": "response" if first_id is None else "revisit", "WARC-Record-ID": name(page_id),
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if first_id is not None:
        fields |= {"WARC-Refers-To": name(first_id), "WARC-Profile": SAME_CONTENT}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The page behind a record; checks a payload against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    number = lambda text: int(text[10:-1]) if text and text[10:-1] else None
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the content of {fields['WARC-Record-ID']} doesn't match its digest")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
            "payload": None if revisit else payload, "payload_digest": digest, "payload_bytes": size}


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def write_packages(pages: DataFrame, folder: str | None = None, least_bytes: int = 100) -> DataFrame:
    """Write every page as a record and return the packages: path and n_records.

    Needs page_id (an integer), url and html. Of pages with equal contents of ``least_bytes`` or
    more, the one with the smallest page_id holds the content and the others refer to it.
    Null html is an empty page. Rows that repeat that smallest page_id hold the content too; pages
    with a null id refer to the first one if there is any. An empty table makes no package.
    """
    folder = folder or run_dir(pages.sparkSession, "page-archives")
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = stored(pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "page-copies")
    linked = pages.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))

    def write(batches):
        rows = _rows(batches)
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            index, at = [], 0
            with new_file(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        record = gzip.compress(make_record(*row), 1, mtime=0)
                        archive.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [len(index)]})

    return stored(linked.mapInArrow(write, "path string, n_records long"), "packages")


def _ranges(batches):
    for (path,) in _rows(batches):
        with existing_file(path) as source:
            members = {m.name: m for m in read_directory(source, source.size())}
            start = content_start(source, members[ARCHIVE])
            source.seek(content_start(source, members[INDEX]))
            index = [json.loads(line) for line in source.read(members[INDEX].size).splitlines()]
        at = 0
        while at < len(index):
            end, size = at, 0
            while end < len(index) and (end == at or size + index[end]["length"] <= RANGE_BYTES):
                size += index[end]["length"]
                end += 1
            yield pa.RecordBatch.from_pydict({
                "path": [path], "start": [start + index[at]["offset"]],
                "lengths": pa.array([[r["length"] for r in index[at:end]]], pa.list_(pa.int64()))})
            at = end


def _fetch(batches):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
    for path, start, lengths in _rows(batches):
        with existing_file(path) as source:
            source.seek(start)
            data = memoryview(source.read(sum(lengths)))
        records, at = [], 0
        for length in lengths:
            records.append(parse_record(gzip.decompress(data[at:at + length])))
            at += length
        yield pa.RecordBatch.from_pylist(records, schema)


def read_packages(packages: DataFrame) -> DataFrame:
    """All pages in the packages at ``path``: page_id, url, record_type, refers_to, payload
    (null for revisits), payload_digest and payload_bytes (both of the full content)."""
    ranges = dealt_out(packages.select("path")).mapInArrow(_ranges, "path string, start long, lengths array<long>")
    return dealt_out(stored(ranges, "package-ranges")).mapInArrow(_fetch, RECORD)
