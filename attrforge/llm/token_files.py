"""Token ids of a corpus in compact files, in the order of the documents' ids.

A file holds whole documents. Its parts, all little-endian:

    "IDS1"  words of all blocks (see ``id_coding``)  first word of each block
    doc_ids and a flag for null  number of ids of each document  the five counts and "IDS1"

Each count is 8 bytes: words, blocks, documents, ids, and the ids of all files before it is
in the table of files that ``write_token_files`` returns, since it is known only at the end.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrforge.llm.id_coding import pack, unpack
from attrforge.llm.sharedfiles import existing_file, new_file
from attrforge.llm.storage import dealt_out, stored
from attrforge.llm.word_tokens import encoded
from attrforge.workspace import run_dir

MAGIC = b"IDS1"
IDS_PER_FILE = 16_000_000
FILES = "part int, number int, path string, n_docs long, n_ids long"


class _File:
    """Collects documents and writes them as one file."""

    def __init__(self):
        self.words, self.first, self.sizes, self.doc_ids = [], [], [], []
        self.n_words = self.n_ids = 0
        self.rest = np.zeros(0, np.uint32)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, last: bool = False) -> None:
        self.doc_ids.append(doc_ids)
        self.sizes.append(np.diff(offsets))
        self.n_ids += len(ids)
        self._pack(np.concatenate([self.rest, ids]), last)

    def _pack(self, ids: np.ndarray, last: bool) -> None:
        whole = len(ids) if last else len(ids) // 4096 * 4096
        words, first = pack(ids[:whole])
        self.words.append(words)
        self.first.append(first + self.n_words)
        self.n_words += len(words)
        self.rest = ids[whole:]

    def write(self, path: str) -> None:
        self._pack(self.rest, True)
        ids = pa.concat_arrays(self.doc_ids)
        sizes, first = np.concatenate(self.sizes), np.concatenate(self.first)
        with new_file(path) as out:
            out.write(MAGIC)
            for words in self.words:
                out.write(words.astype("<u8").tobytes())
            out.write(first.astype("<i8").tobytes())
            out.write(ids.fill_null(0).to_numpy().astype("<i8").tobytes())
            out.write(ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes())
            out.write(sizes.astype("<i8").tobytes())
            out.write(np.array([self.n_words, len(first), len(ids), self.n_ids], "<i8").tobytes() + MAGIC)


def read_token_file(path: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Doc_ids, the ids of all documents end to end, and the n + 1 offsets."""
    with existing_file(path) as source:
        data = source.read()
    if data[:4] != MAGIC or data[-4:] != MAGIC:
        raise ValueError(f"{path} is not a token file or is incomplete")
    n_words, n_blocks, n_docs, n_ids = np.frombuffer(data, "<i8", 4, len(data) - 36).tolist()
    at = 4
    parts = []
    for kind, n in (("<u8", n_words), ("<i8", n_blocks), ("<i8", n_docs), ("u1", n_docs), ("<i8", n_docs)):
        parts.append(np.frombuffer(data, kind, n, at))
        at += parts[-1].nbytes
    words, first, doc_ids, unnamed, sizes = parts
    return (pa.array(doc_ids, mask=unnamed.astype(bool)), unpack(words, first, n_ids).astype(np.uint32),
            np.concatenate([[0], np.cumsum(sizes)]))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Tokenize all texts and write their ids, ``end_id`` after each document, to files.

    Needs doc_id (an integer) and text. Files follow each other in ascending doc_id, null ids
    first. Returns one row per file: part, number, path, n_docs, n_ids and start (ids of all
    files before it). A null or empty text has only the end id; repeated rows are written
    again; an empty table makes no files.
    """
    folder = folder or run_dir(docs.sparkSession, "token-files")

    def write(batches):
        from pyspark import TaskContext

        part, number, file = TaskContext.get().partitionId(), 0, _File()

        def finish() -> pa.RecordBatch:
            path = f"{folder}/{part:06}-{number:04}-{uuid.uuid4().hex}.ids"
            file.write(path)
            docs_in = sum(map(len, file.doc_ids))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "path": [path],
                "n_docs": [docs_in], "n_ids": [file.n_ids]})

        for batch, ids, offsets in encoded(batches, tokenizer, end_id):
            file.add(batch["doc_id"].cast(pa.int64()), ids, offsets)
            if file.n_ids >= IDS_PER_FILE:
                yield finish()
                number, file = number + 1, _File()
        if file.n_ids:
            yield finish()

    files = stored(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(write, FILES), "token-file-list")
    return files.withColumn("start", F.sum("n_ids").over(Window.orderBy("part", "number")) - F.col("n_ids"))


def read_documents(files: DataFrame, summarize, schema: str) -> DataFrame:
    """Apply ``summarize(doc_ids, ids, offsets, start)`` to each file; it returns a record batch."""
    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                yield summarize(*read_token_file(path), start)

    return dealt_out(files.select("path", "start")).mapInArrow(read, schema)
