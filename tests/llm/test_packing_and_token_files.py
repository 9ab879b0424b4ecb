import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from attrforge.llm import packing, token_files
from attrforge.llm.id_coding import pack, unpack
from attrforge.llm.packing import best_fit, local_search, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "one", "two words, three", "né à 5 h", "long " * 900, "one"]


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000), st.integers(0, 2 ** 64 - 1)), max_size=200),
       st.integers(1, 60))
def test_numbers_survive_coding(numbers, times):
    numbers = np.array(numbers * times, np.uint64)
    words, first = pack(numbers)
    assert np.array_equal(unpack(words, first, len(numbers)), numbers)


def test_search_beats_best_fit_where_exchanges_help():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    bins = local_search(best_fit(lengths, 10), lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(7))
    assert all(lengths[b].sum() <= 10 for b in bins) and len(bins) == 3


def test_random_packings_are_whole_and_never_worse():
    draw = random.Random(2)
    for _ in range(60):
        lengths = np.array([draw.randint(1, 40) for _ in range(draw.randint(1, 60))])
        first = best_fit(lengths, 60)
        bins = local_search(first, lengths, 60)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(lengths[b].sum() <= 60 for b in bins) and len(bins) <= len(first)


def test_search_saves_many_sequences_where_best_fit_leaves_gaps():
    draw = np.random.default_rng(7)
    two = draw.integers(1000, 1700, (2, 1500))
    lengths = np.concatenate([*two, 4096 - two.sum(0)])  # fill 1500 sequences exactly
    first = best_fit(lengths, 4096)
    bins = local_search(first, lengths, 4096)
    assert sorted(i for b in bins for i in b) == list(range(4500)) and all(lengths[b].sum() <= 4096 for b in bins)
    assert len(first) > 1620 and len(bins) < 1560


def test_documents_fill_sequences_without_gaps(documents, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 5)
    plain = Tokenizer.from_file(PATH)
    pieces = pack_documents(documents(enumerate(TEXTS)), PATH, end_id=1, capacity=100).collect()
    sizes, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        assert p.start == 100 * p.piece
        sizes[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert dict(sizes) == {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert pack_documents(documents([]).limit(0), PATH, 1).collect() == []


def test_files_give_back_ids_in_order(documents, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 50)
    rows = [(i * 7 % 5 if i else None, t) for i, t in enumerate(TEXTS)]
    files = token_files.write_token_files(documents(rows), PATH, 2, str(tmp_path)).orderBy("start").collect()
    plain = Tokenizer.from_file(PATH)
    got, at = [], 0
    for file in files:
        doc_ids, ids, offsets = token_files.read_token_file(file.path)
        assert (file.start, file.n_ids, file.n_docs) == (at, len(ids), len(doc_ids))
        at += len(ids)
        got += [(d, ids[a:b].tolist()) for d, a, b in zip(doc_ids.to_pylist(), offsets[:-1], offsets[1:], strict=True)]
    key = lambda row: (row[0] is not None, row[0] or 0)
    assert [d for d, _ in got] == [d for d, _ in sorted(rows, key=key)]
    expected = [(d, plain.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_files_are_read_by_a_task_each(spark, documents, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    files = token_files.write_token_files(documents(enumerate(TEXTS)), PATH, 2, str(tmp_path))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    names = lambda doc_ids, ids, offsets, start: pa.RecordBatch.from_pydict({"doc_id": doc_ids})
    read = token_files.read_documents(files, names, "doc_id long")
    assert read.rdd.getNumPartitions() == files.count() == len(TEXTS)
    assert sorted(r.doc_id for r in read.collect()) == list(range(len(TEXTS)))
