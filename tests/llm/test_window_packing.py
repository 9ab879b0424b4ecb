import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from attrforge.llm import window_packing
from attrforge.llm.queries import packed_windows
from attrforge.llm.window_packing import WindowPacker, pack_windows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIZE = 16


def packed(lengths, size=SIZE):
    packer, at, windows = WindowPacker(size), 0, []
    for doc_id, length in enumerate(lengths):
        windows += packer.add(doc_id, np.arange(at, at + length, dtype="<u4"))
        at += length
    return windows + list(packer.settle(last=True))


def plain_levels(lengths, size=SIZE):
    """Open windows by level, each choice made by counting all sums of squares."""
    levels = defaultdict(int)
    for length in lengths:
        def squares(level, length=length):
            after = levels.copy()
            after[level] -= 1
            after[level + length] += 1
            return sum(n * n for at, n in after.items() if 0 < at < size)
        fitting = [0, *(at for at, n in levels.items() if at and n and at + length <= size)]
        level = min(fitting, key=lambda at: (squares(at), -at))
        if level:
            levels[level] -= 1
        if level + length < size:
            levels[level + length] += 1
    return {at: n for at, n in levels.items() if n}


@given(st.lists(st.integers(1, SIZE - 1), max_size=80))
def test_documents_take_the_level_with_the_fewest_squares(lengths):
    packer = WindowPacker(SIZE)
    for length in lengths:
        list(packer.add(1, np.zeros(length, "<u4")))
    assert {at: len(windows) for at, windows in packer.open.items() if windows} == plain_levels(lengths)


@pytest.mark.parametrize("most_open", [4096, 2])
@given(lengths=st.lists(st.integers(1, 3 * SIZE), max_size=60))
def test_every_id_lies_in_one_window_and_nothing_is_padded(most_open, lengths):
    window_packing.MOST_OPEN = most_open
    windows = packed(lengths)
    window_packing.MOST_OPEN = 4096
    sizes = sorted(sum(len(p.ids) for p in window) for window in windows)
    odd = [s for s in sizes if s < SIZE]
    assert sum(sizes) == sum(lengths) and len(set(odd)) == len(odd) and all(s & (s - 1) == 0 for s in odd)
    parts = sorted((p for window in windows for p in window), key=lambda p: (p.doc_id, p.start))
    assert [i for p in parts for i in p.ids.tolist()] == list(range(sum(lengths)))
    for before, part in zip([None, *parts], parts, strict=False):
        same = before is not None and before.doc_id == part.doc_id
        assert part.start == (before.start + len(before.ids) if same else 0) and part.doc_tokens == lengths[part.doc_id]


def assert_whole(pieces, texts, end_id):
    """``pieces`` hold exactly the ids of ``texts`` and leave no gap in any window."""
    plain = Tokenizer.from_file(PATH)
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [end_id] for i, t in texts}
    seen, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        own = ids[p.doc_id]
        assert p.doc_tokens == len(own)
        assert p.ids_crc32 == crc32(np.array(own[p.start:p.start + p.length], "<u4").tobytes())
        seen[p.doc_id].append((p.start, p.length))
        windows[p.sequence_id].append((p.offset, p.length))
    assert seen.keys() == ids.keys()
    full = 0
    for places, most in [(seen[i], len(own)) for i, own in ids.items()] + [(places, None) for places in windows.values()]:
        end = 0
        for start, length in sorted(places):
            assert start == end and length
            end += length
        full += most is None and end == 1024
        assert end == most if most else end <= 1024 and (end & (end - 1)) == 0
    return full


def test_ready_made_job_packs_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert assert_whole(packed_windows(spark, folder).collect(), texts, 0) > 50


def test_null_and_repeated_rows_long_texts_and_an_empty_table(spark):
    rows = [(None, None, 1), (None, None, 1), (3, "", 1), (4, "a <|endoftext|> b", 1), (5, "word " * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start int").coalesce(1)
    got = pack_windows(docs, PATH, end_id=7, size=64).collect()
    by_doc = defaultdict(list)
    for r in sorted(got, key=lambda r: r.start):
        by_doc[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    plain = Tokenizer.from_file(PATH)
    assert by_doc[None] == [7, 7] and by_doc[3] == [7]
    assert all(by_doc[i] == plain.encode(rows[i - 1][1], add_special_tokens=False).ids + [7] for i in (4, 5))
    assert pack_windows(docs.limit(0), PATH, end_id=7).collect() == []
