import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from attrforge.llm import word_tokens
from attrforge.llm.word_tokens import PieceTokenizer

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")]
PIECES = ["Don't", "it's", "'sword", "naïve", "ÉCOLE", "été", "ß", "µª", "İstanbul", "ΣΑΣ", "日本語", "x1y22", "a,b.", "…",
          " ", "\x1c", "\x85", "<|endoftext|>", "<|startoftext|>", "</w>", "#$%", "🙂🙂", "‍", "Ŀl", "--", "''", "\n", "\t\r", "  ",
          "\xa0", " \xa0", "᠎", " ", "　", "﻿", "é", "×÷", "½", "²3", "12", "12,5", "“", ".”", "\x00", "I'LL", "ł", "Привет", "и̌", "x\n", "\n\n"]
LOADED = [(Tokenizer.from_file(path), PieceTokenizer(path)) for path in PATHS]


@pytest.mark.parametrize(("plain", "pieces"), LOADED)
@settings(max_examples=600, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(max_size=40), st.lists(st.sampled_from(PIECES)).map("".join),
                                st.lists(st.sampled_from(PIECES)).map(" ".join)), max_size=6))
def test_ids_equal_those_of_whole_texts(plain, pieces, texts):
    ids, offsets = pieces.encode(pa.array(texts, pa.string()), 7)
    got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids + [7] for t in texts]


def test_special_tokens_in_texts_get_their_own_ids():
    assert LOADED[0][1].encode(pa.array(["one <|endoftext|> two"]), 7)[0].tolist() == [637, 49407, 1237, 7]
    assert 50256 in LOADED[1][1].encode(pa.array(["one  <|endoftext|> two"]), 7)[0]


@pytest.mark.parametrize("path", PATHS)
def test_ids_of_real_tables_equal_those_of_whole_texts(spark, sf001, path):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    ids, _ = PieceTokenizer(path).encode(pa.array(texts), 7)
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert ids.tolist() == [i for e in found for i in [*e.ids, 7]]


def test_pieces_can_be_forgotten(monkeypatch):
    monkeypatch.setattr(word_tokens, "MAX_PIECES", 2)
    for (plain, _), path in zip(LOADED, PATHS, strict=True):
        tokenizer = PieceTokenizer(path)
        for text in ("one two three", "two three four", "five, six"):
            assert np.array_equal(tokenizer.encode(pa.array([text]), 0)[0][:-1], plain.encode(text, add_special_tokens=False).ids)
