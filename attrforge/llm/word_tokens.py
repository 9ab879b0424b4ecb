"""Token ids of whole texts, each distinct piece of text tokenized once.

Two kinds of byte-pair encodings are known: those that end each word with a mark of its own, lower-case
and drop white space, and byte-level ones, where a space belongs to the word after it. Both first cut
a text where letters, digits, marks and spaces meet, and no token crosses such a cut. So texts are cut
here at those of the places that can be told from two or three bytes, and the ids of a text are those
of its pieces in a row. Pieces repeat a lot: a task keeps the ids of those it has met,
``MAX_PIECES`` at most, and has the tokenizer encode all new ones of a batch as one text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from attrforge.llm.textbytes import ranges, text_bytes

MAX_PIECES = 1_000_000
BYTES_AT_ONCE = 6_000_000
UNSURE, SPACE, LINE, LETTER, DIGIT, MARK, APOSTROPHE = range(7)


def _kinds() -> np.ndarray:
    kinds = np.full(256, UNSURE, np.uint8)
    for kind, pattern in ((SPACE, b" "), (LINE, rb"[\t-\r]"), (LETTER, rb"[A-Za-z]"), (DIGIT, rb"[0-9]"),
                          (MARK, rb"[!-&(-/:-@\[-`{-~]"), (APOSTROPHE, b"'")):
        kinds[[b for b in range(128) if re.fullmatch(pattern, bytes([b]))]] = kind
    return kinds


def _meetings() -> np.ndarray:
    """By the kinds of two bytes, 8 times the first plus the second: 1 where a cut lies between them
    for sure, 2 where it does if something that is no space follows."""
    solid, spaces = (LETTER, DIGIT, MARK, APOSTROPHE), (SPACE, LINE)
    out = np.zeros(64, np.uint8)
    for a in solid:
        for b in (*solid, *spaces):
            joined = a == b or {a, b} == {MARK, APOSTROPHE} or (a, b) == (APOSTROPHE, LETTER)
            out[8 * a + b] = not joined
    for a in spaces:
        out[[8 * a + b for b in spaces]] = 2
    out[[8 * LINE + b for b in solid]] = 1
    return out


KINDS, MEETINGS = _kinds(), _meetings()
#: First bytes of two-byte letters in Latin and Cyrillic script; the signs for times and divided by are none.
LETTER_LEADS = np.isin(np.arange(256), [*range(0xC3, 0xC9), 0xD0, 0xD1])
SIGNS = (0x97, 0xB7)
_loaded: dict[str, PieceTokenizer] = {}


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a text begins or ends, or is surely cut, before each byte and at the end."""
    cut = np.zeros(len(data) + 1, np.bool_)
    if len(data):
        kinds = KINDS[data]
        lead = np.flatnonzero(LETTER_LEADS[data])
        lead = lead[~np.isin(data[lead + 1], SIGNS)]
        kinds[lead] = kinds[lead + 1] = LETTER
        meeting = MEETINGS[8 * kinds[:-1] + kinds[1:]]
        solid = np.append(kinds >= LETTER, False)
        solid[offsets] = False
        cut[1:-1] = (meeting == 1) | ((meeting == 2) & solid[2:])
    cut[offsets] = True
    return cut


class _Numbers(dict):
    """Numbers pieces as they are first looked up."""

    def __missing__(self, piece: bytes) -> int:
        self[piece] = number = len(self)
        return number


class PieceTokenizer:
    """Encodes columns of texts with a tokenizers file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        word_end = self._tokenizer.model.end_of_word_suffix
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        tokens = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self._sizes[list(tokens.values())] = [len(t.removesuffix(word_end) if word_end else t) for t in tokens]
        self._drops_spaces, self._line_end = bool(word_end), self._ids(b"\n")
        self.forget()

    def forget(self) -> None:
        """Drop all pieces met so far."""
        self._numbers = _Numbers()
        self._found, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces. Those whose number of bytes no encoding changes are lines of one text,
        whose ids are shared out by their bytes."""
        plain = re.compile(rb" ?(?:[!-~]|\xc3[\x80-\xbf])+").fullmatch
        lines = [piece for piece in pieces if plain(piece)]
        ids = self._ids(b"\n".join(lines))
        ids = ids[~np.isin(ids, self._line_end)]
        ends = np.cumsum([len(line) - (self._drops_spaces and line[0] == 32) for line in lines], dtype=np.int64)
        places = np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1
        if len(lines) < len(pieces):
            parts = iter(np.split(ids, places[:-1]) if lines else [])
            found = [next(parts) if plain(piece) else self._ids(piece) for piece in pieces]
            ids, places = np.concatenate(found), np.cumsum([len(part) for part in found])
        self._ends = np.concatenate([self._ends, len(self._found) + places])
        self._found = np.concatenate([self._found, ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end_id`` after each, and the n + 1 offsets."""
        if len(self._numbers) > MAX_PIECES:
            self.forget()
        data, offsets = text_bytes(texts)
        cut = cut_pieces(data, offsets)
        for special in self._special:
            for i in pc.indices_nonzero(pc.match_substring(texts, special)).to_pylist():
                cut[offsets[i] + 1:offsets[i + 1]] = False
        bounds = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        before, distinct = len(self._numbers), pieces.dictionary.to_pylist()
        numbers = np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))
        if len(self._numbers) > before:
            self._learn([distinct[i] for i in np.flatnonzero(numbers >= before).tolist()])
        starts, sizes = self._ends[numbers], self._ends[numbers + 1] - self._ends[numbers]
        of = pieces.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[of])])[np.searchsorted(bounds, offsets[1:])]
        return np.insert(self._found[ranges(starts[of], sizes[of])], ends, end_id), np.concatenate(
            [[0], ends + np.arange(1, len(ends) + 1)])


def tokenizer_at(path: str) -> PieceTokenizer:
    """The worker's own tokenizer for a file, loaded once."""
    if path not in _loaded:
        _loaded[path] = PieceTokenizer(path)
    return _loaded[path]


def encoded(batches, path: str, end_id: int, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, of about ``BYTES_AT_ONCE`` or one text, with the ids and offsets of their texts."""
    tokenizer = tokenizer_at(path)
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
            part = batch.slice(start, end - start)
            yield part, *tokenizer.encode(part[column], end_id)
            start = end
    # The worker lives on, and tasks of other kinds need its memory.
    tokenizer.forget()
