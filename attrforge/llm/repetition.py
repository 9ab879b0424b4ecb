"""Quality rules on how much of a text repeats itself.

Rolling hashes over the words of many texts at once find the n-grams that occur
twice or more in their own text, and line hashes find lines seen before. What
counts is the share of the text's characters inside them, so a long repeated
sentence weighs more than a short one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from attrforge.llm.textbytes import PrefixHashes, mix, packs, word_spans

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class RepetitionRules:
    """Largest allowed shares. The defaults are the published limits for web text."""

    min_words: int = 10
    window: int = 5
    max_window_words: float = 0.20
    max_ngram_chars: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    max_line_chars: float = 0.20


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), np.bool_)
    out[order[1:][equal]] = True
    out[order[:-1][equal]] = True
    return out


def _covered(words: PrefixHashes, text: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-gram that occurs twice or more in its text."""
    count = len(text)
    if count < n:
        return np.zeros(count, np.bool_)
    inside = np.flatnonzero(text[:count - n + 1] == text[n - 1:])
    keys = mix(words.sliding(n)[inside] ^ mix(text[inside].astype(np.uint64)))
    starts = inside[_repeated(keys)]
    change = np.zeros(count + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return np.cumsum(change)[:count] > 0


def _later_lines(data: np.ndarray, hashes: PrefixHashes, start: np.ndarray, end: np.ndarray,
                 text: np.ndarray) -> np.ndarray:
    """Which lines equal an earlier line of their text. Equal hashes are checked byte by byte."""
    key = mix(hashes.of(start, end) ^ mix(((text.astype(np.uint64) << np.uint64(32)) + (end - start).astype(np.uint64))))
    order = np.argsort(key, kind="stable")
    later = np.zeros(len(key), np.bool_)
    for at in (np.flatnonzero(key[order[1:]] == key[order[:-1]]) + 1).tolist():
        a, b = order[at - 1], order[at]
        later[b] = np.array_equal(data[start[a]:end[a]], data[start[b]:end[b]])
    return later


def measure(data: np.ndarray, offsets: np.ndarray, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """Counts and shares for texts laid end to end, one entry per text."""
    n = len(offsets) - 1
    start, end, text = word_spans(data, offsets)
    hashes = PrefixHashes(data)
    total = lambda weights, of: np.bincount(of, weights, n).astype(np.int64)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    size = chars[end] - chars[start]
    words = PrefixHashes(mix(hashes.of(start, end)))
    out = {"n_words": np.bincount(text, minlength=n).astype(np.int64), "word_chars": total(size, text),
           "n_symbols": (symbols[offsets[1:]] - symbols[offsets[:-1]]).astype(np.int64)}

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < len(data)], breaks[breaks + 1 < len(data)] + 1]))
    line_end = np.concatenate([line_start[1:], [len(data)]])[:len(line_start)]
    line_end = line_end - (data[line_end - 1] == 10) if len(line_end) else line_end
    first_word = np.searchsorted(start, line_start)
    worded = np.flatnonzero(np.concatenate([start, [len(data)]])[first_word] < line_end)
    line_start, line_end = line_start[worded], line_end[worded]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    later = _later_lines(data, hashes, line_start, line_end, line_text)
    whole = np.concatenate([[0], np.cumsum(size)])
    line_chars = whole[np.searchsorted(start, line_end)] - whole[np.searchsorted(start, line_start)]
    out["n_dup_lines"] = total(later, line_text)

    covered = _covered(words, text, rules.window)
    out["n_repeat_words"] = total(covered, text)
    characters = np.maximum(out["word_chars"], 1)
    out["dup_line_chars"] = total(line_chars * later, line_text) / characters
    for k in rules.max_ngram_chars:
        inside = covered if k == rules.window else _covered(words, text, k)
        out[f"dup_{k}gram_chars"] = total(size * inside, text) / characters

    out["base_failed"] = (out["n_words"] < rules.min_words) | (
        out["n_repeat_words"] > rules.max_window_words * out["n_words"] + 1e-9)
    out["kept"] = ~out["base_failed"] & (out["dup_line_chars"] <= rules.max_line_chars)
    for k, most in rules.max_ngram_chars.items():
        out["kept"] &= out[f"dup_{k}gram_chars"] <= most
    return out


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """How much each text repeats itself, and whether it passes the rules.

    Needs the columns doc_id and text; others are ignored. Returns one row per input row:
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the shares
    dup_line_chars and dup_<n>gram_chars, base_failed and kept. A null or empty text has
    no words and fails. Texts are measured whole, each by itself, so repeated rows and
    null ids change nothing; an empty table gives an empty result.
    """
    shares = ["dup_line_chars", *(f"dup_{k}gram_chars" for k in rules.max_ngram_chars)]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def report(batches):
        for batch in batches:
            for first, data, offsets in packs(batch["text"]):
                found = measure(data, offsets, rules)
                ids = batch["doc_id"].slice(first, len(offsets) - 1)
                columns = [*counts, *shares, "base_failed", "kept"]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[c]) for c in columns)], ["doc_id", *columns])

    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"{c} long" for c in counts),
                        *(f"{c} double" for c in shares), "base_failed boolean, kept boolean"])
    return docs.select("doc_id", "text").mapInArrow(report, schema)
