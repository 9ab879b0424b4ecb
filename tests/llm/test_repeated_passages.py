import random
from collections import Counter

import numpy as np
import pytest

from attrforge.llm.repeated_passages import remove_repeated_passages
from attrforge.llm.suffix_sort import sort_suffixes
from attrforge.llm.textbytes import PrefixHashes

LENGTH = 150


def expected(texts: list[str | None], length: int = LENGTH):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(d), bytes(np.frombuffer(d, np.uint8)[~gone])))
    return out


def corpus() -> list[str | None]:
    draw = random.Random(5)
    prose = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(n))
    shared, other = prose(60), prose(45)
    texts = [prose(draw.randint(1, 120)) for _ in range(30)]
    texts += [prose(20) + shared + prose(draw.randint(0, 30)) for _ in range(12)]
    texts += [prose(9) + shared[100:260] + other + prose(3), other, other, shared + shared, other[1:]]
    texts += [None, "", "", "x" * 700, "ab" * 400, "short", "short"]
    near = prose(200)
    for _ in range(6):
        cut = draw.randint(0, len(near))
        texts.append(near[:cut] + "#" + near[cut + 1:])
    return texts


@pytest.mark.parametrize("group_limit", [4096, 2])
def test_removal_matches_a_check_of_every_window(documents, group_limit):
    texts = corpus()
    got = remove_repeated_passages(documents(enumerate(texts)), LENGTH, group_limit).collect()
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in got}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_removed_spans_cover_what_is_gone(documents):
    for row in remove_repeated_passages(documents(enumerate(corpus())), LENGTH).collect():
        gone = sum(s.end - s.start for s in row.removed)
        assert gone + len(row.kept) == row.n_bytes
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:], strict=False))


def test_null_and_repeated_ids_and_an_empty_table(documents):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(120))
    docs = documents([(None, text), (7, text), (7, text), (7, "other"), (None, None)])
    rows = remove_repeated_passages(docs, LENGTH).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, len(r.kept)) for r in rows) == [
        (-1, 0, 0), (-1, len(text), 0), (7, 5, 5), (7, len(text), 0), (7, len(text), 0)]
    assert remove_repeated_passages(docs.limit(0), LENGTH).collect() == []


def test_suffix_order_equals_plain_sorting():
    draw = np.random.default_rng(3)
    data = draw.integers(97, 99, 3000, dtype=np.uint8)
    starts = draw.permutation(2900)[:999]
    bounds = np.array([0, 1, 500, 500, 999])
    order = sort_suffixes(data, PrefixHashes(data), starts, bounds, 100)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        plain = sorted(range(a, b), key=lambda i: data[starts[i]:starts[i] + 100].tobytes())
        assert order[a:b].tolist() == plain
