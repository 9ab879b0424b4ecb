import random
import re

import pytest

from attrforge.llm import near_copies as operator
from attrforge.llm.near_copies import near_copies


def expected(texts):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def corpus():
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 7)))
    texts = [None, "", " \n", "one two", "One  two", "one two three four five", "x" * 50_000]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(30, 400))]
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 9)):
            copy = [word() if draw.random() < draw.choice([0.005, 0.02, 0.04, 0.08]) else w for w in base]
            texts.append(" ".join(copy).upper())
    passage = " ".join(word() for _ in range(60))
    return texts + [f"{' '.join(word() for _ in range(90))} {passage}" for _ in range(30)]


@pytest.mark.parametrize("block", [None, 3])
def test_groups_match_all_pairs(documents, monkeypatch, block):
    if block:
        monkeypatch.setattr(operator, "POSTING_ROWS", block)
        monkeypatch.setattr(operator, "GROUP_SHINGLES", 500)
    texts = corpus()
    rows = near_copies(documents(enumerate(texts))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected(texts)


def test_repeated_and_null_ids_and_an_empty_table(documents):
    docs = documents([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "other words")])
    rows = near_copies(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert sorted((r.component_id or -1) for r in rows if r.kept) == [-1, 4]
    assert near_copies(docs.limit(0)).collect() == []
