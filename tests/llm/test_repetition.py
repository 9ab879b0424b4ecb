import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from attrforge.llm.repetition import RepetitionRules, measure, repetition_report
from attrforge.llm.textbytes import packs

import pyarrow as pa


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
            "base_failed": len(words) < 10 or 100 * len(inside) > 20 * len(words)}


TEXTS = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["a", "é", "b#", "\n", " ", "  \n", "a b c d e ", "x\r\n"])).map("".join)),
                 min_size=1, max_size=8)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_counts_match_plain_counting(texts):
    got = []
    for _, data, offsets in packs(pa.array(texts, pa.string())):
        found = measure(data, offsets, RepetitionRules())
        got += [{k: found[k][i].item() for k in plain("")} for i in range(len(offsets) - 1)]
    assert got == [plain(t) for t in texts]


def test_verdict_and_odd_rows(documents):
    prose = " ".join(f"w{i}" for i in range(200))
    lines = prose + "\nbuy now and save a lot today with us\n" * 20
    rows = repetition_report(documents([(1, prose), (2, lines), (3, None), (None, ""), (1, prose)])).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, False), (1, True), (1, True), (2, False), (3, False)]
    assert repetition_report(documents([]).limit(0)).collect() == []
