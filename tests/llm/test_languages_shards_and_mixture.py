import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from attrforge.llm import source_mixture
from attrforge.llm.language_model import new_model
from attrforge.llm.languages import _quota, identify_languages, learn_languages
from attrforge.llm.shards import assign_shards
from attrforge.llm.source_mixture import entropy, find_mixture, mix_sources


def test_gradients_match_differences():
    model, draw = new_model(["a", "b", "c"], units=4), np.random.default_rng(1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    words, language = draw.integers(97, 100, (6, 5)), draw.integers(0, 3, 6)
    _, gradients = model.gradients(words, language)
    for name, weights in model.weights.items():
        at = tuple(draw.integers(97, 100) if n == 256 else draw.integers(0, n) for n in weights.shape)
        loss = []
        for step in (1e-2, -2e-2):
            weights[at] += step
            loss.append(model.gradients(words, language)[0])
        weights[at] += 1e-2
        assert gradients[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-2, abs=2e-3)


def test_held_out_texts_are_named(documents):
    # Two made-up languages that share letters but not syllables.
    draw = random.Random(4)
    speak = lambda parts: " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(60))
    kinds = {"xx": ["ba", "do", "ki"], "yy": ["ab", "od", "ik"]}
    docs = documents([(i, speak(kinds[lang]), lang, None, None) for i, lang in enumerate(["xx", "yy"] * 40)])
    model = learn_languages(docs.where("doc_id < 60"))
    rows = identify_languages(docs, model).collect()
    assert np.mean([r.lang_pred == r.doc.lang for r in rows if r.doc.doc_id >= 60]) >= 0.95
    odd = identify_languages(documents([(1, None), (2, ""), (3, "12 !? ½²"), (4, "bado " * 9000)]), model).collect()
    assert [(r.lang_pred, 0 <= r.score <= 1) for r in odd] == [("und", True)] * 3 + [("xx", True)]
    assert learn_languages(documents([(1, "text")])) is None
    assert identify_languages(documents([(1, "text")]), None).first().lang_pred == "und"


def test_languages_without_spaces_are_told_apart_by_what_follows_what(documents):
    # Two made-up languages of the same syllables, in another order and without any space.
    draw = random.Random(6)
    speak = lambda parts: "".join(draw.choices(parts, k=90))
    kinds = {"xx": ["東京山", "水火木"], "yy": ["京東水", "山木火"]}
    docs = documents([(i, speak(kinds[lang]), lang, None, None) for i, lang in enumerate(["xx", "yy"] * 40)])
    rows = identify_languages(docs, learn_languages(docs.where("doc_id < 60"))).collect()
    assert np.mean([r.lang_pred == r.doc.lang for r in rows if r.doc.doc_id >= 60]) >= 0.95


def test_rare_languages_are_learnt_beside_many_copies(documents):
    # Two made-up languages; most rows are copies of a few texts in the first.
    draw = random.Random(5)
    speak = lambda parts: " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(60))
    common, rare = ["ba", "do", "ki"], ["ux", "ez", "yq"]
    texts = [speak(common) for _ in range(40)]
    rows = [(i, texts[i % 4 if i < 2000 else i % 40], "xx", None, None) for i in range(2400)]
    rows += [(5000, speak(rare), "yy", None, None)]
    model = learn_languages(documents(rows), sample_rows=30)
    assert model.languages == ["xx", "yy"]
    unseen = documents([(i, speak(rare if i % 2 else common)) for i in range(20)])
    assert all(r.lang_pred == ("yy" if r.doc.doc_id % 2 else "xx") for r in identify_languages(unseen, model).collect())


@pytest.mark.parametrize(("counts", "rows", "quota"), [([5, 1000, 1000], 105, 50), ([3, 4], 100, 4), ([9, 9, 9], 2, 1)])
def test_small_languages_leave_their_quota_to_others(counts, rows, quota):
    assert _quota(counts, rows) == quota


def test_shards_are_even_and_keep_equal_texts_together(documents):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abc é", k=draw.randint(0, 300))) for _ in range(900)] + ["same text"] * 150 + [None, "", None]
    rows = [(i, t, draw.choice(["en", None]), draw.choice(["s1", "s2", None]), None) for i, t in enumerate(texts)]
    got = assign_shards(documents(rows), 8).collect()
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert len(got) == len(texts) and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 150 * 10
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert assign_shards(documents([]).limit(0), 8).collect() == []


def test_other_shards_are_even_beside_a_group_of_a_third_of_the_bytes(documents):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abc", k=draw.randint(0, 300))) for _ in range(900)]
    group = ["x" * 149] * (sum(len(t) + 1 for t in texts) // 300)
    rows = [(i, t, draw.choice(["en", "fr"]), draw.choice(["s1", "s2"]), None) for i, t in enumerate(texts + group)]
    sizes, homes = defaultdict(int), set()
    for r in assign_shards(documents(rows), 8).collect():
        sizes[r.shard] += r.size
        homes |= {r.shard} if r.doc_id >= 900 else set()
    assert len(homes) == 1 and sizes.pop(homes.pop()) == 150 * len(group)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 900


def test_mixtures_meet_their_targets():
    tokens = [1_000_000, 90_000, 8_000, 0]
    mixture = find_mixture(tokens, max_passes=3)
    assert max(mixture.passes) == pytest.approx(3, abs=1e-6) and min(mixture.passes) == 1
    assert sum(mixture.weights) == pytest.approx(1)
    middle = (entropy([t / sum(tokens) for t in tokens]) + math.log2(3)) / 2
    assert entropy(find_mixture(tokens, None, middle).weights) == pytest.approx(middle, abs=1e-6)


def test_blocks_hold_each_source_by_its_weight(documents, monkeypatch):
    monkeypatch.setattr(source_mixture, "BUCKET_ROWS", 50)
    rows = [(i, "word " * 10, None, "large" if i % 10 else None, None) for i in range(2000)] + [(5000, None, None, "empty", None)]
    uses = mix_sources(documents(rows), max_passes=2, block_tokens=5500).collect()
    passes, blocks = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for r in uses:
        passes[r.doc_id] += 1
        blocks[r.block][r.source] += r.tokens
    assert set(passes) == {r[0] for r in rows}
    assert {passes[i] for i in range(2000) if i % 10} == {1} and {passes[i] for i in range(0, 2000, 10)} == {2}
    assert len(blocks) == 4
    assert all(b["large"] == pytest.approx(4500, abs=20) and b[None] == pytest.approx(1000, abs=20) for b in blocks.values())
    assert mix_sources(documents([]).limit(0)).collect() == []
