import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from attrforge.llm.exact_copies import mark_exact_copies, sha256

TEXTS = ["a  b", "a b", "a\tb", "a b ", "", None, " ", "  ", "x", "a b", "a b", "é", "é", "x" * 70_000, "x" * 70_000]


def groups(texts):
    found = defaultdict(list)
    for i, text in enumerate(texts):
        found[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(i)
    return {i: (min(g), len(g), i == min(g)) for g in found.values() for i in g}


@pytest.mark.parametrize("digest", [sha256, lambda content: F.length(content).cast("string")])
def test_groups_match_plain_grouping_even_if_digests_meet(documents, digest):
    rows = mark_exact_copies(documents(enumerate(TEXTS)), digest=digest).collect()
    assert {r.doc.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == groups(TEXTS)


def test_later_arrivals_are_compared_with_earlier_ones(documents, tmp_path):
    folder = str(tmp_path)
    mark_exact_copies(documents([(5, "one"), (6, "two")]), folder)
    rows = mark_exact_copies(documents([(3, "one"), (9, "two")]), folder).collect()
    assert {r.doc.doc_id: r.keep_id for r in rows} == {5: 3, 3: 3, 6: 6, 9: 6}


def test_repeated_and_null_ids_keep_one_row_each(documents):
    rows = mark_exact_copies(documents([(4, "t"), (4, "t"), (None, "t"), (None, "u"), (None, "u")])).collect()
    assert sorted((r.doc.text, r.keep_id, r.group_size) for r in rows if r.kept) == [("t", 4, 3), ("u", None, 2)]


def test_empty_table(documents):
    assert mark_exact_copies(documents([]).limit(0)).collect() == []
