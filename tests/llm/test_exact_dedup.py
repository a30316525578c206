import hashlib
import string
from collections import defaultdict

import pytest

from marquee.llm.exact_dedup import duplicate_groups, without_copies

from tests.llm.rows import clashing, corpus, odd_corpus

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_groups_match_a_plain_grouping(spark, keep):
    copies = [(200 + i, ["Same TEXT", "same text", "SAME text\u00c4", "same text\u00e4"][i % 4]) for i in range(40)]
    docs = odd_corpus(spark).union(corpus(spark, copies)).repartition(40)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r.text or "").translate(LOWER)].append(r.doc_id)
    best = max if keep == "largest" else min
    want = []
    for text, ids in groups.items():
        stays = best((i for i in ids if i is not None), default=None)
        want += [(i, stays, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = duplicate_groups(clashing(docs), keep=keep).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str) == sorted(want, key=str)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_one_whole_row_of_each_text_stays(spark):
    docs = clashing(odd_corpus(spark))
    left = without_copies(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "").translate(LOWER) for r in left.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {(r.text or "").translate(LOWER) for r in docs.collect()}


def test_empty_table(spark):
    assert duplicate_groups(corpus(spark, [])).count() == 0
    assert without_copies(corpus(spark, [])).count() == 0
