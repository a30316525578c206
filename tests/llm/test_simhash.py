import random

import numpy as np
import pytest
import xxhash

from marquee.llm.components import components
from marquee.llm.simhash import blocks_for, close_pairs, fingerprint, near_duplicates, without_near_copies

from tests.llm.rows import ODD, clashing, corpus, odd_corpus, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ODD[1:])
def test_fingerprint_matches_a_plain_one(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_close_pairs_are_all_found(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(150):
        center = rng.getrandbits(64)
        prints |= {center, *(center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(6))}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    unsigned = lambda n: n % (1 << 64)
    want = {(min(a, b), max(a, b)) for i, a in enumerate(signed) for b in signed[:i] if (unsigned(a) ^ unsigned(b)).bit_count() <= 4}
    for blocks in (None, 5, 8):
        pairs = [(r.a, r.b) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), blocks=blocks).collect()]
        assert set(pairs) == want and len(pairs) == len(want) > 500


def test_copies_of_fingerprints_are_never_broadcast(spark):
    pairs = close_pairs(spark.createDataFrame([(n,) for n in range(100)], "print long"))
    assert pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_more_fingerprints_share_more_bits():
    shared = lambda n: 64 * (blocks_for(n) - 4) // blocks_for(n)
    assert blocks_for(0) == 6
    assert all(shared(10**k) >= min(32, (10**k).bit_length()) for k in range(13))


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({n for link in links for n in link}, links)
    assert {n: found.get(n, n) for n in want} == want


def test_near_copies_share_a_component(spark):
    base = prose(7, 2000)
    near = [(100 + i, base + f" tail{i}") for i in range(8)]
    docs = odd_corpus(spark).union(corpus(spark, [*near, (50, prose(8, 2000))]))
    texts = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    prints = {p for _, p in texts}
    rooted = roots(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4])
    least = {}
    for i, p in texts:
        if i is not None:
            least[rooted[p]] = min(i, least.get(rooted[p], i))
    want = sorted([(i, f"{p:016x}", least.get(rooted[p])) for i, p in texts], key=str)
    found = near_duplicates(clashing(docs))
    assert sorted([(r.doc_id, r.fingerprint, r.component_id) for r in found.collect()], key=str) == want
    left = without_near_copies(clashing(docs)).collect()
    assert len(left) == len(set(rooted.values()))
    assert {r.doc_id for r in left} == {c for _, _, c in want}


def test_empty_table(spark):
    assert near_duplicates(corpus(spark, [])).count() == 0
    assert without_near_copies(corpus(spark, [])).count() == 0
