import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm import token_alignment
from marquee.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, Aligner, token_partners

from tests.llm.rows import clashing, corpus, odd_corpus

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def sides():
    a = Tokenizer.from_file(os.path.join(FOLDER, BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_TOKENIZER))
    with open(os.path.join(FOLDER, BYTE_TOKENIZER), encoding="utf-8") as x, open(os.path.join(FOLDER, PIECE_TOKENIZER), "rb") as y:
        aligner = Aligner(x.read(), y.read())
    return aligner, lambda t: a.encode(f" {t}", add_special_tokens=False).ids, b.encode


def plainly(text, sides):
    """Numbers of tokens and groups, the groups' digest and all links, token by token."""
    aligner, *encoders = sides
    ids = [encode(text) for encode in encoders] if text else [[], []]
    spelled = [[side.tokens[i] for i in x] for side, x in zip(aligner.sides, ids)]
    if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
        return 0, 0, 0, "", []
    spans = []
    for side in spelled:
        at, found = 0, []
        for token in side:
            found.append((at, at := at + len(token)))
        spans.append(found)
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups = []
    for start, end in zip([0, *cuts], cuts):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(x, side) if start <= s and e <= end) for x, side in zip(ids, spans)))
    near = [(i, j) for i, (s, e) in zip(ids[0], spans[0]) for j, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
    return len(ids[0]), len(ids[1]), len(cuts), sha256(";".join(groups).encode()).hexdigest(), near


def odd_texts(number):
    rng = random.Random(8)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "▁", "中", "\U0001f600", "'s", "!", "12", "\x1c", "\x00", " ", "　", "ﬁ", "é", "<s>", "<|endoftext|>", "ing", "the "]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(number)]


def test_texts_align_as_whole_texts_do(sides):
    texts = odd_texts(3000)
    for text, found in zip(texts, sides[0](texts)):
        n_a, n_b, n_groups, digest, near = plainly(text, sides)
        assert (n_a, n_b, n_groups, len(near), digest) == tuple(found[:5]), text
    assert sum(bool(f[0]) for f in sides[0](texts)) > 1000


@pytest.mark.parametrize("at_once", [token_alignment.PAIRS_AT_ONCE, 50])
def test_partners_match_a_plain_count(spark, sides, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    texts = [*odd_texts(150), None, "", "the same text", "the same text"]
    docs = corpus(spark, list(enumerate(texts)))
    found = {r.doc_id: tuple(r)[1:] for r in token_partners(clashing(docs.repartition(3)), FOLDER).collect()}
    each = [plainly(t, sides) for t in texts]
    counts = Counter(pair for *_, near in each for pair in set(near))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for i, (n_a, n_b, n_groups, digest, near) in enumerate(each):
        assert found[i] == (n_a, n_b, n_groups, len(near), sum(counts[p] == best[p[0]] for p in near), sum(counts[p] for p in near), digest)


def test_odd_rows_and_empty_table(spark):
    docs = odd_corpus(spark)
    assert token_partners(docs, FOLDER).count() == docs.count()
    assert token_partners(corpus(spark, []), FOLDER).count() == 0
