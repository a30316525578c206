import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from marquee.llm.packing import WordEncoder, best_fit, packed, packed_documents

from tests.llm.rows import clashing, corpus, odd_corpus, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_rebuild_every_document(spark):
    docs = clashing(odd_corpus(spark).union(corpus(spark, [(20, "It's <|endoftext|>done\u00a0now\x85 e\u0301 \u03a3\u03a3 1234"), (21, prose(3, 3000))])))
    tokenizer = Tokenizer.from_file(FILE)
    rows = packed_documents(docs, FILE).collect()
    assert_gapless(rows, 2048)
    want = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want.append((r.doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted([(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows], key=str) == sorted(want, key=str)


def test_spellings_of_a_word_are_tokenised_once():
    tokenizer = Tokenizer.from_file(FILE)
    encode, whole = WordEncoder(tokenizer.to_str()), []
    ids = encode._ids
    encode._ids = lambda words: whole.extend(words) or ids(words)
    # Made-up texts: capitals, closing marks, accents that only fit small letters, added tokens in capitals.
    for text in ["Word word, WORD... word", "H\u0331 h\u0331 I\u0307s Is", "a<|ENDOFTEXT|>B <|endoftext|>, it's, IT'S \u03a3\u00c9, x\x0by 12."]:
        assert encode(text.encode()) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert b"word" not in whole and b"word," not in whole


def test_few_sequences(spark):
    lengths = [1 + (i * i * 7919) % 100 for i in range(3000)] + [60] * 900
    rows = packed(spark.createDataFrame([(n,) for n in lengths], "length long"), capacity=100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    least = max(-(-sum(lengths) // 100), sum(n > 50 for n in lengths))
    assert assert_gapless(rows, 100) <= 1.01 * least + 1


def test_work_does_not_grow_with_the_number_of_pieces():
    counts = {n: 10**9 + n for n in range(1, 2049)}
    runs = best_fit(counts)
    assert sum(r[2] for r in runs) == sum(counts.values()) and len(runs) < 50_000


def test_empty_table(spark):
    assert packed_documents(corpus(spark, []), FILE).count() == 0
