"""Small made-up corpora for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, rows, schema=SCHEMA):
    """Rows of (doc_id, text[, source]) in the shape of ``documents``."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else None, None) for r in rows]
    return spark.createDataFrame(full, schema)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


# Made up for the tests: null, empty, blank, very long, mixed white space, other scripts.
ODD = [None, "", " \t\n\x0b ", "one", "A\u00c4 b\u00a0c\x1cd  e", "x" * 50_000, prose(1, 20_000), "\u6f22\u5b57 \U0001f600 \u0130I\u0307", "a b c d e " * 7]


def odd_corpus(spark):
    """Odd texts, each once; then repeated rows, a row without an id and one id with two texts."""
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(ODD)]
    rows += [rows[8], rows[8], (None, "no id here", None), (3, "other text under id 3", "s0")]
    return corpus(spark, rows)


def clashing(df):
    """``df`` with more columns whose names the operators use inside."""
    from pyspark.sql import functions as F

    names = ["row", "key", "kept", "size", "words", "print", "row_id", "row_hash", "of", "length", "host", "tokens", "m"]
    return df.select("*", *[F.lit("x").alias(n) for n in names])
