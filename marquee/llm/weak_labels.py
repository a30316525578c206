"""A quality classifier trained without hand labels.

Heuristic labellers vote good, bad or nothing.  Expectation-maximisation finds from
how they agree which kinds of bad text there are and how each labeller votes on them,
and the resulting posterior labels train a linear scorer on hashed words and word shapes.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.quality import STOP_WORDS, repeated_words
from marquee.llm.text import let, staged, whole_text, words

FEATURES = 1 << 12
TRAINING_ROWS = 20_000
ROUNDS = 50
LABELLERS = ("symbols", "capitals", "echoes", "stop_words", "length", "variety", "lines", "passages")


def votes(text: Column) -> Column:
    """One character per labeller: + good, - bad, 0 no opinion."""
    n = lambda t: F.greatest(F.size(t["w"]), F.lit(1))
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", "")) / F.greatest(F.length(text), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    measured = F.struct(words(text).alias("w"), lines.alias("l"), only("#*$%&|<>!").alias("symbols"), only("A-Z").alias("capitals"))

    def shares(t):
        echoes = F.filter(t["w"], lambda w, i: F.coalesce(F.get(t["w"], i - 1) == w, F.lit(False)))
        stops = F.filter(t["w"], lambda w: w.isin(*STOP_WORDS))
        return F.struct(
            t["symbols"].alias("symbols"), t["capitals"].alias("capitals"), (F.size(echoes) / n(t)).alias("echoes"),
            (F.size(stops) / n(t)).alias("stops"), F.size(t["w"]).alias("words"),
            # Distinct words grow about with the root of a text's length, so long texts are not taken for repetitive ones.
            F.when(F.size(t["w"]) >= 10, F.size(F.array_distinct(t["w"])) / F.sqrt(n(t))).alias("variety"),
            F.when(F.size(t["l"]) >= 5, 1 - F.size(F.array_distinct(t["l"])) / F.size(t["l"])).alias("lines"),
            F.when(F.size(t["w"]) >= 10, repeated_words(t["w"]) / n(t)).alias("passages"),
        )

    def voted(t):
        vote = lambda good, bad: F.when(bad, "-").when(good, "+").otherwise("0")
        return F.concat(
            vote(t["symbols"] < 0.01, t["symbols"] > 0.06), vote(t["capitals"] < 0.2, t["capitals"] > 0.5), vote(t["echoes"] < 0.05, t["echoes"] > 0.3),
            # A few words are too little to miss stop words in.
            vote(t["stops"] > 0.03, (t["stops"] < 0.01) & (t["words"] >= 20)), vote(t["words"] >= 20, t["words"] < 5),
            vote(t["variety"] > 3, t["variety"] < 2), vote(t["lines"] < 0.15, t["lines"] > 0.3), vote(t["passages"] < 0.1, t["passages"] > 0.3),
        )

    return let(let(measured, shares), voted)


def posteriors(patterns: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """Probability that a text with these votes is good.

    ``patterns`` counts all texts by their votes, so the work does not grow with the
    corpus.  A text is good or of one of several bad kinds, each first seen by one
    labeller: a text full of symbols need not repeat itself, so labellers that find
    nothing wrong do not outvote the one that does.
    """
    total = sum(patterns.values())
    if not total:
        return {}
    size = len(next(iter(patterns)))
    # How common each kind is (good first), and how often each labeller votes bad on it.
    shares = [0.7, *[0.3 / size] * size]
    bad = [[0.2] * size, *([0.8 if i == k else 0.3 for i in range(size)] for k in range(size))]
    found: dict[str, list[float]] = {}
    for _ in range(rounds):
        for p in patterns:
            fits = [share * math.prod(b if v == "-" else 1 - b for b, v in zip(row, p) if v != "0") for share, row in zip(shares, bad)]
            found[p] = [fit / sum(fits) for fit in fits]
        for k in range(size + 1):
            weight = {p: n * found[p][k] for p, n in patterns.items()}
            shares[k] = (1 + sum(weight.values())) / (total + size + 1)
            bad[k] = [(1 + sum(w for p, w in weight.items() if p[i] == "-")) / (2 + sum(w for p, w in weight.items() if p[i] != "0")) for i in range(size)]
    return {p: kinds[0] for p, kinds in found.items()}


def hashed(text: Column, buckets: int = FEATURES) -> Column:
    """Feature numbers of a text: its words, repeats of the word before, and words with letters and digits reduced to classes."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), r"\p{N}+", "0")
    number = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")

    def of(w):
        return F.transform(w, lambda x, i: F.when(F.get(w, i - 1) == x, number(F.lit("repeated"), F.lit(1))).otherwise(number(x)))

    return F.concat(let(words(text), of), F.transform(words(shape), lambda x: number(x, F.lit("shape"))))


@F.udf(VectorUDT())
def _frequencies(numbers):
    counts = Counter(numbers)
    return SparseVector(FEATURES, sorted((i, n / len(numbers)) for i, n in counts.items()))


def linear_score(text: Column, weights: list[float], intercept: float) -> Column:
    """Probability from the mean weight of the text's features."""
    table = F.lit(weights)
    margin = let(hashed(text), lambda f: F.aggregate(f, F.lit(0.0), lambda total, i: total + F.get(table, i)) / F.greatest(F.size(f), F.lit(1)))
    return 1 / (1 + F.exp(-(margin + intercept)))


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score (0 to 1) and verdict for every row.

    Labellers vote on all rows and the kinds of text come from all votes; the linear
    scorer is fitted on about ``training_rows`` rows picked by a hash.  Null and empty
    texts score 0.  Repeated rows each get their row; an empty table gives an empty
    result.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), whole_text(docs, text_col).alias("text"))
    counts = {r["votes"]: r["count"] for r in texts.groupBy(votes(F.col("text")).alias("votes")).count().collect()}
    total = sum(counts.values())
    if not total:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    labels = posteriors(counts)
    share = min(1.0, training_rows / total)
    picked = texts.where((F.abs(F.xxhash64("text") % 1_000_000) < share * 1_000_000) & (F.col("text") != ""))
    good = F.create_map(*[F.lit(x) for item in labels.items() for x in item])[votes(F.col("text"))]
    # A posterior is two weighted examples, one of each class.
    both = F.array(F.struct(F.lit(1.0).alias("label"), good.alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - good).alias("weight")))
    examples = staged(picked.select(hashed(F.col("text")).alias("numbers"), both.alias("both")), "examples")
    training = examples.select(_frequencies("numbers").alias("features"), "both")
    training = training.select("features", F.explode("both").alias("e")).select("features", "e.label", "e.weight")
    model = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=60, standardization=False).fit(training)
    score = F.when(F.col("text") == "", 0.0).otherwise(linear_score(F.col("text"), model.coefficients.toArray().tolist(), model.intercept))
    return texts.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)
