import os
from collections import Counter

from pyspark.sql import functions as F

from marquee.llm.weak_labels import posteriors, quality_scores, votes

from tests.llm.rows import clashing, corpus, odd_corpus


def test_accuracies_follow_from_agreement():
    # Two labellers that agree, and one that says the same whatever the text.
    found = posteriors({"+++": 700, "--+": 280, "+-+": 10, "-++": 10})
    assert found["+++"] > 0.95 and found["--+"] < 0.05


def test_scores_agree_with_hand_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_scores(clashing(docs)).join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_one_repeated_word_is_bad(spark, data_root):
    # Made-up texts of one word, on one line, on many lines and after an ordinary start.
    made = [(-1, "Der " * 300), (-2, "the\n" * 200), (-3, "Der Hund und die Katze sind im Haus. " + "Haus " * 400)]
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(made, "doc_id long, text string"))
    voted = docs.select("doc_id", votes(F.col("text")).alias("votes")).where("votes is not null").collect()
    labels = posteriors(Counter(r.votes for r in voted))
    assert all(labels[r.votes] < 0.1 for r in voted if r.doc_id < 0)
    assert not any(r.kept for r in quality_scores(docs).where("doc_id < 0").collect())


def test_odd_rows_and_empty_table(spark):
    rows = quality_scores(odd_corpus(spark)).collect()
    assert len(rows) == odd_corpus(spark).count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id: r.kept for r in rows}[0] is False
    assert quality_scores(corpus(spark, [])).count() == 0
