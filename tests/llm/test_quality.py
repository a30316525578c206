import re
from collections import Counter

from marquee.llm.quality import passing, quality_report

from tests.llm.rows import clashing, corpus, odd_corpus, prose

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), n < 10 or 100 * len(inside) > 20 * n)


def test_counts_match_a_plain_count(spark):
    repeats = [(100 + i, " ".join([prose(i, 12), prose(i + 1, 9), prose(i, 7 + i % 6)]) + "\nsame line\n" * (i % 4)) for i in range(20)]
    docs = clashing(odd_corpus(spark).union(corpus(spark, repeats)))
    report = quality_report(docs)
    got = sorted((tuple(r[c] for c in ["doc_id", *COUNTS]) for r in report.collect()), key=str)
    assert got == sorted(((r.doc_id, *counted(r.text)) for r in docs.collect()), key=str)


def test_clean_text_passes_and_junk_does_not(spark):
    clean = "The people of the town went to the river and it was a warm day for all of them in the end."
    rows = [(1, clean), (2, clean.replace(" ", "### ")), (3, prose(5, 40)), (4, "word " * 50), (5, None), (6, clean)]
    kept = passing(clashing(corpus(spark, rows)))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 6]
    assert "tokens" in kept.columns
    failed = {r.doc_id: r.failed_rules for r in quality_report(corpus(spark, rows)).collect()}
    assert failed[1] == [] and failed[2] == ["symbols"] and failed[3] == ["stop_words"]


def test_texts_in_other_scripts_are_not_judged_by_these_stop_words(spark):
    # Made-up everyday sentences in Russian, Greek and Polish.
    texts = [
        "Утром мы пошли на рынок и купили хлеб, молоко и яблоки. Потом дети играли во дворе, а бабушка готовила обед. "
        "Вечером пришли соседи, мы пили чай с вареньем и долго говорили о лете, о море и о новых книгах.",
        "Το πρωί πήγαμε στην αγορά και αγοράσαμε ψωμί, γάλα και μήλα. Μετά τα παιδιά έπαιζαν στην αυλή και η γιαγιά μαγείρευε. "
        "Το βράδυ ήρθαν οι γείτονες, ήπιαμε τσάι και μιλήσαμε για το καλοκαίρι και τη θάλασσα.",
        "Rano poszliśmy na targ i kupiliśmy chleb, mleko oraz jabłka. Później dzieci bawiły się na podwórku, babcia gotowała obiad. "
        "Wieczorem przyszli sąsiedzi, piliśmy herbatę i długo rozmawialiśmy o lecie, morzu i książkach które czytamy każdego dnia.",
    ]
    assert passing(corpus(spark, list(enumerate(texts)))).count() == 3


def test_empty_table(spark):
    assert quality_report(corpus(spark, [])).count() == 0
    assert passing(corpus(spark, [])).count() == 0
