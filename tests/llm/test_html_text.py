import random
import time

import pytest

from marquee.llm.html_text import MARK, example_page, features, kept_text, log_odds, consistent, main_text, parse, train

SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def trees(spark):
    return train(spark)


def test_made_pages_not_trained_on(trees):
    rng, right, pages = random.Random(99), 0, 200
    for _ in range(pages):
        page = parse(example_page(rng))
        got = kept_text(page, consistent(page, log_odds(trees, features(page))))
        marked = [run for _, _, run in page.runs if MARK in run]
        blocks = got.split("\n")
        right += all(MARK in b for b in blocks) and sum(b.count(MARK) for b in blocks) == len(marked)
    assert right >= 0.9 * pages


# Invented pages: an ordinary one, one with open and crossed tags, and one without any markup.
ORDINARY = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A  title</h1><p>First &amp; &lt;best&gt;\n line.<br>Next</p><script>var t="</p>";</script>
<p>Second <b>bold</b>er line, with more text in it.</p></article><aside class="sidebar"><p>Read this too.</p></aside>
<section id="comments"><div class="comment"><p>I liked this long article, it was good.</p></div></section><footer>&copy; 2026</footer></body></html>"""
BROKEN = '<body><nav><a href="/">Home</a></nav><div class="ad">Buy.</div><article><h1>Head</h1><p><b>One line here.<br><p>Two lines here.<p>Cut &am'


def test_text_of_pages(spark, trees):
    rows = [(1, "u", ORDINARY), (2, None, BROKEN), (3, "u", None), (4, "u", ""), (1, "u", ORDINARY), (None, "u", "<p>" * 3000)]
    got = [(r.page_id, r.text, r.n_chars) for r in main_text(spark.createDataFrame(rows, SCHEMA), trees=trees).collect()]
    first = "A title\nFirst & <best> line. Next\nSecond bolder line, with more text in it."
    second = "Head\nOne line here.\nTwo lines here.\nCut &am"
    assert got == [(1, first, len(first)), (2, second, len(second)), (3, "", 0), (4, "", 0), (1, first, len(first)), (None, "", 0)]


def test_silent_elements_without_end_tags():
    read = lambda source: " ".join(" ".join(run for _, _, run in parse(source).runs).split())
    assert read("<html><head><title>T</title><meta charset=a><body><p>Text</p>") == "Text"
    assert read("<head><title>T</title><style>p{}</style><p>Text</p>") == "Text"
    assert read("<head><title>T<body><p>Text</p>") == "Text"
    assert read('<p>One <svg viewBox="0 0 1 1"/>two</p><p>three <svg><style/><path d="M0"/></svg>four</p>') == "One two three four"
    assert read("<p>One <svg><path d='M0'></p><p>two</p><div><span><button>no</span> three</div>") == "One two three"
    assert read("<div>One <script>var a = 1</div><p>two</p><select><option>no</select> three") == "One two three"
    assert read("<p>One<script>if (a<b) t='</p>'</script> two<button><b>no</i></b>no</button> three") == "One two three"


# Made-up ends of pages that were cut off while being fetched.
CUT_OFF = [
    "<p " + "data-a='b' class=\"c\" " * 20,
    "<script>for (i = 0; i<n; i++) { s += '\"' + a[i] + \"'\"; " * 20,
    'if a <b and "c" or \'d\' then "e" is it\'s ' * 20,
    "<!doctype " * 20,
    "<a href=\"" * 20,
]


@pytest.mark.parametrize("tail", CUT_OFF)
def test_cut_off_pages_keep_their_text_and_take_time_by_length(tail):
    def took(times):
        start = time.perf_counter()
        page = parse("<article><p>The text.</p>" + tail * times)
        assert page.runs[0][2] == "The text."
        return time.perf_counter() - start

    took(1)
    assert took(2000) < 40 * max(took(200), 0.005)


def test_empty_table(spark, trees):
    assert main_text(spark.createDataFrame([], SCHEMA), trees=trees).count() == 0
