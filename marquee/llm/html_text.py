"""Main text of web pages: boosted trees score the page's elements, then one
consistent choice is made for the whole tree of elements."""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text import whole_text

# Elements whose text is not read. Those of the first kind hold no markup and reach to their end tag.
RAW = {tag: re.compile(rf"</{tag}\b[^<>]*+>?", re.I) for tag in ("script", "style", "noscript", "iframe", "textarea", "title")}
SILENT = {"template", "svg", "select", "button"}
METADATA = {"head", "meta", "link", "base"}
# Every part takes all it can and never gives back, so a page is read once. A quoted value may hold ">"; a tag that is cut off ends with the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

HEADINGS = {f"h{i}" for i in range(1, 7)}
BLOCKS = HEADINGS | set(
    "html body div section article main header footer nav aside form fieldset p ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption blockquote pre figure figcaption address details summary hr center dialog menu".split()
)
# An element of the first kind ends open ones of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "table", "menu"}

ASIDE_NAMES = set(
    "nav navbar navigation menu header masthead topbar footer bottom sidebar side aside rail ad ads advert advertisement adsense banner promo "
    "sponsor sponsored cookie cookies consent notice gdpr alert popup modal overlay comment comments reply replies disqus discussion form login "
    "signup subscribe newsletter search share sharing social related recommended breadcrumb breadcrumbs pagination pager widget toolbar legal copyright".split()
)
MAIN_NAMES = set("article content main post entry story body text page prose".split())
TAG_GROUPS = [{"nav", "menu"}, {"header"}, {"footer"}, {"aside", "dialog"}, {"form", "fieldset"}, {"article", "main"}, HEADINGS, {"p", "blockquote", "pre"}, {"ul", "ol", "li", "dl"}, {"table", "tr", "td", "th"}]


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    names: set[str]
    place: int = 0
    children: int = 0
    tags: int = 1
    chars: int = 0
    linked: int = 0
    stops: int = 0


@dataclass
class Page:
    """Block elements in page order, and the text runs: (element, new block?, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, 0, set())])
    runs: list[tuple[int, bool, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Elements and text of a page; open, crossed and cut-off markup is accepted.

    A silent element without its end tag ends with the element around it.
    """
    page, at, links, fresh, last = Page(), 0, 0, True, 0
    # The silent element that is open, the elements open in it, those around it that are no blocks, and raw ones that never end.
    silent, inside, around, endless = "", Counter(), Counter(), set()
    elements = page.elements

    def text(upto: int) -> None:
        nonlocal fresh
        if last < upto and not silent:
            run = html.unescape(source[last:upto])
            if bare := run.strip():
                e = elements[at]
                e.chars += len(bare)
                e.linked += len(bare) * (links > 0)
                e.stops += bare.count(".") + bare.count(",")
            page.runs.append((at, fresh, run))
            fresh = False

    def leave(tags: set[str], within: set[str]) -> None:
        nonlocal at
        e = at
        while e > 0 and elements[e].tag not in within:
            if elements[e].tag in tags:
                at = elements[e].parent
                return
            e = elements[e].parent

    def surrounds(tag: str) -> bool:
        e = at
        while e > 0 and elements[e].tag != tag:
            e = elements[e].parent
        return e > 0 or around[tag] > 0 or tag in ("html", "head", "body")

    while m := MARKUP.search(source, last):
        text(m.start())
        last = m.end()
        if not (tag := m["tag"]):
            continue
        tag, empty = tag.lower(), m["attributes"].endswith("/")
        if silent and m["end"]:
            if inside[tag]:
                inside[tag] -= 1
                continue
            if tag != silent and not surrounds(tag):
                continue
            closed, silent = tag == silent, ""
            if closed:
                continue
        elif silent and (tag == "body" or silent in ("svg", "title") and tag in BLOCKS and not inside["foreignobject"]):
            silent = ""
        if tag in RAW and not m["end"] and not (empty and silent == "svg"):
            if tag not in endless:
                if end := RAW[tag].search(source, last):
                    last = end.end()
                    continue
                endless.add(tag)
            if not silent:
                silent, inside = tag, Counter()
                continue
        if silent:
            inside[tag] += not empty
            continue
        if tag in SILENT and not m["end"]:
            if not (empty and tag == "svg"):
                silent, inside = tag, Counter()
            continue
        if tag in METADATA:
            continue
        if tag not in BLOCKS:
            around[tag] = max(0, around[tag] + (-1 if m["end"] else 1))
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag == "br":
            page.runs.append((at, fresh, " "))
            fresh = False
        elif tag in BLOCKS:
            fresh = True
            if m["end"]:
                leave({tag}, set())
                continue
            leave({"p", *HEADINGS}, BLOCKS - HEADINGS - {"p"})
            if tag in CLOSES:
                leave(CLOSES[tag], HOLDERS)
            if tag in ("html", "body", "hr"):
                continue
            found = {w for groups in NAMED.findall(m["attributes"]) for w in re.split(r"[^a-z]+", "".join(groups).lower())}
            parent = elements[at]
            elements.append(Element(tag, at, parent.depth + 1, found, parent.children))
            parent.children += 1
            at = len(elements) - 1
        elif last > m.start():
            elements[at].tags += 1
    text(len(source))
    return page


def features(page: Page) -> np.ndarray:
    """A row per element: tag, attribute names, depth, place among siblings, and how dense its subtree's text is."""
    elements = page.elements
    sums = [[e.tags, e.chars, e.linked, e.stops] for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        up = sums[elements[i].parent]
        for k in range(4):
            up[k] += sums[i][k]
    table, above = np.zeros((len(elements), len(TAG_GROUPS) + 15)), []
    for i, e in enumerate(elements):
        tags, chars, linked, stops = sums[i]
        parent = max(e.parent, 0)
        outside = bool(e.names & ASIDE_NAMES) or e.tag in ("nav", "aside", "footer", "form", "dialog", "menu")
        inside = bool(e.names & MAIN_NAMES) or e.tag in ("article", "main")
        up_outside, up_inside = above[parent] if i else (False, False)
        above.append((outside or up_outside, inside or up_inside))
        siblings = elements[parent].children
        table[i] = [
            *(e.tag in group for group in TAG_GROUPS), bool(e.names & ASIDE_NAMES), bool(e.names & MAIN_NAMES), up_outside, up_inside, e.depth,
            e.place, siblings - e.place, siblings, e.children, math.log1p(chars), linked / max(chars, 1), chars / tags, stops / max(chars, 1),
            chars / max(sums[parent][1], 1), math.log1p(sums[parent][1] / max(siblings, 1)),
        ]
    return table


def consistent(page: Page, scores: np.ndarray) -> list[bool]:
    """The likeliest choice in which whatever lies in a dropped element is dropped too."""
    elements = page.elements
    keep, drop = scores.tolist(), [0.0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        keep[elements[i].parent] += max(keep[i], drop[i])
    chosen = [True] * len(elements)
    for i in range(1, len(elements)):
        chosen[i] = chosen[elements[i].parent] and keep[i] > 0
    return chosen


def kept_text(page: Page, chosen: list[bool]) -> str:
    blocks, open_block = [], False
    for element, fresh, run in page.runs:
        if fresh:
            open_block = False
        if chosen[element]:
            if open_block:
                blocks[-1].append(run)
            else:
                blocks.append([run])
                open_block = True
    return "\n".join(b for b in (" ".join("".join(runs).split()) for runs in blocks) if b)


MARK = ""


def example_page(rng: random.Random) -> str:
    """A made page whose main text is marked, in one of many layouts, for training."""
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuv") for _ in range(rng.randint(2, 9)))
    some = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    sentence = lambda: some(3, 18).capitalize() + rng.choice([".", ".", ".", "?", ""])
    name = lambda *names: rng.choice(["", f' class="{rng.choice(names)}"', f' id="{rng.choice(names)}"', f' class="{rng.choice(names)} {word()}"'])
    sure = lambda *names: f' {rng.choice(["class", "id"])}="{rng.choice(names)}"'
    links = lambda n: "".join(f'<li><a href="/{word()}">{some(1, 3)}</a></li>' for _ in range(n))
    paragraph = lambda mark="": f"<p>{mark}{' '.join(sentence() for _ in range(rng.choice([1, 1, 2, 5, 9])))}{rng.choice(['</p>', ''])}"

    def main() -> str:
        parts = [rng.choice([f"<h1>{MARK}{some(1, 12)}</h1>", f"<header><h1>{MARK}{some(2, 9)}</h1></header>", ""])]
        for _ in range(rng.choice([1, 2, 4, 8, 15])):
            parts.append(rng.choices([
                paragraph(MARK), f"<h2>{MARK}{some(1, 6)}</h2>", f"<ul>{''.join(f'<li>{MARK}{some(2, 12)}</li>' for _ in range(rng.randint(1, 5)))}</ul>",
                f"<blockquote>{paragraph(MARK)}</blockquote>", f"<table><tr><td>{MARK}{some(1, 3)}</td><td>{MARK}{some(1, 3)}</td></tr></table>",
                f"<div>{MARK}{sentence()}</div>", f"<pre>{MARK}{some(3, 20)}</pre>", f'<p>{MARK}{sentence()} <a href="/">{some(1, 4)}</a> {sentence()}</p>',
            ], [9, 1, 1, 1, 1, 1, 1, 2])[0])
        if rng.random() < 0.3:
            parts.insert(rng.randint(1, len(parts)), f"<div{sure('ad', 'advert', 'promo', 'share', 'related', 'newsletter')}>{sentence()}</div>")
        tag, names = rng.choice([("article", name("post", "entry", "story")), ("main", name("content")), ("div", sure("content", "article", "main", "post-body", "entry-content", "story")), ("section", sure("content", "article", "text"))])
        return f"<{tag}{names}>{''.join(parts)}</{tag}>"

    before = [
        f"<nav{name('menu', 'nav')}><ul>{links(rng.randint(2, 9))}</ul></nav>", f"<header{name('header', 'masthead', 'top')}><h1>{some(1, 4)}</h1><p>{sentence()}</p></header>",
        f"<div{sure('menu', 'navbar', 'breadcrumb')}>{''.join(f'<a href=/>{some(1, 2)}</a> ' for _ in range(5))}</div>", f"<div{sure('ad', 'ads', 'banner', 'sponsored')}>{sentence()}{sentence()}</div>",
        f"<div{sure('cookie', 'notice', 'consent', 'cookie-notice', 'alert')}><p>{sentence()}</p><button>{word()}</button></div>",
    ]
    after = [
        f"<aside{name('sidebar', 'related', 'widget')}><h3>{some(1, 3)}</h3>{paragraph()}<ul>{links(4)}</ul></aside>", f"<div{sure('sidebar', 'side', 'related')}><h3>{some(1, 3)}</h3>{paragraph()}{paragraph()}</div>",
        f"<{rng.choice(['section', 'div'])}{sure('comments', 'comment-list', 'replies', 'discussion')}>" + "".join(f"<div{name('comment', 'reply')}>{paragraph()}</div>" for _ in range(rng.randint(1, 8))) + "</div></section>",
        f"<form{name('search', 'subscribe')}><label>{some(1, 4)}</label><p>{sentence()}</p><input></form>", f"<div{sure('ad', 'advert', 'promo')}>{sentence()}</div>",
    ]
    footer = rng.choice([f"<footer{name('footer', 'legal')}>&copy; {some(1, 6)} {sentence()}</footer>", f"<div{sure('footer', 'copyright', 'bottom')}><p>{sentence()}</p></div>", ""])
    body = "".join(rng.sample(before, rng.randint(0, 4))) + main() + "".join(rng.sample(after, rng.randint(0, 4))) + footer
    for _ in range(rng.choice([0, 0, 1, 2])):
        body = f"<div{name('wrapper', 'container', 'page', 'row')}>{body}</div>"
    return f"<html><head><title>{word()}</title></head><body>{body}</body></html>"


Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def train(spark: SparkSession, pages: int = 400, trees: int = 12, depth: int = 4, seed: int = 11) -> list[Tree]:
    """Boosted trees fitted on the elements of ``pages`` made pages; an element is good if it holds main text."""
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        page = parse(example_page(rng))
        good = [0.0] * len(page.elements)
        for element, _, run in page.runs:
            while MARK in run and element >= 0 and not good[element]:
                good[element], element = 1.0, page.elements[element].parent
        rows += [(x, y) for x, y in zip(features(page).tolist(), good)]
    examples = spark.createDataFrame(rows, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label").coalesce(2).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(examples)
    examples.unpersist()
    return [_flat(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]


def _flat(root, weight: float) -> Tree:
    """A fitted tree as arrays: feature (-1 at a leaf), threshold, left child (right is next), value."""
    nodes, feature, threshold, left, value = [root], [], [], [], []
    for node in nodes:
        leaf = node.subtreeDepth() == 0
        feature.append(-1 if leaf else node.split().featureIndex())
        threshold.append(0.0 if leaf else node.split().threshold())
        left.append(0 if leaf else len(nodes))
        value.append(2 * weight * node.prediction())
        if not leaf:
            nodes += [node.leftChild(), node.rightChild()]
    return np.array(feature), np.array(threshold), np.array(left), np.array(value)


def log_odds(trees: list[Tree], table: np.ndarray) -> np.ndarray:
    total, rows = np.zeros(len(table)), np.arange(len(table))
    for feature, threshold, left, value in trees:
        at = np.zeros(len(table), int)
        while (feature[at] >= 0).any():
            step = left[at] + (table[rows, feature[at]] > threshold[at])
            at = np.where(feature[at] >= 0, step, at)
        total += value[at]
    return total


PAGES_AT_ONCE = 200


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", trees: list[Tree] | None = None) -> DataFrame:
    """The main text of every page, a line per block.

    Character references are decoded and white space in a block becomes one space.
    Null, empty and textless pages give an empty text; repeated rows each get their
    row; an empty table gives an empty result.  ``trees`` come from ``train``.
    """
    model = trees or train(pages.sparkSession)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                parsed = [parse(source.as_py()) for source in batch.column(2)]
                tables = [features(p) for p in parsed]
                scores = np.split(log_odds(model, np.concatenate(tables)), np.cumsum([len(t) for t in tables])[:-1])
                texts = [kept_text(p, consistent(p, s)) for p, s in zip(parsed, scores)]
                columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"), whole_text(pages, html_col).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")
