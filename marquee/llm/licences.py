"""Licence scans: notice templates compiled into automata over words.

A template is plain wording with three kinds of marked regions::

    (released|licensed) under [the] {1,3} license

One of the choices in ``(...)`` must be there, one of those in ``[...]`` may be, and
``{a,b}`` stands for a to b words of any kind.  All other words must be there, in
order and unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.text import whole_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Short phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

UNDER = "(licensed|released|distributed|available|published) under [the terms of] [the|a|an]"
ATTRIBUTION = "(creative commons|cc) (attribution|by)"
NONCOMMERCIAL, SHAREALIKE = "(noncommercial|non commercial|nc)", "(sharealike|share alike|sa)"
NODERIVATIVES = "(noderivatives|noderivs|no derivatives|no derivs|nd)"
PUBLISHED = "as published by the free software foundation"
AS_IS = "is provided as is"
BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "[1|a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "[2|b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution "
)
BSD_DISCLAIMER = (
    "this software is provided by {1,12} as is and any express or implied warranties including but not limited to the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed in no event shall {1,12} be liable for any direct indirect incidental special "
    "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or "
    "business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or "
    "otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)

# The full wording of short licences, and the notices by which longer ones are usually applied.
TEMPLATES = {
    "apache-2.0": [f"{UNDER} apache license [version] 2 0", "apache license version 2 0 january 2004"],
    "mit": [
        f"{UNDER} mit (license|licence)",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
        "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of "
        f"the software the software {AS_IS} without warranty of any kind express or implied including but not limited to the warranties of "
        "merchantability fitness for a particular purpose and noninfringement in no event shall {1,12} be liable for any claim damages or other "
        "liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other "
        "dealings in the software",
    ],
    "isc": [
        f"{UNDER} isc (license|licence)",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided that the above "
        f"copyright notice and this permission notice appear in all copies the software {AS_IS} and {{1,12}} disclaims all warranties with regard to this "
        "software including all implied warranties of merchantability and fitness in no event shall {1,12} be liable for any special direct indirect or "
        "consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or "
        "other tortious action arising out of or in connection with the use or performance of this software",
    ],
    "bsd-2-clause": [f"{UNDER} (bsd 2 clause|2 clause bsd|simplified bsd) (license|licence)", BSD + BSD_DISCLAIMER],
    "bsd-3-clause": [
        f"{UNDER} (bsd 3 clause|3 clause bsd|new bsd|modified bsd) (license|licence)",
        f"{BSD} [3|c] neither the name of {{1,12}} nor the names of its contributors may be used to endorse or promote products derived from this software "
        f"without specific prior written permission {BSD_DISCLAIMER}",
    ],
    "mpl-2.0": [
        f"{UNDER} mozilla public license [version|v] 2 0",
        "source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can "
        "obtain one at (http|https) mozilla org mpl 2 0",
    ],
    "gpl": [f"{UNDER} (gnu general public license|gnu gpl|gpl)", f"redistribute it and or modify it under the terms of the gnu general public license {PUBLISHED}"],
    "lgpl": [
        f"{UNDER} (gnu lesser general public license|gnu lgpl|lgpl)",
        f"redistribute it and or modify it under the terms of the gnu (lesser|library) general public license {PUBLISHED}",
    ],
    "agpl": [
        f"{UNDER} (gnu affero general public license|gnu agpl|agpl)",
        f"redistribute it and or modify it under the terms of the gnu affero general public license {PUBLISHED}",
    ],
    "cc-by": [ATTRIBUTION],
    "cc-by-sa": [f"{ATTRIBUTION} {SHAREALIKE}"],
    "cc-by-nd": [f"{ATTRIBUTION} {NODERIVATIVES}"],
    "cc-by-nc": [f"{ATTRIBUTION} {NONCOMMERCIAL}"],
    "cc-by-nc-sa": [f"{ATTRIBUTION} {NONCOMMERCIAL} {SHAREALIKE}"],
    "cc-by-nc-nd": [f"{ATTRIBUTION} {NONCOMMERCIAL} {NODERIVATIVES}"],
    "cc0": ["(creative commons zero|cc0 1 0|cc0 public domain)"],
    "unlicense": ["free and unencumbered software released into the public domain"],
    "copyright": ["copyright [c] {1,8} all rights reserved"],
}

ANY = None


@dataclass
class Automaton:
    """States numbered from 0; each has moves (word or ANY, next) and free jumps."""

    moves: list[list[tuple[str | None, int]]] = field(default_factory=lambda: [[]])
    jumps: list[list[int]] = field(default_factory=lambda: [[]])

    def state(self) -> int:
        self.moves.append([])
        self.jumps.append([])
        return len(self.moves) - 1

    def reach(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.jumps[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return found

    def longest(self, words: list[str], start: int) -> int | None:
        """Where the longest accepted run of words from ``start`` ends; null if none does."""
        now, end, final = self.reach({0}), None, len(self.moves) - 1
        for i in range(start, len(words) + 1):
            if final in now:
                end = i
            if i == len(words) or not now:
                break
            now = self.reach({to for s in now for word, to in self.moves[s] if word is ANY or word == words[i]})
        return end

    def openings(self) -> set[str | None]:
        return {word for s in self.reach({0}) for word, _ in self.moves[s]}


def compile_template(markup: str) -> Automaton:
    """The automaton of a template; its last state accepts."""
    made = Automaton()

    def add(part: str, at: int) -> int:
        for token in re.findall(r"\{\d+,\d+\}|[^\s{}]+", part):
            if token[0] == "{":
                least, most = map(int, token[1:-1].split(","))
                skips = []
                for n in range(most):
                    if n >= least:
                        skips.append(at)
                    to = made.state()
                    made.moves[at].append((ANY, to))
                    at = to
                for s in skips:
                    made.jumps[s].append(at)
            else:
                to = made.state()
                made.moves[at].append((token, to))
                at = to
        return at

    at = 0
    for fixed, optional, needed in re.findall(r"([^\[\]()]+)|\[([^\]]*)\]|\(([^)]*)\)", markup):
        if fixed:
            at = add(fixed, at)
        else:
            ends = [add(choice, at) for choice in (optional or needed).split("|")] + [at] * bool(optional)
            at = made.state()
            for end in ends:
                made.jumps[end].append(at)
    final = made.state()
    made.jumps[at].append(final)
    return made


@dataclass(frozen=True)
class Found:
    """What one text holds: all words, phrase places, and template runs (label, first word, end)."""

    n_words: int
    places: list[tuple[int, str]]
    runs: list[tuple[str, int, int]]


class Scanner:
    """Looks for phrases and templates; only words that can open one are followed.

    Of templates that match from the same word on, the one that reaches furthest counts.
    """

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES):
        self.phrases = [(p.split(), label) for p, label in phrases.items()]
        self.automata = [(label, compile_template(t)) for label, texts in templates.items() for t in texts]
        self.opens: dict[str, list[tuple[str, Automaton]]] = {}
        for label, automaton in self.automata:
            for word in automaton.openings():
                self.opens.setdefault(word, []).append((label, automaton))

    def __call__(self, text: str) -> Found:
        words = WORD.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
        places, runs, present = [], [], set(words)
        for phrase, label in self.phrases:
            if present.issuperset(phrase):
                places += [(i, label) for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]
        if followed := present & self.opens.keys():
            for i, word in enumerate(words):
                if word in followed:
                    ends = [(automaton.longest(words, i) or 0, label) for label, automaton in self.opens[word]]
                    if furthest := max(ends)[0]:
                        runs += [(label, i, end) for end, label in ends if end == furthest]
        return Found(len(words), places, runs)


def licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
             templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """The licence labels of every row and where the phrases stand.

    ``score`` is 1 if a template's whole mandatory wording is there, 0.5 for a phrase
    alone and 0 for neither.  Null and empty texts have no words and no labels;
    repeated rows each get their row; an empty table gives an empty result.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(phrases, templates)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = scan(text.as_py())
                base, at = {label for _, label in found.places}, [i for i, _ in found.places]
                labels = base | {label for label, _, _ in found.runs}
                rows.append({
                    "n_words": found.n_words, "n_base": len(at), "first_word": min(at, default=None), "last_word": max(at, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": 1.0 if found.runs else 0.5 if at else 0.0,
                    "notices": [{"label": label, "first_word": a, "end_word": b} for label, a, b in found.runs],
                })
            table = pa.RecordBatch.from_pylist(rows, schema=kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *table.columns], names=["doc_id", *table.schema.names])

    long, text = pa.int64(), pa.string()
    notice = pa.struct([("label", text), ("first_word", long), ("end_word", long)])
    kinds = pa.schema([("n_words", long), ("n_base", long), ("first_word", long), ("last_word", long), ("base_labels", text), ("labels", text), ("score", pa.float64()), ("notices", pa.list_(notice))])
    rows = docs.select(docs[id_col].alias("doc_id"), whole_text(docs, text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scanned,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "notices array<struct<label:string,first_word:long,end_word:long>>",
    )
