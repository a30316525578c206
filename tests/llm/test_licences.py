import re

from marquee.llm.licences import PHRASES, compile_template, licences

from tests.llm.rows import ODD, clashing, corpus

TEXTS = [
    *ODD,
    "Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3. All rights reserved.",
    "all rights all rights reserved CC\u00e9 by cc-by cc by",
    "Released under the MIT License. Released under the MITT License.",
]


def test_phrases_match_a_plain_search(spark):
    rows = {r.doc_id: r for r in licences(clashing(corpus(spark, list(enumerate(TEXTS))))).collect()}
    for i, text in enumerate(TEXTS):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        at, labels = [k for k, _ in places], ",".join(sorted({label for _, label in places}))
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(words), len(at), min(at, default=None), max(at, default=None), labels)
        assert set(filter(None, labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_templates_need_their_whole_wording(spark):
    rows = [r.labels for r in licences(corpus(spark, list(enumerate(TEXTS[-4:])))).orderBy("doc_id").collect()]
    assert rows == ["cc-by,cc-by-nc", "gpl,reserved", "cc-by,reserved", "mit"]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions
of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. %sTHIS SOFTWARE IS
PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
THIRD = "3. Neither the name of the Example Project nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
# A notice, an altered one, and the labels of either.
NOTICES = [
    (MIT, MIT.replace("sublicense, ", ""), "mit", ""),
    (BSD % "", (BSD % "").replace("must retain", "should retain"), "bsd-2-clause", ""),
    (BSD % THIRD, BSD % THIRD.replace("written", "oral"), "bsd-3-clause", ""),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Creative works, with no commons attribution.", "cc-by-nc", ""),
    ("licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License", "Creative Commons share alike", "cc-by-sa", ""),
    ("Text is available under CC BY-NC-SA 4.0", "Text is available under CC NC", "cc-by,cc-by-nc-sa", ""),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
     "This Source Code Form is subject to the terms of a public license, v. 2.0.", "mpl-2.0", ""),
    ("Licensed under the Apache License, Version 2.0 (the \"License\")", "Licensed under the Apache terms", "apache-2.0", ""),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     "you can redistribute it and modify it under the terms of the GNU Lesser Public License", "gpl,lgpl", ""),
    ("Released under the ISC License", "Released under the ISC rules", "isc", ""),
]


def test_notices_and_altered_ones(spark):
    texts = [t for notice in NOTICES for t in notice[:2]]
    found = [r.labels for r in licences(corpus(spark, list(enumerate(texts)))).orderBy("doc_id").collect()]
    assert found == [labels for notice in NOTICES for labels in notice[2:]]


def test_optional_and_replaceable_regions():
    found = lambda markup, text: compile_template(markup).longest(text.split(), 0)
    assert found("a [b|c d] e", "a e") == 2 and found("a [b|c d] e", "a c d e x") == 4 and found("a [b|c d] e", "a c e") is None
    assert found("(a|b c) d", "b c d") == 3 and found("(a|b c) d", "d") is None
    assert found("a {1,3} z", "a q q z") == 4 and found("a {1,3} z", "a z") is None and found("a {1,3} z", "a q q q q z") is None


def test_empty_table(spark):
    assert licences(corpus(spark, [])).count() == 0
