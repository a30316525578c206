import hashlib
import re
import time

from marquee.llm.pii import span_digest

from tests.llm.rows import ODD, clashing, corpus

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
        "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


# Made-up personal data: valid and broken, touching, repeated, beside other scripts.
TEXTS = [
    *(t for t in ODD if t is None or len(t) < 1000),
    "mail a.b@x.example.org, c@d or e@f.g%h@i.j..k \U0001f600 z@y.x",
    "at 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8 and 001.02.3.0004 and 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 41111111111111114111111111111111, 5500005555555559",
    "call +1 (663) 555-6869 or +49 30 1234567890123456 or +1 2 or ++44 20 7946 0958.",
    "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33, SSN 123-45-6789 but order 987-65-4321" + " later" * 20 + " 111-22-3333",
    "x@y.z\n" * 300,
]


def test_base_spans_match_plain_patterns(spark):
    found = {r.doc_id: r for r in span_digest(clashing(corpus(spark, list(enumerate(TEXTS))))).collect()}
    for i, text in enumerate(TEXTS):
        spans = {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if holds(k, m[0])] for k, p in PATTERNS.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s)
        assert [found[i][f"n_{k}"] for k in PATTERNS] == [len(s) for s in spans.values()], text
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert found[i].spans.startswith(listed)
        assert len(found[i].scores) == len([s for s in found[i].spans.split(",") if s])


def test_checksums_and_context_decide_on_the_others(spark):
    text = next(t for t in TEXTS if t and t.startswith("IBAN"))
    row = span_digest(corpus(spark, [(1, text)])).first()
    more = [text[int(a) : int(b)] for k, a, b in (s.split(":") for s in row.spans.split(",")) if k in ("iban", "ssn")]
    assert more == ["GB82 WEST 1234 5698 7654 32", "123-45-6789", "987-65-4321"]


def found_in(spark, text, kind):
    spans = [s.split(":") for s in span_digest(corpus(spark, [(1, text)])).first().spans.split(",") if s]
    return [text[int(a) : int(b)] for k, a, b in spans if k == kind]


def test_account_numbers_end_before_the_next_word(spark):
    # Published example numbers, not real accounts.
    text = "Pay to DE89370400440532013000 Thanks. IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX, GB82 WEST 1234 5698 7654 32 100 EUR, NO9386011117947 A, DE89370400440532013000X"
    assert found_in(spark, text, "iban") == ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]


def test_telling_words_count_after_a_number_too(spark):
    # Made-up numbers.
    for text in ("123-45-6789 is my social security number", "123-45-6789 (SSN)", "SSN 123-45-6789"):
        assert found_in(spark, text, "ssn") == ["123-45-6789"]
    assert found_in(spark, "123-45-6789 is an order" + " and more" * 5 + " ssn", "ssn") == []


def test_long_runs_are_read_once(spark):
    texts = ["a" * 1_000_000, "1" * 1_000_000, "1 " * 200_000, "1." * 200_000, "+1" + "(" * 500_000]
    assert span_digest(corpus(spark, list(enumerate(texts)))).count() == 5


def test_many_matches_take_time_by_length(spark):
    def took(times):
        text = "server 10.0.0.1 é\n" * times
        start = time.perf_counter()
        row = span_digest(corpus(spark, [(1, text)])).first()
        assert row.n_ip == times and row.spans.endswith(f"ip:{18 * times - 11}:{18 * times - 3}")
        return time.perf_counter() - start

    took(10)
    assert took(40_000) < 10 * took(10_000)


def test_empty_table(spark):
    assert span_digest(corpus(spark, [])).count() == 0
