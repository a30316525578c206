"""Personal data: patterns propose spans, checksums confirm them, and words nearby adjust their score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import let, whole_text

NEAR = 40
CERTAIN = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` proposes spans.  Its runs are possessive and start only where a run
    starts, so a long run of letters or digits is read once.  ``score`` is what a
    confirmed span starts from, ``context`` the nearby words that raise it by 0.3.
    """

    name: str
    pattern: str
    confirm: object
    score: float
    context: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of at most 20 digits passes the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    # Doubling a digit and adding the digits of the result maps 0-9 to these.
    doubled = F.translate(padded, "0123456789", "0246813579")
    digit = lambda text, i: F.substring(text, i, 1).cast("int")
    total = sum((digit(padded if i % 2 == 0 else doubled, i) for i in range(2, 21)), digit(doubled, 1))
    return total % 10 == 0


def _card(match: Column) -> Column:
    return let(_digits(match), lambda d: F.when(F.length(d).between(13, 19), luhn(d)).otherwise(False))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _ip(match: Column) -> Column:
    small = lambda part: F.when(F.length(part) <= 3, F.concat(F.lit("0"), part).cast("int") <= 255).otherwise(False)
    return F.forall(F.split(match, r"\."), lambda x: small(F.regexp_replace(x, "^0+", "")))


def mod97(account: Column) -> Column:
    """Whether an international account number passes its mod-97 check."""
    bare = F.translate(account, " ", "")
    turned = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97
    return F.length(bare).between(15, 34) & (F.aggregate(F.array_remove(F.split(turned, ""), ""), F.lit(0), step) == 1)


# How long the account numbers of each country are.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())

_ALWAYS = lambda match: F.lit(True)

BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _ALWAYS, 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip, 0.6, "address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card, 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone, 0.7, "phone|call|tel|fax|mobile"),
)
MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", mod97, 0.9, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _ALWAYS, 0.3, "ssn|social|security"),
)


def running_sums(values: Column) -> Column:
    """The sums of an array's values up to each of them.

    Adding to an array copies it, so the sums grow in blocks of about the root of the
    array's length, which are then moved up by the sums before them.
    """
    size = F.ceil(F.sqrt(F.size(values))).cast("int")
    summed = lambda part: F.aggregate(part, F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), size), lambda at: summed(F.slice(values, at, size)))

    def moved(blocks):
        up = lambda before: F.flatten(F.transform(blocks, lambda sums, i: F.transform(F.slice(sums, F.lit(2), F.size(sums)), lambda x: x + F.get(before, i))))
        return let(summed(F.transform(blocks, lambda sums: F.element_at(sums, -1))), up)

    return let(blocks, moved)


def spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: start, end (exclusive, in code points) and score, in order.

    The text is cut at the matches once.  Positions are sums of the pieces' lengths, and
    a match's surroundings are put together from the pieces next to it.
    """

    def scored(found):
        def around(i):
            # The shortest matches have five characters, so eight pieces on either side reach far enough.
            before = F.slice(found["piece"], F.greatest(i - 7, F.lit(1)), F.least(i, F.lit(8)))
            after = F.slice(found["piece"], i + 2, F.lit(8))
            left = F.right(F.concat(F.array_join(before, ""), F.get(found["gap"], i)), F.lit(NEAR))
            right = F.left(F.concat(F.array_join(after, ""), F.element_at(found["gap"], -1)), F.lit(NEAR))
            return F.lower(F.concat_ws("\n", left, right))

        def one(match, i):
            end = F.get(found["end"], i)
            score = F.lit(kind.score) + F.when(around(i).rlike(kind.context), 0.3).otherwise(0.0)
            span = F.struct((end - F.length(match)).alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
            return F.when(kind.confirm(match), span)

        return F.filter(F.transform(found["match"], one), lambda s: s["score"] >= (0.0 if kind in BASE_KINDS else CERTAIN))

    def cut(found):
        lengths = F.transform(found["match"], lambda m, i: F.length(F.get(found["gap"], i)) + F.length(m))
        # Only the ends of a long gap can be near a match.
        ends = F.transform(found["gap"], lambda g: F.when(F.length(g) > 2 * NEAR, F.concat(F.left(g, F.lit(NEAR)), F.right(g, F.lit(NEAR)))).otherwise(g))

        def joined(gaps):
            pieces = F.transform(found["match"], lambda m, i: F.concat(F.get(gaps, i), m))
            return F.struct(gaps.alias("gap"), found["match"].alias("match"), pieces.alias("piece"), let(lengths, running_sums).alias("end"))

        return let(let(ends, joined), scored)

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,score:double>>")
    pieces = lambda m: F.struct(F.split(text, kind.pattern).alias("gap"), m.alias("match"))
    return let(matches, lambda m: F.when(F.size(m) == 0, none).otherwise(let(pieces(m), cut)))


def _listed(name: str, found: Column) -> Column:
    return F.transform(found, lambda s: F.concat_ws(":", F.lit(name), s["start"].cast("string"), s["end"].cast("string")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", more=MORE_KINDS) -> DataFrame:
    """The spans of personal data in every row, by kind and start, with their scores.

    Emails, addresses, cards and phones always count once confirmed; a span of the
    ``more`` kinds counts if its score reaches 0.5, so a number like 123-45-6789 needs
    a telling word before or after it.  Null and empty texts have no spans; repeated rows each
    get their row; an empty table gives an empty result.
    """
    kinds = (*BASE_KINDS, *more)
    found = docs.select(docs[id_col].alias("doc_id"), whole_text(docs, text_col).alias("text"))
    found = found.select("doc_id", *[spans(F.col("text"), k).alias(k.name) for k in kinds])
    base = F.concat(*[_listed(k.name, F.col(k.name)) for k in BASE_KINDS])
    every = F.concat(*[_listed(k.name, F.col(k.name)) for k in kinds])
    scores = F.concat(*[F.transform(F.col(k.name), lambda s: s["score"]) for k in kinds])
    return found.select("doc_id", *[F.col(k.name) for k in kinds], F.array_join(base, ",").alias("base_spans"), F.array_join(every, ",").alias("spans"), scores.alias("scores"))


def span_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the number of spans of each base kind, a digest of where they lie, and all spans."""
    found = personal_data(docs, id_col, text_col)
    counts = [F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans", "scores")
