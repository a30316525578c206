"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import let, whole_text, words

WINDOW = 5

# Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Swedish and Indonesian.
STOP_WORDS = (
    "the of and to in a is that it for on are as with was be this by an or at from "
    "le la les de des du et un une est en que qui dans pour pas sur "
    "der die das und den von zu mit sich dem nicht ein eine auf ist im für "
    "el los las y del se una por con no su para al lo como "
    "il che di non per sono della gli o os um uma não em ao het een van niet och att det som på yang dan di dengan untuk ini"
).split()


# What is left without these are letters that the languages above don't write with.
OTHER_LETTERS = r"[A-Za-zÀ-ÿŒœ\P{L}]++"


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``metric`` is below ``least`` or above ``most``."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None


# Lengths are in characters; shares are of word characters, words or lines.
RULES = (
    Rule("word_length", "mean_word_length", least=2.0, most=25.0),
    Rule("symbols", "symbol_share", most=0.1),
    Rule("stop_words", "stop_word_share", least=0.01),
    Rule("repeated_lines", "repeated_line_share", most=0.3),
)


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""

    def covered(grams):
        by_hash = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s):
            same = lambda x, other: F.coalesce(F.get(s, other)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

        def span(starts):
            steps = F.transform(starts, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - p, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(by_hash, twice), span)

    def runs(hashes):
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, window)]))

    grams = let(F.transform(tokens, lambda w: F.xxhash64(w)), runs)
    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)))


def measures(text: Column) -> Column:
    """Counts of one text as a struct; ``text`` must not be null."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    symbols = F.regexp_replace(text, "[^#*$%&|<>]+", "")
    return let(
        F.struct(words(text).alias("w"), lines.alias("l")),
        lambda t: F.struct(
            F.size(t["w"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["w"], "")).cast("long").alias("word_chars"),
            F.length(symbols).cast("long").alias("n_symbols"),
            (F.size(t["l"]) - F.size(F.array_distinct(t["l"]))).cast("long").alias("n_dup_lines"),
            repeated_words(t["w"]).cast("long").alias("n_repeat_words"),
            F.size(t["l"]).cast("long").alias("n_lines"),
            F.size(F.filter(t["w"], lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.length(F.regexp_replace(text, OTHER_LETTERS, "")).cast("long").alias("n_other_letters"),
        ),
    )


def failed_rules(m: Column, rules=RULES) -> Column:
    """Names of the rules that the measured text breaks."""
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    # A few words or lines are too little to judge by their shares, and a text in another script has other function words.
    known_language = 50 * m["n_other_letters"] <= m["word_chars"]
    metrics = {
        "n_words": m["n_words"],
        "mean_word_length": share(m["word_chars"], m["n_words"]),
        "symbol_share": share(m["n_symbols"], m["word_chars"]),
        "stop_word_share": F.when((m["n_words"] >= 30) & known_language, share(m["n_stop_words"], m["n_words"])),
        "repeated_line_share": F.when(m["n_lines"] >= 5, share(m["n_dup_lines"], m["n_lines"])),
    }

    def broken(rule):
        value, tests = metrics[rule.metric], []
        if rule.least is not None:
            tests.append(value < rule.least)
        if rule.most is not None:
            tests.append(value > rule.most)
        return F.when(tests[0] if len(tests) == 1 else tests[0] | tests[1], F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def base_failed(m: Column) -> Column:
    """Under ten words, or over a fifth of them in repeated runs of five."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """Counts and verdict for every row.

    A null or empty text has no words and fails; a null id stays null; repeated
    rows each get their row; an empty table gives an empty report; other columns
    are not read.
    """
    measured = docs.select(docs[id_col].alias("doc_id"), measures(whole_text(docs, text_col)).alias("m"))
    judged = measured.select("doc_id", "m", base_failed(F.col("m")).alias("base_failed"), failed_rules(F.col("m"), rules).alias("failed_rules"))
    return judged.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )


def passing(docs: DataFrame, text_col: str = "text", rules=RULES) -> DataFrame:
    """The rows whose text passes, unchanged; decided row by row without a shuffle.

    Null, empty and blank texts go, repeated rows each stay or go, and an empty table stays empty.
    """
    verdict = let(measures(whole_text(docs, text_col)), lambda m: ~base_failed(m) & (F.size(failed_rules(m, rules)) == 0))
    return docs.where(verdict)
