"""Aligns the tokens that two tokenizers cut the same text into, and finds each token's usual partners."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import staged, whole_text

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Where byte-level tokenizers cut a text before they join bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS_AT_ONCE = 250
# How many counted pairs are sent to all executors at once: about 100 MB there.
PAIRS_AT_ONCE = 2_000_000


class ByteTokens:
    """Token ids of a byte-level tokenizer, from its definition file."""

    def __init__(self, definition: str):
        # In the file's alphabet printable Latin-1 characters stand for themselves and other bytes for the code points from 256.
        shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        model, special = json.loads(definition)["model"], {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        # Ids are given out in the order of the merges, so the id says which pair is joined first.
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {t}") for t in texts]


class PieceTokens:
    """Token ids of a sentencepiece model, which reads a text with a space before it."""

    def __init__(self, model: bytes):
        self.encoding = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [(i, self.encoding.id_to_piece(i)) for i in range(self.encoding.get_piece_size())]
        self.tokens = [bytes([int(n[3:5], 16)]) if self.encoding.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.encoding.encode(texts, num_threads=1)


def intervals(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every token, given each id's number of bytes."""
    ends = np.cumsum(sizes[ids])
    return ends - sizes[ids], ends


def coalesced(starts: tuple[np.ndarray, ...], ends: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of both sides by start, those of A first, and the group of each.

    A group breaks where a token starts at or after the end of all tokens before it.
    """
    side, start, end = np.repeat([0, 1], [len(s) for s in starts]), np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    return order, np.cumsum(np.concatenate(([False], start[order][1:] >= reach[:-1])))


def overlaps(starts: tuple[np.ndarray, ...], ends: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token (by place) that share bytes; each side covers the text without gaps."""
    first = np.searchsorted(ends[1], starts[0], "right")
    number = np.searchsorted(starts[1], ends[0], "left") - first
    return np.repeat(np.arange(len(number)), number), np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - first, number)


def listed(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids as decimal text, each followed by its mark, and where each of them ends."""
    digits = np.array([f"{i}" for i in range(ids.max() + 1)], "S")
    width = np.char.str_len(digits)[ids] + 1
    ends = np.cumsum(width)
    size = digits.itemsize
    place = np.arange(ends[-1]) + np.repeat(ids * size - ends + width, width)
    text = digits.view(np.uint8)[np.minimum(place, len(digits) * size - 1)]
    text[ends - 1] = marks
    return text, ends


class Aligner:
    """Aligned tokens of whole texts, many at once."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.sides = ByteTokens(byte_definition), PieceTokens(piece_model)
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]

    def __call__(self, texts: list[str]) -> Iterator[tuple]:
        """Per text n_a, n_b, n_groups, n_links, groups_sha256, the distinct id pairs and how often each is linked."""
        tokens = [side(texts) for side in self.sides]
        spelled = lambda side, ids: b"".join(map(side.tokens.__getitem__, ids))
        good = [t != "" and spelled(self.sides[0], a) == spelled(self.sides[1], b) == f" {t}".encode() for t, a, b in zip(texts, *tokens)]
        found = self.aligned(*([ids for ids, ok in zip(side, good) if ok] for side in tokens)) if any(good) else iter(())
        return (next(found) if ok else (0, 0, 0, 0, "", [], []) for ok in good)

    def aligned(self, *tokens: list[list[int]]) -> Iterator[tuple]:
        # The texts lie one after the other, so no token overlaps one of another text.
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in tokens]
        upto = [np.cumsum([len(t) for t in side]) for side in tokens]
        starts, ends = zip(*map(intervals, ids, self.sizes))
        order, group = coalesced(starts, ends)
        at, partner = overlaps(starts, ends)
        pairs = ids[0][at] * len(self.sizes[1]) + ids[1][partner]
        link_ends = np.searchsorted(at, upto[0])
        # Written out, a group's A tokens come before its B tokens.
        by_side = np.lexsort((order >= len(ids[0]), group))
        order, group = order[by_side], group[by_side]
        in_a, last = order < len(ids[0]), np.append(group[1:] != group[:-1], True)
        marks = np.where(last, ord(";"), np.where(in_a & ~np.append(in_a[1:], False), ord("|"), ord(",")))
        text, text_ends = listed(np.concatenate(ids)[order], marks)
        token_ends = upto[0] + upto[1]
        group_ends = group[token_ends - 1] + 1
        before = lambda ends: np.concatenate(([0], ends[:-1])).tolist()
        columns = [x for ends in (upto[0], upto[1], group_ends, link_ends, text_ends[token_ends - 1]) for x in (before(ends), ends.tolist())]
        for a0, a1, b0, b1, g0, g1, k0, k1, t0, t1 in zip(*columns):
            distinct, times = np.unique(pairs[k0:k1], return_counts=True)
            yield a1 - a0, b1 - b0, g1 - g0, k1 - k0, sha256(text[t0 : t1 - 1]).hexdigest(), distinct, times


def aligned(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The alignment of every row's text, with its distinct id pairs (``pairs`` and ``times``)."""
    with open(os.path.join(tokenizer_dir, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(tokenizer_dir, PIECE_TOKENIZER), "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(*files.value)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(start, DOCUMENTS_AT_ONCE)
                columns = zip(*align(batch.column(2).to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, kind) for c, kind in zip(columns, kinds))], names=names)

    rows = docs.select(docs[id_col].alias("doc_id"), F.monotonically_increasing_id().alias("row"), whole_text(docs, text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tokenised, f"doc_id {kind}, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>")


def pair_counts(found: DataFrame, b_ids: int) -> DataFrame:
    """How many documents link each id pair, and whether no other partner of its A id is linked in more: pair, count, best."""
    counts = staged(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")), "pair-counts")
    a_id = F.floor(F.col("pair") / b_ids)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("count").alias("most"))
    return counts.join(most, a_id == most["a_id"]).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def token_partners(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How every row's two token sequences line up, and how usual its links are in the corpus.

    Both tokenizers read the text with one space before it.  ``n_best`` counts the
    links to the A id's most frequent partner (ties included), ``count_sum`` adds up
    in how many documents each link's id pair is found.  Null and empty texts, and
    those that a tokenizer changes, have no tokens: zeros and an empty digest.
    Repeated rows count each; an empty table gives an empty result.

    The counts of id pairs are sent to the executors in slices of bounded size, so
    the long lists of links are never shuffled.
    """
    b_ids = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECE_TOKENIZER)).get_piece_size()
    found = staged(aligned(docs, tokenizer_dir, id_col, text_col), "alignments")
    counts = staged(pair_counts(found, b_ids), "pair-ranks")
    slices = -(-counts.count() // PAIRS_AT_ONCE) or 1
    linked = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = None
    for k in range(slices):
        part = F.broadcast(counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k))
        known = linked.join(part, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
        sums = known if sums is None else sums.unionByName(known)
    totals = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )
