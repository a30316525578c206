"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from marquee.llm.text import staged, whole_text

CAPACITY = 2048
END = 0
TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 1_000_000
MARKS = string.punctuation.encode()
PARTS = 1024

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of whole texts in UTF-8, each distinct word tokenised once.

    For tokenizers that ignore case, drop white space and never join letters with the marks
    behind them.  So words are told apart in lower case, and plain ones go straight to the merges,
    without their closing marks.  Ids are kept as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        lower = text.lower()
        # The case of a letter matters where an accent of its own (U+0300 to U+036F) follows, and in added tokens.
        if b"\xcc" in text or b"\xcd" in text or any(token in lower for token in self.added):
            lower = text
        words = lower.split()
        if new := set(words).difference(self.known):
            if len(self.known) > KNOWN_WORDS:
                self.known = {}
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        known, merge, others, closed = self.known, self.tokenizer.model.tokenize, [], []
        for word in words:
            stem = word.rstrip(MARKS)
            if stem.isalpha() and stem.islower():  # plain letters are one unit for the merges
                if stem not in known:
                    ids = [token.id for token in merge(stem.decode())]
                    known[stem] = pack(f"<{len(ids)}I", *ids)
                if stem != word:
                    closed.append((word, stem, marks := word[len(stem) :]))
                    if marks not in known:
                        known[marks] = self._ids([marks])[0]
            else:
                others.append(word)
        known.update(zip(others, self._ids(others)))
        for word, stem, marks in closed:
            known[word] = known[stem] + known[marks]

    def _ids(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens and the end mark, cut at ``capacity`` where longer."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(definition.value)
        for batch in batches:
            of, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    of.append(i), piece.append(k), start.append(at // 4), length.append(len(part) // 4), crc.append(zlib.crc32(part))
            columns = [batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(docs[id_col].alias("doc_id"), whole_text(docs, text_col).alias("text"))
    return rows.mapInArrow(cut, PIECES.format(id=rows.schema["doc_id"].dataType.simpleString()))


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places pieces, given only how many there are of each length.

    One round per length, longest first.  The round's pieces look for the smallest
    gap that holds them; pieces and gaps of equal size are told apart by rank alone,
    so a whole run of them is matched at once and the gaps shrink together.  Pieces
    that find no gap open sequences.  Returns runs (length, first rank, number of
    pieces, pieces per sequence, first sequence, offset).  The work depends on
    ``capacity``, not on the number of pieces.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs, opened = [], 0

    def free(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = size // length
            full = min(number, left // each)
            if full:
                runs.append((length, rank, full * each, each, first, capacity - size))
                free(size - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < number:
                runs.append((length, rank, left, left, first + full, capacity - size))
                free(size - left * length, first + full, 1)
                full, left = full + 1, 0
            free(size, first + full, number - full)
    return runs


def packed(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``rows`` (with ``length``) plus sequence_id and offset.

    Pieces of one length are ranked by sorting them in parts and adding the counts of
    the parts before, so a length that very many share is still many tasks.  The
    matching sees one count per length; each row then finds its place from its rank.
    """
    spark = rows.sparkSession
    numbered = staged(rows.withColumn("row", F.monotonically_increasing_id()), "pieces").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int"))
    parts = staged(numbered.groupBy("length", "part").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = numbered.withColumn("nth", within).join(firsts, ["length", "part"]).withColumn("rank", F.col("first_rank") + F.col("nth"))
    names = "of long, from_rank long, pieces long, each long, first_sequence long, at long"
    # At most a few runs per length, so this table is bounded by the capacity.
    runs = F.broadcast(spark.createDataFrame(best_fit(counts, capacity), names))
    nth = F.col("rank") - F.col("from_rank")
    inside = (F.col("length") == F.col("of")) & (nth >= 0) & (nth < F.col("pieces"))
    return ranked.join(runs, inside).select(
        *[c for c in rows.columns],
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies.

    A null or empty text is just the end mark.  Only documents longer than
    ``capacity`` are cut.  Repeated rows are packed each; a null id stays null; an
    empty table gives no pieces.
    """
    return packed(pieces(docs, tokenizer_file, id_col, text_col, capacity), capacity)
