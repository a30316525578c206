"""SimHash near duplicates, with distances to pivots to discard pairs early."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.text import keep_decided, row_key, staged, whole_text

BITS = 64
SHINGLE_WORDS = 4
MOST_BITS = 4
# Reference fingerprints; the distances to them are stored one byte each in one number.
PIVOTS = tuple(xxhash.xxh64_intdigest(str(i)) for i in range(8))
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, size: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word shingles.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - size + 1)
    firsts, lasts = starts[:count].tolist(), ends[min(size, len(words)) - 1 :].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        part = [digest(joined[a:b], seed) for a, b in zip(firsts[at : at + HASHES_AT_ONCE], lasts[at : at + HASHES_AT_ONCE])]
        set_bits += np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """row_id, row_hash and the fingerprint (as a signed 64-bit number) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), size) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], names=["row_id", "row_hash", "print"])

    rows = docs.select(*row_key(docs, id_col, text_col), whole_text(docs, text_col).alias("text"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"row_id {kind}, row_hash bigint, print bigint")


def _signed(value: int) -> Column:
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _pivot_table(prints: Column) -> Column:
    """Distances to the pivots, a byte each."""
    table = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        table = table.bitwiseOR(F.shiftleft(_distance(prints, _signed(pivot)).cast("long"), 8 * i))
    return table


def _entry(table: Column, pivot: Column | int) -> Column:
    """The distance to one pivot."""
    return F.call_function("shiftright", table, F.lit(8) * pivot).bitwiseAND(F.lit(255))


def _most_apart(a: Column, b: Column) -> Column:
    """The largest difference of two rows' distances to one pivot; never above their own distance."""
    return F.greatest(*[F.abs(_entry(a, i) - _entry(b, i)) for i in range(len(PIVOTS))])


def _block_sets(blocks: int, most_bits: int) -> list[int]:
    """Masks of every choice of blocks that a close pair may share whole."""
    edges = [round(BITS * i / blocks) for i in range(blocks + 1)]
    block = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    return [sum(chosen) for chosen in itertools.combinations(block, blocks - most_bits)]


def blocks_for(prints: int, most_bits: int = MOST_BITS) -> int:
    """The fewest blocks whose shared bits can tell all fingerprints apart, up to 32 bits.

    Each fingerprint then meets about one unrelated one for each choice of blocks.
    """
    blocks = most_bits + 2
    while BITS * (blocks - most_bits) // blocks < min(prints.bit_length(), BITS // 2):
        blocks += 1
    return blocks


def close_pairs(prints: DataFrame, most_bits: int = MOST_BITS, blocks: int | None = None) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints at ``most_bits`` or fewer differing bits, each once.

    The distances of a close pair to any pivot differ by ``most_bits`` at most.  They are
    cut into cells, and fingerprints only meet if one lies in a cell that the other can
    reach; each choice of blocks asks another pivot.  All pivots then discard pairs
    by their largest difference, and the rest are compared bit by bit.

    ``most_bits`` changes touch at most so many of the ``blocks`` blocks, so a close
    pair shares all others, and those that meet must share a choice of blocks too.
    Any number of blocks finds all pairs; more of them mean more copies of each
    fingerprint and fewer unrelated ones that meet.
    The copies are many times the fingerprints that the planner goes by, so the join
    is told to shuffle them rather than send all of one side to every task.
    """
    blocks = blocks or blocks_for(prints.count(), most_bits)
    table = prints.select("print", _pivot_table(F.col("print")).alias("pivots"))
    sets = [_signed(m) for m in _block_sets(blocks, most_bits)]
    masks = F.array(*sets)
    keyed = table.select("print", "pivots", F.posexplode(masks).alias("choice", "mask"))
    keyed = keyed.select("print", "pivots", "choice", F.col("mask").bitwiseAND(F.col("print")).alias("shared"))
    far = _entry(F.col("pivots"), F.col("choice") % len(PIVOTS))
    cell = lambda distance: F.floor(distance / (2 * most_bits + 1)).cast("int")
    a = keyed.withColumn("cell", cell(far)).alias("a")
    b = keyed.withColumn("cell", F.explode(F.array_distinct(F.array(cell(far - most_bits), cell(far + most_bits))))).alias("b")
    meet = (F.col("a.print") < F.col("b.print")) & (F.col("a.cell") == F.col("b.cell"))
    meet = meet & (F.col("a.choice") == F.col("b.choice")) & (F.col("a.shared") == F.col("b.shared"))
    near = (_most_apart(F.col("a.pivots"), F.col("b.pivots")) <= most_bits) & (_distance(F.col("a.print"), F.col("b.print")) <= most_bits)
    # A pair can share several choices; it counts where it shares the first of them.
    differing = F.col("a.print").bitwiseXOR(F.col("b.print"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(m) == 0, F.lit(i)) for i, m in enumerate(sets)])
    return a.join(b.hint("merge"), meet & near & (F.col("a.choice") == first)).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """The fingerprint and component of every row.

    Rows are linked at ``most_bits`` or fewer differing bits; a component is named by
    its smallest id.  Equal fingerprints are compared once, so copies cost nothing.
    Null, empty and blank texts have fingerprint 0 and are linked like any other; a
    row without an id is placed but never names a component; an empty table gives an
    empty result.
    """
    placed = _placed(docs, id_col, text_col, size, most_bits)
    return placed.select(F.col("row_id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.row_id").alias("component_id"))


def _placed(docs: DataFrame, id_col: str, text_col: str, size: int, most_bits: int) -> DataFrame:
    """Every row's key and fingerprint with the ``first`` row of its component.

    A fingerprint goes by its first row: the one with the smallest id.  So the root that
    links lead to is the component's first row, and no component is ever gathered to name it.
    """
    rows = staged(fingerprints(docs, id_col, text_col, size), "fingerprints")
    order = F.struct(F.col("row_id").isNull().alias("unnumbered"), "row_id", "row_hash", "print")
    distinct = staged(rows.groupBy("print").agg(F.min(order).alias("first")), "distinct-prints")
    node = lambda side: distinct.select(F.col("print").alias(side), F.col("first").alias(f"{side}_first"))
    links = close_pairs(distinct, most_bits).join(node("a"), "a").join(node("b"), "b")
    roots = components(links.select(F.col("a_first").alias("a"), F.col("b_first").alias("b")))
    rooted = distinct.join(roots, distinct["first"]["print"] == roots["node"]["print"], "left").select("print", F.coalesce("root", "first").alias("first"))
    return rows.join(staged(rooted, "components"), "print")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                        most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, unchanged.

    Texts without words are near copies of each other, so one of them stays; a row without
    an id stays only if its component has no other; an empty table stays empty.
    """
    placed = _placed(docs, id_col, text_col, size, most_bits)
    kept = F.col("row_id").eqNullSafe(F.col("first.row_id")) & (F.col("row_hash") == F.col("first.row_hash"))
    return keep_decided(docs, placed.select("row_id", "row_hash", kept.alias("kept")), id_col, text_col)
