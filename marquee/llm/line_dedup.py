"""Lines that several documents share stay in the first of them only.

What travels between the steps are hashes and positions of lines and, per document,
one compressed bitmap of the lines to keep; texts are read where they are cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.text import row_key, staged, whole_text

BLANK = " \t\n\v\f\r"
# Shorter lines, such as "Contents" or "* * *", repeat without being copies.
LEAST_CHARS = 10


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """The hash and place of every line of ``least_chars`` or more: line, row_id, row_hash, position.

    Lines are equal if identical without white space at the ends and with A-Z lower-cased.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, rows, places = [], [], []
            for row, text in enumerate(batch.column(2)):
                for place, line in enumerate(text.as_py().split("\n")):
                    bare = line.strip(BLANK)
                    if len(bare) >= least_chars:
                        lines.append(blake2b(bare.encode().lower(), digest_size=16).digest())
                        rows.append(row)
                        places.append(place)
            of = pa.array(rows, pa.int64())
            columns = [pa.array(lines, pa.binary()), batch.column(0).take(of), batch.column(1).take(of), pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["line", "row_id", "row_hash", "position"])

    rows = docs.select(*row_key(docs, id_col, text_col), whole_text(docs, text_col).alias("text"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"line binary, row_id {kind}, row_hash bigint, position int")


def repeated(lines: DataFrame) -> DataFrame:
    """The places (row_id, row_hash, position) of lines that an earlier document holds.

    The hashes are dealt out by range of hash, document and position, so a line that
    very many documents share is spread over several tasks.  Each task reads its
    range in order and passes on what comes after a line's first document.  The
    first and last line of a range may go on in the next one: their first documents
    are compared afterwards, which takes two lines per task.
    """

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, first, places, at_start = None, None, [], True
        for batch in batches:
            found = []
            for now, *document, place in zip(*(column.to_pylist() for column in batch.columns)):
                if now != line:
                    if at_start and line is not None:
                        found += [(line, *first, p) for p in places]
                        at_start = False
                    line, first, places = now, document, []
                if document == first:
                    places.append(place)
                else:
                    found.append((None, *document, place))
            yield rows_of(found)
        yield rows_of([(line, *first, p) for p in places] if places else [])

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, kinds)], schema=kinds)

    kinds = to_arrow_schema(lines.schema)
    order = [F.col("line"), F.col("row_id").asc_nulls_last(), F.col("row_hash"), F.col("position")]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    found = staged(ranges.mapInArrow(later, lines.schema), "repeated-lines")
    edges = found.where("line is not null").withColumn("document", F.struct(F.col("row_id").isNull().alias("last"), "row_id", "row_hash"))
    firsts = edges.groupBy("line").agg(F.min("document").alias("first"))
    crossing = edges.join(firsts, "line").where("document > first")
    places = ["row_id", "row_hash", "position"]
    return found.where("line is null").select(*places).unionByName(crossing.select(*places))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """For every row that loses lines their number and a bitmap: row_id, row_hash, n_dropped, keep.

    ``keep`` holds a bit per line, set if the line stays; lines after its end stay too.
    """
    lines = staged(line_hashes(docs, id_col, text_col, least_chars), "line-hashes")
    dropped = repeated(lines).groupBy("row_id", "row_hash").agg(F.collect_set("position").alias("dropped"))

    @F.pandas_udf("binary")
    def bitmap(dropped: pd.Series) -> pd.Series:
        return dropped.map(packed_bits)

    return staged(dropped.select("row_id", "row_hash", F.size("dropped").cast("long").alias("n_dropped"), bitmap("dropped").alias("keep")), "keep-bitmaps")


def packed_bits(dropped: np.ndarray) -> bytes:
    bits = np.ones(max(dropped) // 8 * 8 + 8, bool)
    bits[dropped] = False
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(text: str, keep: bytes | None) -> str:
    """The text without the lines whose bit is not set."""
    if keep is None:
        return text
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    lines = text.split("\n")
    return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits):])


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every row with its text before and after: doc_id, text, n_dropped, kept_text.

    A line of ``least_chars`` or more that several documents hold stays in the one
    with the smallest id, as often as it stands there; rows without an id come last.
    Rows that share an id are told apart by their text; exact copies of a row
    lose the same lines.  A null text counts as empty and stays one empty line; an
    empty table gives an empty result; other columns are not read.
    """
    bitmaps = keep_bitmaps(docs, id_col, text_col, least_chars)
    rows = docs.select(*[c.alias(f"own_{n}") for c, n in zip(row_key(docs, id_col, text_col), ("id", "hash"))], whole_text(docs, text_col).alias("text"))

    @F.pandas_udf("string")
    def cut(text: pd.Series, keep: pd.Series) -> pd.Series:
        return pd.Series([kept_lines(t, k) for t, k in zip(text, keep)], dtype=object)

    same = F.col("own_id").eqNullSafe(F.col("row_id")) & (F.col("own_hash") == F.col("row_hash"))
    joined = rows.join(bitmaps.hint("shuffle_hash"), same, "left")
    return joined.select(F.col("own_id").alias("doc_id"), "text", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), cut("text", "keep").alias("kept_text"))


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its lines, how many of them go, and a digest of the text that stays."""
    return without_repeated_lines(docs, id_col, text_col).select(
        "doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"), "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
