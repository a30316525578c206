"""Column expressions for whole texts, and choosing rows of a corpus.

A word here is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.workspace import run_folder


def whole_text(df: DataFrame, column: str) -> Column:
    """The text of a row; a null text counts as empty."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other letter alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, "[ \\t-\\r]+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps neither
    recompute it nor lose it with an executor, and the planner knows its size.
    The table goes when the session's process ends."""
    path = run_folder(df.sparkSession, f"{label}-{uuid.uuid4().hex[:6]}")
    schema = df.schema
    df.write.parquet(path)
    context = df.sparkSession.sparkContext
    made = context._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(made)
    return df.sparkSession.read.schema(schema).parquet(path)


def row_key(df: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """What tells the rows of a corpus apart: the id and a hash of the text."""
    return [df[id_col].alias("row_id"), F.xxhash64(df[text_col]).alias("row_hash")]


def keep_decided(docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (row_id, row_hash, kept) keeps, whole.

    Only the keys of dropped rows are joined, so few drops cost no shuffle of the
    texts.  Where a row is repeated exactly and one of its copies is kept, one stays.
    """
    by_key = staged(
        decisions.groupBy("row_id", "row_hash").agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
        .where("not kept or copies > 1"),
        "decisions",
    )
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *row_key(docs, id_col, text_col))

    def same(other):
        return keyed["row_id"].eqNullSafe(other["row_id"]) & (keyed["row_hash"] == other["row_hash"])

    repeated = by_key.where("kept")
    if repeated.isEmpty():
        return keyed.join(by_key, same(by_key), "left_anti").select("row.*")
    first = Window.partitionBy("row_id", "row_hash").orderBy(F.lit(0))
    one_each = keyed.join(repeated, same(repeated), "left_semi").withColumn("n", F.row_number().over(first)).where("n = 1")
    return keyed.join(by_key, same(by_key), "left_anti").select("row.*").unionByName(one_each.select("row.*"))
