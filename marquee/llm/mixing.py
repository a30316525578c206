"""Mixing sources to target weights by cutting a random order at exact budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.text import staged, whole_text, words

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2.0
RANGES = 4096
SEED = 17


def _order_key(ids):
    """A random but repeatable place for a row; its top bits name a range of the order."""
    return F.xxhash64(ids, F.lit(SEED))


def _range(key):
    return F.floor((key / F.lit(2.0**64) + 0.5) * RANGES).cast("int")


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """The words each source should give (source, source_size, target).

    Sources in code-point order (null last) take the weights in turn and divide
    ``share`` times all words by them.  A source stops at ``most_epochs`` times its
    own words; what it leaves goes to the others by weight.  Works on one row per
    source: sources sorted by the level at which they stop, the common level is
    where the stopped sources' words and the others' weights use up the budget.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", pick[(F.row_number().over(named) - 1) % len(weights)])
    weighed = weighed.withColumn("most", F.col("source_size") * most_epochs)
    stops = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = stops.rowsBetween(Window.unboundedPreceding, -1)
    onward = stops.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", level).withColumn("nth", F.row_number().over(stops))
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("nth", "level"))).over(everyone)["level"]
    return levels.select(
        "source", "source_size",
        F.least(F.col("most"), F.coalesce(open_level * F.col("weight"), F.col("most"))).alias("target"),
    )


def source_cuts(rows: DataFrame, weights=WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Where each source's random order is cut.

    ``rows`` has source, key and size.  A source gives ``epochs`` whole passes, then
    all rows whose key lies before ``cut_key``, then ``cut_words`` of the ``cut_size``
    words at that key.  Prefix sums over key ranges find the range that holds the
    cut; only that range is sorted row by row.
    """
    by_range = staged(rows.groupBy("source", _range(F.col("key")).alias("range")).agg(F.sum("size").alias("size")), "mix-ranges")
    goal = targets(by_range.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_epochs)
    whole = F.greatest(F.col("source_size"), F.lit(1))
    goal = staged(
        goal.withColumn("epochs", F.floor(F.col("target") / whole))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")),
        "mix-targets",
    )
    running = Window.partitionBy("source").orderBy("range")
    sums = by_range.withColumn("upto", F.sum("size").over(running)).withColumn("before", F.col("upto") - F.col("size"))
    goals = goal.select(F.col("source").alias("of"), "rest")
    held = sums.join(goals, sums["source"].eqNullSafe(goals["of"])).where("before < rest and rest <= upto")
    held = held.select("of", F.col("range").alias("cut_range"), "before", "rest")
    inside = rows.join(held, rows["source"].eqNullSafe(held["of"]) & (_range(rows["key"]) == held["cut_range"]))
    by_key = inside.groupBy("of", "before", "rest", "key").agg(F.sum("size").alias("size"))
    in_order = Window.partitionBy("of").orderBy("key")
    placed = by_key.withColumn("upto", F.sum("size").over(in_order) + F.col("before"))
    cut = placed.where("upto >= rest and upto - size < rest").select(
        "of", F.col("key").alias("cut_key"), F.col("size").alias("cut_size"), (F.col("rest") - F.col("upto") + F.col("size")).alias("cut_words")
    )
    joined = goal.join(cut, goal["source"].eqNullSafe(cut["of"]), "left")
    return staged(joined.select("source", "source_size", "target", "epochs", "cut_key", "cut_size", "cut_words"), "mix-cuts")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.size(words(whole_text(docs, text_col))).cast("long")
    return staged(docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"), size.alias("size"), _order_key(docs[id_col]).alias("key")), "mix-sizes")


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **mix) -> DataFrame:
    """How many words of every row the mix takes, repeats counted.

    A null or empty text has size 0 and gives nothing.  Null sources form one
    source.  Rows that share an id (or have none) share a place in the order; if
    the cut falls there, each gives its part.  An empty table gives an empty plan.
    """
    rows = _sized(docs, id_col, text_col, source_col)
    cuts = source_cuts(rows, **mix).withColumnRenamed("source", "of")
    last = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size"))
    )
    return rows.join(cuts, rows["source"].eqNullSafe(cuts["of"])).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.coalesce(last, F.lit(0))).cast("long").alias("taken"), "source"
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **mix) -> DataFrame:
    """The mix itself: every row as often as the plan takes it, texts whole.

    Null and empty texts have no words and cost nothing, so they come and go with their
    place in the order.  Null sources form one source; an empty table stays empty.

    A row at the cut goes in whole if at least half of it fits.  The cuts are one row
    per source, so the texts are not shuffled while that table is small enough to send.
    """
    cuts = source_cuts(_sized(docs, id_col, text_col, source_col), **mix)
    key = _order_key(docs[id_col])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[source_col].alias("of"), key.alias("key"))
    extra = (F.col("key") < F.col("cut_key")) | ((F.col("key") == F.col("cut_key")) & (2 * F.col("cut_words") >= F.col("cut_size")))
    times = F.col("epochs").cast("int") + F.coalesce(extra, F.lit(False)).cast("int")
    joined = rows.join(cuts, rows["of"].eqNullSafe(cuts["source"]))
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
