"""Films that the catalogue lists under two ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import checkpointed

# Titles match if at most one in so many characters differs.
ONE_IN = 5
# With so many differences allowed, pieces have two to four characters.
PIECE_SIZES = (2, 3, 4)


def titles(silver: DataFrame) -> DataFrame:
    """Every title once per movie and release year, with its form for comparison (``plain``)."""
    plain = F.trim(F.regexp_replace(F.lower("title"), "[ \\t-\\r]+", " "))
    rows = silver.where(F.col("release_date").isNotNull()).select("id", F.year("release_date").alias("year"), plain.alias("plain"), "title").where("plain <> ''")
    return rows.groupBy("id", "year", "plain").agg(F.min("title").alias("title")).withColumn("size", F.length("plain"))


def duplicate_movies(silver: DataFrame) -> DataFrame:
    """Pairs of ids with nearly equal titles of one release year, and their smallest distance.

    The shorter title is cut into one piece more than there can be differences, so a matching
    title holds one of the pieces unchanged and near its old place.  Titles only
    meet where they share such a piece; no pair is lost.  Equal titles are paired without pieces.
    The pieces are many times the titles that the planner goes by, so they are always
    shuffled, never sent whole to every task.
    """
    known = checkpointed(titles(silver))
    words = known.groupBy("year", "plain", "size").agg(F.count("*").alias("ids"))
    # The longest title that a shorter one can match, less its own length, is the most differences there can be.
    most = (F.floor((F.col("size") * ONE_IN + ONE_IN - 1) / (ONE_IN - 1)) / ONE_IN).cast("int")
    cut = words.where("size >= 4").withColumn("pieces", most + 1)
    start = lambda i: F.floor(i * F.col("size") / F.col("pieces")).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: F.struct(start(i).alias("at"), F.substring(F.col("plain"), start(i) + 1, start(i + 1) - start(i)).alias("piece")))
    shorter = cut.select("year", F.col("plain").alias("a"), F.col("size").alias("a_size"), F.explode(pieces).alias("p")).select("*", "p.*").drop("p")

    def parts(n):
        return F.transform(F.sequence(F.lit(0), F.col("size") - n), lambda i: F.struct(i.alias("at"), F.substring(F.col("plain"), i + 1, F.lit(n)).alias("piece")))

    longer = cut.select("year", F.col("plain").alias("b"), F.col("size").alias("b_size"), F.explode(F.concat(*[parts(n) for n in PIECE_SIZES])).alias("p"))
    longer = longer.select("year", "b", "b_size", F.col("p.at").alias("b_at"), F.col("p.piece").alias("piece"))
    allowed = F.floor(F.col("b_size") / ONE_IN).cast("int")
    near = (F.col("a_size") <= F.col("b_size")) & (F.col("b_size") - F.col("a_size") <= allowed) & (F.abs(F.col("at") - F.col("b_at")) <= allowed) & (F.col("a") != F.col("b"))
    met = shorter.join(longer.hint("merge"), ["year", "piece"]).where(near)
    close = met.where(F.expr(f"levenshtein(a, b, cast(b_size div {ONE_IN} as int)) >= 0")).select("year", "a", "b").distinct()
    alike = close.select("year", "a", "b", F.levenshtein("a", "b").alias("distance"))
    # Titles listed under several ids match themselves.
    alike = alike.unionByName(words.where("ids > 1").select("year", F.col("plain").alias("a"), F.col("plain").alias("b"), F.lit(0).alias("distance")))
    side = lambda name: known.select("year", F.col("plain").alias(name), F.col("id").alias(f"{name}_id"), F.col("title").alias(f"{name}_title"))
    pairs = alike.join(side("a"), ["year", "a"]).join(side("b"), ["year", "b"]).where("a_id <> b_id")
    first = F.col("a_id") < F.col("b_id")
    named = pairs.select(F.least("a_id", "b_id").alias("id"), F.greatest("a_id", "b_id").alias("other_id"), "distance",
                         F.when(first, F.col("a_title")).otherwise(F.col("b_title")).alias("title"), F.when(first, F.col("b_title")).otherwise(F.col("a_title")).alias("other_title"))
    best = named.groupBy("id", "other_id").agg(F.min(F.struct("distance", "title", "other_title")).alias("best"))
    return best.select("id", "other_id", "best.*")
