"""Connected components of a link table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import staged


def components(links: DataFrame) -> DataFrame:
    """For every linked node its smallest reachable node (node, root).

    ``links`` has columns a and b.  Each step hangs a node's neighbours on its
    smallest neighbour: first those larger than the node, then those smaller.  Links
    never outnumber the first ones, and a node with many neighbours is one partial
    minimum, not a list.  The steps end when every link points at a root.
    """
    one_way = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = staged(one_way, "links")
    mark = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        rehung = larger.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = staged(rehung.select("e.a", "e.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
