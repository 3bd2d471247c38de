"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    ``edges`` has two columns of one orderable type.  Nodes are those of the
    edges; self-links and repeated links are harmless, rows with a NULL end
    are ignored, and no edges give no rows.

    Alternates two contractions: every node hands its larger neighbours to its
    smallest one, then every node links itself and its smaller neighbours to
    the smallest.  Both keep the components and end in one star around each
    smallest node, after a number of turns that grows with the logarithm of
    the longest chain.  Minima are combined before each shuffle, so a node with
    very many neighbours costs no task more than its share.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while before != (after := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = after
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least.select("a", "m")).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
