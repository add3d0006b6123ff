"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.rows import join_groups, settled
from cohortlab.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``links`` (a, b); ``component`` is the smallest id it reaches.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node among them, until the links are stars around the smallest
    ids. The number of rounds grows with the logarithm of the longest chain. Each
    aggregate has a map-side step, and each join cuts the links of a node that has very
    many into parts.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links, (n, unfinished) = settled(links, star_state)
        if not unfinished:
            break
        both = both_ways(links)
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n"))
        large = join_groups(both.where("b > a"), least, "a", "b", 2 * n).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        small = join_groups(large, least, "a", "b", n).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = small.where("a <> b").distinct()
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def both_ways(links: DataFrame) -> DataFrame:
    """Each link from either end."""
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def star_state(links: DataFrame) -> DataFrame:
    """The number of links, and of nodes with a smaller neighbour and others besides; stars have none of these."""
    nodes = both_ways(links).groupBy("a").agg(F.count_if(F.col("b") < F.col("a")).alias("smaller"), F.count("*").alias("n"))
    return nodes.agg(F.sum("smaller"), F.count_if((F.col("smaller") > 0) & (F.col("n") > 1)))
