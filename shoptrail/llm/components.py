"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` as a table in the shared folder: later stages and lost
    executors read it again instead of computing it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node on its smallest one."""
    both = links.union(links.select("b", "a")) if large else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = both.join(least, "a")
    if large:  # one row per link at most, so repeated ones can wait for the next step
        return hung.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return (hung.select("b", "root").union(least).toDF("a", "b").filter("a > b").distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either hangs on one other node or is hung on."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return (roles.agg(F.max("roles")).first()[0] or 1) == 1


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has the columns ``a`` and ``b``.  No step gathers the neighbours of a
    node: hubs cost one row per link.  Rounds end when every link leads to the smallest
    node, after a number of them that grows with the logarithm of the longest chain.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct(), "components")
    while not _only_stars(links):
        links = written(_star(_star(links, large=True), large=False), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
