"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscope.session import checkpoint_root

MAX_ROUNDS = 100


def components(links: DataFrame) -> DataFrame:
    """Columns `node` and `root` (the smallest node within reach) for every node of `links` (`a`, `b`).

    Two steps alternate until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller ones too.  Paths shorten by about half in each round, and
    only minima are gathered per node, so a node with very many links is no burden.
    Roots themselves are not listed; a table without links gives no rows.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    for _ in range(MAX_ROUNDS):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
    raise RuntimeError(f"links still change after {MAX_ROUNDS} rounds")
