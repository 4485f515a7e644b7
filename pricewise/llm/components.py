"""Connected components of links between 64-bit keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.common import landed


def components(links: DataFrame) -> DataFrame:
    """The ``root``, the least key it is connected to, of every ``node`` in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least of them. Links become
    stars in a number of rounds that grows with the logarithm of the longest
    chain. Each round is landed, so a lost executor repeats one round at most.
    """

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = landed(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "components")
    before, now = None, state(links)
    while now != before:
        # A node's larger neighbours go to the least of all its neighbours.
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = links.join(least, "a").select(F.col("least").alias("a"), "b")
        # Its smaller neighbours, and itself, go to the least of them.
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b"))
        small = small.unionByName(least.select(F.col("least").alias("a"), "b")).where("a < b").distinct()
        links = landed(small, "components")
        before, now = now, state(links)
    return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
