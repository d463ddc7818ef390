"""Groups of linked rows, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.storage import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked id: id, group (the lowest id that links lead to).

    ``links`` has the columns a and b, of one integer type. Each round ties every id and its
    neighbours to the lowest of them, until all ids of a group hang on one; the number of rounds
    grows with the logarithm of the longest chain. No links give no rows.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def tie(rows: DataFrame) -> DataFrame:
        """Ties each id's neighbours, and the id itself, to the lowest of them."""
        low = rows.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        return rows.join(low, "a")

    both = lambda rows: rows.select("a", "b").union(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(links)
    while now != before:
        larger = tie(both(links)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = links.groupBy("a").agg(F.min("b").alias("b"))
        links = larger.union(lower).where("a != b").distinct()
        smaller = tie(links)
        links = stored(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(smaller.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("group")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
