"""Connected components of a link table, as repeated Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.session import checkpoint


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each member's component: ``(id, class_id)``.

    ``links`` has the columns ``a`` and ``b``. Larger neighbours are hung on the
    smallest neighbour, then smaller ones likewise, until nothing moves. The
    number of passes grows with the logarithm of a component's size, and no
    pass brings a component to one task: each is a minimum per member, which
    Spark gathers before the shuffle, and a join. Members without a link are absent.
    """
    edges = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = checkpoint(joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least).where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("id"), F.col("m").alias("class_id")).union(
        edges.select("v", "v").distinct())
