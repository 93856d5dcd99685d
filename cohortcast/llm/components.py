"""Connected components of a graph of any size, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node on a link, root being the smallest node it reaches.

    ``links`` has two columns of one comparable type; direction, repeats, self
    links and links with a null end don't matter. Each round hangs every node's
    larger neighbours below its smallest one, then every node's smaller
    neighbours (the two star operations), until each component is a star. The
    link count never grows, and a node with very many links is only ever
    aggregated to one minimum, never gathered in one place.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).where("v > u").distinct()
    edges = stored(edges, "links")
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.min("u").alias("low")).select("v", F.least("v", "low").alias("low"))
        large = (both.where("u > v").join(lowest, "v").select(F.col("u").alias("v"), F.col("low").alias("u"))
                 .where("v > u").distinct())
        below = large.groupBy("v").agg(F.min("u").alias("low"))
        small = (large.join(below, "v").select(F.explode(F.array(
            F.struct(F.col("u").alias("v"), F.col("low").alias("u")),
            F.struct(F.col("v"), F.col("low").alias("u")))).alias("e"))
            .select("e.*").where("v > u").distinct())
        after = stored(small, "links")
        # A forest of stars: every node hangs below one root, and no root hangs below another node.
        if after.groupBy("v").count().where("count > 1").isEmpty() and \
                after.join(after.select(F.col("v").alias("u")), "u", "left_semi").isEmpty():
            break
        edges = after
    roots = after.select(F.col("u").alias("v"), "u").distinct()
    return after.unionByName(roots).select(F.col("v").alias("node"), F.col("u").alias("root"))
