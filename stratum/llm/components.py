"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``id`` and ``component`` (its smallest id).

    ``links`` has the columns ``a`` and ``b``, in any order and with repeats.
    Alternating large-star and small-star steps hang every node below smaller
    ones until each component is one star. No step gathers the neighbours of
    a node; only their minimum is aggregated.
    """
    edges = written(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        # every greater neighbour of v moves to the smallest node around v
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("u < v").distinct()
        # v and its smaller neighbours move to the smallest of them
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array("u", "v")).alias("v"), F.col("m").alias("u"))
        edges = written(small.where("u < v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
                edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
            )
        before = state
