"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Two steps alternate until the links form stars around their smallest node:
    every node hands its larger neighbours to its smallest one, then its smaller
    neighbours. Each step is one aggregation and one join over the links, so a
    node with very many links is combined map-side and its join can be split.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = scratch.store(links, "links")
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = scratch.store(large.where("a <> b").distinct(), "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = scratch.store(small.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
