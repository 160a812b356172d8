"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.tables import written


def _to_smallest(links: DataFrame, step: str) -> DataFrame:
    """Each link (a, b) with the smallest b of its a. The aggregate is written
    before the join, so that Spark can split a node with very many links."""
    low = written(links.groupBy("a").agg(F.min("b").alias("low")), step)
    return links.join(low, "a")


def contracted(links: DataFrame) -> DataFrame:
    """One round: links (a, b) with a > b that connect the same nodes, closer to the smallest ones."""
    # Larger neighbours move to the smallest neighbour, then smaller ones do.
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    outer = _to_smallest(both, "links-low").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
    inner = _to_smallest(written(outer, "links-outer"), "links-low")
    moved = inner.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return written(inner.select("a", F.col("low").alias("b")).unionByName(moved).distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has columns a and b; direction, repeats and self-links don't
    matter. Returns node and component, one row for each linked node but the
    smallest of a component. Rounds grow with the logarithm of a component's size;
    every round is written to shared storage, and no list of a node's neighbours is built.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        links = contracted(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
