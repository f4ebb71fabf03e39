"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import ScratchTables


def connected_components(links: DataFrame, scratch: ScratchTables, name: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Alternates two steps until no link moves: every id passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones. Both keep
    the components and shrink their depth, so the rounds grow with the
    logarithm of the longest chain. The smallest neighbour is a map-side
    combined minimum and the link join can be split, so a hub with many links
    does not land in one task.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        if larger:
            near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        moved = near.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b")))
        return moved.where("a != b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))).first())

    links = scratch.put(links.select("a", "b").where("a != b").distinct(), f"{name}-0")
    before, turn = state(links), 0
    while True:
        turn += 1
        links = scratch.put(star(star(links, True), False), f"{name}-{turn}")
        after = state(links)
        scratch.drop(f"{name}-{turn - 1}")
        if after == before:
            break
        before = after
    # Every link now leads straight to the smallest id of its component.
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
