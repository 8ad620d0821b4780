"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from hirelens.llm.storage import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them (or to the node itself).

    ``links`` holds pairs (a, b) with a < b. Either all larger neighbours of a
    node move, or the node itself and its smaller ones.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    # Read from storage, so that the join can split the links of a very large node.
    smallest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "smallest-neighbours")
    joined = both.join(smallest, "a")
    moved = joined.where("b > a") if larger_only else joined
    pairs = moved.select(F.col("m").alias("a"), "b")
    if not larger_only:
        pairs = pairs.unionByName(smallest.select(F.col("m").alias("a"), F.col("a").alias("b")))
    return pairs.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (``node``, ``root``).

    ``links`` has two whole-number columns ``a`` and ``b``. Alternating rounds
    draw every component together into a star; the number of rounds grows with
    the logarithm of its size.
    """
    def written(pairs: DataFrame) -> tuple[DataFrame, dict]:
        # Counted while they are written, so that no further job has to read them.
        seen = Observation("links")
        return stored(pairs.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "links"), seen.get

    links, state = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    while state["n"]:
        before = state
        links, state = written(_to_smallest(stored(_to_smallest(links, larger_only=True), "links"), larger_only=False))
        if state == before:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
