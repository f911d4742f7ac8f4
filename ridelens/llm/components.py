"""Connected components: inside a task with numpy, and over a whole table with Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0..n-1 and the links a[i]-b[i], the smallest node reachable from each.

    `roots` may hold the result of earlier links; the new ones are then added to it.
    """
    roots = np.arange(n) if roots is None else roots.copy()
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            above = roots[roots]
            if (above == roots).all():
                break
            roots = above


def connected_components(links: DataFrame) -> DataFrame:
    """The components of `links` (a, b), of any comparable type, as (id, component): the smallest id in each.

    Each round replaces the links of a node by links to its smallest neighbour, once for larger neighbours and once
    for smaller ones, until every component is a star around its smallest id. The number of rounds grows with the
    logarithm of the longest path. Every round is written to the shared folder, so lost executors cost one round at
    most. Ids without a link to another one do not appear.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a")
        links = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = stored(links.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now
