"""Connected components of a large graph as Spark joins.

Each round hangs every node's larger neighbours, then every node itself and
its smaller neighbours, on the smallest neighbour.  Both steps keep the graph
connected, and after a number of rounds that grows with the logarithm of the
graph every component is a star around its smallest node.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegrid.session import materialize


def spanning_links(links: DataFrame) -> DataFrame:
    """``links`` (``a, b``: long) with those left out that only close a circle
    within their partition, so that a dense group leaves few rows to move."""

    def forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (p := parent.get(x, x)) != x:
                parent[x] = x = parent.get(p, p)
            return x

        for frame in frames:
            kept = []
            for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
                ra, rb = root(a), root(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")

    return links.mapInPandas(forest, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``: long, not null):
    the smallest node that it can reach.  Links of a node to itself and
    repeated links change nothing; no links give no rows.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = materialize(tidy(links), "links")
    before, now = None, state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = tidy(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        pairs = hung.join(low, "a")
        stars = materialize(
            tidy(pairs.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                low.select("a", F.col("low").alias("b")))),
            "links")
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
