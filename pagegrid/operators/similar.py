"""Players with similar careers: approximate nearest neighbours.

Careers are grouped into cells by k-means, and each is compared with those of the
cells nearest to it.  Equal careers are one point, however many players share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.operators.analytics import top_k_per_key
from pagegrid.session import materialize

MEASURES = ("seasons", "g", "r", "h", "hr")
#: Different careers in a cell, on average.
CELL = 200
#: Cells in which each career looks for neighbours.
CELLS = 16


def similar_careers(careers: DataFrame, k: int = 10) -> DataFrame:
    """``player_ref, similar_ref, pos, distance``: for each row of ``careers`` (``player_ref``
    and ``MEASURES``) the ``k`` others that are nearest, each measure being divided by its
    standard deviation.  Ties go by name.  Distances are exact; a few neighbours may be
    missed for others that are slightly further away."""
    careers = materialize(careers.select("player_ref", *MEASURES), "careers")
    spread = careers.agg(*[F.stddev_pop(c).alias(c) for c in MEASURES]).first()
    scaled = [F.col(c) / F.lit(spread[c]) if spread[c] else F.lit(0.0) for c in MEASURES]
    players = careers.select("player_ref", F.array(*scaled).alias("at"))
    # Of players with the same career, the first k + 1 by name are enough for anybody.
    points = materialize(
        top_k_per_key(players, "at", [F.asc("player_ref")], k + 1, "n").groupBy("at")
        .agg(F.collect_list("player_ref").alias("refs")).withColumn("point", F.monotonically_increasing_id()), "career-points")
    cells = ceil(points.count() / CELL)
    centres = np.zeros((1, len(MEASURES)))
    if cells > 1:
        vectors = points.select(array_to_vector("at").alias("features"))
        centres = np.array(KMeans(k=cells, seed=1, maxIter=10).fit(vectors).clusterCenters())

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The cells of each point, its own first."""
        for frame in frames:
            for start in range(0, len(frame), 1000):
                some = frame.iloc[start:start + 1000]
                away = ((np.stack(some["at"])[:, None] - centres) ** 2).sum(axis=2)
                near = np.argsort(away, axis=1, kind="stable")[:, :CELLS]
                yield pd.DataFrame({"point": some["point"], "at": some["at"], "cells": list(near)})

    def nearest(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(visitors) and len(members):
            there = np.stack(members["at"])
            for start in range(0, len(visitors), 1000):
                some = visitors.iloc[start:start + 1000]
                away = np.sqrt(((np.stack(some["at"])[:, None] - there) ** 2).sum(axis=2))
                best = np.argsort(away, axis=1, kind="stable")[:, :k + 1]
                found.append(pd.DataFrame({
                    "point": np.repeat(some["point"].to_numpy(), best.shape[1]), "other": members["point"].to_numpy()[best.ravel()],
                    "distance": np.take_along_axis(away, best, axis=1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"point": [], "other": [], "distance": []})

    placed = materialize(points.select("point", "at").mapInPandas(visits, "point long, at array<double>, cells array<int>"), "career-cells")
    visitors = placed.select("point", "at", F.explode("cells").alias("cell"))
    members = placed.select("point", "at", F.col("cells")[0].alias("cell"))
    pairs = visitors.groupBy("cell").cogroup(members.groupBy("cell")).applyInPandas(nearest, "point long, other long, distance double")
    close = top_k_per_key(pairs, "point", [F.asc("distance"), F.asc("other")], k + 1, "n")
    refs = close.join(points.select(F.col("point").alias("other"), F.explode("refs").alias("similar_ref")), "other")
    order = [F.asc("distance"), F.asc("similar_ref")]
    close = top_k_per_key(refs, "point", order, k + 1, "n").select("point", "similar_ref", "distance")
    found = players.join(points.select("at", "point"), "at").join(close, "point").where("player_ref <> similar_ref")
    place = Window.partitionBy("player_ref").orderBy(*order)
    return found.withColumn("pos", F.row_number().over(place)).where(F.col("pos") <= k).select(
        "player_ref", "similar_ref", "pos", "distance")
