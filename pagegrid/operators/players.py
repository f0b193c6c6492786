"""Players and seasons compared across the whole league.

All functions take season rows told apart by player: ``team_slug, player_ref,
year, player, g, r, h, hr``, one for each team, player and year.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.operators.analytics import top_k_per_key
from pagegrid.session import materialize

COUNTS = ("g", "r", "h", "hr")


def player_distance(seasons: DataFrame) -> DataFrame:
    """``player_ref, distance, previous``: the fewest teammates that link each player to
    the one with the most home runs, and the player before them on such a chain.

    Two players are teammates if a team had both in one year.  Each round goes from
    the players found last, over their teams of one year, to everyone there who is
    new, so players are never paired.  Nobody else gives a row."""
    seasons = materialize(seasons.select("player_ref", "team_slug", "year", "hr"), "player-years")
    rosters = seasons.where("year is not null").select("player_ref", "team_slug", "year").distinct()
    start = seasons.groupBy("player_ref").agg(F.sum("hr").alias("hr")).orderBy(F.desc("hr"), "player_ref").limit(1)
    reached = materialize(start.select("player_ref", F.lit(0).alias("distance"), F.lit(None).cast("string").alias("previous")), "reached")
    found, before = reached, reached.limit(0)
    while not reached.isEmpty():
        teams = reached.join(rosters, "player_ref").groupBy("team_slug", "year").agg(
            F.min("player_ref").alias("previous"), F.first("distance").alias("distance"))
        new = rosters.join(teams, ["team_slug", "year"]).groupBy("player_ref").agg(
            (F.first("distance") + 1).alias("distance"), F.min("previous").alias("previous"))
        # Teammates of the last round's players were found in it, in the one before, or are new.
        known = reached.unionByName(before).select("player_ref")
        reached, before = materialize(new.join(known, "player_ref", "left_anti"), "reached"), reached
        found = found.unionByName(reached)
    return found


def beaten(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Which of ``rows`` some row of ``by`` equals or exceeds in every column without
    being equal."""
    out = np.zeros(len(rows), bool)
    for start in range(0, len(by), 512):
        some = by[start:start + 512]
        at_least = (some[:, None] >= rows).all(axis=2)
        out |= (at_least & (some[:, None] > rows).any(axis=2)).any(axis=0)
    return out


def unbeaten_rows(rows: np.ndarray) -> np.ndarray:
    """The rows that no other row beats.  A row can only be beaten by one with a
    larger sum, so the kept ones decide about all that follow."""
    rows = rows[np.argsort(-rows.sum(axis=1), kind="stable")]
    kept = rows[:0]
    for start in range(0, len(rows), 1024):
        some = rows[start:start + 1024]
        some = some[~beaten(some, kept)]
        kept = np.concatenate([kept, some[~beaten(some, some)]])
    return kept


def unbeaten_seasons(seasons: DataFrame) -> DataFrame:
    """The seasons that no other season beats: as many games, runs, hits and home runs
    and more of one of them.  Equal seasons stay together.

    Of equal games, runs and hits only the most home runs go on.  Every task keeps
    what is unbeaten among its rows, and a tree of further tasks merges that; few
    rows of a task are left, so the last one stays small.  A season that lacks one
    of the counts neither beats another nor stays."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, len(COUNTS)), np.int64)
        for batch in batches:
            kept = unbeaten_rows(np.concatenate([kept, np.column_stack([c.to_numpy() for c in batch.columns])]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept.T.copy()], names=list(COUNTS))

    seasons = materialize(seasons.dropna(subset=list(COUNTS)), "player-seasons")
    schema = ", ".join(f"{c} long" for c in COUNTS)
    best = seasons.groupBy("g", "r", "h").agg(F.max("hr").alias("hr")).mapInArrow(keep, schema)
    for tasks in (64, 8, 1):
        best = best.repartition(tasks).mapInArrow(keep, schema)
    return seasons.join(best, list(COUNTS), "left_semi").select("team_slug", "player_ref", "year", "player", *COUNTS)


def season_percentiles(seasons: DataFrame) -> DataFrame:
    """``team_slug, player_ref, year, hr, percentile``: the share of the year's seasons
    with at most as many home runs, times 100.

    Exact: the seasons of a year are counted per number of home runs, which takes
    few rows however many seasons there are.  A null year is a year of its own."""
    counts = seasons.groupBy("year", "hr").agg(F.count("*").alias("n"))
    year = Window.partitionBy("year")
    shares = counts.select(
        F.col("year").alias("of"), F.col("hr").alias("most"),
        (100 * F.sum("n").over(year.orderBy("hr")) / F.sum("n").over(year)).alias("percentile"))
    return seasons.join(shares, F.col("year").eqNullSafe(F.col("of")) & F.col("hr").eqNullSafe(F.col("most"))).select(
        "team_slug", "player_ref", "year", "hr", "percentile")


def home_run_race(seasons: DataFrame, chains: DataFrame, k: int = 10) -> DataFrame:
    """``day, pos, player_ref, player, hr``: the ``k`` leaders of the running year on
    every day from the first complete crawl to the last.

    ``seasons`` has one row per chain (``chain_id`` for ``team_slug``), player and year;
    ``chains`` numbers each team's complete chains.  A chain stands for its team from
    its date to the day before the next one's."""
    last = chains.select(F.max(F.to_date("started_at")).alias("last"))
    day = F.to_date("started_at")
    stands = chains.crossJoin(F.broadcast(last)).select(
        "chain_id", day.alias("since"), F.coalesce(F.date_sub(F.to_date("next_started_at"), 1), "last").alias("until")).where("since <= until")
    running = seasons.join(stands, "chain_id").where(
        F.col("year").between(F.date_format("since", "yyyy"), F.date_format("until", "yyyy")))
    daily = running.withColumn("day", F.explode(F.sequence("since", "until"))).where(F.date_format("day", "yyyy") == F.col("year"))
    totals = daily.groupBy("day", "player_ref").agg(F.min("player").alias("player"), F.sum("hr").alias("hr"))
    return top_k_per_key(totals, "day", [F.desc("hr"), F.asc("player_ref")], k).select("day", "pos", "player_ref", "player", "hr")
