"""Leaderboards over the clean season table.

All of them handle every team in one plan.  Per-team rankings use a window
partitioned by team with a rank limit, which Spark runs as a group limit on
both sides of the shuffle, so only k rows per team and task cross it.
Joins between teams are equi-joins on the player name; counts over team pairs
are built from per-name team lists that are pre-aggregated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.functions.text import lenient_int

PAIR_COLUMNS = ("year", "g", "r", "h", "hr")


def max_by_group(seasons: DataFrame, key: str = "team_slug", group: str = "year",
                 value: str = "hr") -> DataFrame:
    """The largest ``value`` per key and group, as a 32-bit integer; nulls are
    ignored, and a null group is a group of its own."""
    v = F.col(value)
    as_int = v.try_cast("int") if dict(seasons.dtypes)[value] != "string" else lenient_int(v)
    return seasons.groupBy(key, group).agg(F.max(as_int).alias(f"{value}_record"))


def top_k_per_key(df: DataFrame, key: str | list[str], order: list[Column], k: int,
                  pos: str = "pos") -> DataFrame:
    """Rows ranked 1..k per key by ``order`` (a total order is the caller's
    job), with the rank in ``pos``."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k).withColumn(
        pos, F.col(pos).cast("int")
    )


def top_record_years(records: DataFrame, k: int = 10) -> DataFrame:
    """Each team's k years with the highest record, nulls last, ties by year."""
    ranked = top_k_per_key(
        records, "team_slug",
        [F.col("hr_record").desc_nulls_last(), F.col("year").asc_nulls_last()], k,
    )
    return ranked.select("team_slug", "pos", "year", "hr_record")


def season_order() -> list[Column]:
    """Most home runs first, then player, year and the other counts, so equal
    keys mean equal rows."""
    return [
        F.col("hr").desc_nulls_last(), F.col("player").asc_nulls_last(),
        F.col("year").asc_nulls_last(), F.col("g").asc_nulls_last(),
        F.col("r").asc_nulls_last(), F.col("h").asc_nulls_last(),
    ]


def sort_within_key(seasons: DataFrame, key: str = "team_slug") -> DataFrame:
    """All of a team's seasons by home runs, most first, numbered from 1.

    The numbering is a window over the whole team, bounded by the size of
    one chain's table (pages are capped per crawl)."""
    w = Window.partitionBy(key).orderBy(*season_order())
    return seasons.select(
        key, F.row_number().over(w).cast("long").alias("pos"),
        "player", "year", "g", "r", "h", "hr",
    )


def top_seasons(seasons: DataFrame, team: str, k: int = 10) -> DataFrame:
    """One team's k seasons with the most home runs, all columns."""
    one = seasons.where(F.col("team_slug") == team)
    ranked = one.orderBy(*season_order()).limit(k)
    w = Window.orderBy(*season_order())
    return ranked.withColumn("pos", F.row_number().over(w).cast("int"))


def all_teams_top_seasons(seasons: DataFrame, k: int = 10) -> DataFrame:
    """Every team's k seasons with the most home runs."""
    return top_k_per_key(seasons, "team_slug", season_order(), k)


def league_top_seasons(seasons: DataFrame, k: int = 10) -> DataFrame:
    """The k seasons with the most home runs over all teams (a global top-k:
    each task keeps its own k best before one final merge)."""
    order = [F.col("hr").desc_nulls_last(), F.col("team_slug").asc_nulls_last()] + season_order()[1:]
    top = seasons.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def side(seasons: DataFrame, team: str, suffix: str, columns=PAIR_COLUMNS) -> DataFrame:
    """One team's seasons with a name, columns suffixed for a pair join."""
    return seasons.where((F.col("team_slug") == team) & F.col("player").isNotNull()).select(
        "player", *[F.col(f"`{c}`").alias(f"{c}_{suffix}") for c in columns]
    )


def join_shared_players(seasons: DataFrame, left: str, right: str,
                        columns=PAIR_COLUMNS, right_seasons: DataFrame | None = None) -> DataFrame:
    """Every left-team season paired with every right-team season of the
    same player name (exact text; null names never match).  The right
    team's seasons come from ``right_seasons`` when given (so each side can
    be built from its own team's pages only)."""
    other = right_seasons if right_seasons is not None else seasons
    return side(seasons, left, "l", columns).join(side(other, right, "r", columns), "player")


def latest_shared_players(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs with the latest left year (as text), ties by player, right
    year, then the home-run counts."""
    order = [
        F.col("year_l").desc_nulls_last(), F.col("player").asc_nulls_last(),
        F.col("year_r").asc_nulls_last(), F.col("hr_l").desc_nulls_last(),
        F.col("hr_r").desc_nulls_last(),
    ]
    top = pairs.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def yearly_record_holders(seasons: DataFrame) -> DataFrame:
    """Per team and year: the record and every distinct player holding it.

    A window over one team's season finds the record, so names are gathered for
    the record alone and nothing moves twice."""
    season = Window.partitionBy("team_slug", "year")
    rated = seasons.select("team_slug", "year", "player", F.col("hr").try_cast("int").alias("hr"))
    best = rated.withColumn("hr_record", F.max("hr").over(season)).where("hr <=> hr_record")
    return best.groupBy("team_slug", "year").agg(
        F.first("hr_record").alias("hr_record"),
        F.array_sort(F.collect_set(F.when(F.col("hr").isNotNull(), F.col("player")))).alias("holders"))


def career_totals(seasons: DataFrame) -> DataFrame:
    """One row per ``player_ref`` of ``seasons`` (one row per team, player and
    year): name in the latest year, teams, years, totals and the best home-run
    year over all teams.  Seasons without a year count in the totals only."""
    totals = ("g", "r", "h", "hr")
    years = seasons.groupBy("player_ref", "year").agg(
        F.min("player").alias("player"), F.collect_set("team_slug").alias("teams"),
        *[F.sum(c).alias(c) for c in totals])
    # The least of (-home runs, year): most home runs, then the earliest year.
    best = F.min(F.when(F.col("year").isNotNull(), F.struct((-F.col("hr")).alias("low"), "year")))
    return years.groupBy("player_ref").agg(
        F.coalesce(F.max_by("player", "year"), F.min("player")).alias("player"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("teams")))).alias("teams"),
        F.count("year").alias("seasons"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        *[F.sum(c).alias(c) for c in totals], best.alias("best")
    ).select("player_ref", "player", "teams", "seasons", "first_year", "last_year", *totals,
             (-F.col("best.low")).alias("best_hr"), F.col("best.year").alias("best_year"))


def season_history(seasons: DataFrame, chains: DataFrame) -> DataFrame:
    """The versions of every season line over a team's complete crawls.

    ``seasons`` has one row per chain, player and year; ``chains`` numbers each
    team's chains (``chain_id, team_slug, pos, started_at, next_started_at``).  A
    version lasts while successive chains show the same values; a season that
    returns starts a new one.  The windows run over one player's year, which has
    at most one row per chain."""
    values = ("player", "g", "r", "h", "hr")
    line = Window.partitionBy("team_slug", "player_ref", "year").orderBy("pos")
    now, before = F.struct(*values), F.lag(F.struct("pos", F.struct(*values).alias("v"))).over(line)
    same = before.isNotNull() & (before["pos"] == F.col("pos") - 1) & before["v"].eqNullSafe(now)
    shown = seasons.join(chains, "chain_id").withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int"))
    first = F.min_by(F.struct("chain_id", *values, "started_at"), "pos")
    return (
        shown.withColumn("version", F.sum("starts").over(line))
        .groupBy("team_slug", "player_ref", "year", "version")
        .agg(first.alias("f"), F.max_by("next_started_at", "pos").alias("valid_to"))
        .select("team_slug", "player_ref", "year", "f.chain_id", *[f"f.{c}" for c in values],
                F.col("f.started_at").alias("valid_from"), "valid_to"))


def player_teams(seasons: DataFrame) -> DataFrame:
    """Per distinct player name: its teams (sorted) and its season count.
    Seasons are first counted per name and team, so a name with very many
    seasons is pre-aggregated before its team list is built."""
    per_team = seasons.where(F.col("player").isNotNull()).groupBy("player", "team_slug").agg(
        F.count("*").alias("n")
    )
    return per_team.groupBy("player").agg(
        F.array_sort(F.collect_list("team_slug")).alias("teams"),
        F.sum("n").cast("long").alias("seasons"),
    )


def shared_player_counts(seasons: DataFrame) -> DataFrame:
    """Per unordered team pair: distinct shared names and the pair rows a
    join of the two teams on the name would give.

    Seasons are counted per (name, team) first; the self-join on the name
    then runs on that pre-aggregated table.  A name yields at most one row
    per pair of its teams, so even a name shared by every team adds only
    teams² rows."""
    per = seasons.where(F.col("player").isNotNull()).groupBy("player", "team_slug").agg(
        F.count("*").alias("n")
    )
    a = per.select("player", F.col("team_slug").alias("team_a"), F.col("n").alias("n_a"))
    b = per.select("player", F.col("team_slug").alias("team_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "player").where(F.col("team_a") < F.col("team_b"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("shared"), F.sum(F.col("n_a") * F.col("n_b")).cast("long").alias("pair_rows")
    )


def approx_distinct_players(seasons: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct player names per team and year."""
    return seasons.groupBy("team_slug", "year").agg(
        F.approx_count_distinct("player", rsd).cast("long").alias("players_est")
    )


def season_changes(new: DataFrame, old: DataFrame, key: str = "team_slug",
                   columns=("player", "year", "g", "r", "h", "hr")) -> DataFrame:
    """Multiset difference of two season tables per team: rows whose copy
    count differs, with ``change`` added or removed and ``n`` the gap."""
    both = new.select(key, *columns, F.lit(1).alias("s")).unionByName(
        old.select(key, *columns, F.lit(-1).alias("s"))
    )
    diff = both.groupBy(key, *columns).agg(F.sum("s").alias("d")).where(F.col("d") != 0)
    return diff.select(
        key,
        F.when(F.col("d") > 0, "added").otherwise("removed").alias("change"),
        *columns,
        F.abs("d").cast("long").alias("n"),
    )


def approx_shared_player_counts(seasons: DataFrame) -> DataFrame:
    """Shared player names per team pair (``team_a, team_b, shared_est``), counted
    on 64-bit hashes of the names.

    Two names share a hash about once in 10^19 pairs, so the estimate holds for
    a small overlap of large teams too, where a sketch of fixed size does not.
    A hash meets at most one row per team, whatever its number of seasons."""
    hashed = seasons.where(F.col("player").isNotNull()).select(
        "team_slug", F.xxhash64("player").alias("h")).distinct()
    a, b = hashed.withColumnRenamed("team_slug", "team_a"), hashed.withColumnRenamed("team_slug", "team_b")
    return a.join(b, "h").where("team_a < team_b").groupBy("team_a", "team_b").agg(
        F.count("*").alias("shared_est"))


def label_metric_by_key(records: DataFrame, key_value: str, key: str = "team_slug",
                        metric: str = "hr_record", label: str = "{key} HR record per year") -> DataFrame:
    """One key's records, with the metric column named after the key (for a
    report that shows one team at a time): ``year, <key> HR record per year``."""
    return records.where(F.col(key) == key_value).select(
        "year", F.col(metric).alias(label.format(key=key_value))
    )


def latest_shared_from_sides(left: DataFrame, right: DataFrame, k: int = 100) -> DataFrame:
    """``latest_shared_players`` of the join of two sides (``player`` plus
    ``*_l`` / ``*_r`` columns), without building the whole join.

    Pairs sort by left year (descending), player, right year, left and right
    home runs.  So the first k pairs use only the first k (left year, player)
    keys that have a match, at most k left rows per key (most home runs
    first) and at most k right rows per player (earliest year, then most
    home runs).  Each cut is a per-key limit that Spark applies before the
    shuffle, so a name with a huge number of seasons on both sides adds at
    most k rows per side to the join: the result is exact and the join is
    bounded by k³ rows whatever the data."""
    names = right.select("player").distinct()
    matched = left.join(names, "player", "left_semi")
    keys = (matched.select("year_l", "player").distinct()
            .orderBy(F.col("year_l").desc_nulls_last(), F.col("player").asc_nulls_last()).limit(k))
    l = matched.join(keys, (matched.player == keys.player) & matched.year_l.eqNullSafe(keys.year_l), "left_semi")
    l = top_k_per_key(l, ["year_l", "player"], [F.col("hr_l").desc_nulls_last()], k, pos="_rank").drop("_rank")
    r = right.join(keys.select("player").distinct(), "player", "left_semi")
    r = top_k_per_key(r, "player", [F.col("year_r").asc_nulls_last(), F.col("hr_r").desc_nulls_last()], k,
                      pos="_rank").drop("_rank")
    return latest_shared_players(l.join(r, "player"), k)
