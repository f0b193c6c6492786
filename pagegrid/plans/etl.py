"""The season ETL: landed pages of each team's chosen crawl chain to the
clean season table, plus the raw and clean CSV files published per team.

Only the chosen chains' pages are parsed: the chosen crawls (a handful per
team) filter the page table through a semi-join before the parse, so the
cost follows the size of the published tables, not of everything ever
landed.  A chosen chain is bounded by the page limit of a crawl, so per-team
steps (one sorted file per team) stay bounded however large the page table
grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagegrid.functions.text import strict_int
from pagegrid.operators.analytics import season_changes
from pagegrid.operators.cleaning import (
    INT_COLUMNS,
    SEASON_COLUMNS,
    cell_by_name,
    clean_names,
    is_header_repeat,
    named_rows,
    season_values,
)
from pagegrid.operators.crawls import chain_summary, chosen_chain_crawls, crawl_chains
from pagegrid.operators.pages import counted_pages, kept_pages, union_rows
from pagegrid.session import materialize
from pagegrid.sources.csvfiles import CLEAN_COLUMNS, file_lines, records_by_name
from pagegrid.sources.keys import distinct_keys

#: The season table, which holds the counting stats as numbers.
SEASONS = T.StructType([T.StructField(c, T.LongType() if c in INT_COLUMNS else T.StringType())
                        for c in ("team_slug", *SEASON_COLUMNS)])


PLAYER_SEASONS = T.StructType([T.StructField(c, T.LongType() if c in INT_COLUMNS else T.StringType())
                               for c in ("team_slug", "player_ref", "year", "player", "g", "r", "h", "hr")])


def chosen_crawls(crawl_runs: DataFrame, key_lines: DataFrame) -> DataFrame:
    """``crawl_id, chain_id, team_slug`` of every listed team's chosen chain."""
    return chosen_chain_crawls(crawl_runs, distinct_keys(key_lines), crawl_chains(crawl_runs))


def chosen_chain_rows(stat_pages: DataFrame, crawl_runs: DataFrame,
                      key_lines: DataFrame, write: bool = True, teams: list[str] | None = None,
                      chosen: DataFrame | None = None, detail: str = "rows") -> DataFrame:
    """Table rows of the kept pages of every listed team's chosen chain:
    ``chain_id, seq, page_no, row_no, cells, team_slug, header``.

    ``teams`` limits the work to those teams before any page is parsed;
    ``chosen`` passes in an already built ``chosen_crawls`` table, and ``detail``
    goes to ``counted_pages``."""
    if chosen is None:
        chosen = chosen_crawls(crawl_runs, key_lines)
    if teams is not None:
        chosen = chosen.where(F.col("team_slug").isin(*teams))
    counted = counted_pages(stat_pages, chosen, detail)
    rows = union_rows(kept_pages(counted))
    teams = chosen.select("chain_id", F.col("team_slug").alias("key")).distinct()
    rows = rows.drop("team_slug").join(teams, "chain_id").withColumnRenamed("key", "team_slug")
    # When they feed several outputs (the season table and both files), the
    # chosen chains' rows (one bounded table per team) are written once to
    # the shared folder and read back; a single reader takes the lazy plan.
    return materialize(rows, "chain-rows") if write else rows


def seasons_from_rows(rows: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean season rows from chain rows: header bound by name, header
    repeats dropped, missing markers null, counting stats cast.  Columns
    named in ``keep`` are carried along."""
    named = named_rows(rows)
    return named.select("team_slug", *season_values(named, strict=strict), *keep)


def season_rows(stat_pages: DataFrame, crawl_runs: DataFrame, key_lines: DataFrame,
                teams: list[str] | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """The clean season table of every listed team's chosen chain (or of
    ``teams`` only, parsing only their pages)."""
    rows = chosen_chain_rows(stat_pages, crawl_runs, key_lines, write=False, teams=teams, chosen=chosen)
    return seasons_from_rows(rows)


def player_seasons(rows: DataFrame, key: str = "team_slug") -> DataFrame:
    """Season rows told apart by player: ``key, player_ref, year, player, g, r, h,
    hr``, from chain rows with ``links``.

    ``player_ref`` is the target of the player cell's first link, else the
    player's name.  A list that shifts between page fetches can show a season
    twice; the row fetched last, then the later one in the list, counts."""
    named = named_rows(rows)
    link = cell_by_name(F.col("links"), F.col("names"), "player").alias("link")
    # The texts are a step of their own: a strict cast looks at its text several times
    # and would look the cell up again for each.
    texts = named.select(key, link, "fetched_at", "page_no", "row_no", *season_values(named, int_columns=()))
    values = texts.withColumns({c: strict_int(c, c.upper()) for c in INT_COLUMNS})
    return (
        values.groupBy(key, F.coalesce("link", "player").alias("player_ref"), "year")
        .agg(F.max_by(F.struct("player", "g", "r", "h", "hr"), F.struct("fetched_at", "page_no", "row_no")).alias("s"))
        .select(key, "player_ref", "year", "s.*"))


def freshest_seasons(pages: DataFrame, crawl_runs: DataFrame, key_lines: DataFrame, out_root: str) -> DataFrame:
    """One current row per listed team, player and year, from the kept pages of every
    crawl chain, finished or not: the one that was fetched last, as a whole, with
    its time in ``seen_at``.  Publishes each team's rows as a clean CSV file under
    ``out_root/team_slug=<key>/``, most home runs first.

    Cells are bound to the header of their own page, since pages of several layouts
    meet.  A bad count fails the job before any file is written."""
    teams = chain_summary(crawl_runs).select("chain_id", "team_slug").join(
        distinct_keys(key_lines).select(F.col("key").alias("team_slug")), "team_slug", "left_semi")
    crawls = materialize(crawl_chains(crawl_runs).select("crawl_id", "chain_id").join(teams, "chain_id"), "listed-crawls")
    kept = kept_pages(counted_pages(pages, crawls, "links", parse_first=True)).drop("team_slug").join(teams, "chain_id")
    cells = F.posexplode(F.arrays_zip(F.col("rows").alias("cells"), F.col("links").alias("links"))).alias("row_no", "r")
    rows = kept.select("team_slug", "fetched_at", "fetch_id", F.col("rows")[0].alias("header"), cells)
    rows = rows.where("row_no > 0").where(~is_header_repeat(F.col("r.cells"), F.col("header"))).select(
        "*", "r.cells", "r.links", F.transform(clean_names(F.col("header")), F.lower).alias("names"))
    link = cell_by_name(F.col("links"), F.col("names"), "player").alias("link")
    values = rows.select("team_slug", link, "fetched_at", "fetch_id", "row_no", *season_values(rows))
    columns = [F.col(f"`{c}`") for c in SEASON_COLUMNS if c != "year"]
    newest = F.max_by(F.struct(*columns, F.col("fetched_at").alias("seen_at")), F.struct("fetched_at", "fetch_id", "row_no"))
    current = materialize(
        values.groupBy("team_slug", F.coalesce("link", "player").alias("player_ref"), "year").agg(newest.alias("s"))
        .select("team_slug", "player_ref", "year", "s.*"), "freshest-seasons")
    publish_cleansed(current.select("team_slug", *SEASON_COLUMNS), out_root, by=("team_slug",))
    return current


def stats_etl(stat_pages: DataFrame, crawl_runs: DataFrame, key_lines: DataFrame,
              out_root: str) -> DataFrame:
    """Runs the season ETL and publishes, per team, the raw grid file under
    ``out_root/raw/team_slug=<key>/`` and the clean file (most home runs
    first) under ``out_root/clean/team_slug=<key>/``.  Only the teams with
    rows are replaced; a key without pages publishes nothing.

    The chain rows are written once to the shared folder and feed both files
    and the returned table.  The strict integer check runs (and fails
    the job) before any file is written.
    """
    from pagegrid.sources.sinks import clean_file_lines, publish_lines, raw_grid_lines

    rows = chosen_chain_rows(stat_pages, crawl_runs, key_lines)
    seasons = materialize(seasons_from_rows(rows), "seasons")
    publish_lines(raw_grid_lines(rows), f"{out_root}/raw")
    publish_lines(clean_file_lines(rows), f"{out_root}/clean")
    return seasons


def seasons_from_raw_files(records: DataFrame) -> DataFrame:
    """Season rows from published raw grid files, read as records with their
    header (``path, row_no, header, fields``): header repeats dropped, names
    repaired, counting stats cast strictly.  Adds ``run`` and ``team_slug``
    from the path."""
    from pagegrid.sources.csvfiles import path_parts

    named = records.withColumnRenamed("fields", "cells").withColumn(
        "names", F.transform(clean_names(F.col("header")), F.lower)
    ).where(~is_header_repeat(F.col("cells"), F.col("header")))
    run, team = path_parts(F.col("path"))
    values = season_values(named, tokens=())
    return named.select(run.alias("run"), team.alias("team_slug"), "path", *values)


def publish_cleansed(cleaned: DataFrame, root: str, by: tuple[str, ...] = ("run", "team_slug")) -> None:
    """Writes one clean CSV file (with header, most home runs first) for each
    different ``by``, under ``root/run=<run>/team_slug=<team>/``."""
    (
        cleaned.drop("path")
        .repartition(*by)
        .sortWithinPartitions(*by, F.col("hr").desc())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .partitionBy(*by)
        .csv(root)
    )


def republish_by_key(new: DataFrame, existing: DataFrame, root: str) -> DataFrame:
    """Merges a new season table into published ones by whole-team replacement:
    teams with new rows get exactly those, every other team keeps its rows of
    ``existing``.  Values are text.

    Only the partitions of teams with new rows are written under ``root``, each at
    most once a run, so publishing twice equals publishing once.  No rows on either
    side give the other side."""
    from pagegrid.sources.sinks import publish_table

    cols = ("player", "year", "g", "r", "h", "hr")
    as_text = lambda df: df.select("team_slug", *[F.col(c).cast("string").alias(c) for c in cols])
    fresh = materialize(as_text(new), "republish")
    publish_table(fresh, root)
    return fresh.unionByName(as_text(existing).join(fresh.select("team_slug").distinct(), "team_slug", "left_anti"))


def published_vs_landed(files: DataFrame, stat_pages: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Season rows that differ between each team's latest published file and the
    landed pages of the crawl chain it was built from: ``team_slug, side``, the
    season's columns as text, and ``n``.

    ``side`` is where a row has ``n`` more copies: ``file`` or ``pages``.  An
    empty field and a missing column count as null."""
    latest = materialize(
        files.groupBy("team_slug").agg(F.max_by(F.struct("file_id", "crawl_id"), F.struct("published_at", "file_id"))
                                       .alias("f")).select("team_slug", "f.*"), "latest-files")
    chosen = files.select("file_id", "content").join(F.broadcast(latest.select("file_id")), "file_id", "left_semi")
    in_file = records_by_name(file_lines(chosen, "file_id", "content")).join(
        latest.select(F.col("file_id").alias("path"), "team_slug"), "path").select(
        "team_slug", *[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in CLEAN_COLUMNS])

    teams = latest.select(F.col("crawl_id").alias("chain_id"), "team_slug")
    crawls = materialize(
        crawl_chains(crawl_runs).select("crawl_id", "chain_id").join(teams, "chain_id", "left_semi"), "published-crawls")
    rows = union_rows(kept_pages(counted_pages(stat_pages, crawls)))
    landed = seasons_from_rows(rows.drop("team_slug").join(teams, "chain_id")).select(
        "team_slug", *[F.col(f"`{c}`").cast("string").alias(c) for c in CLEAN_COLUMNS])
    changes = season_changes(in_file, landed, columns=CLEAN_COLUMNS)
    side = F.when(F.col("change") == "added", "file").otherwise("pages").alias("side")
    return changes.select("team_slug", side, *[F.col(f"`{c}`") for c in CLEAN_COLUMNS], "n")


#: What the published rows of a team were built from.
MARKS = ["team_slug", "chain_id", "fetches"]


def changed_chains(stat_pages: DataFrame, crawl_runs: DataFrame, key_lines: DataFrame,
                   record_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every listed team's current chain with the number of its fetches (``MARKS``),
    those of them that ``record_path`` does not hold, and the crawls of the latter."""
    from pagegrid.sources.sinks import read_published

    chosen = chosen_crawls(crawl_runs, key_lines)
    landed = (stat_pages.select("crawl_id", "fetch_id").join(chosen.select("crawl_id", "chain_id"), "crawl_id")
              .groupBy("chain_id").agg(F.count_distinct("fetch_id").alias("fetches")))
    current = materialize(
        chosen.select("team_slug", "chain_id").distinct().join(landed, "chain_id", "left")
        .select("team_slug", "chain_id", F.coalesce("fetches", F.lit(0)).alias("fetches")), "chosen-chains")
    recorded = read_published(stat_pages.sparkSession, record_path)
    changed = current if recorded is None else materialize(current.join(recorded, MARKS, "left_anti"), "changed-chains")
    return current, changed, chosen.join(changed.select("chain_id"), "chain_id", "left_semi")


def incremental_stats_etl(stat_pages: DataFrame, crawl_runs: DataFrame, key_lines: DataFrame,
                          root: str) -> DataFrame:
    """The season ETL, rebuilding only teams whose chosen chain changed or got
    further pages (a chain's pages may land late).

    ``root/built`` records, per team, the chain its published rows came
    from and the number of its fetches; it is updated only after that team's rows and files are written,
    so a run that stops midway is simply run again.  ``root/season-rows`` holds
    the typed season rows partitioned by team, with the same two marks, and the
    raw and clean files go to ``root/raw`` and ``root/clean``.  The result
    is the published season rows that carry the marks of their team's current
    chain: a team whose chain no longer gives rows has none.
    """
    from pagegrid.sources.sinks import clean_file_lines, publish_lines, publish_table, raw_grid_lines, read_published

    current, changed, crawls = changed_chains(stat_pages, crawl_runs, key_lines, f"{root}/built")
    if not changed.isEmpty():
        rows = union_rows(kept_pages(counted_pages(stat_pages, crawls)))
        rows = materialize(rows.drop("team_slug").join(changed, "chain_id"), "chain-rows")
        new_seasons = materialize(seasons_from_rows(rows, keep=("chain_id", "fetches")), "seasons")
        publish_table(new_seasons, f"{root}/season-rows")
        publish_lines(raw_grid_lines(rows), f"{root}/raw")
        publish_lines(clean_file_lines(rows), f"{root}/clean")
        publish_table(changed, f"{root}/built")
    published = read_published(stat_pages.sparkSession, f"{root}/season-rows")
    if published is None:  # nothing has had rows yet
        return stat_pages.sparkSession.createDataFrame([], SEASONS)
    return published.join(current, MARKS, "left_semi").select(*SEASONS.fieldNames())


def incremental_player_seasons(stat_pages: DataFrame, crawl_runs: DataFrame, key_lines: DataFrame, root: str) -> DataFrame:
    """``player_seasons`` of every listed team's current chain, kept under ``root``.  As in
    ``incremental_stats_etl``, only changed teams' pages are read again."""
    from pagegrid.sources.sinks import publish_table, read_published

    current, changed, crawls = changed_chains(stat_pages, crawl_runs, key_lines, f"{root}/built")
    if not changed.isEmpty():
        rows = player_seasons(union_rows(kept_pages(counted_pages(stat_pages, crawls, "links"))), "chain_id")
        publish_table(rows.join(changed, "chain_id"), f"{root}/player-seasons")
        publish_table(changed, f"{root}/built")
    published = read_published(stat_pages.sparkSession, f"{root}/player-seasons")
    if published is None:
        return stat_pages.sparkSession.createDataFrame([], PLAYER_SEASONS)
    return published.join(current, MARKS, "left_semi").select(*PLAYER_SEASONS.fieldNames())
