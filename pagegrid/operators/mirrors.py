"""Comparing what two crawlers of the same site saw and when they ran.

Times are matched through buckets: a row meets only rows of its own and the
neighbouring stretches of time, so no task holds the whole history of a page or
a team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.functions.html import linked_table_rows
from pagegrid.operators.cleaning import cell_by_name, clean_names

DAY = 24 * 3600
PAGE = ["team_slug", "page_no"]


def _with_body() -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def nearest_fetches(pages: DataFrame, others: DataFrame, seconds: int = DAY) -> DataFrame:
    """``fetch_id, other_id, micros``: for each successful fetch of ``pages`` the one
    of ``others`` that is nearest in time, of the same team and page and at most
    ``seconds`` away; of equally near ones that with the smaller id.

    Reads metadata only.  Each of ``others`` is a candidate in its own bucket of
    ``seconds`` and in both neighbours, where running windows find the last one
    before and the first one after each fetch."""
    span = seconds * 1_000_000
    at = F.unix_micros("fetched_at").alias("at")
    left = pages.where(_with_body()).select("fetch_id", *PAGE, at).dropDuplicates(["fetch_id"])
    right = others.where(_with_body()).groupBy(*PAGE, at).agg(F.min("fetch_id").alias("other_id"))
    bucket = F.floor(F.col("at") / span)
    events = left.select(*PAGE, bucket.alias("bucket"), "at", "fetch_id", F.lit(None).cast("struct<at: long, other_id: long>").alias("other")).unionByName(
        right.select(*PAGE, F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket"), "at",
                     F.lit(None).cast("long").alias("fetch_id"), F.struct("at", "other_id").alias("other")))
    # At equal times the others come first, in both directions.
    place = Window.partitionBy(*PAGE, "bucket")
    seen = lambda order: F.last("other", ignorenulls=True).over(place.orderBy(order, F.col("fetch_id").asc_nulls_first()))
    candidates = events.select(
        "fetch_id", "at", seen(F.col("at").asc()).alias("before"), seen(F.col("at").desc()).alias("after")
    ).where("fetch_id is not null").select("fetch_id", "at", F.explode(F.array("before", "after")).alias("o")).where("o is not null")
    away = F.abs(F.col("o.at") - F.col("at")).alias("micros")
    return (candidates.groupBy("fetch_id").agg(F.min(F.struct(away, "o.other_id")).alias("best"))
            .select("fetch_id", "best.other_id", "best.micros").where(F.col("micros") <= span))


def page_seasons(pages: DataFrame) -> DataFrame:
    """``fetch_id, player_ref, year, names, cells``: every season row of every fetched
    page, bound to the page's own header.  ``player_ref`` is the player cell's first
    link, else its text; of a season's repeats the last one counts."""
    tables = pages.where(_with_body()).select("fetch_id", linked_table_rows(F.col("html")).alias("t")).where(F.size("t.rows") >= 2)
    rows = tables.select("fetch_id", clean_names(F.col("t.rows")[0]).alias("names"),
                         F.posexplode(F.arrays_zip(F.col("t.rows").alias("cells"), F.col("t.links").alias("links"))).alias("row_no", "r"))
    names, cells = F.col("names"), F.col("r.cells")
    return (rows.where("row_no > 0").select(
        "fetch_id", "row_no", "names", cells.alias("cells"), cell_by_name(cells, names, "YEAR").alias("year"),
        F.coalesce(cell_by_name(F.col("r.links"), names, "PLAYER"), cell_by_name(cells, names, "PLAYER")).alias("player_ref"))
        .groupBy("fetch_id", "player_ref", "year").agg(F.max_by(F.struct("names", "cells"), "row_no").alias("r"))
        .select("fetch_id", "player_ref", "year", "r.*"))


def crawler_disagreements(pages: DataFrame, others: DataFrame, seconds: int = DAY) -> DataFrame:
    """Cells of the same season that differ between a fetch and the other crawler's
    nearest fetch of the page: one row per season and column that both pages have."""
    pairs = nearest_fetches(pages, others, seconds)
    mine = page_seasons(pages).join(pairs, "fetch_id")
    theirs = page_seasons(others).select(
        F.col("fetch_id").alias("other_id"), "player_ref", "year", F.col("names").alias("other_names"), F.col("cells").alias("other_cells"))
    both = mine.join(theirs, ["other_id", "player_ref", "year"])
    cells = F.transform("names", lambda name, i: F.struct(
        name.alias("column"), F.get("cells", i).alias("cell"),
        F.get("other_cells", F.array_position("other_names", name).cast("int") - 1).alias("mirror_cell")))
    differs = F.filter(cells, lambda c: c["cell"] != c["mirror_cell"])
    return both.select("fetch_id", "player_ref", "year", F.explode(differs).alias("c"), F.col("other_id").alias("mirror_fetch_id"),
                       F.floor(F.col("micros") / 1_000_000).alias("seconds_apart")).select(
        "fetch_id", "player_ref", "year", "c.column", "mirror_fetch_id", "c.cell", "c.mirror_cell", "seconds_apart")


def crawl_spans(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """``crawl_id, team_slug, started_at, until``.  A crawl without an end lasts until
    its latest fetch; one without fetches, or with an end before its start, ends
    when it starts."""
    open_runs = runs.where("ended_at is null").select("crawl_id")
    latest = fetches.join(open_runs, "crawl_id", "left_semi").groupBy("crawl_id").agg(F.max("fetched_at").alias("latest"))
    until = F.greatest("started_at", F.coalesce("ended_at", "latest"))
    return runs.join(latest, "crawl_id", "left").select("crawl_id", "team_slug", "started_at", until.alias("until"))


def overlapping_crawls(spans: DataFrame, seconds: int = DAY) -> DataFrame:
    """Pairs of different crawls of one team that share at least one instant, ends
    included, with the time that they share.

    A crawl is listed in every bucket of ``seconds`` that it touches; a pair is
    taken from the bucket in which its shared time begins."""
    bucket = lambda time: F.floor(F.unix_micros(time) / (seconds * 1_000_000))
    listed = spans.withColumn("bucket", F.explode(F.sequence(bucket("started_at"), bucket("until"))))
    a, b = listed.alias("a"), listed.alias("b")
    start, end = F.greatest("a.started_at", "b.started_at"), F.least("a.until", "b.until")
    return a.join(b, (F.col("a.team_slug") == F.col("b.team_slug")) & (F.col("a.bucket") == F.col("b.bucket"))
                  & (F.col("a.crawl_id") < F.col("b.crawl_id")) & (start <= end) & (F.col("a.bucket") == bucket(start))).select(
        F.col("a.crawl_id").alias("crawl_a"), F.col("b.crawl_id").alias("crawl_b"), "a.team_slug",
        start.alias("overlap_from"), end.alias("overlap_to"))
