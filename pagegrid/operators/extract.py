"""Table and text extraction over a table of fetched pages.

The parse is a narrow Arrow-batched map; everything after it (explode,
dedupe, grouping) is built-in Spark.  Copies of a re-delivered fetch are
identical, so they are collapsed after the parse, on the much smaller
parsed rows rather than on the markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegrid.functions.html import element_lead_text, head_lead_text, table_rows
from pagegrid.functions.text import NULL_TOKENS, lenient_int, null_tokens
from pagegrid.operators.pages import fetch_shapes, parsed_fetches


def html_table_rows(stat_pages: DataFrame) -> DataFrame:
    """``fetch_id, row_no, cells``: every row of the first table of every
    distinct successful fetch; pages without a table give no rows."""
    parsed = parsed_fetches(stat_pages)
    return parsed.where(F.col("rows").isNotNull()).select(
        "fetch_id", F.posexplode("rows").alias("row_no", "cells")
    ).withColumn("row_no", F.col("row_no").cast("int"))


def html_cell_text(table_rows: DataFrame) -> DataFrame:
    """``fetch_id, row_no, col_no, text``: one row per cell."""
    return table_rows.select(
        "fetch_id", "row_no", F.posexplode("cells").alias("col_no", "text")
    ).withColumn("col_no", F.col("col_no").cast("int"))


def cell_values(cell_text: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """``fetch_id, row_no, col_no, value``: missing-value markers as null."""
    return cell_text.select("fetch_id", "row_no", "col_no", null_tokens("text", tokens).alias("value"))


def header_layouts(stat_pages: DataFrame) -> DataFrame:
    """Distinct scraped header rows (row 0 of every first table with two or
    more rows) with how many pages, crawls and teams use each, and when it
    was first and last seen."""
    shaped = fetch_shapes(stat_pages).where(F.col("n_tr") >= 2)
    return shaped.groupBy("header").agg(
        F.count("*").alias("pages"),
        F.countDistinct("crawl_id").alias("crawls"),
        F.countDistinct("team_slug").alias("teams"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def probe_lead_texts(probes: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """``probe_id, tag, lead`` for every distinct probe with a body.  Pages are
    parsed where they are read; only the short texts are deduplicated."""
    leads = F.array(*[F.struct(F.lit(t).alias("tag"), element_lead_text(F.col("html"), t).alias("lead")) for t in tags])
    return (probes.where(F.col("html").isNotNull()).select("probe_id", F.explode(leads).alias("l"))
            .select("probe_id", "l.tag", "l.lead").dropDuplicates(["probe_id", "tag"]))


def probe_head_text(probes: DataFrame) -> DataFrame:
    """``probe_id, lead``: leading text of the root's first child (head)."""
    return probes.where(F.col("html").isNotNull()).select(
        "probe_id", head_lead_text(F.col("html")).alias("lead")).dropDuplicates(["probe_id"])


def probe_page_leads(probes: DataFrame) -> DataFrame:
    """``probe_id, url, table_lead, head_lead`` for successful probes."""
    return probes.where((F.col("status") == 200) & F.col("html").isNotNull()).select(
        "probe_id", "url",
        element_lead_text(F.col("html"), "table").alias("table_lead"),
        head_lead_text(F.col("html")).alias("head_lead"),
    ).dropDuplicates(["probe_id"])


def _latest_by_url(probes: DataFrame, *parsed: Column) -> DataFrame:
    """``url, probe_id`` and the ``parsed`` columns of each URL's latest
    successful probe.  Every probe is parsed where it is read, so that only what
    the parse gives is moved and compared."""
    ok = probes.where((F.col("status") == 200) & F.col("html").isNotNull())
    return ok.select("url", "requested_at", F.struct("probe_id", *parsed).alias("p")).groupBy("url").agg(
        F.max_by("p", F.struct("requested_at", "p.probe_id")).alias("p")).select("url", "p.*")


def probe_titles(probes: DataFrame) -> DataFrame:
    """Per URL, the latest successful probe's title and head text."""
    return _latest_by_url(probes, element_lead_text(F.col("html"), "title").alias("title"),
                          head_lead_text(F.col("html")).alias("head_lead"))


def standings_table(probes: DataFrame) -> DataFrame:
    """``url, row_no, as_of, team, w, l``: the rows after the first of each
    URL's first table, from its latest successful probe.

    The first row names the columns, in any case and order.  A missing cell is
    null, and so are wins and losses that are no plain integers and a date that
    the URL's ``date`` parameter does not give."""
    tables = _latest_by_url(probes, table_rows(F.col("html")).alias("rows"))
    names = F.transform(F.col("rows")[0], F.lower)
    cell = lambda name: F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1)
    as_of = F.regexp_extract("url", r"^[^?#]*\?(?:[^#]*?&)?date=(\d{4}-\d{2}-\d{2})(?:[&#]|\z)", 1).try_cast("date")
    return tables.where(F.size("rows") > 0).select(
        "url", as_of.alias("as_of"), names.alias("names"), F.posexplode("rows").alias("row_no", "cells")
    ).where("row_no > 0").select(
        "url", F.col("row_no").cast("int").alias("row_no"), "as_of", cell("team").alias("team"),
        lenient_int(cell("w")).alias("w"), lenient_int(cell("l")).alias("l"))
