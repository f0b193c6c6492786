"""Landed page fetches: choosing the attempt that counts, parsing its first
table, and cutting each chain's page list at its end.

Scale notes.  ``stat_pages`` is the large table; its ``html`` column is the
bulk.  HTML is never shuffled: pages are parsed where they are read (a narrow
map over Arrow batches), and only parsed rows, much smaller than the markup,
move between tasks.  They move once, to the task of their chain, where the
attempt choice, the end of the list and the row numbers all find them.  A
crawl's page limit bounds a chain, and a team with a third of all pages has
many.  Work that looks at attempts alone reads only the metadata columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.functions.html import linked_table_rows, table_rows, table_shape
from pagegrid.operators.cleaning import valid_names

_META = ("fetch_id", "crawl_id", "team_slug", "page_no", "fetched_at", "status")


def fetch_attempts(stat_pages: DataFrame) -> DataFrame:
    """One row per distinct fetch with its metadata (no html).  Re-delivered
    copies of a fetch are identical rows, so any one of them stands for all."""
    return stat_pages.select(*_META).dropDuplicates(["fetch_id"])


def parsed_fetches(stat_pages: DataFrame) -> DataFrame:
    """``fetch_id, rows`` for every distinct status-200 fetch with a body.
    ``rows`` is the first table's rows (null when the page has no table)."""
    ok = stat_pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    return ok.select("fetch_id", table_rows(F.col("html")).alias("rows")).dropDuplicates(["fetch_id"])


def fetch_shapes(stat_pages: DataFrame, crawls: DataFrame | None = None) -> DataFrame:
    """Every distinct status-200 fetch with a body, with its first table's row
    count (``n_tr``, null without a table) and first row (``header``), for jobs
    that look at page sizes and layouts, not cell values.  ``crawls`` (a
    ``crawl_id`` column, a small table) limits the parse to those crawls."""
    ok = stat_pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select(
        "fetch_id", "crawl_id", "team_slug", "page_no", "fetched_at", "html"
    )
    if crawls is not None:
        ok = ok.join(crawls.select("crawl_id").distinct(), "crawl_id", "left_semi")
    shaped = ok.select(
        "fetch_id", "crawl_id", "team_slug", "page_no", "fetched_at", table_shape(F.col("html")).alias("t")
    ).select("fetch_id", "crawl_id", "team_slug", "page_no", "fetched_at", "t.n_tr", "t.header")
    return shaped.dropDuplicates(["fetch_id"])


def page_attempts(stat_pages: DataFrame, crawl_chain: DataFrame) -> DataFrame:
    """Per chain and page: the counting attempt and attempt counts.

    ``crawl_chain`` maps ``crawl_id`` to ``chain_id``.  Returns ``chain_id,
    page_no, team_slug, fetch_id, attempts, failures``; ``fetch_id`` is the
    status-200 attempt with the latest ``fetched_at`` (then larger id), null
    when no attempt succeeded.
    """
    # Fetches of other crawls go before anything is moved.  Copies of a fetch
    # share its page, so one exchange serves the dedupe and the counts.
    distinct = (
        stat_pages.select(*_META).join(crawl_chain.select("crawl_id", "chain_id"), "crawl_id")
        .repartition("chain_id", "page_no")
        .groupBy("chain_id", "page_no", "fetch_id")
        .agg(F.first("team_slug").alias("team_slug"), F.first("fetched_at").alias("fetched_at"),
             F.first("status").alias("status"))
    )
    return distinct.groupBy("chain_id", "page_no").agg(
        F.first("team_slug").alias("team_slug"),
        F.max(F.when(F.col("status") == 200, F.struct("fetched_at", "fetch_id")))["fetch_id"].alias("fetch_id"),
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("status").isNull() | (F.col("status") != 200), 1)).alias("failures"),
    )


def _parsed(html: Column, detail: str) -> Column:
    if detail == "shape":
        return table_shape(html)
    return linked_table_rows(html) if detail == "links" else F.struct(table_rows(html).alias("rows"))


def counted_pages(stat_pages: DataFrame, crawl_chain: DataFrame, detail: str = "rows",
                  parse_first: bool = False) -> DataFrame:
    """Per chain and page, the counting attempt with its parsed first table:
    ``chain_id, page_no, team_slug, fetch_id, fetched_at, n_tr, has_data`` and
    what ``detail`` names: ``rows`` the table's rows, ``links`` these and the
    cells' link targets, ``shape`` only the first row (``header``).

    ``n_tr`` is the first table's ``<tr>`` count (null without a success or a
    table); a page has data when ``n_tr >= 2``.  ``crawl_chain`` limits the work
    to its crawls.  A short one filters the pages before the parse; with
    ``parse_first``, for one that names most crawls, only parsed rows are joined
    with it, since a long one cannot go to every task.
    """
    meta = [F.col(c) for c in _META]
    chains = crawl_chain.select("crawl_id", "chain_id")
    table = _parsed(F.when(F.col("status") == 200, F.col("html")), detail).alias("table")
    if parse_first:
        fetches = stat_pages.select(*meta, table).join(chains, "crawl_id")
    else:
        fetches = stat_pages.select(*meta, "html").join(chains, "crawl_id").select("chain_id", *meta, table)
    best = F.max_by(F.struct("fetch_id", "fetched_at", "table"),
                    F.when(F.col("status") == 200, F.struct("fetched_at", "fetch_id")))
    pages = (
        fetches.repartition("chain_id").groupBy("chain_id", "page_no")
        .agg(F.first("team_slug").alias("team_slug"), best.alias("best"))
        .select("chain_id", "page_no", "team_slug", "best.fetch_id", "best.fetched_at", "best.table.*")
    )
    if detail != "shape":
        pages = pages.withColumn("n_tr", F.when(F.col("rows").isNotNull(), F.size("rows")))
    return pages.withColumn("has_data", F.coalesce(F.col("n_tr") >= 2, F.lit(False)))


def with_stop_page(pages: DataFrame) -> DataFrame:
    """Adds ``stop_page``: the chain's smallest page without data (null when
    every page has data).

    A window over one chain's pages: a chain holds at most the crawl's page
    limit of pages, whatever the size of its team, and the window reads the
    parsed pages once (a join back of an aggregate would read them twice)."""
    w = Window.partitionBy("chain_id")
    return pages.withColumn("stop_page", F.min(F.when(~F.col("has_data"), F.col("page_no"))).over(w))


def kept_pages(counted: DataFrame) -> DataFrame:
    """Pages before each chain's first page without data."""
    staged = with_stop_page(counted)
    return staged.where(F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page")))


def dropped_pages(counted: DataFrame) -> DataFrame:
    """Pages at or after the stop page whose counting attempt holds data."""
    staged = with_stop_page(counted)
    return staged.where(
        F.col("stop_page").isNotNull()
        & (F.col("page_no") >= F.col("stop_page"))
        & F.col("has_data")
    ).select(
        "chain_id", "page_no", "fetch_id", (F.col("n_tr") - 1).cast("int").alias("data_rows")
    )


def page_headers(kept: DataFrame) -> DataFrame:
    """``chain_id, header``: the first table row of each chain's first page, from
    kept pages with their ``shape``."""
    return kept.groupBy("chain_id").agg(F.min_by("header", "page_no").alias("header"))


def union_rows(kept: DataFrame) -> DataFrame:
    """All table rows of the kept pages, appended in page order:
    ``chain_id, seq, page_no, row_no, cells, team_slug, header``; pages with
    ``links`` add the row's ``links``, the page's ``fetched_at`` and the clean
    ``names`` of the header (``valid_names``), worked out once for the page.

    ``seq`` numbers a chain's rows from 0 with no gaps: each page's offset is
    a running sum of row counts over the chain's earlier pages (a window over
    one chain's pages, bounded by the page limit), then the page's rows are
    exploded in place.
    """
    by_page = Window.partitionBy("chain_id").orderBy("page_no")
    extra = ["links", "fetched_at"] if "links" in kept.columns else []
    sized = kept.where(F.col("rows").isNotNull() & (F.size("rows") > 0)).select(
        "chain_id", "page_no", "team_slug", "rows", *extra,
        F.coalesce(F.sum(F.size("rows")).over(by_page.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        # The chain's first row (row 0 of its first page with rows), carried
        # on every row so that naming the cells needs no join back.
        F.first(F.col("rows")[0]).over(by_page.rowsBetween(Window.unboundedPreceding, 0)).alias("header"),
    )
    if extra:
        sized, extra = sized.withColumn("names", valid_names(F.col("header"))), [*extra, "names"]
    zipped = F.arrays_zip(F.col("rows").alias("cells"), *[F.col("links").alias("links") for _ in extra[:1]])
    rows = sized.select("chain_id", "page_no", "team_slug", "offset", "header", *extra[1:],
                        F.posexplode(zipped).alias("row_no", "row"))
    return rows.select(
        "chain_id",
        (F.col("offset") + F.col("row_no")).cast("long").alias("seq"),
        "page_no",
        F.col("row_no").cast("int").alias("row_no"),
        "row.cells",
        "team_slug",
        "header",
        *["row.links" for _ in extra[:1]], *extra[1:],
    )


# DuckDB statement of the counting-attempt choice over views stat_pages and
# crawl_runs, as an independent check.
def _latest_page_attempts_sql() -> str:
    from pagegrid.operators.crawls import CHAIN_WALK_SQL

    return CHAIN_WALK_SQL + """,
f AS (SELECT DISTINCT fetch_id, crawl_id, page_no, fetched_at, status FROM stat_pages),
a AS (SELECT c.chain_id, f.* FROM f JOIN chains c USING (crawl_id)),
best AS (
    SELECT chain_id, page_no, fetch_id
    FROM (SELECT *, row_number() OVER (PARTITION BY chain_id, page_no
                                       ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM a WHERE status = 200)
    WHERE rn = 1
),
cnt AS (
    SELECT chain_id, page_no, count(*) AS attempts,
           count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures
    FROM a GROUP BY chain_id, page_no
)
SELECT cnt.chain_id, cnt.page_no, best.fetch_id, cnt.attempts, cnt.failures
FROM cnt LEFT JOIN best USING (chain_id, page_no)
"""


LATEST_PAGE_ATTEMPTS_SQL = _latest_page_attempts_sql()
