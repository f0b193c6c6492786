"""Crawler health: fetch outcomes, late landings, per-crawl completeness,
pagination checks, probe failures and key coverage.  All are aggregations
over fetch metadata (no html), with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def status_class(status: Column) -> Column:
    """``2xx``..``5xx`` from an HTTP status; ``none`` when it is null."""
    return F.when(status.isNull(), F.lit("none")).otherwise(
        F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))
    )


def fetch_error_summary(attempts: DataFrame) -> DataFrame:
    """Attempts per team and outcome class, with the class's share of the
    team's attempts.  ``attempts`` holds distinct fetches."""
    counts = attempts.groupBy("team_slug", status_class(F.col("status")).alias("class")).agg(
        F.count("*").alias("attempts")
    )
    w = Window.partitionBy("team_slug")
    return counts.withColumn("share", F.col("attempts") / F.sum("attempts").over(w))


def late_landings(stat_pages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Fetches that landed more than ``threshold_seconds`` after the fetch,
    with the delay in whole seconds, rounded down."""
    # Copies of a fetch are equal rows, so filtering before the dedupe is
    # the same and sends only late fetches through the shuffle.
    micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = stat_pages.where(micros > threshold_seconds * 1_000_000).select(
        "fetch_id", "team_slug", "fetched_at", F.floor(micros / F.lit(1_000_000)).cast("long").alias("lag_seconds")
    )
    return late.dropDuplicates(["fetch_id"])


def crawl_completeness(crawl_runs: DataFrame, attempts: DataFrame, page_data: DataFrame) -> DataFrame:
    """Per crawl: pages tried, pages fetched, pages with data, failures and
    where its list ended.

    ``attempts`` holds distinct fetches; ``page_data`` has ``fetch_id,
    has_data`` for status-200 fetches (first table with two or more rows).
    """
    a = attempts.join(page_data, "fetch_id", "left")
    ok = F.col("status") == 200
    per_page = a.groupBy("crawl_id", "page_no").agg(
        F.max(ok).alias("ok"),
        F.max_by(F.col("has_data"), F.when(ok, F.struct("fetched_at", "fetch_id"))).alias("data"),
        F.max_by(F.struct("status", "has_data"), F.struct("fetched_at", "fetch_id")).alias("last"),
        F.count(F.when(~ok | F.col("status").isNull(), 1)).alias("failures"),
    )
    ended = (F.col("last.status") == 404) | ((F.col("last.status") == 200) & ~F.coalesce(F.col("last.has_data"), F.lit(False)))
    per_crawl = per_page.groupBy("crawl_id").agg(
        F.count("*").alias("pages_tried"),
        F.count(F.when(F.col("ok"), 1)).alias("pages_ok"),
        F.count(F.when(F.col("data"), 1)).alias("data_pages"),
        F.sum("failures").alias("failures"),
        F.min(F.when(ended, F.col("page_no"))).alias("end_page"),
    )
    return crawl_runs.select("crawl_id", "team_slug", "outcome").join(per_crawl, "crawl_id", "left").select(
        "crawl_id", "team_slug", "outcome",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("pages_tried", "pages_ok", "data_pages", "failures")],
        F.col("end_page").cast("int").alias("end_page"),
    )


def pagination_check(kept: DataFrame, chosen: DataFrame, page_size: int = 25) -> DataFrame:
    """Kept pages of the chosen chains that break the page size: every page
    but the chain's last must hold exactly ``page_size`` data rows, the last
    at most that many.  ``kept`` has ``chain_id, page_no, n_tr``."""
    k = kept.drop("team_slug").join(chosen.select("chain_id", "team_slug").distinct(), "chain_id")
    last = k.groupBy("chain_id").agg(F.max("page_no").alias("last_page"))
    rows = (F.col("n_tr") - 1).cast("int")
    staged = k.join(last, "chain_id").select(
        "team_slug", "chain_id", "page_no", rows.alias("data_rows"),
        (F.col("page_no") == F.col("last_page")).alias("is_last"),
    )
    return staged.where(
        (~F.col("is_last") & (F.col("data_rows") != page_size))
        | (F.col("is_last") & (F.col("data_rows") > page_size))
    )


def probe_failures(probes: DataFrame) -> DataFrame:
    """Probe requests a skip-on-error fetch leaves out, with the reason."""
    bad = probes.where(F.col("status").isNull() | (F.col("status") != 200) | F.col("html").isNull())
    reason = F.coalesce(F.col("error"), F.concat(F.lit("HTTP "), F.col("status").cast("string")))
    return bad.select("probe_id", "url", "status", reason.alias("reason")).dropDuplicates(["probe_id"])


def team_key_coverage(keys: DataFrame, crawl_runs: DataFrame, chain_summary: DataFrame) -> DataFrame:
    """Per listed key: crawls, complete chains and the latest crawl start."""
    crawls = crawl_runs.groupBy(F.col("team_slug").alias("key")).agg(
        F.count("*").alias("crawls"), F.max("started_at").alias("last_started")
    )
    complete = chain_summary.where(F.col("chain_outcome") == "complete").groupBy(
        F.col("team_slug").alias("key")
    ).agg(F.count("*").alias("complete_chains"))
    return keys.select("key").join(crawls, "key", "left").join(complete, "key", "left").select(
        "key",
        F.coalesce("crawls", F.lit(0)).cast("long").alias("crawls"),
        F.coalesce("complete_chains", F.lit(0)).cast("long").alias("complete_chains"),
        "last_started",
    )


def header_drift(headers: DataFrame, chains: DataFrame) -> DataFrame:
    """Each team's complete chains with a header, numbered in time order:
    ``team_slug, pos, chain_id, started_at, header, new_layout``.

    ``new_layout`` marks the first chain with a header that none of the team's
    earlier chains has.  ``headers`` has ``chain_id, header``, ``chains`` has
    ``chain_id, team_slug, started_at``: one small row per crawl."""
    in_time = [F.col("started_at"), F.col("chain_id")]
    team, layout = Window.partitionBy("team_slug"), Window.partitionBy("team_slug", "header")
    found = headers.join(chains, "chain_id").withColumn("pos", F.row_number().over(team.orderBy(*in_time)))
    first = F.row_number().over(layout.orderBy(*in_time)) == 1
    return found.select("team_slug", F.col("pos").cast("int").alias("pos"), "chain_id", "started_at", "header",
                        (first & (F.col("pos") > 1)).alias("new_layout"))


# DuckDB statements of the monitoring queries over views named as the
# tables, as an independent check of the Spark code above.
FETCH_ERROR_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, team_slug, status FROM stat_pages)
SELECT team_slug,
       CASE WHEN status IS NULL THEN 'none' ELSE CAST(status // 100 AS VARCHAR) || 'xx' END AS class,
       count(*) AS attempts,
       count(*) / sum(count(*)) OVER (PARTITION BY team_slug) AS share
FROM f GROUP BY 1, 2
"""
LATE_LANDINGS_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, team_slug, fetched_at, landed_at FROM stat_pages)
SELECT fetch_id, team_slug, fetched_at,
       CAST((epoch_us(landed_at) - epoch_us(fetched_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM f WHERE epoch_us(landed_at) - epoch_us(fetched_at) > CAST(3600000000 AS BIGINT)
"""
PROBE_FAILURES_SQL = """
WITH p AS (SELECT DISTINCT probe_id, url, status, html IS NULL AS no_body, error FROM probe_pages)
SELECT probe_id, url, status, coalesce(error, 'HTTP ' || CAST(status AS VARCHAR)) AS reason
FROM p WHERE status IS NULL OR status <> 200 OR no_body
"""


def _team_key_coverage_sql() -> str:
    from pagegrid.operators.crawls import CHAIN_WALK_SQL
    from pagegrid.sources.keys import DISTINCT_KEYS_SQL

    return CHAIN_WALK_SQL + f""",
keys AS ({DISTINCT_KEYS_SQL}),
crawls AS (SELECT team_slug, count(*) AS crawls, max(started_at) AS last_started
           FROM crawl_runs GROUP BY team_slug),
complete AS (SELECT r.team_slug, count(*) AS complete_chains
             FROM (SELECT DISTINCT chain_id, chain_outcome FROM chains) c
             JOIN crawl_runs r ON r.crawl_id = c.chain_id
             WHERE c.chain_outcome = 'complete' GROUP BY r.team_slug)
SELECT k.key, coalesce(c.crawls, 0) AS crawls, coalesce(m.complete_chains, 0) AS complete_chains,
       c.last_started
FROM keys k LEFT JOIN crawls c ON c.team_slug = k.key LEFT JOIN complete m ON m.team_slug = k.key
"""


TEAM_KEY_COVERAGE_SQL = _team_key_coverage_sql()


def crawl_page_gaps(counted: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Pages before the end of a chain's list that no crawl of the chain tried:
    ``chain_id, page_no, team_slug``.

    ``counted`` has every tried page of a chain with ``has_data``.  The list ends
    at its first page without data, or else at the last page tried.  A crawl that
    resumes too far on leaves such gaps, and they shorten the season table."""
    ends = counted.groupBy("chain_id").agg(
        F.coalesce(F.min(F.when(~F.col("has_data"), F.col("page_no"))), F.max("page_no")).alias("stop"))
    before = ends.where("stop > 1").select(
        "chain_id", F.explode(F.sequence(F.lit(1), (F.col("stop") - 1).cast("int"))).alias("page_no"))
    gaps = before.join(counted.select("chain_id", "page_no"), ["chain_id", "page_no"], "left_anti")
    roots = crawl_runs.select(F.col("crawl_id").alias("chain_id"), "team_slug")
    return gaps.join(roots, "chain_id").select("chain_id", "page_no", "team_slug")
