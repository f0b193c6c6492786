"""Crawl bookkeeping: chains of resumed crawls and the chain chosen per team.

A crawl that was stopped can be resumed by a later crawl (``resumed_from``);
a root crawl and everything resuming it, transitively, form a chain named by
the root's ``crawl_id``.  Chains are resolved by pointer jumping: each round
joins the crawl table with itself once and halves the remaining distance to
the root, so a chain of depth d needs about log2(d) rounds.  The crawl table
has one row per crawl, far smaller than the page table, and each round is a
plain equi-join that Spark can broadcast or shuffle as its size requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.session import materialize

_MAX_ROUNDS = 64


def crawl_chains(crawl_runs: DataFrame) -> DataFrame:
    """One row per crawl: ``crawl_id, chain_id, depth, chain_outcome``.

    ``chain_id`` is the root crawl, ``depth`` the number of resumes between
    them, and ``chain_outcome`` the outcome of the chain's crawl with the
    latest ``started_at`` (then larger ``crawl_id``).  A crawl resuming an
    unknown crawl is attached to that unknown id, which then names its chain.
    """
    roots = resolve_roots(crawl_runs)
    last = (
        crawl_runs.select("crawl_id", "started_at", "outcome")
        .join(roots.select("crawl_id", "chain_id"), "crawl_id")
        .groupBy("chain_id")
        .agg(F.max_by("outcome", F.struct("started_at", "crawl_id")).alias("chain_outcome"))
    )
    return roots.join(last, "chain_id").select(
        "crawl_id", "chain_id", F.col("depth").cast("int").alias("depth"), "chain_outcome"
    )


def resolve_roots(crawl_runs: DataFrame) -> DataFrame:
    """``crawl_id, chain_id, depth`` by pointer jumping until no pointer moves.

    Each round is one self-join; a count of moved pointers decides whether
    another round is needed.  The pointer table is written to the shared
    folder every few rounds so the lineage stays short, and at the end, so that
    no cached blocks stay behind.
    """
    ptr = crawl_runs.select(
        "crawl_id",
        F.coalesce("resumed_from", "crawl_id").alias("anc"),
        F.when(F.col("resumed_from").isNull(), 0).otherwise(1).cast("long").alias("dist"),
    )
    previous = None
    for round_no in range(1, _MAX_ROUNDS + 1):
        a, b = ptr.alias("a"), ptr.alias("b")
        step = a.join(b, F.col("a.anc") == F.col("b.crawl_id"), "left").select(
            F.col("a.crawl_id").alias("crawl_id"),
            F.coalesce(F.col("b.anc"), F.col("a.anc")).alias("anc"),
            (F.col("a.dist") + F.coalesce(F.col("b.dist"), F.lit(0))).alias("dist"),
            (F.col("b.anc").isNotNull() & (F.col("b.anc") != F.col("a.anc"))).alias("moved"),
        )
        if round_no % 4 == 0:
            step = materialize(step, "crawl-pointers")
        else:
            step = step.persist()
        moved = step.where("moved").limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = step
        ptr = step.drop("moved")
        if not moved:
            roots = materialize(
                ptr.select("crawl_id", F.col("anc").alias("chain_id"), F.col("dist").alias("depth")), "crawl-roots")
            step.unpersist()
            return roots
    raise RuntimeError("crawl_runs: resumed_from forms a cycle")


def chain_summary(crawl_runs: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """One row per chain: ``chain_id, team_slug, root_started_at,
    last_crawl_id, chain_outcome``.  The team and start are the root's."""
    chains = chains if chains is not None else crawl_chains(crawl_runs)
    runs = crawl_runs.select("crawl_id", "team_slug", "started_at", "outcome")
    per_chain = (
        runs.join(chains.select("crawl_id", "chain_id"), "crawl_id")
        .groupBy("chain_id")
        .agg(
            F.max_by("crawl_id", F.struct("started_at", "crawl_id")).alias("last_crawl_id"),
            F.max_by("outcome", F.struct("started_at", "crawl_id")).alias("chain_outcome"),
        )
    )
    root = runs.select(
        F.col("crawl_id").alias("chain_id"),
        "team_slug",
        F.col("started_at").alias("root_started_at"),
    )
    return per_chain.join(root, "chain_id", "left").select(
        "chain_id", "team_slug", "root_started_at", "last_crawl_id", "chain_outcome"
    )


def latest_complete_crawl(crawl_runs: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Per team, the latest chain whose last crawl is complete:
    ``team_slug, chain_id, started_at`` (the root's start)."""
    summary = chain_summary(crawl_runs, chains).where(F.col("chain_outcome") == "complete")
    return summary.groupBy("team_slug").agg(
        F.max_by("chain_id", F.struct("root_started_at", "chain_id")).alias("chain_id"),
        F.max(F.struct("root_started_at", "chain_id"))["root_started_at"].alias("started_at"),
    )


def ranked_complete_chains(crawl_runs: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Complete chains per team ranked from the latest (rank 1) by root
    start, then chain id: ``team_slug, chain_id, rank``.  The window runs
    over one team's chains, a small table."""
    summary = chain_summary(crawl_runs, chains).where(F.col("chain_outcome") == "complete")
    w = Window.partitionBy("team_slug").orderBy(F.col("root_started_at").desc(), F.col("chain_id").desc())
    return summary.select("team_slug", "chain_id", F.row_number().over(w).alias("rank"))


def numbered_complete_chains(crawl_runs: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Complete chains per team numbered from the earliest (1) by root start,
    then chain id: ``chain_id, team_slug, pos, started_at, next_started_at``,
    the last being the start of the team's next complete chain."""
    summary = chain_summary(crawl_runs, chains).where(F.col("chain_outcome") == "complete")
    w = Window.partitionBy("team_slug").orderBy("root_started_at", "chain_id")
    return summary.select("chain_id", "team_slug", F.row_number().over(w).alias("pos"),
                          F.col("root_started_at").alias("started_at"),
                          F.lead("root_started_at").over(w).alias("next_started_at"))


def chosen_chain_crawls(crawl_runs: DataFrame, keys: DataFrame | None = None,
                        chains: DataFrame | None = None) -> DataFrame:
    """``crawl_id, chain_id, team_slug`` of every crawl in each team's chosen
    chain, limited to ``keys`` (a ``key`` column) when given."""
    chains = chains if chains is not None else crawl_chains(crawl_runs)
    chosen = latest_complete_crawl(crawl_runs, chains).select("team_slug", "chain_id")
    if keys is not None:
        chosen = chosen.join(keys.select(F.col("key").alias("team_slug")), "team_slug", "left_semi")
    # A few rows per team, used three times by every page plan (attempts,
    # the parse filter and the team names): written once and read back.
    return materialize(chains.select("crawl_id", "chain_id").join(chosen, "chain_id"), "chosen-crawls")


def open_latest_chains(crawl_runs: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Teams whose latest chain (latest root start, then larger id) ended
    stopped or failed: ``team_slug, chain_id, last_crawl_id``."""
    summary = chain_summary(crawl_runs, chains)
    latest = summary.groupBy("team_slug").agg(
        F.max_by(F.struct("chain_id", "last_crawl_id", "chain_outcome"),
                 F.struct("root_started_at", "chain_id")).alias("c")
    ).select("team_slug", "c.*")
    return latest.where(F.col("chain_outcome").isin("stopped", "failed")).select(
        "team_slug", "chain_id", "last_crawl_id"
    )


def resume_crawl_plan(open_chains: DataFrame, data_pages: DataFrame) -> DataFrame:
    """The crawl to continue and the next page to fetch for each open chain.

    ``data_pages`` has ``chain_id, page_no`` of pages that hold data; the
    next page follows the highest of them, or is 1 when there is none."""
    highest = data_pages.groupBy("chain_id").agg(F.max("page_no").alias("last_data_page"))
    return open_chains.join(highest, "chain_id", "left").select(
        "team_slug",
        F.col("last_crawl_id").alias("resume_from"),
        (F.coalesce(F.col("last_data_page"), F.lit(0)) + 1).cast("int").alias("next_page"),
    )


# DuckDB statements of the chain queries over a view named crawl_runs, as an
# independent check: chains are walked with a recursive CTE instead of
# pointer jumping.
CHAIN_WALK_SQL = """
WITH RECURSIVE walk(crawl_id, chain_id, depth) AS (
    SELECT crawl_id, crawl_id, 0 FROM crawl_runs WHERE resumed_from IS NULL
    UNION ALL
    SELECT c.crawl_id, w.chain_id, w.depth + 1
    FROM crawl_runs c JOIN walk w ON c.resumed_from = w.crawl_id
),
last AS (
    SELECT chain_id, outcome AS chain_outcome
    FROM (SELECT w.chain_id, r.outcome,
                 row_number() OVER (PARTITION BY w.chain_id ORDER BY r.started_at DESC, r.crawl_id DESC) AS rn
          FROM walk w JOIN crawl_runs r USING (crawl_id))
    WHERE rn = 1
),
chains AS (
    SELECT w.crawl_id, w.chain_id, CAST(w.depth AS INTEGER) AS depth, l.chain_outcome
    FROM walk w JOIN last l USING (chain_id)
)
"""
CRAWL_CHAINS_SQL = CHAIN_WALK_SQL + "SELECT crawl_id, chain_id, depth, chain_outcome FROM chains"
LATEST_COMPLETE_CRAWL_SQL = CHAIN_WALK_SQL + """
SELECT team_slug, chain_id, started_at
FROM (SELECT r.team_slug, r.crawl_id AS chain_id, r.started_at,
             row_number() OVER (PARTITION BY r.team_slug ORDER BY r.started_at DESC, r.crawl_id DESC) AS rn
      FROM crawl_runs r JOIN (SELECT DISTINCT chain_id, chain_outcome FROM chains) c
           ON c.chain_id = r.crawl_id
      WHERE c.chain_outcome = 'complete')
WHERE rn = 1
"""
