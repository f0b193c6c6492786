"""Publishing jobs run twice, estimates against exact counts, and plan shape."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import bag, spark_rows
from pagegrid.operators import analytics as A
from pagegrid.plans import catalog
from pagegrid.plans import etl as E


def test_approx_counts_within_bounds(spark, sf001):
    seasons = catalog.seasons(spark, sf001)
    exact = {(r.team_a, r.team_b): r.shared for r in A.shared_player_counts(seasons).collect()}
    est = {(r.team_a, r.team_b): r.shared_est for r in A.approx_shared_player_counts(seasons).collect()}
    for pair in set(exact) | set(est):
        e, x = exact.get(pair, 0), est.get(pair, 0)
        assert abs(x - e) <= max(3, 0.1 * e) or (pair not in est and e < 20)
    distinct = {(r.team_slug, r.year): r.n for r in
                seasons.groupBy("team_slug", "year").agg(F.countDistinct("player").alias("n")).collect()}
    approx = {(r.team_slug, r.year): r.players_est for r in A.approx_distinct_players(seasons).collect()}
    assert set(distinct) == set(approx)
    assert all(abs(approx[k] - v) <= max(1, 0.05 * v) for k, v in distinct.items())


def test_republish_twice_equals_once(spark, sf001):
    new = catalog.seasons(spark, sf001)
    existing = new.where("team_slug < 'm'").withColumn("hr", F.lit("0"))
    root = tempfile.mkdtemp(prefix="pagegrid-republish-")
    once = spark_rows(E.republish_by_key(new.where("team_slug >= 'h'"), existing, root))
    twice = spark_rows(E.republish_by_key(new.where("team_slug >= 'h'"), existing, root))
    assert bag(once) == bag(twice)
    teams = {r[0] for r in once}
    assert all(r[6] == "0" for r in once if r[0] < "h")  # kept from the existing table
    assert teams == {r.team_slug for r in new.select("team_slug").distinct().collect()}


def test_incremental_rerun_equals_full(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/stat_pages.parquet")
    runs = spark.read.parquet(f"{sf001}/crawl_runs.parquet")
    keys = spark.read.parquet(f"{sf001}/team_keys.parquet")
    root = tempfile.mkdtemp(prefix="pagegrid-incremental-")
    # First run sees only the crawls started before the last one of each team.
    last = runs.groupBy("team_slug").agg(F.max("started_at").alias("m"))
    early = runs.join(last, "team_slug").where(F.col("started_at") < F.col("m")).drop("m")
    E.incremental_stats_etl(pages, early, keys, root)
    got = E.incremental_stats_etl(pages, runs, keys, root)
    assert bag(spark_rows(got)) == bag(spark_rows(E.season_rows(pages, runs, keys)))


# The page parse is the only Python in a leaderboard plan, and runs once.
# The shared-player report writes each team's side first (each parsed only
# from its own team's crawls), so its final plan has no parse left.
@pytest.mark.parametrize("name,parses", [("top_record_years", 1), ("max_by_group", 1),
                                         ("latest_shared_players", 0), ("join_shared_players", 2)])
def test_leaderboards_parse_once_and_run_in_the_jvm(spark, sf001, name, parses):
    plan = getattr(catalog, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == parses and "BatchEvalPython" not in plan


def test_attempt_scan_reads_only_metadata(spark, sf001):
    plan = catalog.latest_page_attempts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan.split("ReadSchema")[1].split("\n")[0]


# Made-up names: two teams of 20,000 that share 300.
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_small_overlap_of_large_teams(spark, seed):
    names = lambda team, start: spark.range(start, start + 20_000).select(
        F.lit(team).alias("team_slug"), F.concat(F.lit(f"p{seed}-"), "id").alias("player"))
    row = A.approx_shared_player_counts(names("a", 0).unionByName(names("b", 19_700))).first()
    assert 270 <= row.shared_est <= 330


def test_incremental_sees_late_pages(spark, sf001):
    pages, runs, keys = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("stat_pages", "crawl_runs", "team_keys"))
    root = tempfile.mkdtemp(prefix="pagegrid-late-")
    team = runs.select(F.min("team_slug")).first()[0]
    E.incremental_stats_etl(pages.where((F.col("team_slug") != team) | (F.col("page_no") < 3)), runs, keys, root)
    got = E.incremental_stats_etl(pages, runs, keys, root)
    assert bag(spark_rows(got)) == bag(spark_rows(E.season_rows(pages, runs, keys)))


def _tables(spark, folder):
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("stat_pages", "crawl_runs", "team_keys")]


def test_incremental_drops_a_team_whose_first_page_lost_its_table(spark, sf001):
    pages, runs, keys = _tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="pagegrid-emptied-")
    E.incremental_stats_etl(pages, runs, keys, root)
    team = E.chosen_crawls(runs, keys).orderBy("team_slug").first()
    # Made up: a later attempt of page 1 that holds no table lands after the first run.
    first = pages.where((F.col("crawl_id") == team.crawl_id) & (F.col("page_no") == 1)).limit(1)
    later = first.withColumns({"fetch_id": F.lit(-5).cast("long"), "status": F.lit(200), "html": F.lit("<p>none</p>"),
                               "fetched_at": F.lit("2027-01-01").cast("timestamp")})
    pages = pages.unionByName(later)
    got = E.incremental_stats_etl(pages, runs, keys, root)
    assert bag(spark_rows(got)) == bag(spark_rows(E.season_rows(pages, runs, keys)))
    assert got.where(F.col("team_slug") == team.team_slug).isEmpty()


def test_publishing_from_empty_tables(spark, sf001):
    pages, runs, keys = _tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="pagegrid-empty-")
    for _ in range(2):
        got = E.incremental_stats_etl(pages.limit(0), runs.limit(0), keys.limit(0), f"{root}/seasons")
        assert got.isEmpty() and got.schema == E.season_rows(pages, runs, keys).schema
    none = E.season_rows(pages, runs, keys).limit(0)
    assert E.republish_by_key(none, none, f"{root}/republish").isEmpty()


def test_republish_shows_the_latest_file_of_a_team_without_new_rows(spark, sf001):
    rows = catalog.seasons(spark, sf001)
    root = tempfile.mkdtemp(prefix="pagegrid-latest-")
    E.republish_by_key(rows.where("team_slug > 'm'"), rows, root)
    newer = rows.where("team_slug < 'm'").dropDuplicates(["team_slug"])
    got = E.republish_by_key(rows.where("team_slug > 'p'"), newer, root)
    assert got.where("team_slug < 'm'").count() == newer.count()
    assert got.where("team_slug > 'm' and team_slug < 'p'").isEmpty()


@pytest.mark.parametrize("name", ["resume_crawl_plan", "season_changes_between_crawls"])
def test_markup_is_not_shuffled(spark, sf001, name):
    plan = getattr(catalog, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for part in plan.split("Exchange hashpartitioning")[1:]:
        # What stands below an exchange up to the next one or the parse.
        below = part.split("Exchange")[0].split("ArrowEvalPython")[0]
        assert "html" not in below
