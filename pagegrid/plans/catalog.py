"""Ready-made jobs over a folder of landed tables.

Each function takes a session and the folder holding the Parquet tables
(``stat_pages``, ``crawl_runs``, ``probe_pages``, ``csv_lines``,
``team_keys``, ``published_files``) and returns a DataFrame.  Jobs that publish files write them
under the session's shared folder (``spark.checkpoint.dir``), in a folder
named after the data folder, so reruns replace their own output only.

The baseball settings (the two teams compared, the ranking sizes) are the
module constants below.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegrid.functions.text import lenient_int
from pagegrid.operators import analytics as A
from pagegrid.operators import cleaning as C
from pagegrid.operators import crawls as K
from pagegrid.operators import extract as X
from pagegrid.operators import mirrors as R
from pagegrid.operators import monitoring as M
from pagegrid.operators import names as N
from pagegrid.operators import pages as P
from pagegrid.operators import players as L
from pagegrid.operators import similar as Y
from pagegrid.plans import etl as E
from pagegrid.session import materialize, table_path, work_path
from pagegrid.sources import csvfiles as V
from pagegrid.sources import keys as S
from pagegrid.sources import sinks as W

LEFT_TEAM = "harborcats"
RIGHT_TEAM = "quarrymen"
TOP_K = 10
PAIRS_K = 100


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _out(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of a publishing job for one data folder."""
    tag = os.path.basename(os.path.normpath(data_dir))
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return work_path(spark, "out", f"{tag}-{digest}", job)


def _tables(spark, data_dir, *names):
    return [_read(spark, data_dir, n) for n in names]


# -- keys ------------------------------------------------------------------

def scan_key_list(spark, data_dir):
    return S.scan_key_list(_read(spark, data_dir, "team_keys"))


def key_paths(spark, data_dir):
    return S.key_paths(S.distinct_keys(_read(spark, data_dir, "team_keys")))


def page_url_fanout(spark, data_dir):
    return S.page_url_fanout(S.distinct_keys(_read(spark, data_dir, "team_keys")))


def team_key_coverage(spark, data_dir):
    keys_lines, runs = _tables(spark, data_dir, "team_keys", "crawl_runs")
    return M.team_key_coverage(S.distinct_keys(keys_lines), runs, K.chain_summary(runs))


# -- crawls and pages --------------------------------------------------------

def crawl_chains(spark, data_dir):
    return K.crawl_chains(_read(spark, data_dir, "crawl_runs"))


def latest_complete_crawl(spark, data_dir):
    return K.latest_complete_crawl(_read(spark, data_dir, "crawl_runs"))


def latest_page_attempts(spark, data_dir):
    pages, runs = _tables(spark, data_dir, "stat_pages", "crawl_runs")
    return P.page_attempts(pages, K.crawl_chains(runs)).select(
        "chain_id", "page_no", "fetch_id", "attempts", "failures"
    )


def _all_counted(spark, data_dir, detail="rows"):
    pages, runs = _tables(spark, data_dir, "stat_pages", "crawl_runs")
    return P.counted_pages(pages, K.crawl_chains(runs), detail, parse_first=True)


def pages_until_empty(spark, data_dir):
    kept = P.kept_pages(_all_counted(spark, data_dir, "shape"))
    return kept.select("chain_id", "page_no", "fetch_id", "team_slug")


def dropped_pages_report(spark, data_dir):
    return P.dropped_pages(_all_counted(spark, data_dir, "shape"))


def _all_rows(spark, data_dir):
    return P.union_rows(P.kept_pages(_all_counted(spark, data_dir)))


def union_pages(spark, data_dir):
    return _all_rows(spark, data_dir).select("chain_id", "seq", "page_no", "row_no", "cells")


def cells_to_columns(spark, data_dir):
    rows = materialize(_all_rows(spark, data_dir).select("chain_id", "seq", "cells"), "chain-rows")
    width = rows.agg(F.max(F.size("cells"))).first()[0] or 0
    return rows.select("chain_id", "seq", *[F.get("cells", i).alias(f"_c{i}") for i in range(width)])


def promote_header(spark, data_dir):
    return C.promote_header(_all_rows(spark, data_dir))


def drop_repeated_headers(spark, data_dir):
    return C.drop_repeated_headers(_all_rows(spark, data_dir)).select("chain_id", "seq", "cells")


def repair_column_names(spark, data_dir):
    return C.repair_column_names(
        P.page_headers(P.kept_pages(_all_counted(spark, data_dir, "shape"))).select("header").distinct())


def cast_int_strict(spark, data_dir):
    named = C.named_rows(_all_rows(spark, data_dir))
    cells = F.col("cells")
    return named.select(
        "chain_id", "seq",
        *[C.strict_int(C.cell_by_name(cells, F.col("names"), c), c.upper()).alias(c) for c in C.INT_COLUMNS],
    )


def invalid_stat_cells(spark, data_dir):
    return C.invalid_cells(C.named_rows(_all_rows(spark, data_dir)))


def crawl_completeness(spark, data_dir):
    pages, runs = _tables(spark, data_dir, "stat_pages", "crawl_runs")
    parsed = P.fetch_shapes(pages).select("fetch_id", F.coalesce(F.col("n_tr") >= 2, F.lit(False)).alias("has_data"))
    return M.crawl_completeness(runs, P.fetch_attempts(pages), parsed)


def fetch_error_summary(spark, data_dir):
    return M.fetch_error_summary(P.fetch_attempts(_read(spark, data_dir, "stat_pages")))


def late_landings(spark, data_dir):
    return M.late_landings(_read(spark, data_dir, "stat_pages"))


def pagination_check(spark, data_dir):
    pages, runs, key_lines = _tables(spark, data_dir, "stat_pages", "crawl_runs", "team_keys")
    chosen = K.chosen_chain_crawls(runs, S.distinct_keys(key_lines))
    kept = P.kept_pages(P.counted_pages(pages, chosen, "shape"))
    return M.pagination_check(kept, chosen)


def resume_crawl_plan(spark, data_dir):
    pages, runs = _tables(spark, data_dir, "stat_pages", "crawl_runs")
    chains = K.crawl_chains(runs)
    open_chains = materialize(K.open_latest_chains(runs, chains), "open-chains")
    # Only the open chains' pages are parsed.
    crawls = materialize(
        chains.select("crawl_id", "chain_id").join(open_chains.select("chain_id"), "chain_id"), "open-crawls")
    shapes = P.fetch_shapes(pages, crawls).where(F.col("n_tr") >= 2)
    data_pages = shapes.join(crawls, "crawl_id").select("chain_id", "page_no")
    return K.resume_crawl_plan(open_chains, data_pages)


# -- html extraction ---------------------------------------------------------

def html_table_rows(spark, data_dir):
    return X.html_table_rows(_read(spark, data_dir, "stat_pages"))


def html_cell_text(spark, data_dir):
    return X.html_cell_text(X.html_table_rows(_read(spark, data_dir, "stat_pages")))


def null_tokens(spark, data_dir):
    return X.cell_values(html_cell_text(spark, data_dir))


def header_layouts(spark, data_dir):
    return X.header_layouts(_read(spark, data_dir, "stat_pages"))


LEAD_TAGS = ("table", "title")


def html_lead_text(spark, data_dir):
    """Leading text of the first table and of the title of every probe page,
    one row per page and tag."""
    probes = _read(spark, data_dir, "probe_pages")
    return X.probe_lead_texts(probes, LEAD_TAGS)


def html_first_child_text(spark, data_dir):
    return X.probe_head_text(_read(spark, data_dir, "probe_pages"))


def probe_lead_text(spark, data_dir):
    return X.probe_page_leads(_read(spark, data_dir, "probe_pages"))


def probe_titles(spark, data_dir):
    return X.probe_titles(_read(spark, data_dir, "probe_pages"))


def probe_failures(spark, data_dir):
    return M.probe_failures(_read(spark, data_dir, "probe_pages"))


def standings_table(spark, data_dir):
    return X.standings_table(_read(spark, data_dir, "probe_pages"))


# -- the season table and its leaderboards ------------------------------------

def seasons(spark, data_dir, teams=None, chosen=None) -> DataFrame:
    """The clean season table (the ETL's rows), without publishing; only
    ``teams`` when given."""
    pages, runs, key_lines = _tables(spark, data_dir, "stat_pages", "crawl_runs", "team_keys")
    return E.season_rows(pages, runs, key_lines, teams=teams, chosen=chosen)


def stats_etl(spark, data_dir):
    pages, runs, key_lines = _tables(spark, data_dir, "stat_pages", "crawl_runs", "team_keys")
    return E.stats_etl(pages, runs, key_lines, _out(spark, data_dir, "stats_etl"))


def max_by_group(spark, data_dir):
    return A.max_by_group(seasons(spark, data_dir))


def top_record_years(spark, data_dir):
    return A.top_record_years(A.max_by_group(seasons(spark, data_dir)), TOP_K)


def label_metric_by_key(spark, data_dir):
    return A.label_metric_by_key(A.max_by_group(seasons(spark, data_dir, teams=[LEFT_TEAM])), LEFT_TEAM)


def sort_within_key(spark, data_dir):
    return A.sort_within_key(seasons(spark, data_dir))


def top_seasons(spark, data_dir):
    return A.top_seasons(seasons(spark, data_dir, teams=[LEFT_TEAM]), LEFT_TEAM, TOP_K)


def all_teams_top_seasons(spark, data_dir):
    return A.all_teams_top_seasons(seasons(spark, data_dir), TOP_K)


def league_top_seasons(spark, data_dir):
    return A.league_top_seasons(seasons(spark, data_dir), TOP_K)


def join_shared_players(spark, data_dir):
    left, right = _team_sides(spark, data_dir)
    return A.join_shared_players(left, LEFT_TEAM, RIGHT_TEAM, right_seasons=right)


def _team_sides(spark, data_dir):
    runs, key_lines = _tables(spark, data_dir, "crawl_runs", "team_keys")
    chosen = E.chosen_crawls(runs, key_lines)
    left = seasons(spark, data_dir, teams=[LEFT_TEAM], chosen=chosen)
    right = seasons(spark, data_dir, teams=[RIGHT_TEAM], chosen=chosen)
    return left, right


def latest_shared_players(spark, data_dir):
    left, right = _team_sides(spark, data_dir)
    # The pruning reads each side several times; each side is one team's
    # seasons, so it is written once and read back.
    left_side = materialize(A.side(left, LEFT_TEAM, "l"), "left-side")
    right_side = materialize(A.side(right, RIGHT_TEAM, "r"), "right-side")
    return A.latest_shared_from_sides(left_side, right_side, PAIRS_K)


def _player_seasons(spark, data_dir):
    """Over the latest complete crawl of every listed team."""
    pages, runs, key_lines = _tables(spark, data_dir, "stat_pages", "crawl_runs", "team_keys")
    return E.player_seasons(E.chosen_chain_rows(pages, runs, key_lines, write=False, detail="links"))


def career_totals(spark, data_dir):
    return A.career_totals(_player_seasons(spark, data_dir))


def similar_careers(spark, data_dir):
    return Y.similar_careers(career_totals(spark, data_dir))


def player_distance(spark, data_dir):
    return L.player_distance(_player_seasons(spark, data_dir))


def unbeaten_seasons(spark, data_dir):
    return L.unbeaten_seasons(_player_seasons(spark, data_dir))


def season_percentiles(spark, data_dir):
    pages, runs, key_lines = _tables(spark, data_dir, "stat_pages", "crawl_runs", "team_keys")
    return L.season_percentiles(
        E.incremental_player_seasons(pages, runs, key_lines, _out(spark, data_dir, "season_percentiles")))


def freshest_seasons(spark, data_dir):
    """Over the crawls of both crawlers: their ids never meet."""
    pages, runs, more_pages, more_runs, key_lines = _tables(
        spark, data_dir, "stat_pages", "crawl_runs", "mirror_pages", "mirror_runs", "team_keys")
    return E.freshest_seasons(pages.unionByName(more_pages), runs.unionByName(more_runs), key_lines,
                              _out(spark, data_dir, "freshest_seasons"))


def _complete_chains(spark, data_dir, detail):
    """The numbered complete chains of every team, and their kept pages."""
    pages, runs = _tables(spark, data_dir, "stat_pages", "crawl_runs")
    crawls = K.crawl_chains(runs)
    chains = materialize(K.numbered_complete_chains(runs, crawls), "complete-chains")
    # Written once, so that Spark knows how few rows it has: while they are below its
    # broadcast limit, the parsed pages are not shuffled for the join with them.
    crawls = materialize(
        crawls.select("crawl_id", "chain_id").join(chains, "chain_id", "left_semi"), "complete-crawls")
    return chains, P.kept_pages(P.counted_pages(pages, crawls, detail, parse_first=True))


def season_history(spark, data_dir):
    chains, kept = _complete_chains(spark, data_dir, "links")
    return A.season_history(E.player_seasons(P.union_rows(kept), "chain_id"), chains)


def home_run_race(spark, data_dir):
    chains, kept = _complete_chains(spark, data_dir, "links")
    return L.home_run_race(E.player_seasons(P.union_rows(kept), "chain_id"), chains)


def header_drift_by_team(spark, data_dir):
    chains, kept = _complete_chains(spark, data_dir, "shape")
    return M.header_drift(P.page_headers(kept), chains)


def yearly_record_holders(spark, data_dir):
    return A.yearly_record_holders(seasons(spark, data_dir))


def shared_player_counts_all_pairs(spark, data_dir):
    return A.shared_player_counts(seasons(spark, data_dir))


def approx_shared_player_counts(spark, data_dir):
    return A.approx_shared_player_counts(seasons(spark, data_dir))


def approx_distinct_players(spark, data_dir):
    return A.approx_distinct_players(seasons(spark, data_dir))


def player_teams(spark, data_dir):
    return A.player_teams(seasons(spark, data_dir))


def season_changes_between_crawls(spark, data_dir):
    pages, runs = _tables(spark, data_dir, "stat_pages", "crawl_runs")
    chains = K.crawl_chains(runs)
    ranked = K.ranked_complete_chains(runs, chains).where(F.col("rank") <= 2)
    crawls = materialize(chains.select("crawl_id", "chain_id").join(ranked, "chain_id"), "compared-crawls")
    rows = P.union_rows(P.kept_pages(P.counted_pages(pages, crawls)))
    rows = rows.drop("team_slug").join(ranked, "chain_id")
    side = E.seasons_from_rows(rows, keep=("rank",))
    two = ranked.groupBy("team_slug").agg(F.count("*").alias("n")).where("n = 2").select("team_slug")
    new = side.where("rank = 1").join(two, "team_slug", "left_semi")
    old = side.where("rank = 2").join(two, "team_slug", "left_semi")
    return A.season_changes(new, old)


# -- published CSV files -----------------------------------------------------

def scan_csv_skip_rows(spark, data_dir):
    return V.scan_csv_skip_rows(_read(spark, data_dir, "csv_lines"))


def scan_csv_by_key(spark, data_dir):
    return V.scan_csv_by_key(_read(spark, data_dir, "csv_lines")).drop("path", "line_no")


def cast_int_lenient(spark, data_dir):
    table = V.scan_csv_by_key(_read(spark, data_dir, "csv_lines"))
    return table.select("path", "line_no", F.col("hr").alias("hr_text"), lenient_int("hr").alias("hr"))


def _raw_file_seasons(spark, data_dir):
    return E.seasons_from_raw_files(V.scan_csv_skip_rows(_read(spark, data_dir, "csv_lines")))


def cleanse_raw_files(spark, data_dir):
    cleaned = materialize(_raw_file_seasons(spark, data_dir), "raw-file-seasons")
    E.publish_cleansed(cleaned, _out(spark, data_dir, "cleanse_raw_files"))
    return cleaned.drop("path")


def team_best_seasons(spark, data_dir):
    cleaned = _raw_file_seasons(spark, data_dir)
    order = [F.col("hr").desc_nulls_last(), F.col("player").asc_nulls_last(), F.col("year").asc_nulls_last()]
    ranked = A.top_k_per_key(cleaned, "path", order, TOP_K)
    return ranked.select("run", "team_slug", "pos", "player", "year", "g", "r", "h", "hr")


def _latest_clean(spark, data_dir, with_keys=True):
    lines, key_lines = _tables(spark, data_dir, "csv_lines", "team_keys")
    keys = S.distinct_keys(key_lines) if with_keys else None
    return V.scan_csv_by_key(V.latest_clean_lines(lines, keys))


def yearly_hr_records(spark, data_dir):
    table = _latest_clean(spark, data_dir)
    return A.top_record_years(A.max_by_group(table), TOP_K).select("team_slug", "year", "hr_record", "pos")


def shared_players_report(spark, data_dir):
    table = _latest_clean(spark, data_dir, with_keys=False)
    top = A.latest_shared_from_sides(A.side(table, LEFT_TEAM, "l"), A.side(table, RIGHT_TEAM, "r"), PAIRS_K)
    return top.select("pos", *[c for c in top.columns if c != "pos"])


def _chosen_rows(spark, data_dir):
    pages, runs, key_lines = _tables(spark, data_dir, "stat_pages", "crawl_runs", "team_keys")
    return E.chosen_chain_rows(pages, runs, key_lines)


def sink_raw_csv(spark, data_dir):
    lines = materialize(W.raw_grid_lines(_chosen_rows(spark, data_dir)), "raw-lines")
    W.publish_lines(lines, _out(spark, data_dir, "raw"))
    return lines


def sink_clean_csv(spark, data_dir):
    rows = _chosen_rows(spark, data_dir)
    E.seasons_from_rows(rows).write.format("noop").mode("overwrite").save()  # strict check before writing
    lines = materialize(W.clean_file_lines(rows), "clean-lines")
    W.publish_lines(lines, _out(spark, data_dir, "clean"))
    return lines


def republish_by_key(spark, data_dir):
    root = _out(spark, data_dir, "republish")
    existing = _latest_clean(spark, data_dir, with_keys=False)
    return E.republish_by_key(seasons(spark, data_dir), existing, root)


def incremental_stats_etl(spark, data_dir):
    pages, runs, key_lines = _tables(spark, data_dir, "stat_pages", "crawl_runs", "team_keys")
    return E.incremental_stats_etl(pages, runs, key_lines, _out(spark, data_dir, "incremental"))


def published_vs_landed(spark, data_dir):
    files, pages, runs = _tables(spark, data_dir, "published_files", "stat_pages", "crawl_runs")
    return E.published_vs_landed(files, pages, runs)


# -- streams -----------------------------------------------------------------

def _stream_job(spark, data_dir, job):
    from pagegrid.streaming.fetches import read_fetch_stream

    root = _out(spark, data_dir, job)
    return read_fetch_stream(spark, table_path(data_dir, "stat_pages")), f"{root}/table", f"{root}/checkpoint"


def land_pages_stream(spark, data_dir):
    from pagegrid.streaming.fetches import land_fetches

    stream, table, checkpoint = _stream_job(spark, data_dir, "landed")
    land_fetches(stream, table, checkpoint)
    return spark.read.parquet(table).select(
        "fetch_id", "crawl_id", "team_slug", "page_no", "url", "fetched_at", "landed_at", "status",
        "content_type", "html", "error"
    )


def stream_table_rows(spark, data_dir):
    from pagegrid.streaming.fetches import extract_table_rows

    stream, table, checkpoint = _stream_job(spark, data_dir, "table_rows")
    extract_table_rows(stream, table, checkpoint)
    return spark.read.parquet(table)


def stream_yearly_records(spark, data_dir):
    from pagegrid.streaming.fetches import keep_yearly_records, read_result

    stream, table, checkpoint = _stream_job(spark, data_dir, "yearly_records")
    keep_yearly_records(stream, table, checkpoint)
    return read_result(spark, table)


def stream_fetch_status_windows(spark, data_dir):
    from pagegrid.streaming.fetches import keep_status_windows, read_result

    stream, table, checkpoint = _stream_job(spark, data_dir, "status_windows")
    keep_status_windows(stream, table, checkpoint)
    return read_result(spark, table)


def stream_stalled_crawls(spark, data_dir):
    from pagegrid.streaming.fetches import read_fetch_stream
    from pagegrid.streaming.watch import stalled_crawls, watch_crawls

    stream, table, checkpoint = _stream_job(spark, data_dir, "crawl_watch")
    watch_crawls([stream, read_fetch_stream(spark, table_path(data_dir, "mirror_pages"))], table, checkpoint)
    return stalled_crawls(spark, table)


def stream_mirror_matches(spark, data_dir):
    from pagegrid.streaming.fetches import read_fetch_stream
    from pagegrid.streaming.watch import match_mirrors

    stream, table, checkpoint = _stream_job(spark, data_dir, "mirror_matches")
    match_mirrors(stream, read_fetch_stream(spark, table_path(data_dir, "mirror_pages")), table, checkpoint)
    return spark.read.parquet(table)


# -- two crawlers ------------------------------------------------------------

def crawler_disagreements(spark, data_dir):
    return R.crawler_disagreements(*_tables(spark, data_dir, "stat_pages", "mirror_pages"))


def overlapping_crawls(spark, data_dir):
    pages, runs, more_pages, more_runs = _tables(
        spark, data_dir, "stat_pages", "crawl_runs", "mirror_pages", "mirror_runs")
    fetches = pages.select("crawl_id", "fetched_at").unionByName(more_pages.select("crawl_id", "fetched_at"))
    return R.overlapping_crawls(R.crawl_spans(runs.unionByName(more_runs), fetches))


def player_name_variants(spark, data_dir):
    files, pages = _tables(spark, data_dir, "published_files", "stat_pages")
    fields = V.records_by_name(V.file_lines(files, "file_id", "content"), ("player",)).where("player <> ''")
    used = fields.select(F.col("path").alias("file_id"), F.col("player").alias("name")).distinct().join(
        files.select("file_id", "team_slug"), "file_id").groupBy("team_slug", "name").agg(F.count("*").alias("files"))
    # Names are looked up twice, pages are parsed once.
    return N.name_variants(used, materialize(N.site_names(pages), "site-names"))


def crawl_page_gaps(spark, data_dir):
    """Over both crawlers: their ids never meet."""
    pages, runs, more_pages, more_runs = _tables(
        spark, data_dir, "stat_pages", "crawl_runs", "mirror_pages", "mirror_runs")
    runs = runs.unionByName(more_runs)
    chains = materialize(K.crawl_chains(runs).select("crawl_id", "chain_id"), "chains")
    counted = materialize(
        P.counted_pages(pages.unionByName(more_pages), chains, "shape", parse_first=True), "tried-pages")
    return M.crawl_page_gaps(counted, runs)
