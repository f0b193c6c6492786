"""A hand-built crawl of three teams, checked end to end.  All names, pages
and numbers are made up for the test."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pagegrid.operators import analytics as A
from pagegrid.operators import crawls as K
from pagegrid.operators import pages as P
from pagegrid.plans import etl as E
from pagegrid.sources.sinks import read_published_lines

HEADER = ["PLAYER", "YEAR", "G", "R", "H", "HR"]
ICON = "<i>caret-up</i><i>caret-down</i>"


def render(rows, with_table=True):
    if not with_table:
        return "<html><body><p>No stats</p></body></html>"
    head = "".join(
        f"<th><span>{ICON if h == 'HR' else ''}{h}</span><span>{ICON if h == 'HR' else ''}{h}</span></th>"
        for h in HEADER
    )
    body = "".join(
        "<tr>" + f"<td><a href='/p'>\n  {r[0]}&nbsp;\n</a></td>" + "".join(f"<td> {v} </td>" for v in r[1:]) + "</tr>"
        for r in rows
    )
    return (f"<html><body><table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"
            f"<table><tr><td>legend</td></tr></table></body></html>")


PAGES = {
    ("alpha", 1): [("Ames", 2001, 150, 100, 170, 48), ("Boyd", 2001, 140, 80, 150, 30)],
    ("alpha", 2): [("Ames", 2002, 148, 90, 160, 30), ("Cruz", 2002, 60, 20, 40, 9)],
    ("alpha", 3): [],
    ("alpha", 4): [("Zed", 2003, 1, 1, 1, 99)],
    ("beta", 1): [("Diaz", 2004, 155, 95, 180, 41), ("Ames", 2004, 120, 70, 130, 25),
                  ("Ames", 2005, 100, 50, 90, 12)],
    ("beta", 2): None,
    ("gamma", 1): None,
}
CRAWLS = {"alpha": 1, "beta": 2, "gamma": 3}


@pytest.fixture(scope="module")
def tables(spark):
    t0 = dt.datetime(2026, 4, 1, 12, 0, 0)
    pages = []
    fid = 100
    for (team, page_no), rows in PAGES.items():
        fid += 1
        html = render(rows or [], rows is not None)
        row = (fid, CRAWLS[team], team, page_no, f"u/{team}?page={page_no}", t0 + dt.timedelta(minutes=fid),
               t0 + dt.timedelta(minutes=fid, seconds=5), 200, "text/html", html, None)
        pages.append(row)
        if team == "alpha" and page_no == 1:
            pages.append(row)  # a re-delivered copy
            fid += 1
            pages.append((fid, 1, team, 1, "u", t0, t0, 503, None, None, "HTTP 503"))  # a failed try
    stat_pages = spark.createDataFrame(
        pages,
        "fetch_id bigint, crawl_id bigint, team_slug string, page_no int, url string, fetched_at timestamp, "
        "landed_at timestamp, status int, content_type string, html string, error string",
    )
    runs = spark.createDataFrame(
        [(c, t, "walk", t0, t0, "complete", 1, None, "test") for t, c in CRAWLS.items()],
        "crawl_id bigint, team_slug string, mode string, started_at timestamp, ended_at timestamp, "
        "outcome string, first_page int, resumed_from bigint, agent string",
    )
    keys = spark.createDataFrame([(1, "alpha\r"), (2, " beta "), (3, ""), (4, "gamma"), (5, "beta")],
                                 "line_no int, line string")
    return stat_pages, runs, keys


def test_pages_until_empty(tables):
    stat_pages, runs, _ = tables
    kept = P.kept_pages(P.counted_pages(stat_pages, K.crawl_chains(runs)))
    got = sorted((r.chain_id, r.page_no) for r in kept.collect())
    assert got == [(1, 1), (1, 2), (2, 1)]
    rows = P.union_rows(kept)
    assert rows.count() == 10
    assert sorted(r.seq for r in rows.where("chain_id = 1").collect()) == list(range(6))


def test_seasons_and_leaderboards(tables):
    seasons = E.season_rows(*tables)
    got = sorted((r.team_slug, r.player, r.year, r.hr) for r in seasons.collect())
    assert got == [("alpha", "Ames", "2001", 48), ("alpha", "Ames", "2002", 30), ("alpha", "Boyd", "2001", 30),
                   ("alpha", "Cruz", "2002", 9), ("beta", "Ames", "2004", 25), ("beta", "Ames", "2005", 12),
                   ("beta", "Diaz", "2004", 41)]
    records = A.max_by_group(seasons)
    assert sorted(map(tuple, records.collect())) == [("alpha", "2001", 48), ("alpha", "2002", 30),
                                                     ("beta", "2004", 41), ("beta", "2005", 12)]
    labelled = A.label_metric_by_key(records, "beta")
    assert labelled.columns == ["year", "beta HR record per year"]
    assert sorted(map(tuple, labelled.collect())) == [("2004", 41), ("2005", 12)]
    top = A.top_record_years(records, 1)
    assert sorted((r.team_slug, r.year, r.hr_record) for r in top.collect()) == [("alpha", "2001", 48),
                                                                                ("beta", "2004", 41)]
    pairs = A.join_shared_players(seasons, "alpha", "beta")
    assert pairs.count() == 4 and {r.player for r in pairs.collect()} == {"Ames"}
    latest = A.latest_shared_players(pairs, 3).orderBy("pos").collect()
    assert [(r.year_l, r.year_r) for r in latest] == [("2002", "2004"), ("2002", "2005"), ("2001", "2004")]
    best2 = A.top_seasons(seasons, "alpha", 2).orderBy("pos").collect()
    assert [(r.player, r.year) for r in best2] == [("Ames", "2001"), ("Ames", "2002")]


def test_publish_replaces_only_present_teams(spark, tables):
    stat_pages, runs, keys = tables
    root = tempfile.mkdtemp(prefix="pagegrid-test-")
    E.stats_etl(stat_pages, runs, keys, root)
    teams = sorted(n for n in os.listdir(f"{root}/clean") if n.startswith("team_slug="))
    assert teams == ["team_slug=alpha", "team_slug=beta"]
    clean = read_published_lines(spark, f"{root}/clean").where("team_slug = 'alpha'").orderBy("line_no").collect()
    got = [r.line for r in clean]
    # Seasons with equal HR may come in either order.
    assert got[:2] == ["PLAYER,YEAR,G,R,H,HR", "Ames,2001,150,100,170,48"]
    assert sorted(got[2:4]) == ["Ames,2002,148,90,160,30", "Boyd,2001,140,80,150,30"]
    assert got[4:] == ["Cruz,2002,60,20,40,9"]
    raw = read_published_lines(spark, f"{root}/raw").where("team_slug = 'beta'").orderBy("line_no").collect()
    assert raw[0].line == "0,1,2,3,4,5"
    assert raw[1].line.startswith("PLAYERPLAYER,YEARYEAR,GG,RR,HH,caret-upcaret-downHR")
    # Publishing again, with only beta, leaves alpha's files as they were.
    before = sorted(os.listdir(f"{root}/clean/team_slug=alpha"))
    only_beta = keys.where(F.col("line").contains("beta"))
    E.stats_etl(stat_pages, runs, only_beta, root)
    assert sorted(os.listdir(f"{root}/clean/team_slug=alpha")) == before
