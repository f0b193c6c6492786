"""Careers, season versions, layouts, published files and standings against
plain-Python builds over whole tables."""

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict

import pytest

import brute
from compare import bag, spark_rows
from pagegrid.plans import catalog
from table_reader import first_table_cells, first_table_rows

COUNTS = ("g", "r", "h", "hr")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def player_seasons(data_dir, chain_ids, chain_of):
    """Per chain: (player_ref, year) -> season, the row fetched last counting."""
    out = {}
    for chain, pages in brute.chain_pages(data_dir, chain_ids, chain_of, first_table_cells).items():
        table = [cells for _, rows in pages for cells in rows]
        places = [(f["fetched_at"], f["page_no"], i) for f, rows in pages for i in range(len(rows))]
        if not table:
            continue
        header = [text for text, _ in table[0]]
        found = {}
        for cells, place in zip(table, places):
            for season in brute.clean([header, [text for text, _ in cells]]):
                link = cells[header.index("PLAYERPLAYER")][1]
                key = season["player"] if link is None else link, season["year"]
                if key not in found or found[key][0] < place:
                    found[key] = place, season
        out[chain] = {key: season for key, (_, season) in found.items()}
    return out


def complete_chains(data_dir):
    """Per team, its complete chains as (started_at, chain) in time order."""
    chain_of, outcome, runs = brute.chains(brute.load(data_dir, "crawl_runs"))
    teams = defaultdict(list)
    for chain, how in outcome.items():
        if how == "complete":
            teams[runs[chain]["team_slug"]].append((runs[chain]["started_at"], chain))
    return {team: sorted(found) for team, found in teams.items()}, chain_of


def test_career_totals(spark, data_dir):
    chosen, chain_of = brute.chosen_chains(data_dir)
    seasons = player_seasons(data_dir, set(chosen.values()), chain_of)
    players = defaultdict(list)
    for team, chain in chosen.items():
        for (ref, year), season in seasons.get(chain, {}).items():
            players[ref].append((year, team, season))
    want = []
    for ref, rows in players.items():
        years = sorted({y for y, _, _ in rows if y is not None})
        by_year = Counter()
        for y, _, season in rows:
            by_year[y] += season["hr"]
        best = min(years, key=lambda y: (-by_year[y], y))
        name = min(s["player"] for y, _, s in rows if y == years[-1])
        want.append((ref, name, tuple(sorted({t for _, t, _ in rows})), len(years), years[0], years[-1],
                     *[sum(s[c] for _, _, s in rows) for c in COUNTS], by_year[best], best))
    assert want and bag(spark_rows(catalog.career_totals(spark, data_dir))) == bag(want)


def test_season_history(spark, data_dir):
    teams, chain_of = complete_chains(data_dir)
    seasons = player_seasons(data_dir, {c for found in teams.values() for _, c in found}, chain_of)
    want = []
    for team, found in teams.items():
        shown = [seasons.get(chain, {}) for _, chain in found]
        for key in {k for s in shown for k in s}:
            values = [s.get(key) and tuple(s[key][c] for c in ("player", *COUNTS)) for s in shown]
            start = 0
            for i in range(1, len(values) + 1):
                if i == len(values) or values[i] != values[start]:
                    if values[start]:
                        want.append((team, *key, found[start][1], *values[start], found[start][0],
                                     found[i][0] if i < len(found) else None))
                    start = i
    assert want and bag(spark_rows(catalog.season_history(spark, data_dir))) == bag(want)


@pytest.mark.parametrize("limit, join", [("64k", "BroadcastHashJoin"), ("-1", "SortMergeJoin")])
def test_parsed_pages_are_only_shuffled_for_a_long_list_of_crawls(spark, data_root, limit, join):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        _, kept = catalog._complete_chains(spark, f"{data_root}/sf0.01", "links")
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above_the_parse = plan[:plan.index("ArrowEvalPython")]
    assert join in above_the_parse and above_the_parse.count("Exchange hashpartitioning") == (1 if limit == "64k" else 2)


def test_header_drift(spark, data_dir):
    teams, chain_of = complete_chains(data_dir)
    rows = brute.chain_rows(data_dir, {c for found in teams.values() for _, c in found}, chain_of)
    want = []
    for team, found in teams.items():
        seen = []
        for started, chain in found:
            if rows.get(chain):
                header = tuple(rows[chain][0])
                want.append((team, len(seen) + 1, chain, started, header, bool(seen) and header not in seen))
                seen.append(header)
    assert want and bag(spark_rows(catalog.header_drift_by_team(spark, data_dir))) == bag(want)


def test_published_files_against_landed_pages(spark, data_dir):
    latest = {}
    for f in brute.load(data_dir, "published_files"):
        if f["team_slug"] not in latest or (f["published_at"], f["file_id"]) > latest[f["team_slug"]][0]:
            latest[f["team_slug"]] = (f["published_at"], f["file_id"]), f
    chain_of, _, _ = brute.chains(brute.load(data_dir, "crawl_runs"))
    landed = brute.chain_rows(data_dir, {f["crawl_id"] for _, f in latest.values()}, chain_of)
    want = []
    for team, (_, f) in latest.items():
        differ = Counter()
        for record in csv.DictReader(io.StringIO(f["content"], newline="")):
            record = {name.lower(): value for name, value in record.items()}
            differ[tuple(record.get(c) or None for c in brute.COLS)] += 1
        for season in brute.clean(landed.get(f["crawl_id"], [])):
            differ[tuple(None if season[c] is None else str(season[c]) for c in brute.COLS)] -= 1
        want += [(team, "file" if n > 0 else "pages", *row, abs(n)) for row, n in differ.items() if n]
    assert want and bag(spark_rows(catalog.published_vs_landed(spark, data_dir))) == bag(want)


def number(text):
    return int(text) if text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) else None


def test_standings(spark, data_dir):
    latest = {}
    for p in brute.load(data_dir, "probe_pages"):
        if p["status"] == 200 and p["html"] is not None:
            latest[p["url"]] = max(latest.get(p["url"], p), p, key=lambda p: (p["requested_at"], p["probe_id"]))
    want = []
    for url, p in latest.items():
        header, *rows = first_table_rows(p["html"]) or [[]]
        names = [name.lower() for name in header]
        date = re.search(r"[?&]date=(\d{4}-\d\d-\d\d)(?:[&#]|$)", url)
        for i, cells in enumerate(rows, 1):
            team, w, l = (dict(zip(names, cells)).get(name) for name in ("team", "w", "l"))
            want.append((url, i, date and dt.date.fromisoformat(date[1]), team, number(w), number(l)))
    assert want and bag(spark_rows(catalog.standings_table(spark, data_dir))) == bag(want)
