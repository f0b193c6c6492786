"""League-wide player queries against plain-Python builds over whole tables."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute
from compare import bag, spark_rows
from pagegrid.operators import players
from pagegrid.plans import catalog
from table_reader import first_table_cells
from test_careers import COUNTS, complete_chains, player_seasons


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def seasons(data_dir):
    """(team, player_ref, year) -> season of every listed team's latest complete crawl."""
    chosen, chain_of = brute.chosen_chains(data_dir)
    found = player_seasons(data_dir, set(chosen.values()), chain_of)
    return {(team, *key): s for team, chain in chosen.items() for key, s in found.get(chain, {}).items()}


def test_player_distance(spark, data_dir, seasons):
    homers, teams, of = Counter(), defaultdict(set), defaultdict(set)
    for (team, ref, year), s in seasons.items():
        homers[ref] += s["hr"]
        if year is not None:
            teams[team, year].add(ref)
            of[ref].add((team, year))
    start = min(homers, key=lambda ref: (-homers[ref], ref))
    distance, todo = {start: 0}, [start]
    for ref in todo:
        for mate in {m for t in of[ref] for m in teams[t]} - distance.keys():
            distance[mate] = distance[ref] + 1
            todo.append(mate)
    got = catalog.player_distance(spark, data_dir).collect()
    assert len(got) == len(distance) and {r.player_ref: r.distance for r in got} == distance
    for r in got:
        assert (r.previous is None) == (r.player_ref == start)
        assert r.previous is None or distance[r.previous] == r.distance - 1 and of[r.previous] & of[r.player_ref]


def test_unbeaten_seasons(spark, data_dir, seasons):
    counts = {key: tuple(s[c] for c in COUNTS) for key, s in seasons.items()}
    different = set(counts.values())
    best = {c for c in different if not any(o != c and all(x >= y for x, y in zip(o, c)) for o in different)}
    want = [(*key, seasons[key]["player"], *c) for key, c in counts.items() if c in best]
    assert want and bag(spark_rows(catalog.unbeaten_seasons(spark, data_dir))) == bag(want)


def test_unbeaten_rows_of_many():
    rng = np.random.default_rng(1)
    rows = np.unique(rng.integers(0, 40, (4000, 4)), axis=0)
    want = {tuple(r) for r in rows if not ((rows >= r).all(axis=1) & (rows > r).any(axis=1)).any()}
    assert {tuple(r) for r in players.unbeaten_rows(rows)} == want


def test_season_percentiles(spark, data_dir, seasons):
    years = defaultdict(list)
    for (_, _, year), s in seasons.items():
        years[year].append(s["hr"])
    want = [(*key, s["hr"], 100 * sum(hr <= s["hr"] for hr in years[key[2]]) / len(years[key[2]])) for key, s in seasons.items()]
    for _ in range(2):  # the second run reads what the first one kept
        assert bag(spark_rows(catalog.season_percentiles(spark, data_dir))) == bag(want)


def test_home_run_race(spark, data_dir):
    teams, chain_of = complete_chains(data_dir)
    found = player_seasons(data_dir, {c for chains in teams.values() for _, c in chains}, chain_of)
    days = [at.date() for chains in teams.values() for at, _ in chains]
    want, day = [], min(days)
    while day <= max(days):
        homers, names = Counter(), {}
        for chains in teams.values():
            current = [chain for at, chain in chains if at.date() <= day]
            for (ref, year), s in found.get(current[-1], {}).items() if current else ():
                if year == str(day.year):
                    homers[ref] += s["hr"]
                    names[ref] = min(names.get(ref, s["player"]), s["player"])
        leaders = sorted(homers, key=lambda ref: (-homers[ref], ref))[:10]
        want += [(day, pos, ref, names[ref], homers[ref]) for pos, ref in enumerate(leaders, 1)]
        day += dt.timedelta(days=1)
    assert want and bag(spark_rows(catalog.home_run_race(spark, data_dir))) == bag(want)


def test_freshest_seasons(spark, data_dir, monkeypatch):
    load = brute.load
    monkeypatch.setattr(brute, "load", lambda folder, name: load(folder, name) + {
        "stat_pages": lambda: load(folder, "mirror_pages"), "crawl_runs": lambda: load(folder, "mirror_runs")}.get(name, list)())
    chain_of, _, runs = brute.chains(brute.load(data_dir, "crawl_runs"))
    listed = {c for c in chain_of.values() if runs[c]["team_slug"] in brute.keys(data_dir)}
    newest = {}
    for chain, pages in brute.chain_pages(data_dir, listed, chain_of, first_table_cells).items():
        for fetch, rows in pages:
            header = [text for text, _ in rows[0]]
            for i, cells in enumerate(rows):
                for s in brute.clean([header, [text for text, _ in cells]]):
                    link = cells[header.index("PLAYERPLAYER")][1]
                    key = runs[chain]["team_slug"], s["player"] if link is None else link, s["year"]
                    place = fetch["fetched_at"], fetch["fetch_id"], i
                    if key not in newest or newest[key][0] < place:
                        newest[key] = place, s
    want = [(*key, *[s[c] for c in brute.COLS if c != "year"], place[0]) for key, (place, s) in newest.items()]
    assert want and bag(spark_rows(catalog.freshest_seasons(spark, data_dir))) == bag(want)


def test_players_of_empty_tables(spark):
    rows = spark.createDataFrame([], "team_slug string, player_ref string, year string, player string, g long, r long, h long, hr long")
    assert players.player_distance(rows).isEmpty() and players.unbeaten_seasons(rows).isEmpty()
    assert players.season_percentiles(rows).isEmpty()
