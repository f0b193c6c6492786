"""Leaderboards and published lines against plain-Python builds."""

import csv
import io
from collections import defaultdict

import pytest

import brute
from compare import bag, spark_rows
from pagegrid.plans import catalog

COLS = ["team_slug"] + brute.COLS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, [dict(zip(COLS, r)) for r in brute.seasons(data_dir)]


def test_record_holders_and_player_teams(spark, case):
    data_dir, rows = case
    best, holders = {}, defaultdict(set)
    for r in rows:
        key = (r["team_slug"], r["year"])
        best[key] = max(best.get(key, r["hr"]), r["hr"])
    for r in rows:
        if r["hr"] == best[(r["team_slug"], r["year"])] and r["player"] is not None:
            holders[(r["team_slug"], r["year"])].add(r["player"])
    want = [(t, y, v, tuple(sorted(holders[(t, y)]))) for (t, y), v in best.items()]
    assert bag(spark_rows(catalog.yearly_record_holders(spark, data_dir))) == bag(want)
    teams, count = defaultdict(set), defaultdict(int)
    for r in rows:
        if r["player"] is not None:
            teams[r["player"]].add(r["team_slug"])
            count[r["player"]] += 1
    want = [(p, tuple(sorted(ts)), count[p]) for p, ts in teams.items()]
    assert bag(spark_rows(catalog.player_teams(spark, data_dir))) == bag(want)


def _key(r, with_team=False):
    return ((-r["hr"],) + ((r["team_slug"],) if with_team else ()) + (r["player"], r["year"], r["g"], r["r"], r["h"]))


def test_top_seasons(spark, case):
    data_dir, rows = case
    per = defaultdict(list)
    for r in rows:
        per[r["team_slug"]].append(r)
    want = [tuple(r[c] for c in COLS) + (i + 1,) for t, rs in per.items()
            for i, r in enumerate(sorted(rs, key=_key)[:10])]
    assert bag(spark_rows(catalog.all_teams_top_seasons(spark, data_dir))) == bag(want)
    league = [tuple(r[c] for c in COLS) + (i + 1,) for i, r in enumerate(sorted(rows, key=lambda r: _key(r, True))[:10])]
    assert bag(spark_rows(catalog.league_top_seasons(spark, data_dir))) == bag(league)


def test_sort_within_key_order(spark, case):
    data_dir, rows = case
    got = spark_rows(catalog.sort_within_key(spark, data_dir))
    per = defaultdict(list)
    for r in got:
        per[r[0]].append((r[1], r[7]))
    for team, items in per.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert all(a[1] >= b[1] for a, b in zip(items, items[1:]))
    assert bag(tuple(g[i] for i in (0, 2, 3, 4, 5, 6, 7)) for g in got) == bag(
        (r["team_slug"], r["player"], r["year"], r["g"], r["r"], r["h"], r["hr"]) for r in rows)


def test_clean_file_lines_read_back(spark, case):
    data_dir, rows = case
    lines = spark_rows(catalog.sink_clean_csv(spark, data_dir), ["team_slug", "line_no", "line"])
    files = defaultdict(list)
    for team, no, line in lines:
        files[team].append((no, line))
    got = []
    for team, ls in files.items():
        recs = list(csv.reader(io.StringIO("\n".join(line for _, line in sorted(ls)))))
        names = [n.lower() for n in recs[0]]
        hrs = [int(r[names.index("hr")]) for r in recs[1:]]
        assert hrs == sorted(hrs, reverse=True)
        for rec in recs[1:]:
            got.append((team, *[(int(rec[names.index(c)]) if c in ("g", "r", "h", "hr") else
                                 (rec[names.index(c)] or None)) if c in names else None for c in brute.COLS]))
    assert bag(got) == bag(tuple(r[c] for c in COLS) for r in rows)


def test_promote_header_repeats(spark, case):
    data_dir, _ = case
    chain_of, _, _ = brute.chains(brute.load(data_dir, "crawl_runs"))
    rows = brute.chain_rows(data_dir, set(chain_of.values()), chain_of)
    want = [(c, tuple(rs[0]), sum(1 for r in rs[1:] if r == rs[0])) for c, rs in rows.items() if rs]
    assert bag(spark_rows(catalog.promote_header(spark, data_dir))) == bag(want)
