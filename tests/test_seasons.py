"""The season table and its leaderboards against a plain-Python build."""

from collections import defaultdict

import pytest

import brute
from compare import bag, spark_rows
from pagegrid.plans import catalog


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, brute.seasons(data_dir)


def test_season_table(spark, case):
    data_dir, want = case
    assert bag(spark_rows(catalog.stats_etl(spark, data_dir))) == bag(want)


def test_max_by_group_and_top_years(spark, case):
    data_dir, want = case
    best = defaultdict(lambda: None)
    for row in want:
        key = (row[0], row[2])
        best[key] = row[8] if best[key] is None else max(best[key], row[8])
    assert bag(spark_rows(catalog.max_by_group(spark, data_dir))) == bag((t, y, v) for (t, y), v in best.items())
    top = defaultdict(list)
    for (t, y), v in sorted(best.items(), key=lambda kv: (-kv[1], kv[0][1])):
        top[t].append((y, v))
    expected = [(t, i + 1, y, v) for t, ys in top.items() for i, (y, v) in enumerate(ys[:10])]
    assert bag(spark_rows(catalog.top_record_years(spark, data_dir))) == bag(expected)


def test_shared_counts(spark, case):
    data_dir, want = case
    per = defaultdict(lambda: defaultdict(int))
    for row in want:
        if row[1] is not None:
            per[row[1]][row[0]] += 1
    pairs = defaultdict(lambda: [0, 0])
    for teams in per.values():
        for a in teams:
            for b in teams:
                if a < b:
                    pairs[(a, b)][0] += 1
                    pairs[(a, b)][1] += teams[a] * teams[b]
    got = spark_rows(catalog.shared_player_counts_all_pairs(spark, data_dir))
    assert bag(got) == bag((a, b, s, n) for (a, b), (s, n) in pairs.items())


def test_season_changes_between_crawls(spark, case):
    data_dir, _ = case
    runs = brute.load(data_dir, "crawl_runs")
    chain_of, outcome, by_id = brute.chains(runs)
    complete = defaultdict(list)
    for c, o in outcome.items():
        if o == "complete":
            complete[by_id[c]["team_slug"]].append((by_id[c]["started_at"], c))
    pairs = {t: [c for _, c in sorted(cs, reverse=True)[:2]] for t, cs in complete.items() if len(cs) >= 2}
    rows = brute.chain_rows(data_dir, {c for cs in pairs.values() for c in cs}, chain_of)
    want = []
    for team, (new, old) in pairs.items():
        counts = defaultdict(int)
        for sign, c in ((1, new), (-1, old)):
            for rec in brute.clean(rows.get(c, [])):
                counts[tuple(rec[k] for k in ("player", "year", "g", "r", "h", "hr"))] += sign
        want += [(team, "added" if d > 0 else "removed", *key, abs(d)) for key, d in counts.items() if d]
    assert bag(spark_rows(catalog.season_changes_between_crawls(spark, data_dir))) == bag(want)
