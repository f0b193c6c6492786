"""Queries over published CSV lines against Python's csv module."""

import csv
import io
from collections import defaultdict

import pytest

import brute
from compare import bag, spark_rows
from pagegrid.plans import catalog

COLS = ["player", "year", "g", "ab", "r", "h", "2b", "hr", "rbi", "avg"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def files(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    lines = {}
    for r in brute.load(data_dir, "csv_lines"):
        lines[(r["path"], r["line_no"])] = r["line"]
    by_path = defaultdict(list)
    for (path, no), line in sorted(lines.items()):
        by_path[path].append(line[:-1] if line.endswith("\r") else line)
    parsed = {p: list(csv.reader(io.StringIO("\n".join(ls)))) for p, ls in by_path.items()}
    return data_dir, parsed


def test_scan_csv_by_key(spark, files):
    data_dir, parsed = files
    want = []
    for path, recs in parsed.items():
        if not path.endswith("/stats_clean.csv"):
            continue
        _, run, team, _ = path.split("/")
        names = [n.lower() for n in recs[0]]
        for rec in recs[1:]:
            want.append((run, team, *[rec[names.index(c)] if c in names and names.index(c) < len(rec) else None
                                      for c in COLS]))
    assert bag(spark_rows(catalog.scan_csv_by_key(spark, data_dir))) == bag(want)


def test_team_best_seasons(spark, files):
    data_dir, parsed = files
    want = []
    for path, recs in parsed.items():
        if not path.endswith("stats_all-time-by-season.csv"):
            continue
        _, run, team, _ = path.split("/")
        header = recs[1]
        rows = [dict(zip(header, r)) for r in recs[2:] if not (r[header.index("PLAYERPLAYER")] == "PLAYERPLAYER")]
        rows = [{("HRHR" if k == brute.ICON else k)[: len("HRHR" if k == brute.ICON else k) // 2]: v
                 for k, v in r.items()} for r in rows]
        rows.sort(key=lambda r: (-int(r["HR"]), r["PLAYER"], r["YEAR"]))
        for pos, r in enumerate(rows[:10], 1):
            want.append((run, team, pos, r["PLAYER"], r["YEAR"], int(r["G"]), int(r["R"]), int(r["H"]), int(r["HR"])))
    assert bag(spark_rows(catalog.team_best_seasons(spark, data_dir))) == bag(want)
