"""Cells, page unions and published lines against plain-Python builds."""

import csv
import io
import itertools
import re
from collections import defaultdict

import brute
from compare import bag, spark_rows
from pagegrid.plans import catalog
from table_reader import first_table_rows


def test_landed_stream_holds_every_fetch_whole(spark, odd):
    want = {r["fetch_id"]: r for r in brute.load(odd, "stat_pages")}
    got = catalog.land_pages_stream(spark, odd)
    assert set(got.columns) == set(next(iter(want.values())))
    assert bag(spark_rows(got)) == bag(tuple(r[c] for c in got.columns) for r in want.values())


def test_cell_texts_and_missing_values(spark, odd):
    pages = {r["fetch_id"]: r["html"] for r in brute.load(odd, "stat_pages") if r["status"] == 200 and r["html"] is not None}
    cells = [(f, i, j, text) for f, html in pages.items() for i, row in enumerate(first_table_rows(html) or [])
             for j, text in enumerate(row)]
    assert bag(spark_rows(catalog.html_cell_text(spark, odd))) == bag(cells)
    values = [(*place, None if text in brute.NULLS else text) for *place, text in cells]
    assert bag(spark_rows(catalog.null_tokens(spark, odd))) == bag(values)


def test_union_of_pages_and_raw_lines(spark, odd):
    chain_of, _, _ = brute.chains(brute.load(odd, "crawl_runs"))
    want = []
    for chain, pages in brute.chain_pages(odd, set(chain_of.values()), chain_of).items():
        rows = [(f["page_no"], i, tuple(cells)) for f, table in pages for i, cells in enumerate(table)]
        want += [(chain, seq, *row) for seq, row in enumerate(rows)]
    assert bag(spark_rows(catalog.union_pages(spark, odd))) == bag(want)

    chosen, _ = brute.chosen_chains(odd)
    lines = []
    for team, chain in chosen.items():
        rows = [cells for c, *_, cells in want if c == chain]
        if rows:
            width, out = max(map(len, rows)), io.StringIO()
            csv.writer(out, lineterminator="\0").writerows([range(width), *[[*r, *[""] * (width - len(r))] for r in rows]])
            lines += [(team, i, line) for i, line in enumerate(out.getvalue().split("\0")[:-1], 1)]
    assert bag(spark_rows(catalog.sink_raw_csv(spark, odd), ["team_slug", "line_no", "line"])) == bag(lines)


def number(text):
    found = text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text)
    return int(text) if found and -2**31 <= int(text) < 2**31 else None


def test_clean_files_and_shared_players(spark, sf001, monkeypatch):
    files = defaultdict(dict)
    for r in brute.load(sf001, "csv_lines"):
        if r["path"].endswith("/stats_clean.csv"):
            files[r["path"]][r["line_no"]] = r["line"].removesuffix("\r")
    seasons, home_runs = {}, []
    for path, lines in files.items():
        reader = csv.reader([lines[n] + "\n" for n in sorted(lines)])
        names = [name.lower() for name in next(reader)]
        seasons[path] = [(reader.line_num, dict(zip(names, record))) for record in reader]
        home_runs += [(path, n, s["hr"], number(s["hr"])) for n, s in seasons[path]]
    assert bag(spark_rows(catalog.cast_int_lenient(spark, sf001))) == bag(home_runs)

    latest = {path.split("/")[2]: [s for _, s in seasons[path]] for path in sorted(files)}
    shared = lambda left, right: [(a, b) for a in latest[left] for b in latest[right] if a["player"] == b["player"]]
    left, right = max(itertools.combinations(latest, 2), key=lambda teams: len(shared(*teams)))
    monkeypatch.setattr(catalog, "LEFT_TEAM", left)
    monkeypatch.setattr(catalog, "RIGHT_TEAM", right)
    pairs = shared(left, right)
    assert pairs
    years = sorted((a["year"] for a, _ in pairs), reverse=True)[:catalog.PAIRS_K]
    got = catalog.shared_players_report(spark, sf001).orderBy("pos").collect()
    assert [r.year_l for r in got] == years and [r.pos for r in got] == list(range(1, len(years) + 1))
    known = {(a["player"], a["year"], a["hr"], b["year"], b["hr"]) for a, b in pairs}
    assert {(r.player, r.year_l, r.hr_l, r.year_r, r.hr_r) for r in got} <= known
