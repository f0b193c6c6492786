"""What two crawlers saw, against plain-Python builds.  The second crawler's
fetches are made up from the first one's: other times, and some changed cells."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest

from compare import bag, spark_rows
from pagegrid.operators import mirrors, names
from table_reader import first_table_cells, first_table_rows

START = dt.datetime(2026, 4, 1)


@pytest.fixture(scope="module")
def sides(spark, sf001):
    """Fetches of two crawlers within five days, as tables and as rows."""
    rows = spark.read.parquet(f"{sf001}/stat_pages.parquet").where("page_no < 4").orderBy("fetch_id").limit(400)
    schema, rows = rows.schema, [r.asDict() for r in rows.collect()]
    rng, made = random.Random(4), ([], [])
    for r in rows:
        for side in (0, 1, 1):
            at = START + dt.timedelta(seconds=rng.choice([0, 1, 1800, 3600, 3601]) + 3600 * rng.randrange(120), microseconds=rng.choice([0, 7]))
            html = r["html"] and r["html"].replace("2026", rng.choice(["2026", "2025"])).replace(".3", rng.choice([".3", ".4"]))
            made[side].append(r | {"fetch_id": rng.randrange(10 ** 9), "fetched_at": at, "html": html, "crawl_id": r["crawl_id"] + 5 * side})
    made = [found + found[:20] for found in made]  # some land twice
    return [spark.createDataFrame(found, schema).repartition(4) for found in made], made


def distinct(rows):
    return list({r["fetch_id"]: r for r in rows}.values())


def by_page(rows):
    pages = defaultdict(list)
    for r in distinct(rows):
        if r["status"] == 200 and r["html"] is not None:
            pages[r["team_slug"], r["page_no"]].append(r)
    return pages


def season_cells(html):
    """(player_ref, year) -> column -> text of a page; the last repeat counts."""
    table = first_table_cells(html) or []
    names = ["HR" if "HR" in text else text[:len(text) // 2] for text, _ in table[0]] if table else []
    found = {}
    for row in table[1:]:
        cells = dict(zip(names, row))
        text, link = cells["PLAYER"]
        found[text if link is None else link, cells["YEAR"][0]] = {name: cell[0] for name, cell in cells.items()}
    return found


def test_disagreements(sides):
    tables, (mine, theirs) = sides
    others, want = by_page(theirs), []
    for page, fetches in by_page(mine).items():
        for f in fetches:
            near = min(((abs(o["fetched_at"] - f["fetched_at"]), o["fetch_id"], o) for o in others.get(page, [])),
                       key=lambda x: x[:2], default=None)
            if near is None or near[0] > dt.timedelta(days=1):
                continue
            a, b = season_cells(f["html"]), season_cells(near[2]["html"])
            want += [(f["fetch_id"], *season, c, near[1], a[season][c], b[season][c], near[0] // dt.timedelta(seconds=1))
                     for season in a.keys() & b.keys() for c in a[season].keys() & b[season].keys() if a[season][c] != b[season][c]]
    assert len(want) > 100 and bag(spark_rows(mirrors.crawler_disagreements(*tables))) == bag(want)


def test_overlapping_crawls(spark):
    rng = random.Random(2)
    day = lambda: START + dt.timedelta(hours=rng.randrange(200))
    runs = [(i, rng.choice("ab"), day(), rng.choice([None, day()])) for i in range(120)]
    fetches = [(rng.randrange(150), day()) for _ in range(200)]
    until = {}
    for crawl, team, start, end in runs:
        latest = max((at for c, at in fetches if c == crawl), default=start)
        until[crawl] = max(start, latest if end is None else end)
    want = [(a, b, team, max(sa, sb), min(until[a], until[b])) for a, team, sa, _ in runs for b, other, sb, _ in runs
            if a < b and team == other and max(sa, sb) <= min(until[a], until[b])]
    runs = spark.createDataFrame(runs, "crawl_id long, team_slug string, started_at timestamp, ended_at timestamp")
    fetches = spark.createDataFrame(fetches, "crawl_id long, fetched_at timestamp")
    assert want and bag(spark_rows(mirrors.overlapping_crawls(mirrors.crawl_spans(runs, fetches)))) == bag(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_variants(spark):
    rng = random.Random(8)
    name = lambda: "".join(rng.choice("abé ") for _ in range(rng.randrange(0, 9)))
    known = sorted({(rng.choice("xy"), name()) for _ in range(150)} | {("x", "José Núñez"), ("x", "Jose Nunez")})
    used = sorted({(rng.choice("xyz"), name()) for _ in range(150)} | {("x", "JosÃ© NÃºÃ±ez"), ("x", "Jsoé Núñez"), ("x", "a" * 3000)})
    want = []
    for team, written in used:
        if (team, written) not in known:
            near = [(edits(names.plain_form(written), names.plain_form(k)), k) for t, k in known if t == team]
            want += [(team, written, k, d, 3) for d, k in near if d == min(near)[0] <= 2]
    known = spark.createDataFrame(known, "team_slug string, name string")
    used = spark.createDataFrame([(*u, 3) for u in used], "team_slug string, name string, files long")
    got = names.name_variants(used, known).select("team_slug", "name", "site_name", "distance", "files")
    assert want and bag(spark_rows(got)) == bag(want)


def landed(spark, table, folder, parts):
    """A file stream over ``table``, of which each call lands one more part."""
    for i, part in enumerate(table.randomSplit([1.0] * parts, seed=3)):
        part.coalesce(1).write.mode("append").parquet(folder)
        yield spark.readStream.schema(table.schema).parquet(folder)
