"""Rendering seasons as paginated pages and cleaning them back gives the
same seasons, whatever the page size or partition count.  All names and
numbers are generated for the test."""

import datetime as dt
import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import bag, spark_rows
from pagegrid.plans import etl as E

ICON = "<i>caret-up</i><i>caret-down</i>"
HEADER = ["PLAYER", "YEAR", "G", "AB", "R", "H", "2B", "HR", "RBI", "AVG"]

names = st.text(alphabet="abcdeé ,'\"-ÁZ", min_size=1, max_size=12).map(lambda s: s.strip()).filter(
    lambda s: s != "" and s not in {"NA", "PLAYERPLAYER"})
season = st.tuples(names, st.integers(1900, 2026), st.integers(0, 170), st.integers(0, 700),
                   st.integers(0, 150), st.integers(0, 250), st.sampled_from(["12", "--", ""]),
                   st.integers(0, 80), st.sampled_from(["55", ""]), st.sampled_from([".300", ".---", "1.000"]))


def page(rows):
    head = "".join(f"<th><span>{ICON if h == 'HR' else ''}{h}</span><span>{ICON if h == 'HR' else ''}{h}</span></th>"
                   for h in HEADER)
    body = "".join(
        "<tr><td><a href='/p'>\n  " + html.escape(r[0]) + "&nbsp;\n</a></td>"
        + "".join(f"<td> {v} </td>" for v in r[1:]) + "</tr>" for r in rows)
    return f"<html><body><table><tr>{head}</tr>{body}</table><table><tr><td>x</td></tr></table></body></html>"


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(season, min_size=1, max_size=30), st.integers(1, 7), st.integers(1, 5))
def test_pages_clean_back_to_seasons(spark, seasons, page_size, partitions):
    ordered = sorted(seasons, key=lambda r: -r[7])
    chunks = [ordered[i:i + page_size] for i in range(0, len(ordered), page_size)] + [[]]
    t0 = dt.datetime(2026, 5, 1)
    rows = [(i + 1, 7, "team", i + 1, "u", t0, t0, 200, "text/html", page(c), None) for i, c in enumerate(chunks)]
    stat_pages = spark.createDataFrame(
        rows, "fetch_id bigint, crawl_id bigint, team_slug string, page_no int, url string, fetched_at timestamp, "
              "landed_at timestamp, status int, content_type string, html string, error string").repartition(partitions)
    runs = spark.createDataFrame([(7, "team", "walk", t0, t0, "complete", 1, None, "t")],
                                 "crawl_id bigint, team_slug string, mode string, started_at timestamp, "
                                 "ended_at timestamp, outcome string, first_page int, resumed_from bigint, agent string")
    keys = spark.createDataFrame([(1, "team")], "line_no int, line string")
    got = spark_rows(E.season_rows(stat_pages, runs, keys))
    want = [("team", r[0], str(r[1]), r[2], str(r[3]), r[4], r[5], None if r[6] == "" else r[6], r[7],
             None if r[8] == "" else r[8], r[9]) for r in seasons]
    assert bag(got) == bag(want)
