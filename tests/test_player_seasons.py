"""Season rows told apart by player, from table rows with links."""

import datetime as dt

import pytest

from pagegrid.operators.pages import union_rows
from pagegrid.plans import etl

HEADER = [c + c for c in ("PLAYER", "YEAR", "G", "R", "H", "HR")]
ROWS = ("team_slug string, page_no int, row_no int, fetched_at timestamp, header array<string>, "
        "cells array<string>, links array<string>")


def rows(spark, *found):
    """Rows of one page: the cells, and the link of the first one."""
    at = dt.datetime(2024, 5, 1)
    return spark.createDataFrame(
        [("owls", 1, i, at, HEADER, list(cells), [link] + [None] * 5) for i, (link, *cells) in enumerate(found)], ROWS)


def test_odd_rows(spark):
    got = etl.player_seasons(rows(
        spark, (None, *HEADER), ("/p/1", "Ann", "2020", "9", "8", "7", "6"), ("/p/1", "Ann", "2020", " 9", "8", "+7", "5 "),
        ("/p/2", "N/A", "", "1", "2", "3", "4"), (None, "Bo", "2020", "1", "2", "3", "4"), (None, "", "2020", "0", "0", "0", "0")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("owls", "/p/1", "2020", "Ann", 9, 8, 7, 5), ("owls", "/p/2", None, None, 1, 2, 3, 4),
        ("owls", "Bo", "2020", "Bo", 1, 2, 3, 4), ("owls", None, "2020", None, 0, 0, 0, 0)], key=str)
    assert etl.player_seasons(rows(spark, (None, *HEADER))).count() == 0


@pytest.mark.parametrize("bad", ["N/A", "7.0", "x"])
def test_a_bad_count_fails_the_job(spark, bad):
    with pytest.raises(Exception, match="column H: not an integer: " + ("null" if bad == "N/A" else f"'{bad}'")):
        etl.player_seasons(rows(spark, (None, *HEADER), ("/p/1", "Ann", "2020", "9", "8", bad, "6"))).collect()


def test_casts_do_not_look_cells_up_again(spark):
    plan = etl.player_seasons(rows(spark, (None, *HEADER)))._jdf.queryExecution().optimizedPlan().toString()
    casts = [step for step in plan.splitlines() if "try_cast" in step]
    assert casts and not any("array_position" in step for step in casts)


def pages(spark, *rows):
    """One chain's only page, with a link target for no cell."""
    return spark.createDataFrame(
        [(1, 1, "owls", [list(cells) for cells in rows], [[None] * len(cells) for cells in rows], dt.datetime(2024, 5, 1))],
        "chain_id long, page_no int, team_slug string, rows array<array<string>>, links array<array<string>>, fetched_at timestamp")


def test_linked_rows_carry_the_names_of_their_page(spark):
    table = union_rows(pages(spark, HEADER, ["Ann", "2020", "9", "8", "7", "6"]))
    assert [row.names for row in table.collect()] == [["player", "year", "g", "r", "h", "hr"]] * 2
    assert etl.player_seasons(table).collect() == [("owls", "Ann", "2020", "Ann", 9, 8, 7, 6)]


def test_a_bad_header_fails_the_job_once_it_has_data_rows(spark):
    header = [*HEADER, "GG"]
    assert etl.player_seasons(union_rows(pages(spark, header, header))).collect() == []
    with pytest.raises(Exception, match="empty or repeated column name"):
        etl.player_seasons(union_rows(pages(spark, header, ["Ann", "2020", "9", "8", "7", "6", "5"]))).collect()
