"""CSV files held as lines; the lines are made up for the test."""

import csv
import io
import random

import pytest

from pagegrid.sources.csvfiles import csv_records, latest_clean_lines, scan_csv_by_key, scan_csv_skip_rows

RAW = "landing/r1/alpha/stats_all-time-by-season.csv"
CLEAN_A = "landing/r1/alpha/stats_clean.csv"
CLEAN_B = "landing/r2/alpha/stats_clean.csv"


@pytest.fixture(scope="module")
def lines(spark):
    data = [
        (RAW, 1, "0,1,2"), (RAW, 2, "PLAYERPLAYER,YEARYEAR,HRHR\r"), (RAW, 3, '"Ullorth, Jr.",1985,34'),
        (RAW, 4, '"Say ""Hi""",1990,NA'), (RAW, 5, '"Two'), (RAW, 6, 'Lines",2000,--'), (RAW, 7, "Short"),
        (CLEAN_A, 1, "PLAYER,YEAR,HR"), (CLEAN_A, 2, "Ámes,2001,48"), (CLEAN_A, 3, "Boyd,2001,"),
        (CLEAN_B, 1, "YEAR,PLAYER,HR"), (CLEAN_B, 2, "2001,Ámes,48"),
    ]
    return spark.createDataFrame(data, "path string, line_no int, line string")


def test_records_join_quoted_line_breaks(lines):
    recs = {(r.path, r.rec_no): r.fields for r in csv_records(lines).collect()}
    assert recs[(RAW, 3)] == ["Ullorth, Jr.", "1985", "34"]
    assert recs[(RAW, 4)] == ['Say "Hi"', "1990", "NA"]
    assert recs[(RAW, 5)] == ["Two\nLines", "2000", "--"]
    assert recs[(RAW, 2)] == ["PLAYERPLAYER", "YEARYEAR", "HRHR"]


def test_skip_rows_pads_and_nulls(lines):
    rows = {r.row_no: r.fields for r in scan_csv_skip_rows(lines).collect()}
    assert rows[2] == ['Say "Hi"', "1990", None]
    assert rows[3] == ["Two\nLines", "2000", "--"]
    assert rows[4] == ["Short", None, None]


def test_by_key_binds_by_name(lines):
    got = sorted((r.run, r.player, r.year, r.hr) for r in scan_csv_by_key(lines).collect())
    assert got == sorted([("r1", "Ámes", "2001", "48"), ("r1", "Boyd", "2001", ""), ("r2", "Ámes", "2001", "48")])


def test_random_records_read_back(spark):
    rng = random.Random(5)
    signs = ["a", "é", " ", '"', ",", "\n", "5", ""]
    written = {}
    data = []
    for n in range(60):
        rows = [["".join(rng.choices(signs, k=rng.randrange(6))) for _ in range(3)] for _ in range(6)]
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows(rows)
        written[f"f{n}"] = rows
        data += [(f"f{n}", i, line) for i, line in enumerate(out.getvalue()[:-1].split("\n"), 1)]
    read = csv_records(spark.createDataFrame(data, "path string, line_no int, line string")).collect()
    assert {(r.path, r.rec_no): r.fields for r in read} == {
        (path, i): row for path, rows in written.items() for i, row in enumerate(rows, 1)}


def test_quote_inside_an_unquoted_field_and_empty_first_field(spark):
    data = [("f", 1, 'Al 5" Ames,2001,5'), ("f", 2, ",2002,7"), ("f", 3, '"x, ""y""",,')]
    got = [r.fields for r in csv_records(
        spark.createDataFrame(data, "path string, line_no int, line string")).orderBy("rec_no").collect()]
    assert got == [['Al 5" Ames', "2001", "5"], ["", "2002", "7"], ['x, "y"', "", ""]]


def test_newest_file_counts_even_with_only_a_header(spark):
    data = [(CLEAN_A, 1, "PLAYER,YEAR,HR"), (CLEAN_A, 2, "Ames,2001,48"), (CLEAN_B, 1, "PLAYER,YEAR,HR")]
    lines = spark.createDataFrame(data, "path string, line_no int, line string")
    assert scan_csv_by_key(latest_clean_lines(lines)).count() == 0
