"""Untried pages against a plain-Python walk over both crawlers' tables."""

import pyarrow.parquet as pq
import pytest

from table_reader import first_table_rows
from pagegrid.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps(spark, data_root, folder):
    read = lambda name: pq.read_table(f"{data_root}/{folder}/{name}.parquet").to_pylist()
    runs = {r["crawl_id"]: r for r in read("crawl_runs") + read("mirror_runs")}

    def root(crawl):
        while (before := runs[crawl]["resumed_from"] if crawl in runs else None) is not None:
            crawl = before
        return crawl

    tried = {}
    for f in read("stat_pages") + read("mirror_pages"):
        if f["crawl_id"] in runs:
            best = tried.setdefault(root(f["crawl_id"]), {}).setdefault(f["page_no"], [])
            if f["status"] == 200:
                best.append((f["fetched_at"], f["fetch_id"], f["html"]))
    wanted = set()
    for chain, pages in tried.items():
        empty = [n for n, best in pages.items()
                 if not best or len(first_table_rows(max(best, key=lambda b: b[:2])[2]) or []) < 2]
        for n in range(1, min(empty, default=max(pages))):
            if n not in pages and chain in runs:
                wanted.add((chain, n, runs[chain]["team_slug"]))
    got = [tuple(r) for r in catalog.crawl_page_gaps(spark, f"{data_root}/{folder}").collect()]
    assert set(got) == wanted and len(got) == len(wanted)
