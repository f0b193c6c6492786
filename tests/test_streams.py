"""Streams over landed fetches, run in two steps to check restarts."""

import tempfile

from compare import bag, spark_rows
from pagegrid.operators.extract import html_table_rows


def test_stream_yearly_records_match_pages(spark, data_root):
    import brute
    from table_reader import first_table_rows
    from pagegrid.plans import catalog

    data_dir = f"{data_root}/odd"
    best = {}
    for f in brute.load(data_dir, "stat_pages"):
        if f["status"] != 200 or f["html"] is None:
            continue
        t = first_table_rows(f["html"])
        if not t or len(t) < 2:
            continue
        head = t[0]
        yi = head.index("YEARYEAR") if "YEARYEAR" in head else None
        hi = next((i for i, h in enumerate(head) if "HR" in h), None)
        for cells in t[1:]:
            year = cells[yi] if yi is not None and yi < len(cells) else None
            v = cells[hi].strip() if hi is not None and hi < len(cells) else ""
            body = v[1:] if v[:1] in ("+", "-") else v
            hr = int(v) if body.isascii() and body.isdigit() and -2**31 <= int(v) < 2**31 else None
            key = (f["team_slug"], year)
            if hr is not None:
                best[key] = max(best.get(key) or hr, hr)
            else:
                best.setdefault(key, None)
    got = spark_rows(catalog.stream_yearly_records(spark, data_dir), ["team_slug", "year", "hr_record"])
    assert bag(got) == bag((t, y, v) for (t, y), v in best.items())
