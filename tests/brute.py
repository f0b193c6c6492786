"""A plain-Python version of the season ETL, written independently of the
Spark code (dicts and loops over whole tables), used as the expected result
in tests.  It reads pages with the standard-library tokenizer."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

from table_reader import first_table_rows

NULLS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
         "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
ICON = "caret-upcaret-downHRcaret-upcaret-downHR"
COLS = ["player", "year", "g", "ab", "r", "h", "2b", "hr", "rbi", "avg"]


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def strip(s: str) -> str:
    return s.strip()


def keys(data_dir):
    out = []
    for r in load(data_dir, "team_keys"):
        k = strip(r["line"])
        if k and k not in out:
            out.append(k)
    return out


def chains(runs):
    by_id = {r["crawl_id"]: r for r in runs}

    def root(cid):
        depth = 0
        while by_id[cid]["resumed_from"] is not None:
            cid = by_id[cid]["resumed_from"]
            depth += 1
        return cid, depth

    members = defaultdict(list)
    for r in runs:
        members[root(r["crawl_id"])[0]].append(r)
    outcome = {c: max(m, key=lambda r: (r["started_at"], r["crawl_id"]))["outcome"] for c, m in members.items()}
    return {r["crawl_id"]: root(r["crawl_id"])[0] for r in runs}, outcome, by_id


def chosen_chains(data_dir, restrict=True):
    runs = load(data_dir, "crawl_runs")
    chain_of, outcome, by_id = chains(runs)
    best = {}
    for c, o in outcome.items():
        if o != "complete":
            continue
        team, started = by_id[c]["team_slug"], by_id[c]["started_at"]
        if team not in best or (started, c) > best[team]:
            best[team] = (started, c)
    teams = keys(data_dir) if restrict else list(best)
    return {t: best[t][1] for t in teams if t in best}, chain_of


def chain_rows(data_dir, chain_ids, chain_of):
    kept = chain_pages(data_dir, chain_ids, chain_of)
    return {c: [cells for _, table in pages for cells in table] for c, pages in kept.items()}


def chain_pages(data_dir, chain_ids, chain_of, read=first_table_rows):
    """Per chain, its kept pages in order: pairs of the fetch and its table."""
    fetches = {}
    for r in load(data_dir, "stat_pages"):
        fetches[r["fetch_id"]] = r
    pages = defaultdict(list)
    for r in fetches.values():
        c = chain_of.get(r["crawl_id"])
        if c in chain_ids:
            pages[(c, r["page_no"])].append(r)
    out = defaultdict(list)
    for c in chain_ids:
        nos = sorted(p for (cc, p) in pages if cc == c)
        table, fetch = {}, {}
        for p in nos:
            ok = [r for r in pages[(c, p)] if r["status"] == 200]
            best = max(ok, key=lambda r: (r["fetched_at"], r["fetch_id"])) if ok else None
            fetch[p], table[p] = best, read(best["html"]) if best else None
        stop = min([p for p in nos if table[p] is None or len(table[p]) < 2], default=None)
        for p in nos:
            if stop is not None and p >= stop:
                continue
            out[c].append((fetch[p], table[p]))
    return out


def clean(rows):
    if not rows:
        return []
    header = rows[0]
    names = [(("HRHR" if h == ICON else h)[: len("HRHR" if h == ICON else h) // 2]).lower() for h in header]
    assert "" not in names and len(set(names)) == len(names)
    marker = header.index("PLAYERPLAYER") if "PLAYERPLAYER" in header else None
    out = []
    for cells in rows:
        if marker is not None and marker < len(cells) and cells[marker] == "PLAYERPLAYER":
            continue
        rec = {}
        for c in COLS:
            v = cells[names.index(c)] if c in names and names.index(c) < len(cells) else None
            v = None if v in NULLS else v
            if c in ("g", "r", "h", "hr"):
                t = v.strip() if v is not None else ""
                body = t[1:] if t[:1] in "+-" and t[:1] != "" else t
                if not (body.isascii() and body.isdigit()):
                    raise ValueError(f"not an integer: {v!r}")
                v = int(t)
            rec[c] = v
        out.append(rec)
    return out


def seasons(data_dir):
    """Rows of the season table as tuples in the stats_etl column order."""
    chosen, chain_of = chosen_chains(data_dir)
    rows = chain_rows(data_dir, set(chosen.values()), chain_of)
    out = []
    for team, c in chosen.items():
        for rec in clean(rows.get(c, [])):
            out.append((team, *[rec[k] for k in COLS]))
    return out
