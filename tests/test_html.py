import pyarrow.parquet as pq
import pytest

import table_reader
from pagegrid.functions.html import first_table_links, first_table_rows, lead_text, root_child_lead

READERS = pytest.mark.parametrize("read", [first_table_rows, table_reader.first_table_rows])

ROW_CASES = [
    ("<th><b>G</b> <b>G</b></th><td> 7 </td>", [["GG", "7"]]),
    ("<td>Al  Ames</td>", [["Al  Ames"]]),
    ("<td>A &amp; B&nbsp;</td>", [["A & B"]]),
    ("<td>a <!-- c --> b<script>x</script></td>", [["ab"]]),
    ("<td>a<style>p{}</style>b</td>", [["ab"]]),
    ("<td></td>", [[""]]),
    ("", [[]]),
    ("<td>a<td>b", [["a", "b"]]),
    ("<td>a<table><tr><td>b</td></tr></table></td>", [["ab", "b"], ["b"]]),
    ("<td>a < b</td>", [["a < b"]]),
    ("<td title='x>y'>v</td>", [["v"]]),
    ("<td>\n  Jos&#233;\n</td>", [["José"]]),
]


def page(row_html):
    return ("<html><head><title>t</title></head><body><p>intro</p><table><tr>" + row_html
            + "</tr></table><table><tr><td>legend</td></tr></table></body></html>")


@READERS
@pytest.mark.parametrize("row,expected", ROW_CASES)
def test_first_table_row_cases(row, expected, read):
    assert read(page(row)) == expected


@READERS
def test_no_table_and_unclosed_rows(read):
    assert read("<p>no table</p>") is None
    assert read(None) is None
    assert read("<table><tr><td>a<tr><td>b</table>") == [["a"], ["b"]]
    # A table inside a script is not a table.
    doc = "<script>var s='<table><tr><td>x</td></tr></table>';</script><table><tr><td>y</td></tr></table>"
    assert read(doc) == [["y"]]


def test_readers_agree_on_landed_pages(sf001, odd):
    for folder in (sf001, odd):
        pages = pq.read_table(f"{folder}/stat_pages.parquet", columns=["html"]).column("html").to_pylist()
        for html in pages:
            if html is not None:
                found, want = first_table_links(html), table_reader.first_table_cells(html)
                assert first_table_rows(html) == (found and found["rows"])
                pairs = found and [list(zip(*row)) for row in zip(found["rows"], found["links"])]
                assert pairs == want


def test_first_link_of_a_cell():
    cells = """<td><a name=x>n</a> <A class="href" title='href="no"' HREF=/p/1?a=1&amp;b>A</A><a href='/p/2'>B</a></td>
        <td>none</td><td><a href>empty</a></td>"""
    assert first_table_links(page(cells)) == {"rows": [["nAB", "none", "empty"]], "links": [["/p/1?a=1&b", None, ""]]}
    assert table_reader.first_table_cells(page(cells)) == [[("nAB", "/p/1?a=1&b"), ("none", None), ("empty", "")]]
    assert first_table_links("<p>") is None


def test_lead_text():
    assert lead_text("<html><table> <tr><td>x</td></tr></table>", "table") == " "
    assert lead_text("<html><table><tr><td>x</td></tr></table>", "table") is None
    assert lead_text("<html><p>none</p>", "table") is None
    assert lead_text("<html><TABLE>\tText<tr>", "table") == "\tText"
    assert lead_text("<title>A &amp; B</title>", "title") == "A & B"
    assert lead_text("<title></title>", "title") is None


def test_root_child_lead():
    assert root_child_lead("<html><head><title>T</title></head>") is None
    assert root_child_lead("<!DOCTYPE html>\n<html>\n<head>\n<meta charset='utf-8'>") == "\n"
    assert root_child_lead("<html><head>  <meta>") == "  "
    assert root_child_lead("<html><body>x</body></html>") is None


def test_probe_leads_match_simple_patterns(spark, sf001, odd):
    import html as htmllib
    import re

    from compare import bag, spark_rows
    from pagegrid.plans import catalog

    for folder in (sf001, odd):
        probes = {r["probe_id"]: r["html"] for r in pq.read_table(f"{folder}/probe_pages.parquet").to_pylist()
                  if r["html"] is not None}
        want = []
        for pid, page in probes.items():
            t = re.search(r"<table\b[^>]*>([^<]*)", page, re.I)
            lead = htmllib.unescape(t.group(1)) if t else None
            want.append((pid, "table", lead or None))
            m = re.search(r"<title\b[^>]*>(.*?)</title\s*>", page, re.I | re.S)
            want.append((pid, "title", (htmllib.unescape(m.group(1)) if m else None) or None))
        assert bag(spark_rows(catalog.html_lead_text(spark, folder))) == bag(want)


def _head_lead(page):
    import html as htmllib
    import re

    m = re.search(r"<html\b[^>]*>[^<]*<([a-zA-Z][^\s/>]*)[^>]*>([^<]*)", page, re.I)
    if m is None or m.group(1).lower() != "head":
        return None
    return htmllib.unescape(m.group(2)) or None


def test_probe_titles_and_heads(spark, sf001, odd):
    import html as htmllib
    import re

    from compare import bag, spark_rows
    from pagegrid.plans import catalog

    for folder in (sf001, odd):
        rows = {r["probe_id"]: r for r in pq.read_table(f"{folder}/probe_pages.parquet").to_pylist()}
        heads = [(pid, _head_lead(r["html"])) for pid, r in rows.items() if r["html"] is not None]
        assert bag(spark_rows(catalog.html_first_child_text(spark, folder))) == bag(heads)
        latest = {}
        for pid, r in rows.items():
            if r["status"] == 200 and r["html"] is not None:
                if r["url"] not in latest or (r["requested_at"], pid) > latest[r["url"]][0]:
                    latest[r["url"]] = ((r["requested_at"], pid), r)
        want = []
        for url, ((_, pid), r) in latest.items():
            m = re.search(r"<title\b[^>]*>(.*?)</title\s*>", r["html"], re.I | re.S)
            want.append((url, pid, (htmllib.unescape(m.group(1)) if m else None) or None, _head_lead(r["html"])))
        assert bag(spark_rows(catalog.probe_titles(spark, folder))) == bag(want)
        leads = []
        for pid, r in rows.items():
            if r["status"] == 200 and r["html"] is not None:
                t = re.search(r"<table\b[^>]*>([^<]*)", r["html"], re.I)
                leads.append((pid, r["url"], (htmllib.unescape(t.group(1)) if t else None) or None,
                              _head_lead(r["html"])))
        assert bag(spark_rows(catalog.probe_lead_text(spark, folder))) == bag(leads)


@pytest.mark.parametrize("before", ["", "<p title=it's>", '<a alt=5">', "<p title = \"a>b's\">"])
def test_quotes_in_unquoted_attribute_values(before):
    page = f"<body>{before}<table><tr><td data-name=O'Neil>O'Neil</td><td>7</td></tr></table>"
    assert first_table_rows(page) == [["O'Neil", "7"]]


def test_title_keeps_its_markup():
    assert lead_text("<title>A <b>x</b> &amp; y</title>", "title") == "A <b>x</b> & y"


def test_comments_do_not_end_a_lead_text():
    page = "<!--a--><html><!--b--><head> H <!-- c -->I<title>T</title></head><table> A <!--x--> B<tr><td>C</td></tr></table>"
    assert lead_text(page, "table") == " A  B"
    assert root_child_lead(page) == " H I"
