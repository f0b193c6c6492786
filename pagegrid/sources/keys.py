"""The key file (one team key per line) and what is derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegrid.functions.text import strip_ws

# Where a team's pages and published files live; KEY stands for the key.
URL_TEMPLATE = "https://www.ballstats.example/KEY/stats/all-time-by-season?page="
RAW_PATH_TEMPLATE = "data/KEY/stats_all-time-by-season.csv"
CLEAN_PATH_TEMPLATE = "data/KEY/stats_clean.csv"
LAST_PAGE = 4999


def read_key_lines(spark, path: str) -> DataFrame:
    """Reads a plain text key file into ``line_no, line`` (line numbers from
    1, in file order).  A key file is small; it is read as one text file."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", "\n")).alias("i", "line")).select(
        (F.col("i") + 1).cast("int").alias("line_no"), "line"
    )


def scan_key_list(key_lines: DataFrame) -> DataFrame:
    """``line_no, key``: every line stripped of surrounding Unicode white
    space; blank lines give empty keys and repeats stay."""
    return key_lines.select("line_no", strip_ws("line").alias("key"))


def distinct_keys(key_lines: DataFrame) -> DataFrame:
    """``key``: the non-blank stripped keys, each once."""
    return scan_key_list(key_lines).where(F.col("key") != "").select("key").distinct()


def _fill(template: str):
    before, after = template.split("KEY")
    return lambda key: F.concat(F.lit(before), key, F.lit(after))


def key_paths(keys: DataFrame, url_template: str = URL_TEMPLATE,
              raw_template: str = RAW_PATH_TEMPLATE,
              clean_template: str = CLEAN_PATH_TEMPLATE) -> DataFrame:
    """``key, url_template, raw_path, clean_path`` by plain concatenation; the
    key is inserted as is."""
    k = F.col("key")
    return keys.select(
        "key",
        _fill(url_template)(k).alias("url_template"),
        _fill(raw_template)(k).alias("raw_path"),
        _fill(clean_template)(k).alias("clean_path"),
    )


def page_url_fanout(keys: DataFrame, last_page: int = LAST_PAGE,
                    url_template: str = URL_TEMPLATE) -> DataFrame:
    """``key, page_no, url`` for pages 1..last_page of every key.  Each key's
    pages are generated inside its own task, so the fan-out is a narrow
    explode, not a join."""
    pages = keys.select("key", F.explode(F.sequence(F.lit(1), F.lit(last_page))).alias("page_no"))
    return pages.select(
        "key",
        F.col("page_no").cast("int").alias("page_no"),
        F.concat(_fill(url_template)(F.col("key")), F.col("page_no").cast("string")).alias("url"),
    )


# DuckDB statements of the key queries, over a view named team_keys; they
# are an independent check of the Spark code above.  The strip pattern lists
# Unicode white space and the separators U+001C..U+001F.
_STRIP_SQL = (
    "regexp_replace(line, '^[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}"
    "\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')"
)
SCAN_KEY_LIST_SQL = f"SELECT line_no, {_STRIP_SQL} AS key FROM team_keys"
DISTINCT_KEYS_SQL = f"SELECT DISTINCT key FROM ({SCAN_KEY_LIST_SQL}) WHERE key <> ''"
KEY_PATHS_SQL = f"""
SELECT key,
       'https://www.ballstats.example/' || key || '/stats/all-time-by-season?page=' AS url_template,
       'data/' || key || '/stats_all-time-by-season.csv' AS raw_path,
       'data/' || key || '/stats_clean.csv' AS clean_path
FROM ({DISTINCT_KEYS_SQL})
"""
PAGE_URL_FANOUT_SQL = f"""
SELECT key, CAST(p AS INTEGER) AS page_no,
       'https://www.ballstats.example/' || key || '/stats/all-time-by-season?page=' || CAST(p AS VARCHAR) AS url
FROM ({DISTINCT_KEYS_SQL}) AS k, range(1, 5000) AS t(p)
"""
