"""Matching misspelt player names to the names that a site uses.

Names are compared in a plain form: decoded again if their letters are UTF-8
bytes read one by one, without accents and in lower case.  Two edits leave at
least one third of a form whole and shift it by at most two letters, so forms are
joined on thirds and only such candidates are measured.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagegrid.functions.html import table_rows
from pagegrid.operators.cleaning import cell_by_name, clean_names

MAX_EDITS = 2


def plain_form(name: str) -> str:
    """The form in which names are compared."""
    try:
        name = name.encode("latin-1").decode()
    except UnicodeError:
        pass
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower()


@F.pandas_udf(T.StringType())
def _plain_forms(names: pd.Series) -> pd.Series:
    return names.map(plain_form)


def site_names(pages: DataFrame) -> DataFrame:
    """``team_slug, name``: the distinct player cells of all fetched pages."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    tables = ok.select("team_slug", table_rows(F.col("html")).alias("rows")).where(F.size("rows") >= 2)
    named = tables.select("team_slug", "rows", clean_names(F.col("rows")[0]).alias("names"))
    players = F.transform(F.slice("rows", F.lit(2), F.size("rows")), lambda cells: cell_by_name(cells, F.col("names"), "PLAYER"))
    return named.select("team_slug", F.explode(F.array_distinct(players)).alias("name")).where("name is not null").distinct()


def thirds(length, i):
    """Where part ``i`` of three begins in a form of ``length`` letters, from 0."""
    return F.floor(length * i / 3).cast("int")


def name_variants(used: DataFrame, known: DataFrame) -> DataFrame:
    """``team_slug, name, site_name, distance, files`` for every name of ``used``
    (``team_slug, name, files``) that is not among its team's ``known`` names: those
    of them at the smallest distance, if that is at most two edits."""
    strange = used.join(known, ["team_slug", "name"], "left_anti").withColumn("form", _plain_forms("name"))
    known = known.select("team_slug", F.col("name").alias("site_name"), _plain_forms("name").alias("site_form"))

    part = F.explode(F.array(*map(F.lit, range(3)))).alias("part")
    whole = known.select("*", F.length("site_form").alias("length"), part)
    start, end = thirds(F.col("length"), F.col("part")), thirds(F.col("length"), F.col("part") + 1)
    whole = whole.withColumn("text", F.substring("site_form", start + 1, end - start))

    n = F.length("form")
    tried = strange.select("*", F.explode(F.sequence(F.greatest(n - MAX_EDITS, F.lit(0)), n + MAX_EDITS)).alias("length")).select("*", part)
    tried = tried.withColumn("at", F.explode(F.sequence(
        F.greatest(start - MAX_EDITS, F.lit(0)), F.greatest(F.least(start + MAX_EDITS, n), F.lit(0)))))
    tried = tried.withColumn("text", F.substring("form", F.col("at") + 1, end - start)).drop("at").distinct()

    distance = F.levenshtein("form", "site_form", MAX_EDITS)
    found = tried.join(whole, ["team_slug", "length", "part", "text"]).select(
        "team_slug", "name", "site_name", distance.alias("distance"), "files").where("distance >= 0").distinct()
    nearest = Window.partitionBy("team_slug", "name").orderBy("distance")
    return found.withColumn("rank", F.rank().over(nearest)).where("rank = 1").drop("rank")
