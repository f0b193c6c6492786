"""Turning scraped table rows into named, typed season rows.

The scraped header doubles every label (``PLAYERPLAYER``) and the sorted
column carries sort-icon words.  Cleaning repairs the names, drops the header
row that each page repeats, reads missing-value markers as null and casts the
counting stats to integers.  Column binding is by name and happens in the
JVM: each output column is ``cells[array_position(names, name) - 1]``, so a
chain's own header decides which cell feeds which column, and no header has
to be collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegrid.functions.text import NULL_TOKENS, is_plain_int, null_tokens, strict_int

# The scraped label of the home-run column, sort-icon words included, and
# the doubled name it is repaired to before halving.
SORT_ICON_LABEL = "caret-upcaret-downHRcaret-upcaret-downHR"
SORT_ICON_REPAIR = {SORT_ICON_LABEL: "HRHR"}
# The raw label that marks a header row.
HEADER_MARKER = "PLAYERPLAYER"

# Clean (lower-case) columns of the season table, in output order, and the
# ones that must be integers.
SEASON_COLUMNS = ("player", "year", "g", "ab", "r", "h", "2b", "hr", "rbi", "avg")
INT_COLUMNS = ("g", "r", "h", "hr")
# Numeric columns checked for values that are not plain integers.
NUMERIC_COLUMNS = ("G", "AB", "R", "H", "2B", "HR", "RBI")


def repaired_label(label: Column, repairs: dict[str, str] = SORT_ICON_REPAIR) -> Column:
    """Renames a known bad label (the sort-icon one) before halving."""
    out = label
    for bad, good in repairs.items():
        out = F.when(label == bad, F.lit(good)).otherwise(out)
    return out


def halve(label: Column) -> Column:
    """The first floor(n/2) characters of an n-character label."""
    return F.substring(label, F.lit(1), F.floor(F.length(label) / 2).cast("int"))


def _halved(header: Column, repairs: dict[str, str]) -> Column:
    return F.transform(header, lambda x: halve(repaired_label(x, repairs)))


def _bad(names: Column) -> Column:
    """Whether a name is empty or two are equal."""
    return F.exists(names, lambda n: n == "") | (F.size(F.array_distinct(names)) != F.size(names))


def clean_names(header: Column, repairs: dict[str, str] = SORT_ICON_REPAIR) -> Column:
    """Clean names of a scraped header array; fails the job when the result
    holds an empty name or two equal names."""
    names = _halved(header, repairs)
    message = F.concat(
        F.lit("header gives an empty or repeated column name: ["),
        F.array_join(header, ", "),
        F.lit("] -> ["),
        F.array_join(names, ", "),
        F.lit("]"),
    )
    return F.when(_bad(names), F.raise_error(message).cast("array<string>")).otherwise(names)


def valid_names(header: Column) -> Column:
    """Clean lower-case names of a scraped header array, null where ``clean_names``
    fails the job."""
    names = _halved(header, SORT_ICON_REPAIR)
    return F.when(~_bad(names), F.transform(names, F.lower))


def chain_headers(rows: DataFrame) -> DataFrame:
    """Each chain's first row (smallest ``seq``): ``chain_id, header``."""
    return rows.groupBy("chain_id").agg(F.min_by("cells", "seq").alias("header"))


def _with_header(rows: DataFrame, headers: DataFrame | None) -> DataFrame:
    """Rows with their chain's ``header``: the column the rows already carry,
    else a join with ``headers`` (or with the rows' own first rows)."""
    if headers is None and "header" in rows.columns:
        return rows
    rows = rows.drop("header")
    headers = headers if headers is not None else chain_headers(rows)
    return rows.join(headers.select("chain_id", "header"), "chain_id")


def promote_header(rows: DataFrame) -> DataFrame:
    """``chain_id, header, repeats``: the first row of each chain and how many
    of its other rows equal it in every position.  One aggregate over rows
    that carry their chain's header."""
    rows = _with_header(rows, None)
    return rows.groupBy("chain_id").agg(
        F.first("header").alias("header"),
        (F.count(F.when(F.col("cells") == F.col("header"), 1)) - 1).cast("long").alias("repeats"),
    )


def cell_by_name(cells: Column, names: Column, name: str) -> Column:
    """The cell under column ``name``; null when the header lacks it or the
    row is shorter."""
    return F.get(cells, F.array_position(names, F.lit(name)).cast("int") - 1)


def is_header_repeat(cells: Column, header: Column, marker: str = HEADER_MARKER) -> Column:
    """True when the cell under the marker column equals the marker exactly."""
    pos = F.array_position(header, F.lit(marker)).cast("int")
    return F.coalesce((pos > 0) & (F.get(cells, pos - 1) == F.lit(marker)), F.lit(False))


def drop_repeated_headers(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Drops rows whose marker cell equals the marker, the header row
    included.  Rows whose marker cell is missing, or differs even by case,
    stay.  Chains whose header lacks the marker keep all rows."""
    return _with_header(rows, headers).where(~is_header_repeat(F.col("cells"), F.col("header")))


def repair_column_names(headers: DataFrame) -> DataFrame:
    """``raw, clean`` for every distinct label of the given headers."""
    checked = headers.select(F.arrays_zip(F.col("header").alias("raw"),
                                          clean_names(F.col("header")).alias("clean")).alias("z"))
    return checked.select(F.explode("z").alias("z")).select("z.raw", "z.clean").distinct()


def named_rows(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data rows with their chain's clean lower-case names: adds ``header``
    and ``names``; header repeats are dropped.  Names that the rows already carry
    are taken as they are, unless other ``headers`` are given."""
    names = F.transform(clean_names(F.col("header")), F.lower)
    if headers is None and "names" in rows.columns:
        names = F.coalesce("names", names)
    named = _with_header(rows, headers).withColumn("names", names)
    return named.where(~is_header_repeat(F.col("cells"), F.col("header")))


def season_values(named: DataFrame, columns=SEASON_COLUMNS, int_columns=INT_COLUMNS,
                  tokens: tuple[str, ...] = NULL_TOKENS, strict: bool = True) -> list[Column]:
    """Columns of the season table from ``cells`` and ``names``: text with
    missing-value markers read as null, and integer columns cast (strictly,
    failing the job on a bad value, or leniently)."""
    out = []
    for name in columns:
        value = null_tokens(cell_by_name(F.col("cells"), F.col("names"), name), tokens)
        if name in int_columns:
            value = strict_int(value, name.upper()) if strict else F.when(is_plain_int(value), value.try_cast("bigint"))
        out.append(value.alias(name))
    return out


def invalid_cells(named: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Per chain and numeric column, cells that are null or not plain
    integers: ``chain_id, column, bad, samples``."""
    present = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            (F.array_position(F.col("names"), F.lit(c.lower())) > 0).alias("present"),
            null_tokens(cell_by_name(F.col("cells"), F.col("names"), c.lower())).alias("value"),
        )
        for c in columns
    ])
    cells = named.select("chain_id", F.explode(present).alias("c")).select("chain_id", "c.*")
    bad = cells.where(F.col("present") & (F.col("value").isNull() | ~is_plain_int(F.col("value"))))
    return bad.groupBy("chain_id", "column").agg(
        F.count("*").alias("bad"),
        F.array_sort(F.collect_set("value")).alias("samples"),
    )
