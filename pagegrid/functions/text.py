"""Scalar column functions for scraped text.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: \s with the Unicode
# flag, plus the information separators U+001C..U+001F.  Spark's trim() only
# removes spaces, so tabs, line ends and no-break spaces need this pattern.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"

# Cell texts read as missing values in scraped tables (the pandas defaults,
# exact and case-sensitive).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Field values read as missing when a published CSV file is read back.
CSV_NULL_TOKENS = (
    "", "NA", "N/A", "NULL", "NaN", "null", "nan", "n/a", "None", "<NA>", "#N/A",
)

# Optional sign and digits, with surrounding white space allowed.
_PLAIN_INT = rf"(?U)^{_WS}*[+-]?[0-9]+{_WS}*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Removes leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def null_tokens(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the text is exactly one of ``tokens``; otherwise unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def is_plain_int(c: str | Column) -> Column:
    """True for an optional sign and digits (after trimming white space)."""
    return col_of(c).rlike(_PLAIN_INT)


def lenient_int(c: str | Column, type_: str = "int") -> Column:
    """Integer of a plain-integer text; null for anything else, including
    values out of range, ``12.0``, ``1e2`` and ``1_000``."""
    c = col_of(c)
    return F.when(is_plain_int(c), strip_ws(c).try_cast(type_))


def strict_int(c: str | Column, name: str, type_: str = "bigint") -> Column:
    """Integer of a plain-integer text; any other value, null included,
    fails the job with an error naming the column and the value."""
    c = col_of(c)
    value = lenient_int(c, type_)
    message = F.concat(
        F.lit(f"column {name}: not an integer: "),
        F.coalesce(F.concat(F.lit("'"), c, F.lit("'")), F.lit("null")),
    )
    return F.coalesce(value, F.raise_error(message).cast(type_))


def csv_field(c: str | Column) -> Column:
    """Quotes a CSV field when it holds a comma, quote, CR or LF, doubling
    inner quotes; null becomes an empty field."""
    c = col_of(c)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[,"\\r\\n]'), quoted).otherwise(c)
