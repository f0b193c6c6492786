"""Published CSV files, held as one row per physical line
(``path, line_no, line``), read back into records and tables.

A record may span lines when a quoted field holds a line break.  Only a quote
at the start of a field opens a quoted one.  So each line tells whether it
leaves a quoted field open, once for a start outside and once for a start
inside one, and a window over the file's lines (a file is one team's table,
bounded by the page limit of a crawl) follows these answers from line to line.
The lines of a record are then glued with a grouped aggregate and split into
fields with a regular expression, all in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.functions.text import CSV_NULL_TOKENS

RAW_SUFFIX = "stats_all-time-by-season.csv"
CLEAN_SUFFIX = "stats_clean.csv"

# One CSV field after a comma: a quoted field (doubled quotes inside) or a run
# of non-commas.  Possessive quantifiers keep long fields from backtracking.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# A line whose last field is quoted and not closed.
_OPENS = r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'
# From the start of a line inside a quoted field up to the end of that field.
_CLOSES = r'\A(?:[^"]++|"")*+"[^,]*+,?'


def unquote(field: Column) -> Column:
    """Strips the surrounding quotes of a quoted field and undoubles quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """ARRAY<STRING> of a record's fields."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), unquote)


def csv_records(lines: DataFrame) -> DataFrame:
    """``path, rec_no, line_no, fields``: one row per CSV record of each file,
    numbered from 1; ``line_no`` is the record's first line."""
    clean = lines.dropDuplicates(["path", "line_no"]).select(
        "path", "line_no", F.regexp_replace("line", "\r$", "").alias("line")
    )
    w_file = Window.partitionBy("path").orderBy("line_no")
    so_far = w_file.rowsBetween(Window.unboundedPreceding, 0)
    # Whether a quoted field is open after the line, by whether one was before.
    from_outside = F.col("line").rlike(_OPENS)
    from_inside = ~F.col("line").rlike(_CLOSES) | F.regexp_replace("line", _CLOSES, "").rlike(_OPENS)
    staged = clean.withColumn("outside", from_outside).withColumn("inside", from_inside)
    # A line with one answer settles the state; later lines keep or turn it.
    staged = staged.withColumn("turns", F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(so_far))
    settled = F.when(F.col("outside") == F.col("inside"), F.struct("outside", "turns"))
    staged = staged.withColumn("settled", F.last(settled, ignorenulls=True).over(so_far))
    odd = (F.col("turns") - F.coalesce("settled.turns", F.lit(0))) % 2 == 1
    staged = staged.withColumn("ends", (F.coalesce("settled.outside", F.lit(False)) == odd).cast("int"))
    # Record number: record ends strictly before this line, plus one.
    staged = staged.withColumn(
        "rec_no",
        F.coalesce(F.sum("ends").over(w_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1,
    )
    records = staged.groupBy("path", "rec_no").agg(
        F.min("line_no").alias("line_no"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]),
            "\n",
        ).alias("text"),
    )
    return records.select(
        "path", F.col("rec_no").cast("int").alias("rec_no"), "line_no",
        split_fields(F.col("text")).alias("fields"),
    )


def path_parts(path: Column) -> tuple[Column, Column]:
    """(run, team) of ``landing/RUN/TEAM/file``: the second and third parts."""
    parts = F.split(path, "/")
    return F.get(parts, 1), F.get(parts, 2)


def _pad(fields: Column, width: Column) -> Column:
    """Fields padded with nulls to ``width``."""
    missing = F.greatest(width - F.size(fields), F.lit(0))
    pad = F.array_repeat(F.lit(None).cast("string"), missing)
    return F.concat(fields, pad)


def scan_csv_skip_rows(lines: DataFrame, skip: int = 1,
                       tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> DataFrame:
    """Raw grid files read after skipping ``skip`` leading records; the next
    record is the header.  ``path, row_no, header, fields``: one row per later
    record, repeated header records included, fields padded with nulls to
    the header's width and missing-value markers read as null."""
    recs = csv_records(lines.where(F.col("path").endswith(RAW_SUFFIX)))
    header = recs.where(F.col("rec_no") == skip + 1).select("path", F.col("fields").alias("header"))
    body = recs.where(F.col("rec_no") > skip + 1).join(header, "path")
    nulled = F.transform(_pad(F.col("fields"), F.size("header")),
                         lambda x: F.when(~x.isin(*tokens), x))
    return body.select(
        "path",
        (F.col("rec_no") - skip - 1).cast("int").alias("row_no"),
        "header",
        nulled.alias("fields"),
    )


CLEAN_COLUMNS = ("player", "year", "g", "ab", "r", "h", "2b", "hr", "rbi", "avg")


def records_by_name(lines: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """Files read with their own headers: ``path, line_no`` plus ``columns``, all
    text.  Values bind to columns by header name (case-insensitive), never by
    position; a column a file lacks is null; empty fields stay empty strings."""
    recs = csv_records(lines)
    header = recs.where(F.col("rec_no") == 1).select(
        "path", F.transform("fields", F.lower).alias("names")
    )
    body = recs.where(F.col("rec_no") > 1).join(header, "path")
    values = [
        F.get(F.col("fields"), F.array_position("names", F.lit(c)).cast("int") - 1).alias(c)
        for c in columns
    ]
    return body.select("path", "line_no", *values)


def scan_csv_by_key(lines: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """Clean files as one table: ``run, team_slug, path, line_no`` plus
    ``columns``, read as in ``records_by_name``."""
    table = records_by_name(lines.where(F.col("path").endswith("/" + CLEAN_SUFFIX)), columns)
    run, team = path_parts(F.col("path"))
    return table.select(run.alias("run"), team.alias("team_slug"), "path", "line_no", *columns)


def file_lines(files: DataFrame, path: str, content: str) -> DataFrame:
    """``path, line_no, line`` of whole files held in one column.  The line end
    that closes a file begins no further line."""
    text = F.regexp_replace(content, "\\r?\\n\\z", "")
    return files.select(F.col(path).alias("path"), F.posexplode(F.split(text, "\n")).alias("i", "line")).select(
        "path", (F.col("i") + 1).alias("line_no"), "line")


def latest_clean_lines(lines: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The lines of each team's clean file from its greatest run (as text),
    limited to ``keys`` (a ``key`` column) when given.  Files are chosen by
    path, so older ones are never parsed and a file with only a header counts."""
    clean = lines.where(F.col("path").endswith("/" + CLEAN_SUFFIX))
    run, team = path_parts(F.col("path"))
    latest = clean.groupBy(team.alias("team_slug")).agg(F.max(F.struct(run.alias("run"), "path"))["path"].alias("path"))
    if keys is not None:
        latest = latest.join(keys.select(F.col("key").alias("team_slug")), "team_slug", "left_semi")
    return clean.join(latest, "path", "left_semi")
