"""CSV lines for published files, and publishing them per team.

Files are built as lines (``team_slug, line_no, line``) with Spark
expressions, because each team's file has its own width and header; Spark's
CSV writer needs one schema for all.  Publishing writes each team's lines as
one file under ``<root>/team_slug=<key>/`` with dynamic partition overwrite:
a team present in the new data has its folder replaced, every other team's
folder is left as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.functions.text import csv_field, null_tokens, strip_ws
from pagegrid.operators.cleaning import (
    INT_COLUMNS,
    clean_names,
    is_header_repeat,
)


def raw_grid_lines(rows: DataFrame) -> DataFrame:
    """Raw grid file lines per team from chain rows (``team_slug, seq,
    cells``): line 1 is ``0,1,...,W-1`` (W the team's widest row), then every
    row in ``seq`` order, padded with empty fields to W."""
    width = rows.groupBy("team_slug").agg(F.max(F.size("cells")).alias("w"))
    idx = F.when(F.col("w") > 0, F.sequence(F.lit(0), F.col("w") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    first = width.select(
        "team_slug", F.lit(1).alias("line_no"),
        F.array_join(F.transform(idx, lambda i: i.cast("string")), ",").alias("line"),
    )
    body = rows.join(width, "team_slug").select(
        "team_slug",
        (F.col("seq") + 2).cast("int").alias("line_no"),
        F.array_join(F.transform(idx, lambda i: csv_field(F.get(F.col("cells"), i))), ",").alias("line"),
    )
    return first.unionByName(body)


def clean_file_lines(rows: DataFrame) -> DataFrame:
    """Clean file lines per team from chain rows: line 1 is the clean column
    names (upper-case, page order), then each season in that column order,
    most home runs first.  Integer columns are written in plain decimal,
    missing values as empty fields.  Rows carry their chain's ``header``."""
    named = rows.withColumn("names", clean_names(F.col("header"))).where(
        ~is_header_repeat(F.col("cells"), F.col("header")))
    ints = {c.upper() for c in INT_COLUMNS}

    def out_value(name, cell):
        value = null_tokens(cell)
        as_int = F.when(value.isNotNull(), strip_ws(value).try_cast("bigint").cast("string"))
        return F.when(name.isin(*ints), as_int).otherwise(value)

    values = F.transform(
        F.col("names"), lambda n, i: csv_field(out_value(n, F.get(F.col("cells"), i)))
    )
    hr_pos = F.array_position(F.col("names"), F.lit("HR")).cast("int")
    hr = strip_ws(F.get(F.col("cells"), hr_pos - 1)).try_cast("bigint")
    order = Window.partitionBy("team_slug").orderBy(hr.desc_nulls_last(), F.col("seq"))
    body = named.select(
        "team_slug",
        (F.row_number().over(order) + 1).cast("int").alias("line_no"),
        F.array_join(values, ",", "").alias("line"),
    )
    head = named.groupBy("team_slug").agg(F.first("names").alias("names")).select(
        "team_slug", F.lit(1).alias("line_no"), F.array_join(F.transform("names", csv_field), ",").alias("line")
    )
    return head.unionByName(body)


def publish_lines(lines: DataFrame, root: str) -> None:
    """Writes each team's lines, in ``line_no`` order, as one text file under
    ``root/team_slug=<key>/``, replacing only the teams present in ``lines``.

    A team's lines go to one task (one file per team); a team's table is
    bounded by a crawl's page limit, so the task stays bounded too."""
    (
        lines.repartition("team_slug")
        .sortWithinPartitions("team_slug", "line_no")
        .select("team_slug", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("team_slug")
        .text(root)
    )


def publish_table(df: DataFrame, root: str, key: str = "team_slug") -> None:
    """Writes a table as Parquet partitioned by ``key``, replacing only the
    partitions of keys present in ``df``."""
    (
        df.repartition(key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(root)
    )


def read_published(spark, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was published there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # none, or an empty folder
            raise
        return None


def read_published_lines(spark, root: str) -> DataFrame:
    """Reads published files back as ``team_slug, line_no, line``, in file
    order (each file is read whole, so line order is kept)."""
    df = spark.read.text(root, wholetext=True)
    text = F.regexp_replace("value", "\n$", "")
    exploded = df.select("team_slug", F.posexplode(F.split(text, "\n")).alias("i", "line"))
    return exploded.select("team_slug", (F.col("i") + 1).cast("int").alias("line_no"), "line")
