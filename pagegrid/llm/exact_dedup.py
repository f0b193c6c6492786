"""Exact dedup with a split between frequent and ordinary texts.

Texts are compared by SHA-256 digest; only ids and digests are moved.  A
Misra-Gries summary per partition finds the digests that may hold a large
share of all rows.  Those few are counted exactly and their winners are
broadcast, so their rows are settled where they are and never meet in one
task.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegrid.llm.rows import keep_chosen, text_digest
from pagegrid.session import materialize

#: Counters of one Misra-Gries summary, and the most values it can report.
COUNTERS = 1024


def frequent_values(df: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """The values of a binary ``column`` that may fill more than
    ``1 / counters`` of the rows: ``value``, at most ``counters`` rows.

    Every value with over ``2 / counters`` of the rows is among them.  Each
    partition keeps ``counters`` counts and lowers all of them when a new value
    finds no room, so a count is too low by at most ``rows / counters``; the
    sums of the partitions' counts keep that bound.  ``df`` is read twice.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, int] = {}
        for batch in batches:
            for pair in pc.value_counts(batch.column(0)).to_pylist():
                kept[pair["values"]] = kept.get(pair["values"], 0) + pair["counts"]
            if len(kept) > counters:
                floor = sorted(kept.values(), reverse=True)[counters]
                kept = {v: n - floor for v, n in kept.items() if n > floor}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(kept), pa.binary()), pa.array(list(kept.values()), pa.int64())],
            names=["value", "n"])

    total = df.count()
    return (
        df.select(column).where(F.col(column).isNotNull())
        .mapInArrow(summarize, "value binary, n long")
        .groupBy("value").agg(F.sum("n").alias("n"))
        .where(F.col("n") > total / counters)
        .select("value")
    )


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, digest``.

    Of equal texts the row with the largest id is kept.  Null text counts as
    empty text.  A null id is smaller than any other.  Rows that repeat both id
    and text are separate members of their group, and one of them is kept.  An
    empty table gives an empty result; other columns play no part.
    """
    rows = materialize(
        docs.select(F.col(doc_id).alias("id"), text_digest(text).alias("digest"),
                    F.monotonically_increasing_id().alias("row")),
        "text-digests")
    frequent = materialize(frequent_values(rows, "digest"), "frequent-digests").toDF("digest")
    last = F.max(F.struct("id", "row"))

    winners = (rows.join(F.broadcast(frequent), "digest").groupBy("digest")
               .agg(last.alias("last"), F.count("*").alias("group_size")))
    hot = rows.join(F.broadcast(winners), "digest")
    same_text = Window.partitionBy("digest")
    cold = (rows.join(F.broadcast(frequent), "digest", "left_anti")
            .withColumn("last", last.over(same_text))
            .withColumn("group_size", F.count("*").over(same_text)))
    return hot.unionByName(cold).select(
        "id", F.col("last.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, chosen as in ``exact_copies``."""
    copies = materialize(exact_copies(docs, doc_id, text).select("id", "digest", "kept"), "exact-copies")
    return keep_chosen(docs, copies.where("kept"), copies, doc_id, text)
