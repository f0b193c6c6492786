"""Row helpers shared by the operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegrid.llm.bitmaps import hash_map, marked
from pagegrid.session import materialize


def id_remainder(doc_id: str, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``: a stable way to
    hold documents out.  A null id counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(modulus))


def text_digest(text: str) -> Column:
    """SHA-256 of a text in UTF-8 as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def keep_chosen(docs: DataFrame, chosen: DataFrame, every: DataFrame, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``chosen``, one for each pair of document id and text
    digest (``id, digest``), with the columns of ``docs``.  ``every`` names all rows.

    Null ids match null ids, and columns may have any names.  Only rows that may have to
    go are moved with their texts: a bit map of these pairs leaves all others in place.
    """
    pair = lambda df: F.col("id").eqNullSafe(df["other_id"]) & (F.col("digest") == df["other_digest"])
    wanted = chosen.select(F.col("id").alias("other_id"), F.col("digest").alias("other_digest"), F.lit(True).alias("kept")).distinct()
    counted = every.groupBy("id", "digest").agg(F.count("*").alias("n"))
    doubtful = materialize(
        counted.join(wanted, pair(wanted), "left").where("kept is null or n > 1").select(
            F.col("id").alias("other_id"), F.col("digest").alias("other_digest"), F.coalesce("kept", F.lit(False)).alias("kept")),
        "doubtful-rows")
    bits = docs.sparkSession.sparkContext.broadcast(
        hash_map(doubtful.select(F.xxhash64("other_id", "other_digest").alias("hash"))))

    @F.pandas_udf("boolean")
    def may_go(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(bits.value, hashes.to_numpy().view(np.uint64)))

    # The row is one value here, so its columns cannot clash with the others.
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), text_digest(text).alias("digest"))
    marks = may_go(F.xxhash64("id", "digest"))
    found = rows.where(marks).join(doubtful, pair(doubtful), "left").where("kept is null or kept")
    # Of rows that repeat both id and text one stays; rows without doubt each have their own number.
    found = found.withColumn("number", F.when(F.col("kept").isNull(), F.monotonically_increasing_id()))
    return rows.where(~marks).select("row.*").unionByName(
        found.dropDuplicates(["id", "digest", "number"]).select("row.*"))
