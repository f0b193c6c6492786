"""SimHash near-duplicates found through a Golay code.

A document's fingerprint has 64 bits; documents whose fingerprints differ in
at most three bits are linked.  A fingerprint is cut into four segments of 16
bits.  Three errors leave at least one segment untouched whose right
neighbour has at most one error, whatever their places.  A key is therefore
the untouched segment with the number of a Golay codeword near the neighbour.

The binary Golay code of length 23 is perfect: each word lies within three
bits of exactly one codeword, its nearest.  A word with one bit more wrong is
within four bits of that codeword, and a word has one or six codewords within
four bits.  So each fingerprint looks itself up under its nearest codeword and
is found under all codewords within four bits.  Candidates meet in a join on
the key and the join's condition checks the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegrid.llm.components import connected_components, spanning_links
from pagegrid.llm.rows import keep_chosen, text_digest
from pagegrid.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code of length 23.
GENERATOR = 0b110001110101
SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text.

    A-Z are lower-cased and the text is split at ASCII white space.  A bit is
    set if it is set in over half the XXH64 hashes of all runs of ``words``
    words; a shorter text is one run, and a text without words gives zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, digest, fingerprint`` for every row of ``docs``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("id"), text_digest(text).alias("digest"),
                       simhash(text).alias("fingerprint"))


def codeword_table() -> tuple[np.ndarray, np.ndarray]:
    """For every 16-bit segment: the number of its nearest Golay codeword, and
    the numbers of all codewords within four bits, filled up with -1."""
    numbers = np.arange(4096, dtype=np.uint32)
    codewords = np.zeros(4096, np.uint32)
    for bit in range(12):
        codewords ^= np.where(numbers >> bit & 1, np.uint32(GENERATOR << bit), np.uint32(0))
    nearest, near = np.zeros(65536, np.int16), np.full((65536, 6), -1, np.int16)
    for start in range(0, 65536, 1024):
        segments = np.arange(start, start + 1024, dtype=np.uint32)
        apart = np.bitwise_count(segments[:, None] ^ codewords)
        nearest[start:start + 1024] = apart.argmin(axis=1)
        row, number = np.nonzero(apart <= 4)
        place = np.arange(len(row)) - np.searchsorted(row, row)
        near[start + row, place] = number
    return nearest, near


def search_keys(groups: DataFrame) -> DataFrame:
    """``key, fingerprint, lead, looks`` for each row of ``groups``
    (``fingerprint, lead``): four rows that look for partners (``looks``) and
    4 to 24 that can be found."""
    nearest, near = codeword_table()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            leads = batch.column(1).to_numpy(zero_copy_only=False)
            segments = [prints >> (16 * i) & 0xFFFF for i in range(4)]
            for i in range(4):
                fixed = (segments[i] << 2 | i) << 12
                other = segments[(i + 1) % 4]
                row, place = np.nonzero(near[other] >= 0)
                for at, number, looks in (
                        (np.arange(len(prints)), nearest[other], True),
                        (row, near[other][row, place], False)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(fixed[at] | number.astype(np.int64)), pa.array(prints[at]),
                         pa.array(leads[at]), pa.array(np.full(len(at), looks))],
                        names=["key", "fingerprint", "lead", "looks"])

    return groups.select("fingerprint", "lead").mapInArrow(
        keys, "key long, fingerprint long, lead long, looks boolean")


def near_copies(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` (``id`` and ``fingerprint``, both long) with ``component``: the
    smallest id that can be reached over links of at most ``max_bits`` differing
    bits, up to three.

    Equal fingerprints are one node, so copies are never paired.  Rows without
    an id belong to the component of their fingerprint; it is null if no row of
    that fingerprint has an id.  An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find pairs with up to three differing bits")
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("lead")), "fingerprints")
    keys = materialize(search_keys(groups.where("lead is not null")), "fingerprint-keys")
    a, b = keys.where("looks").alias("a"), keys.where("not looks").alias("b")
    links = a.join(b, (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.fingerprint") != F.col("b.fingerprint"))
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
                   ).select(F.col("a.lead").alias("a"), F.col("b.lead").alias("b"))
    roots = connected_components(spanning_links(links))
    of_print = groups.join(roots, groups["lead"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "lead").alias("component"))
    return prints.join(of_print, "fingerprint")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the
    smallest id, and of those the one with the smallest digest.  Documents without
    an id come last."""
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")).alias("first")
    prints = materialize(fingerprints(docs, doc_id, text), "simhash")
    groups = materialize(prints.groupBy("fingerprint").agg(first), "fingerprint-groups")
    # Fingerprints stand for the ids here, since every document has one.
    linked = near_copies(groups.withColumn("id", F.col("fingerprint")))
    kept = linked.groupBy("component").agg(F.min("first").alias("first"))
    return keep_chosen(docs, kept.select("first.id", "first.digest"), prints, doc_id, text)
