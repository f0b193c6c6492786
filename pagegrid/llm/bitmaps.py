"""Bit maps of hashes that go to every task.  They have one size however many hashes
they hold, and only spare later steps the rows that cannot match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 to this power is the number of bits: 16 MB.
MAP_BITS = 27


def hash_map(rows: DataFrame) -> np.ndarray:
    """A bit map of the column ``hash`` (long) of ``rows``."""
    bit = F.shiftrightunsigned("hash", 64 - MAP_BITS)
    parts = (rows.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit(32767)).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for part in parts.toLocalIterator():
        out[part.part * 4096:(part.part + 1) * 4096] = np.frombuffer(part.bits, np.uint8)
    return out


def marked(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which ``codes`` the bit map of ``hash_map`` holds, with some others."""
    at = codes >> np.uint64(64 - MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
