"""64-bit codes of all words of many texts at once.

A word is a run of bytes without ASCII white space, with A-Z lower-cased.  Its code
is a polynomial in its bytes, taken from running sums over the whole batch, so no
Python code runs for a single word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd number, so that its powers have inverses among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
#: Texts are taken together up to this many bytes.
BYTES = 1 << 20


def scrambled(codes: np.ndarray) -> np.ndarray:
    """Every bit of a code spread over all bits of the result, one to one."""
    for by, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        codes = (codes ^ codes >> np.uint64(by)) * np.uint64(factor)
    return codes ^ codes >> np.uint64(33)


WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1]
#: Closes every text, and stands before its first word; no word has a line break.
END = scrambled(LETTERS[ord("\n"):ord("\n") + 1])[0]


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Coder:
    """Codes the words of texts; keeps the powers it needs between batches."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The codes of ``END``, a text's words and ``END``, text after text, and
        where each text begins.  A null text has no words."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if len(self.up) <= len(data):
            n = max(len(data) + 1, 2 * BYTES)
            self.up, self.down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)
        white = WHITE[data]
        edge = np.ones(len(data) + 1, bool)  # whether a word cannot go on from the byte before
        edge[1:-1] = white[:-1]
        edge[offsets] = True
        first = np.flatnonzero(~white & edge[:-1])
        edge[:-1] |= white
        last = np.flatnonzero(~white & edge[1:]) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * self.up[:len(data)], out=sums[1:])
        begins = np.searchsorted(first, offsets)
        starts = begins[:-1] + 2 * np.arange(len(texts))
        codes = np.full(len(first) + 2 * len(texts), END)
        text = np.repeat(np.arange(len(texts)), np.diff(begins))
        codes[np.arange(len(first)) + 2 * text + 1] = scrambled((sums[last] - sums[first]) * self.down[first])
        return codes, starts


def slices(texts: pa.Array) -> list[tuple[int, int]]:
    """``start, length`` of neighbouring texts that have about ``BYTES`` together, or
    more where a single text has more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 64)
    cuts = np.flatnonzero(np.diff(ends // BYTES, prepend=0))
    cuts = np.unique([0, *cuts, len(texts)])
    return [(int(a), int(b - a)) for a, b in zip(cuts[:-1], cuts[1:])]
