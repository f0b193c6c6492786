"""Words that repeat periodically, such as a phrase said over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds its period at least ``REPEATS`` times and has at
least ``LEAST_WORDS`` words, and that no neighbouring word extends.

Each word of a run occurs ``REPEATS`` times in it, so a word that occurs less
often in a stretch of text is in none of its runs and splits it.  The parts are
split again, by their own counts, until nothing changes.  Ordinary prose falls
apart in one or two rounds; what is left is compared with itself at each lag.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
LEAST_WORDS = 6
#: Words of several texts that are split together, unless one text has more.
WORDS_AT_ONCE = 500_000

RUNS = "array<struct<start: long, length: long, period: long>>"


def frequent_parts(words: np.ndarray, part: np.ndarray) -> Iterator[np.ndarray]:
    """The places of each stretch of ``words`` in which every word occurs
    ``REPEATS`` times.  ``part`` numbers the text of each word, in rising order."""
    places = np.arange(len(words))
    while len(places):
        _, which, counts = np.unique(
            part.astype(np.int64) * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        often = counts[which] >= REPEATS
        # Parts without a rare word are done.
        split = np.zeros(part[-1] + 1, bool)
        split[part[~often]] = True
        done = ~split[part]
        if done.any():
            whole = places[done]
            yield from np.split(whole, np.flatnonzero(np.diff(part[done])) + 1)
        left = often & ~done
        places, part = places[left], part[left]
        if len(places):
            begins = np.ones(len(places), bool)
            begins[1:] = (np.diff(places) > 1) | (np.diff(part) > 0)
            part = np.cumsum(begins) - 1
            long = np.bincount(part)[part] >= LEAST_WORDS
            places, part = places[long], part[long]


def first_mismatch(a: np.ndarray, b: np.ndarray) -> int:
    """The first place where ``a`` and the equally long ``b`` differ, or their length."""
    at, step = 0, 64
    while at < len(a):
        differs = a[at:at + step] != b[at:at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return len(a)


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as ``start, length, period``.

    A run with period ``q`` has equal words at ``REPEATS`` neighbouring multiples
    of ``q``, so only every ``q``-th word is compared at lag ``q`` before a place is
    looked at in full.  Places two periods inside a run with a smaller period are
    passed over: any longer period there is a multiple of it.
    """
    found = []
    covered = np.zeros(len(words), np.int64)  # the furthest end of the runs at each word
    for q in range(1, len(words) // REPEATS + 1):
        sample = words[::q]
        same = sample[1:] == sample[:-1]
        steps = len(same) - REPEATS + 2
        hits = same[:max(steps, 0)].copy()
        for k in range(1, REPEATS - 1):
            hits &= same[k:k + steps]
        places = np.flatnonzero(hits) * q
        places = places[covered[places] < places + 2 * q]
        while len(places):
            at = int(places[0])
            end = at + first_mismatch(words[at:-q], words[at + q:]) + q
            if end > at + (REPEATS - 1) * q:
                start = at - first_mismatch(words[:at][::-1], words[q:at + q][::-1])
                if end - start >= max(LEAST_WORDS, REPEATS * q) and covered[start] < end:
                    found.append((start, end - start, q))
                    covered[start:end] = np.maximum(covered[start:end], end)
            places = places[places > end - q]
    return found


def text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start, then period."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = [len(t) for t in texts]
    begins = np.cumsum([0, *sizes])
    words = np.fromiter((numbers[w] for t in texts for w in t), np.int64, begins[-1])
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for places in frequent_parts(words, owner):
        text = owner[places[0]]
        first = int(places[0] - begins[text])
        runs[text] += [(first + start, length, q) for start, length, q in lag_scan(words[places])]
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text with the first period of each run and the words outside of runs,
    joined by one space."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, runs, collapsed`` for every row of ``docs``: the runs of its whole text
    by start, then period (words are counted from 0), and the text without what
    the runs repeat.

    Words are split at ASCII white space and compared exactly.  A null or empty
    text has no runs and collapses to the empty text.  Repeated rows and rows
    without an id each give a row; an empty table gives an empty result; other
    columns play no part.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, size = 0, [], 0
            for row, value in enumerate(batch.column(1), 1):
                texts.append((value.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or row == batch.num_rows:
                    runs = text_runs(texts)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(texts)),
                         pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                                  pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                         pa.array(map(without_repeats, texts, runs), pa.string())],
                        names=["id", "runs", "collapsed"])
                    start, texts, size = row, [], 0

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        search, f"id {kind}, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in one line each: ``id, n_runs``, the longest run (the first
    of several, then the one with the smallest period) with its exponent in
    thousandths, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("minus_length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("id", "runs", "collapsed", longest.alias("r")).select(
        "id", F.size("runs").cast("long").alias("n_runs"), "r.start", (-F.col("r.minus_length")).alias("length"), "r.period",
        F.floor(-1000 * F.col("r.minus_length") / F.col("r.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
