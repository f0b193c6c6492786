"""Spelling variants: words of a corpus that differ by one letter.

Two words that differ by one inserted, deleted or replaced letter have letter
counts whose squared distance is at most two.  For two blocks of words all these
distances come out of one matrix product, and only pairs within two are compared
letter by letter.

A block holds words with the same number of letters from each of ``LETTERS`` and
from the rest, so all its words are equally long.  One edit changes these numbers
by one in one place, or by one up and one down, so a block is compared with
itself and a fixed number of neighbours.  Large blocks are cut into tiles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegrid.session import materialize

#: Groups of letters that are about equally frequent.
LETTERS = ("ea", "to", "in", "shr")
#: Words in a tile, on average at most.
TILE = 2048
#: Different words that a task counts before it passes them on.
HELD = 500_000
#: Letters of candidate pairs that are compared at once.
COMPARED = 8_000_000

WORD = re.compile("[A-Za-zÀ-ÿ]+")


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: the words of all whole texts with at least ``min_letters``
    letters and ``min_count`` occurrences.

    A word is an unbroken run of the letters A-Z, a-z and U+00C0 to U+00FF; only
    A-Z are lower-cased.  Null and empty texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                low = (value.as_py() or "").encode().lower().decode()
                seen.update(word for word in WORD.findall(low) if len(word) >= min_letters)
                if len(seen) > HELD:
                    yield passed_on()
                    seen.clear()
        yield passed_on()

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def neighbours() -> list[list[int]]:
    """What an edit adds to the letter numbers of a block: nothing, one letter, or
    one letter for another.  Of two blocks only one leads to the other."""
    groups = range(len(LETTERS) + 1)
    one = [[int(g == i) for g in groups] for i in groups]
    return ([[0 for _ in groups]] + one
            + [[a - b for a, b in zip(one[i], one[j])] for i in groups for j in groups if i < j])


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of 32 groups of letters is in each word (row)."""
    rows = np.arange(len(letters))[:, None] * 32 + (letters & 31)
    # Single precision holds all sums of products of shorter words exactly.
    kind = np.float32 if letters.shape[1] < 2000 else np.float64
    return np.bincount(rows.ravel(), minlength=32 * len(letters)).reshape(-1, 32).astype(kind)


def close_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of ``a`` and ``b`` whose letter counts have a squared
    distance of at most two.  All of it is one product: 2ab - aa - bb."""
    a, b = letter_counts(a), letter_counts(b)
    ones = lambda x: np.ones((len(x), 1), x.dtype)
    squares = lambda x: (x * x).sum(axis=1, keepdims=True)
    return np.nonzero(np.hstack([2 * a, -squares(a), -ones(a)]) @ np.hstack([b, ones(b), squares(b)]).T >= -2)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` differ by one letter.  Rows of ``b`` are as long
    as those of ``a`` or one letter longer."""
    if a.shape == b.shape:
        return np.count_nonzero(a != b, axis=1) == 1
    ahead, behind = a != b[:, :-1], (a != b[:, 1:])[:, ::-1]
    equal = lambda differs: np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])
    return equal(ahead) + equal(behind) >= a.shape[1]


def near_pairs(a: list[str], b: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and ``b`` of all pairs of words that differ by one letter;
    if both are the ``same`` tile, each pair once."""
    letters = [np.frombuffer("".join(w).encode("latin-1"), np.uint8).reshape(len(w), -1) for w in (a, b)]
    i, j = close_pairs(*letters)
    if same:
        i, j = i[i < j], j[i < j]
    step = max(COMPARED // letters[1].shape[1], 1)
    near = [one_edit(letters[0][i[k:k + step]], letters[1][j[k:k + step]]) for k in range(0, len(i), step)]
    near = np.concatenate([np.zeros(0, bool), *near])
    return i[near], j[near]


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, near_n``: for each of the distinct words of ``counts`` (``word,
    n``) every other one that differs by one letter, with its count."""
    in_group = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTERS]
    rest = F.length("word") - sum(in_group[1:], in_group[0])
    words = counts.select("word", "n", F.array(*in_group, rest).alias("block"))
    tiles = words.groupBy("block").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = words.join(tiles, "block").withColumn("tile", F.pmod(F.xxhash64("word"), "tiles"))
    tiles = materialize(
        dealt.groupBy("block", "tile").agg(F.collect_list(F.struct("word", "n")).alias("w"))
        .select("block", "tile", F.array_join("w.word", " ").alias("words"), F.col("w.n").alias("n")), "word-tiles")

    steps = F.explode(F.array(*[F.array(*map(F.lit, step)) for step in neighbours()]))
    a = tiles.select("*", steps.alias("step")).select(
        F.zip_with("block", "step", lambda x, y: x + y).alias("to"), (F.array_max("step") == 0).alias("own"), "tile", "words", "n")
    a, b = a.alias("a"), tiles.alias("b")
    pairs = a.join(b, (F.col("a.to") == F.col("b.block")) & (~F.col("a.own") | (F.col("a.tile") <= F.col("b.tile"))))
    pairs = pairs.select("a.words", "a.n", F.col("b.words").alias("words_b"), F.col("b.n").alias("n_b"),
                         (F.col("a.own") & (F.col("a.tile") == F.col("b.tile"))).alias("same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, n_a, b, n_b, same = (batch.column(c)[row] for c in range(5))
                a, b = a.as_py().split(" "), b.as_py().split(" ")
                i, j = (pa.array(x) for x in near_pairs(a, b, same.as_py()))
                if len(i):
                    a, b = (pa.array(x, pa.string()) for x in (a, b))
                    for word, at, near, to, n in ((a, i, b, j, n_b), (b, j, a, i, n_a)):
                        yield pa.RecordBatch.from_arrays(
                            [word.take(at), near.take(to), n.values.take(to)], names=["word", "near", "near_n"])

    return pairs.mapInArrow(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the form reached by following forms to the
    end.  Each round doubles the steps taken."""
    found = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not found.where("moved").isEmpty():
        on = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = materialize(found.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return found.drop("moved")


def spelling_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of ``counts`` (``word,
    n``, each word once, none null).

    ``n_near`` other words differ by one letter.  Of these the most frequent one,
    of several the first by code points, is the word's ``form`` if it is at least
    ``times`` (over 1) as frequent as the word.  ``root`` is the end of the chain
    of forms, the word itself if it has none.  No words give no rows.
    """
    counts = materialize(counts.select("word", "n"), "word-counts")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    is_form = -F.col("best.minus_n") >= times * F.col("n")
    words = materialize(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    roots = last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
