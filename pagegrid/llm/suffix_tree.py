"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context: the last one to ``MAX_CONTEXT`` words.  A
context stays in the tree if its next-word distribution differs enough from the
one of the context without its first word to pay for its parameters.  Each word
of a text is scored in the longest context that the tree holds; words that a
context does not list share what it leaves over, in the proportions of the next
shorter context.  Without any context a word has its smoothed share of all words.

Every run of words that occurs ``LEAST`` times can be a context or be listed,
however large the corpus is.  Runs are known by 64-bit codes and stay in tables.

A text's log probability is a sum over the runs in it: a run's weight is what it
adds where its last word is listed, and what it leaves over as a context.  So
texts are scored by a join of their runs with the weights.  The ``HEAD`` most
frequent weights go to every task, which spares their many rows the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegrid.llm.bitmaps import MAP_BITS, hash_map, marked
from pagegrid.llm.word_codes import Coder, slices
from pagegrid.session import delete_table, materialize

MAX_CONTEXT = 3
#: Occurrences that a run needs to be a context or listed; one never suffices.
LEAST = 2
#: Weight, in words, of the shorter context's distribution in a longer one.
SMOOTHING = 4.0
#: Weights that go to every task.
HEAD = 500_000
#: Runs that a task sums up before it passes them on, and that one group of codes has.
HELD, GROUP = 2_000_000, 500_000
#: Steps in which the texts' rare runs are joined with their weights.
PASSES = 6
#: What a run adds to a text: known words, and parts of its two scores.
WEIGHTS = ("known", "base", "more")
#: Frees the files of a write's shuffles when it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a written table.  Its shuffles leave no files behind, so that the
    disk holds those of one step only."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return materialize(df, label)
    finally:
        conf.unset(FREE_SHUFFLES) if before is None else conf.set(FREE_SHUFFLES, before)


def run_code(context: Column, suffix: Column, length: int) -> Column:
    """The code of a run of ``length`` words from those of the run without its
    last and without its first word."""
    by = 13 * (length - 1)
    return F.shiftleft(context, by).bitwiseOR(F.shiftrightunsigned(context, 64 - by)).bitwiseXOR(suffix)


def longer(context: np.ndarray, suffix: np.ndarray, length: int) -> np.ndarray:
    """``run_code`` for arrays."""
    by = 13 * (length - 1)
    return (context << np.uint64(by) | context >> np.uint64(64 - by)) ^ suffix


def text_runs(texts: pa.Array, coder: Coder, longest: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For the lengths 1 to ``longest``, the code of the run that ends at each
    word; each word's place in its text, the opening ``END`` having 0; and where
    texts begin.  A run is inside its text if the place is at least its length
    less one."""
    codes, starts = coder(texts)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    runs = [codes]
    for length in range(2, longest + 1):
        runs.append(longer(np.roll(runs[-1], 1), runs[-1], length))
    return runs, place, starts


def word_counts(texts: DataFrame) -> DataFrame:
    """``code, n``: the words and ends of all rows of ``texts`` (one text column)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, held, size = Coder(), [], 0

        def summed() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], names=["code", "n"])

        for batch in batches:
            for start, rows in slices(batch.column(0)):
                (codes,), place, _ = text_runs(batch.column(0).slice(start, rows), coder, 1)
                held.append(codes[place > 0])
                size += len(codes)
                if size > HELD:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    return texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def summed_runs(context: np.ndarray, suffix: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``run, context, suffix, n`` of the distinct runs, in order of their codes."""
    run = longer(context, suffix, length)
    order = np.argsort(run)
    run = run[order]
    first = np.flatnonzero(np.diff(run, prepend=~run[:1]))
    at = order[first]
    return run[first], context[at], suffix[at], np.add.reduceat(n[order], first) if len(first) else n


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between neighbouring ``cuts``."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(values: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """All that ``packed`` put into the rows of ``values``, one after the other."""
    return np.frombuffer(b"".join(values.to_pylist()), kind)


def in_ranges(codes: np.ndarray, shift: np.uint64, **columns: np.ndarray) -> pa.RecordBatch:
    """``columns`` packed into one row for each range of the sorted ``codes``, with its
    number as ``part``: what is left of a code without its last ``shift`` bits."""
    part = (codes >> shift).view(np.int64)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]]), *[packed(x, cuts) for x in columns.values()]], names=["part", *columns])


def run_counts(texts: DataFrame, length: int, shorter: DataFrame, total: int) -> DataFrame:
    """``context, suffix, n``: the runs of ``length`` words that occur ``LEAST`` times
    in all rows of ``texts`` (one text column), by the codes of the run without its
    last and without its first word.

    A run cannot occur more often than its parts, so only runs whose parts may be in
    ``shorter`` (``code``) are counted.  Most runs occur once, so they cross the
    shuffle packed, one row for a range of codes.  The ranges follow ``total``, the
    words of all texts; a task sums up its equal runs first, so none is crowded.
    """
    bits = texts.sparkSession.sparkContext.broadcast(hash_map(shorter.select(F.col("code").alias("hash"))))
    shift = np.uint64(63 - (total // GROUP).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, held, size = Coder(), [], 0

        def passed_on() -> pa.RecordBatch:
            context, suffix = (np.concatenate(x) for x in zip(*held))
            run, context, suffix, n = summed_runs(context, suffix, np.ones(len(context), np.int64), length)
            return in_ranges(run, shift, context=context, suffix=suffix, n=n)

        for batch in batches:
            for start, rows in slices(batch.column(0)):
                runs, place, _ = text_runs(batch.column(0).slice(start, rows), coder, length - 1)
                known = marked(bits.value, runs[-1])
                if length == 2:
                    known |= place == 0
                at = np.flatnonzero(known[1:] & known[:-1] & (place[1:] >= length - 1)) + 1
                held.append((runs[-1][at - 1], runs[-1][at]))
                size += len(at)
                if size > HELD:
                    yield passed_on()
                    held, size = [], 0
        if size:
            yield passed_on()

    def add_up(part: pa.Table) -> pa.Table:
        context, suffix = unpacked(part["context"], np.uint64), unpacked(part["suffix"], np.uint64)
        n = unpacked(part["n"], np.int64)
        _, context, suffix, n = summed_runs(context, suffix, n, length)
        often = n >= LEAST
        return pa.table({"context": context[often].view(np.int64), "suffix": suffix[often].view(np.int64), "n": n[often]})

    return (texts.mapInArrow(count, "part long, context binary, suffix binary, n binary")
            .groupBy("part").applyInArrow(add_up, "context long, suffix long, n long"))


@dataclass
class SuffixTree:
    total: int          # training words, ends included
    distinct: int
    #: ``code, n, known, base, more``: a run's count, whether it is a single word, what
    #: that adds to the log10 share of a word never seen, and what contexts add.
    weights: DataFrame

    def share(self, count):
        """A word's smoothed share; a word never seen has the count 0."""
        return (count + 0.5) / (self.total + 0.5 * (self.distinct + 1))


def fit(texts: DataFrame) -> SuffixTree:
    """A tree over all rows of ``texts`` (one text column).  Without any texts
    every word is new."""
    single = write(word_counts(texts), "word-counts")
    size = single.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    tree = SuffixTree(size.total or 0, size.distinct, single)
    # What the runs of the length before add as words and where they are listed.
    added = single.select("code", "n", F.lit(1).alias("known"), F.log10(2 * F.col("n") + 1).alias("base"),
                          F.lit(None).cast("double").alias("more"))
    # Those that occur often enough, with the probability of their last word.
    level = single.where(F.col("n") >= LEAST).select("code", "n", tree.share(F.col("n")).alias("p"))
    spent, weights = single, []
    for length in range(2, MAX_CONTEXT + 2):
        runs = write(run_counts(texts, length, level, tree.total).join(
            level.select(F.col("code").alias("suffix"), F.col("p").alias("low")), "suffix"), "word-runs")
        # What a context lists is (n + SMOOTHING * low) / (context_n + SMOOTHING) for each
        # word.  Its count comes in after the sums, when there is one row for a context.
        above = F.col("n") + SMOOTHING * F.col("low")
        sums = runs.groupBy("context").agg(
            F.count("*").alias("size"), F.sum("n").alias("counted"), F.sum("low").alias("low"), F.sum(above).alias("above"),
            F.sum(F.col("n") * F.log2(above / F.col("low"))).alias("gain")).join(
            level.select(F.col("code").alias("context"), F.col("n").alias("context_n")), "context")
        below = F.col("context_n") + SMOOTHING
        left = F.greatest(1 - F.col("above") / below, F.lit(1e-9)) / F.greatest(1 - F.col("low"), F.lit(1e-9))
        gain = F.col("gain") - F.col("counted") * F.log2(below) + (F.col("context_n") - F.col("counted")) * F.log2(left)
        pays = gain > 0.5 * F.log2(F.col("context_n") + 1) * (F.col("size") + 1)
        states = write(sums.where(pays).select("context", "context_n", F.log10(left).alias("leftover")), "contexts")
        listed = above / below
        level = write(runs.join(states, "context", "left").select(
            run_code(F.col("context"), F.col("suffix"), length).alias("code"), "n",
            F.coalesce(listed, "low").alias("p"),
            (F.log10(listed / F.col("low")) - F.col("leftover")).alias("more")), "listed-runs")
        delete_table(runs)
        # Every context is a run of the length before, which now has all that it adds.
        weights.append(write(added.join(states.withColumnRenamed("context", "code"), "code", "left").where(
            "known = 1 or more is not null or leftover is not null").select(
            "code", "n", "known", "base", (F.coalesce("more", F.lit(0.0)) + F.coalesce("leftover", F.lit(0.0))).alias("more")),
            "run-weights"))
        delete_table(states)
        delete_table(spent)
        spent = level
        added = level.select("code", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "more")
    weights.append(write(added.where("more is not null"), "run-weights"))
    delete_table(spent)
    tree.weights = reduce(DataFrame.unionByName, weights)
    return tree


def most_frequent(weights: DataFrame, head: int) -> int:
    """The count from which on at most ``head`` rows of ``weights`` remain."""
    power = F.floor(4 * F.log2(F.col("n") + 1)).cast("int")
    least, rows = None, 0
    for row in weights.groupBy(power.alias("power")).agg(
            F.count("*").alias("rows"), F.min("n").alias("least"), F.max("n").alias("most")).orderBy(F.desc("power")).collect():
        rows += row.rows
        if rows > head:
            return row.most + 1
        least = row.least
    return least or 0


def rare_sums(texts: DataFrame, weights: DataFrame, most: int) -> DataFrame:
    """``row`` and the sums of ``weights`` (``code`` and ``WEIGHTS``) over the packed
    codes in ``runs`` of each row of ``texts``, in one row or more for each ``row``.

    Both sides cross the shuffle packed, one row for a range of codes.  The ranges
    follow ``most``, the codes of the larger side.
    """
    shift = np.uint64(63 - (most // HELD).bit_length())
    nothing = pa.table({"row": pa.array([], pa.int64()), **{c: pa.array([], pa.float64()) for c in WEIGHTS}})

    def text_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = unpacked(batch["runs"], np.uint64)
            row = np.repeat(batch["row"].to_numpy(), pc.binary_length(batch["runs"]).to_numpy() // codes.itemsize)
            order = np.argsort(codes)
            yield in_ranges(codes[order], shift, code=codes[order], row=row[order])

    def weight_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy().view(np.uint64)
            order = np.argsort(codes)
            yield in_ranges(codes[order], shift, code=codes[order],
                            **{c: batch[c].to_numpy().astype(np.float64)[order] for c in WEIGHTS})

    def add_up(runs: pa.Table, weights: pa.Table) -> pa.Table:
        if not (runs.num_rows and weights.num_rows):  # such a side may have no columns
            return nothing
        codes, run = unpacked(weights["code"], np.uint64), unpacked(runs["code"], np.uint64)
        order = np.argsort(codes)
        codes = codes[order]
        at = np.searchsorted(codes, run)
        at[at == len(codes)] = 0
        found = codes[at] == run
        if not found.any():
            return nothing
        row, owner = np.unique(unpacked(runs["row"], np.int64)[found], return_inverse=True)
        at = order[at[found]]
        return pa.table({"row": row, **{
            c: np.bincount(owner, unpacked(weights[c], np.float64)[at], len(row)) for c in WEIGHTS}})

    return (texts.mapInArrow(text_ranges, "part long, code binary, row binary").groupBy("part").cogroup(
        weights.mapInArrow(weight_ranges, "part long, code binary, " + ", ".join(f"{c} binary" for c in WEIGHTS)).groupBy("part"))
        .applyInArrow(add_up, "row long, " + ", ".join(f"{c} double" for c in WEIGHTS)))


def score_texts(docs: DataFrame, tree: SuffixTree, doc_id: str = "doc_id", text: str = "text",
                head: int = HEAD) -> DataFrame:
    """``id, n_tokens, n_known, base_score, score`` for every row of ``docs``: the
    words and ends of its whole text, how many the training texts hold, and the
    log10 probability of the text by word shares alone and by the tree.

    A null text counts as empty: its end alone is scored.
    """
    spark = docs.sparkSession
    # Two maps, by different bits of the codes: few runs without a weight are in both.
    # Each leaves the driver before the next is made.
    first_map, second_map = (
        spark.sparkContext.broadcast(hash_map(tree.weights.select(F.shiftleft("code", by).alias("hash"))))
        for by in (0, MAP_BITS))
    least = most_frequent(tree.weights, head)
    rare = tree.weights.where(F.col("n") < least)
    frequent = tree.weights.where(F.col("n") >= least).drop("n").toArrow()
    codes = frequent["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    shared = spark.sparkContext.broadcast((
        codes[order], [frequent[c].to_numpy().astype(np.float64)[order] for c in WEIGHTS]))
    del frequent, codes, order
    unseen = float(np.log10(tree.share(0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (sorted_codes, weights), coder = shared.value, Coder()
        bits, more_bits = first_map.value, second_map.value
        for batch in batches:
            for start, size in slices(batch.column(2)):
                rows = batch.slice(start, size)
                runs, place, starts = text_runs(rows.column(2), coder, MAX_CONTEXT + 1)
                sums, others, owners = [np.zeros(len(starts)) for _ in weights], [], []
                owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(place)))
                for length, run in enumerate(runs, 1):
                    inside = np.flatnonzero((place >= max(length - 1, 1)) & marked(bits, run))
                    inside = inside[marked(more_bits, run[inside] << np.uint64(MAP_BITS))]
                    run, of = run[inside], owner[inside]
                    at = np.searchsorted(sorted_codes, run)
                    at[at == len(sorted_codes)] = 0
                    found = sorted_codes[at] == run if len(sorted_codes) else np.zeros(len(run), bool)
                    for total, weight in zip(sums, weights):
                        total += np.bincount(of[found], weight[at[found]], len(starts))
                    other = ~found
                    others.append(run[other])
                    owners.append(of[other])
                owners = np.concatenate(owners)
                order = np.argsort(owners, kind="stable")
                owners, others = owners[order], np.concatenate(others)[order]
                turn, rare_runs = others.view(np.int64) % PASSES, []
                for i in range(PASSES):
                    now = turn == i
                    rare_runs.append(packed(others[now], np.searchsorted(owners[now], np.arange(len(starts) + 1))))
                n_tokens = np.diff(starts, append=len(place)) - 1
                known, base, more = sums
                base = base + n_tokens * unseen
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(n_tokens), pa.array(known.astype(np.int64)), pa.array(base),
                     pa.array(base + more), pa.array(np.bincount(owners, minlength=len(starts))), *rare_runs],
                    names=["row", "id", "n_tokens", "n_known", "base_score", "score", "n_rare", *rare_columns])

    kind = dict(docs.dtypes)[doc_id]
    rare_columns = [f"rare_{i}" for i in range(PASSES)]
    parts = write(
        docs.select(F.monotonically_increasing_id().alias("row"), doc_id, text).mapInArrow(
            score, f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, n_rare long, "
            + ", ".join(f"{c} binary" for c in rare_columns)),
        "text-scores")
    most = max(parts.agg(F.sum("n_rare")).first()[0] or 0, tree.weights.count())
    # One pass for each share of the codes: the disk holds the shuffles of one only.
    added = [write(
        rare_sums(parts.select("row", F.col(c).alias("runs")),
                  rare.drop("n").where(F.pmod("code", F.lit(PASSES)) == i), most // PASSES)
        .groupBy("row").agg(*[F.sum(c).alias(c) for c in WEIGHTS]), "rare-scores") for i, c in enumerate(rare_columns)]
    added = reduce(DataFrame.unionByName, added).groupBy("row").agg(*[F.sum(c).alias(c) for c in WEIGHTS])
    plus = lambda c: F.coalesce(c, F.lit(0))
    return parts.drop(*rare_columns).join(added, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + plus("known")).cast("long").alias("n_known"),
        (F.col("base_score") + plus("base")).alias("base_score"),
        (F.col("score") + plus("base") + plus("more")).alias("score"))
