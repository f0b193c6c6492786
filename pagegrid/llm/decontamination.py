"""Benchmark passages in documents, found through templates.

A question can leak with other numbers, names or units in it.  So each word
is brought to a canonical form: numbers, units after a number, and capitalized
words inside a sentence become typed placeholders, and all other words lose
their case and outer signs.  Runs of ``WINDOW`` canonical words are hashed and
joined with those of the benchmark.  A run of placeholders alone says nothing
about its text, so its values are hashed instead.

A document holds an item if it has half of the item's windows, or an unbroken part
of ``RUN_WORDS`` words, which tells a part of a long item.

A copy can lose its capitals or its punctuation, and then other words look like
names.  The benchmark, the small side, is therefore hashed in three readings:
names as capitals inside sentences, no names, and all capitalized words as names.

The placeholders of a match must be consistent: where the item repeats a
value, the document must repeat one value too.  A question with new figures
passes this test; two lists of numbers that only look alike do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegrid.llm.bitmaps import hash_map, marked
from pagegrid.llm.rows import text_digest
from pagegrid.session import materialize

#: Words in a window.
WINDOW = 5
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.5
#: Words in a row from which on a part of an item counts, whatever its share.
RUN_WORDS = 20
#: Benchmark windows up to which their table is sent to every executor.
BROADCAST_WINDOWS = 500_000
#: Words remembered by one task; the store is emptied when it is full.
REMEMBERED = 500_000

#: Units of measure, time and money; they count as units right after a number.
UNITS = frozenset("""
    mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec min h hr hrs ms
    second seconds minute minutes hour hours day days week weeks month months year years
    meter meters metre metres kilometer kilometers kilometre kilometres mile miles
    inch inches foot feet yard yards gram grams kilogram kilograms pound pounds ounce ounces
    liter liters litre litres gallon gallons degree degrees percent dollar dollars euro euros
    cent cents mph kmh kph hz khz mhz ghz kw v kj cal kcal
""".split())

#: Which capitalized words are names.
INSIDE_SENTENCES, NONE, ALL = range(3)

#: What a word is, in the lowest three bits of its code; the next bit tells
#: that it ends a sentence.
NOTHING, PLAIN, CAPITALIZED, NUMBER, UNIT = range(5)
ENDS = np.uint64(8)


class WordCodes(dict):
    """Codes of words as they stand in a text, worked out once for each word."""

    core = regex.compile(r"[\p{L}\p{N}](?:.*[\p{L}\p{N}])?", regex.S)
    number = regex.compile(r"\p{N}[\p{N}.,:/]*")
    ends = regex.compile(r"[.!?:;|]")

    def __missing__(self, word: str) -> int:
        found = self.core.search(word)
        core = found[0] if found else ""
        low = core.lower()
        if not core:
            kind = NOTHING
        elif self.number.fullmatch(core):
            kind = NUMBER
        elif low in UNITS:
            kind = UNIT
        else:
            kind = CAPITALIZED if core[0].isupper() and core[1:2].islower() else PLAIN
        code = xxhash.xxh64_intdigest(low) & ~15 | bool(self.ends.search(word)) * 8 | kind
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = code
        return code


def long_runs(flags: np.ndarray, width: int) -> np.ndarray:
    """Which of ``flags`` belong to at least ``width`` set ones in a row."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    out = np.zeros(len(flags) + 1, np.int8)
    out[edges[::2][lengths >= width]] = 1
    out[edges[1::2][lengths >= width]] = -1
    return np.cumsum(out[:-1]).astype(bool)


def template_hashes(text: str | None, codes: WordCodes, width: int,
                    names: int = INSIDE_SENTENCES) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """The hash of each run of ``width`` canonical words, which runs hold other words
    than placeholders, the words, and which of them are placeholders.  A run of
    placeholders only has the hash of its values.  ``width`` capitalized words in a
    row are a title, not names."""
    words: list[str] = []
    opens_line = []
    for line in (text or "").split("\n"):
        opens_line.append(len(words))
        words += line.split()
    coded = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    opens = np.zeros(len(words) + 1, bool)
    opens[1:] = coded & ENDS
    opens[opens_line] = True
    kind = (coded & np.uint64(7)).astype(np.int8)
    solid = np.flatnonzero(kind != NOTHING)
    kind, opens, coded = kind[solid], opens[solid], coded[solid] & ~np.uint64(15)
    count = len(solid) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, bool), [], np.zeros(0, bool)
    name = kind == CAPITALIZED
    name &= ~long_runs(name, width) & (names != NONE)
    if names != ALL:
        name &= ~opens
    unit = kind == UNIT
    unit[0] = False
    unit[1:] &= kind[:-1] == NUMBER
    values = coded.copy()
    for slot, mark in ((name, 1), (unit, 2), (kind == NUMBER, 3)):
        coded[slot] = mark
    slots = coded < 4
    total, exact, plain = np.zeros(count, np.uint64), np.ones(count, np.uint64), np.zeros(count, bool)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + coded[k:k + count]
        exact = exact * np.uint64(0x9E3779B97F4A7C15) + values[k:k + count]
        plain |= ~slots[k:k + count]
    total = np.where(plain, total, exact)
    total ^= total >> np.uint64(29)
    return total.view(np.int64), plain, [words[i] for i in solid], slots


def template_windows(rows: DataFrame, width: int, wanted: np.ndarray | None = None,
                     readings: tuple[int, ...] = (INSIDE_SENTENCES,)) -> DataFrame:
    """``id, digest, pos, windows, counts, hash, slots`` for the template windows of
    ``rows`` (``id, digest, text``): the window's place, the number of windows of
    the text that count towards a share, whether this one does, and the values of the
    window's placeholders, others being empty.  Windows of placeholders alone count
    only in a text that has no others.
    With the bit map ``wanted``, only windows whose hash is marked there.  A window
    has one row for each different hash that the ``readings`` of names give it.
    """
    marks = rows.sparkSession.sparkContext.broadcast(wanted)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        core = codes.core
        for batch in batches:
            for row in range(batch.num_rows):
                text, before = batch.column(2)[row].as_py(), []
                for names in readings:
                    hashes, plain, words, slots = template_hashes(text, codes, width, names)
                    if not before:
                        counts = plain if plain.any() else ~plain
                    found = np.ones(len(hashes), bool)
                    for other in before:
                        found &= hashes != other
                    before.append(hashes)
                    if marks.value is not None:
                        found &= marked(marks.value, hashes.view(np.uint64))
                    places = np.flatnonzero(found)
                    for start in range(0, len(places), 10_000):
                        some = places[start:start + 10_000]
                        values = [[core.search(words[i])[0].lower() if slots[i] else "" for i in range(p, p + width)]
                                  for p in some.tolist()]
                        same = np.full(len(some), row)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(same)), batch.column(1).take(pa.array(same)),
                             pa.array(some, pa.int32()), pa.array(np.full(len(some), np.count_nonzero(counts)), pa.int32()),
                             pa.array(counts[some]), pa.array(hashes[some]), pa.array(values, pa.list_(pa.string()))],
                            names=["id", "digest", "pos", "windows", "counts", "hash", "slots"])

    kind = dict(rows.dtypes)["id"]
    return rows.select("id", "digest", "text").mapInArrow(
        windows, f"id {kind}, digest binary, pos int, windows int, counts boolean, hash long, slots array<string>")


def leaked_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                 min_share: float = MIN_SHARE, run_words: int = RUN_WORDS) -> DataFrame:
    """The documents that hold a benchmark item: ``id, digest, item_id, share,
    changed``, one row for each distinct document text and item.

    ``share`` is the part of the item's windows that the document holds: at least
    ``min_share``, or less with ``run_words`` words of the item in a row.  ``changed`` tells that the document has other values in
    the placeholders.  Items with fewer than ``window`` words cannot be told from
    chance and match nothing, and so do null and empty texts.  Items that share
    an id and differ in text are checked one by one.  An empty table on either
    side gives an empty result.
    """
    def windows(df, key, column, *how):
        rows = df.select(F.col(key).alias("id"), text_digest(column).alias("digest"), F.col(column).alias("text"))
        return template_windows(rows, window, *how)

    items = materialize(windows(
        benchmark, item_id, item_text, None, (INSIDE_SENTENCES, NONE, ALL)), "benchmark-windows")
    i, d = items.alias("i"), windows(docs, doc_id, text, hash_map(items)).alias("d")
    if items.count() <= BROADCAST_WINDOWS:
        i = F.broadcast(i)
    pairs = F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("doc"))
    hits = d.join(i, F.col("d.hash") == F.col("i.hash")).select(
        F.col("d.id").alias("id"), F.col("d.digest").alias("digest"), F.col("i.id").alias("item_id"),
        F.col("i.digest").alias("item_digest"), F.col("i.windows").alias("windows"), F.struct(F.col("i.pos").alias("pos"), F.col("i.counts").alias("counts")).alias("place"),
        (F.col("d.pos") - F.col("i.pos")).alias("shift"),
        F.filter(pairs, lambda p: p["item"] != "").alias("pairs"))
    # One place of an item in a document: never more rows than the item has windows.
    item = ["id", "digest", "item_id", "item_digest", "windows"]
    placed = hits.groupBy(*item, "shift").agg(
        F.array_sort(F.collect_set("place")).alias("found"), F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    consistent = F.size(F.array_distinct("pairs.item")) >= 0.8 * F.size("pairs")
    # The most places in a row, from: the place before, places in a row so far, the most of them.
    longer = lambda r, pos: F.when(pos == r[0] + 1, r[1] + 1).otherwise(1)
    row = F.aggregate("found.pos", F.array(F.lit(-2), F.lit(0), F.lit(0)), lambda r, pos: F.array(
        pos, longer(r, pos), F.greatest(r[2], longer(r, pos))))[2]
    return (
        placed.where(consistent)
        .select(*item, row.alias("row"), F.explode("found").alias("place"),
                F.exists("pairs", lambda p: p["item"] != p["doc"]).alias("changed"))
        .groupBy(*item).agg(F.count_distinct(F.when(F.col("place.counts"), F.col("place.pos"))).alias("found"),
                            F.max("changed").alias("changed"), F.max("row").alias("row"))
        .withColumn("share", F.col("found") / F.col("windows"))
        .where((F.col("share") >= min_share) | (F.col("row") >= run_words - window + 1))
        .groupBy("id", "digest", "item_id").agg(F.max("share").alias("share"), F.max("changed").alias("changed")))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.  Columns may have any
    names."""
    leaked = materialize(
        leaked_items(docs, benchmark, doc_id, text).select("id", "digest").distinct(), "leaked-documents")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"), text_digest(text).alias("row_digest"))
    return rows.join(
        leaked, F.col("row_id").eqNullSafe(leaked["id"]) & (F.col("row_digest") == leaked["digest"]), "left_anti"
    ).select("row.*")
