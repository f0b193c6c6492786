"""Secrets in texts: candidates by pattern, false alarms removed by a forest.

A candidate is a long run of the characters that keys and tokens are made of, or
a value without white space, also a shorter one and with any signs, that is
assigned to a name like ``password`` or stands before the host of an address.  Most candidates are harmless: long words,
paths, names.  A random forest, trained
from labelled findings, tells them apart by the candidate's length, the
transitions between its characters, how much of it dictionary words cover, and
the path and words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters on either side of a candidate that count as its surroundings.
AROUND = 40
#: A finding with this probability or more is reported.
MIN_PROBABILITY = 0.5
#: Words in at least this share of the texts make the dictionary: at most 10,000
#: for each word of a text.
DICTIONARY_SHARE = 1e-3

#: A long run.  ``=`` belongs to it only as padding at its end, not between a name and a value.
CANDIDATE = regex.compile(r"""(?x)
    (?<=["'`]) [A-Za-z0-9+/_.~-]{16,}+ ={1,2} (?=["'`])
    | [A-Za-z0-9+/_.~-]{16,}+ (?: ={1,2} (?![A-Za-z0-9+/_.~="'`-]) )?""")
#: Words that name a secret when they stand before a value.
NAMING = regex.compile(r"(?i)(secret|token|passw|pwd|credential|auth|bearer|api|key|private|access|signature)")
ASSIGNED = regex.compile(r"""(?:[:=]|=>)\s*["'`]?$""")
#: A value of eight characters or more that is assigned to such a name.  Without
#: quotes it ends before the next assignment and before closing punctuation.
NAMED_VALUE = regex.compile(r"(?x)" + NAMING.pattern + r"""
    [\w-]{0,40} ["'`\]]{0,2} \s{0,3} (?: => | := | = | : ) \s{0,3}
    (?! ["'`]? [\w.-]+ = [^=\s"'`&,;)] )
    (?: " (?P<value> (?: \\\S | [^\s"\\] ){8,}+ ) "
      | ' (?P<value> (?: \\\S | [^\s'\\] ){8,}+ ) '
      | ` (?P<value> [^\s`]{8,}+ ) `
      | (?P<value> (?: (?! [&,;] [\w.-]+ [=:] ) [^\s"'`] ){8,} ) (?<! [.,;:)\]}>] ) )""")
#: A password in an address: scheme://user:password@host.
LOGIN = regex.compile(r"://[^\s/:@]{1,200}:(?P<value>[^\s/@]{6,}+)@(?=\w)")
#: Words that come with harmless long values, before them or as their first part.
HARMLESS = regex.compile(r"(?i)(sha\d*|md5|digest|checksum|commit|uuid|hash|example|revision|etag)")
HARMLESS_PART = regex.compile(HARMLESS.pattern + "[-:_]")

FEATURES = ("length", "distinct", "kind_changes", "digits", "capitals", "vowel_pairs", "dictionary",
            "in_path", "path_signs", "named", "assigned", "quoted", "harmless_word", "login", "tagged")
#: A short part before the rest, as issuers of keys add it.
TAGGED = regex.compile(r"(?:[A-Za-z]{2,8}[_-]){1,2}[A-Za-z0-9]{16,}+$|AKIA|eyJ")


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of ``text`` begin and end, in order.  Runs inside an
    assigned value are no candidates of their own."""
    named = [m.span("value") for m in NAMED_VALUE.finditer(text)]
    for span in (m.span("value") for m in LOGIN.finditer(text)):
        if not any(a < span[1] and span[0] < b for a, b in named):
            named.append(span)
    named.sort()
    spans, at = list(named), 0
    for m in CANDIDATE.finditer(text):
        while at < len(named) and named[at][1] <= m.start():
            at += 1
        if at == len(named) or named[at][0] >= m.end():
            spans.append(m.span())
    return sorted(spans)


def features(value: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The numbers that describe a candidate and its surroundings, in the order of
    ``FEATURES``."""
    n = max(len(value), 1)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
    low = value.lower()
    vowels = [c in "aeiou" for c in low]
    covered, start = 0, 0
    while start < len(low):  # the longest dictionary word from each place on
        size = next((k for k in range(min(12, len(low) - start), 2, -1) if low[start:start + k] in dictionary), 0)
        covered += size
        start += size or 1
    return [float(x) for x in (
        min(len(value), 1000), len(set(value)) / min(n, 64), sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count("d") / n, kinds.count("u") / n, sum(a != b for a, b in zip(vowels, vowels[1:])) / n,
        covered / n, "://" in before[-12:] or before[-1:] in ("/", "\\", "@"), sum(value.count(c) for c in "/.-_") / n,
        bool(NAMING.search(before)), bool(ASSIGNED.search(before)), after[:1] in ("'", '"', "`"),
        bool(HARMLESS.search(before) or HARMLESS_PART.match(value)),
        after[:1] == "@" and "://" in before, bool(TAGGED.match(value)))]


def common_words(docs: DataFrame, text: str = "text", share: float = DICTIONARY_SHARE) -> frozenset[str]:
    """The lower-case words of three letters or more that stand in at least
    ``share`` of all texts; one count per word and text."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\p{L}{3,12})"), 1))
    total = docs.count()
    found = (docs.select(F.explode(words).alias("word")).groupBy("word").count()
             .where(F.col("count") >= max(2.0, share * total)))
    return frozenset(r.word for r in found.toLocalIterator())


def candidates(docs: DataFrame, dictionary: frozenset[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, start, value, before, features``: every candidate of every whole text.

    ``start`` counts characters from 0.  Null and empty texts have none.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                for start, end in candidate_spans(text):
                    value, before = text[start:end], text[max(start - AROUND, 0):start]
                    out.append((row, start, value, before, features(value, before, text[end:end + AROUND], dictionary)))
            for at in range(0, len(out), 5000):
                row, start, value, before, numbers = zip(*out[at:at + 5000])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(start, pa.int32()), pa.array(value, pa.string()),
                     pa.array(before, pa.string()), pa.array(numbers, pa.list_(pa.float64()))],
                    names=["id", "start", "value", "before", "features"])

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, text).mapInArrow(
        find, f"id {kind}, start int, value string, before string, features array<double>")


def train(findings: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel | None:
    """A forest from labelled findings: ``features`` and ``label`` (1 for a
    secret, 0 for a false alarm).  None if one of the labels is missing."""
    if findings.select("label").distinct().count() < 2:
        return None
    rows = findings.select(array_to_vector("features").alias("vector"), F.col("label").cast("double").alias("label"))
    return RandomForestClassifier(featuresCol="vector", numTrees=trees, maxDepth=depth, seed=1).fit(rows)


def scan(found: DataFrame, forest: RandomForestClassificationModel | None,
         min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The candidates that the forest takes for secrets: ``id, start, length,
    value_sha256, probability``.  The value itself is not repeated.  Without a forest
    nothing is reported."""
    if forest is None:
        rated = found.withColumn("p", F.lit(0.0)).where("false")
    else:
        rated = forest.transform(found.withColumn("vector", array_to_vector("features"))).withColumn(
            "p", vector_to_array("probability")[1])
    return rated.where(F.col("p") >= min_probability).select(
        "id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        F.col("p").alias("probability"))
