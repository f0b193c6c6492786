"""Language identification with error-correcting output codes.

Each language gets a codeword, and each bit of the codewords a binary
classifier over letter n-grams that tells the languages with a 1 from those
with a 0.  A text's language is the one whose codeword loses least against the
classifiers' margins; a bit counts for a language as much as its classifier was
right on that language's training texts.  So a few wrong bits are outvoted, and
two codewords that lose about the same mark a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegrid.llm.rows import text_digest

UNKNOWN = "und"
#: N-grams of one to three letters are counted in 2 ** BUCKET_BITS buckets.
BUCKET_BITS = 14
#: A score below this marks a text as ambiguous.
SURE = 0.5

_LETTERS = regex.compile(r"\p{L}+")


def ngrams(text: str | None) -> np.ndarray:
    """The buckets of a text's n-grams of one to three letters, lower-cased, with
    a space at each word's edges; none for a text without letters."""
    words = _LETTERS.findall(text.lower()) if text else []
    if not words:
        return np.zeros(0, np.int64)
    signs = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    codes = [signs[1:-1], signs[:-1] * np.uint32(40503) + signs[1:],
             signs[:-2] * np.uint32(69069) + signs[1:-1] * np.uint32(1664525) + signs[2:] + np.uint32(7)]
    return (np.concatenate(codes) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language.  Up to six languages get every split of
    them into two sides; more get the best of some random codes."""
    if languages <= 6:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    random = np.random.default_rng(0)
    bits = 10 * int(np.ceil(np.log2(languages)))
    codes = [random.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - bits * np.eye(languages, dtype=int)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray     # languages x bits, -1 or 1
    odds: np.ndarray      # buckets x bits, log odds of the bit's two sides
    weights: np.ndarray   # languages x bits, each row with the sum 1

    def margins(self, text: str | None) -> np.ndarray | None:
        """The classifiers' margins, or None for a text without letters."""
        grams = ngrams(text)
        if not len(grams):
            return None
        total = np.zeros(self.odds.shape[1])
        for start in range(0, len(grams), 100_000):
            total += self.odds[grams[start:start + 100_000]].sum(axis=0)
        return total / np.sqrt(len(grams))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1."""
        margins = self.margins(text)
        if margins is None or not self.languages:
            return UNKNOWN, 0.0
        loss = (self.weights * np.logaddexp(0, -self.codes * margins)).sum(axis=1) * self.codes.shape[1]
        share = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        return self.languages[best], float(share[best] / share.sum())


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the languages named in ``docs``.  Rows without a language or a
    letter teach nothing; without any others the model knows no language.

    The counts are one row per language and bucket, whatever the input's size.
    """
    rows = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = ngrams(value.as_py())
                if len(grams):
                    np.add.at(counts.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64)), grams, 1)
        for name, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(n[at])], names=["lang", "bucket", "n"])

    counted = (rows.mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    codes = codewords(len(languages))
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    table[np.searchsorted(languages, counted["lang"].astype(str)), counted["bucket"]] += counted["n"]
    table /= table.sum(axis=1, keepdims=True)
    ones = (codes > 0).T
    if ones.size:
        mean = lambda s: (s @ table) / s.sum(axis=1, keepdims=True)
        odds = np.log(mean(ones) / mean(~ones)).T.astype(np.float32)
    else:
        odds = np.zeros((1 << BUCKET_BITS, 0), np.float32)
    model = LanguageModel(languages, codes, odds, np.ones(codes.shape))
    if not ones.size:
        return model

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros((len(languages), codes.shape[1] + 1), np.int64)
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                margins = model.margins(value.as_py())
                if margins is not None:
                    at = languages.index(name)
                    hits[at, :-1] += codes[at] * margins > 0
                    hits[at, -1] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array(hits.tolist(), pa.list_(pa.int64()))], names=["lang", "hits"])

    hits = (rows.mapInArrow(right, "lang string, hits array<long>")
            .select("lang", F.posexplode("hits").alias("bit", "n"))
            .groupBy("lang", "bit").agg(F.sum("n").alias("n")).toPandas()
            .pivot(index="lang", columns="bit", values="n").loc[languages].to_numpy(float))
    weights = hits[:, :-1] / hits[:, -1:] + 1e-6
    model.weights = weights / weights.sum(axis=1, keepdims=True)
    return model


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, digest, lang, score, ambiguous`` for every row of ``docs``.

    Null texts and texts without a letter are ``und`` with the score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts):
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return docs.select(F.col(doc_id).alias("id"), text_digest(text).alias("digest"), predict(text).alias("found")).select(
        "id", "digest", "found.*", (F.col("found.score") < SURE).alias("ambiguous"))


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is unknown or ambiguous."""
    @F.pandas_udf("boolean")
    def identified(texts):
        return pd.Series([model.predict(t)[1] >= SURE for t in texts], dtype=bool)

    return docs.where(identified(text))
