"""Byte-pair encoding and decoding with a public vocabulary file.

The file is a ``tokenizers`` JSON file of the word-end kind: texts are brought
to NFC and lower case, cut into words, digits and runs of other signs, and each
piece ends in a marked symbol.  Merges run over a doubly linked list of symbols
with a priority queue of merge ranks: the queue gives the pair with the lowest
rank, then the leftmost; a pair whose symbols have changed since it was queued
is skipped.  A long piece costs n log n steps.

Ids equal those of the ``tokenizers`` library for all characters that its
Unicode tables know; letters added to Unicode later may be cut elsewhere.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Pieces of a normalized text; white space between them is dropped.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Pieces remembered by one task; the store is emptied when it is full.
REMEMBERED = 200_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in vocabulary strings: itself if
    it is printable and no space, else the next free character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class Vocabulary:
    """The ids, merges and special tokens of a vocabulary file."""

    def __init__(self, file_text: str):
        content = json.loads(file_text)
        model = content["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank
                      for rank, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.ids.update(self.special)
        self.strings = {i: s for s, i in self.ids.items()}
        self._split_special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._pieces = regex.compile(PIECES)
        self._bytes = byte_symbols()
        self._known: dict[str, list[int]] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """``symbols`` with all merges done, lowest rank first, then leftmost."""
        n, ranks = len(symbols), self.ranks
        symbols = list(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue: list[tuple[int, int, str, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < n:
                pair = symbols[left], symbols[right]
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(queue, (rank, left, *pair))

        for i in range(n - 1):
            offer(i, i + 1)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s]

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text; none for a null or empty text.  Special tokens
        written out in a text get their own ids."""
        out: list[int] = []
        known, ids = self._known, self.ids
        parts = self._split_special.split(text or "") if self._split_special else [text or ""]
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
                continue
            # A capital sigma is lower-cased alone, not by its place in the word.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self._pieces.findall(part):
                found = known.get(piece)
                if found is None:
                    symbols = [self._bytes[b] for b in piece.encode()]
                    symbols[-1] += self.word_end
                    found = [ids[s] for s in self.merge(symbols)]
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = found
                out += found
        return out

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, one space between them; the file
        names no decoder that would join them otherwise."""
        return " ".join(map(self.strings.__getitem__, ids))


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``id, tokens, decoded`` for every row: the token ids of the whole text
    and the text that they decode to.  ``vocabulary`` is the path of a
    vocabulary file on the machine that starts the job; its content goes to the
    tasks.  Null and empty texts have no tokens and decode to an empty text.
    """
    with open(vocabulary, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(content.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                tokens = [words.encode(t.as_py()) for t in rows.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(tokens, pa.list_(pa.int32())),
                     pa.array(map(words.decode, tokens), pa.string())],
                    names=["id", "tokens", "decoded"])

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, text).mapInArrow(encode, f"id {kind}, tokens array<int>, decoded string")
