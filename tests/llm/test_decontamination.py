"""Benchmark copies in documents.  All texts are made up."""

import random

import pytest

from pagegrid.llm import decontamination as D

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pra", "sto", "tri") for b in ("den", "fol", "gar", "hit", "jun", "kel", "lop", "mas")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def found(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.id, r.item_id): r for r in D.leaked_items(docs, benchmark).collect()}


@pytest.mark.parametrize("words,caught", [(59, True), (30, True), (25, True), (20, True), (19, False), (12, False)])
def test_parts_of_a_long_item(spark, words, caught):
    rng = random.Random(words)
    items = [prose(rng, 59) for _ in range(5)]
    texts = []
    for item in items:
        at = rng.randrange(60 - words)
        texts.append(" ".join([prose(rng, 80), *item.split()[at:at + words], prose(rng, 80)]))
    clean = [prose(rng, 300) for _ in range(20)]
    assert set(found(spark, texts + clean, items)) == ({(i, i) for i in range(5)} if caught else set())


def test_items_of_numbers_are_compared_by_value(spark):
    rng = random.Random(1)
    row = lambda: " ".join(str(rng.randrange(10, 10_000)) for _ in range(12))
    items = [row() for _ in range(5)]
    texts = [f"{prose(rng, 30)} {item} {prose(rng, 30)}" for item in items] + [f"{prose(rng, 30)} {row()} end" for _ in range(20)]
    assert set(found(spark, texts, items)) == {(i, i) for i in range(5)}


def test_other_values_are_found_if_they_are_consistent(spark):
    item = "a train leaves {0} at 9 and goes 70 km while {0} sleeps and the bells of the old town ring"
    texts = [item.format("Ulm").replace("70", "85"), item.replace("{0}", "Ulm", 1).format("Bonn"), None, "", "Ulm " * 20_000]
    hits = found(spark, texts, [item.format("Kiel"), None, "", "too short"])
    assert (0, 0) in hits and hits[0, 0].changed and {d for d, _ in hits} <= {0, 1}
