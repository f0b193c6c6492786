"""Spelling variants against brute force.  All words are made up."""

import random

from pagegrid.llm import spelling


def edits(word, letters):
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts[:-1]} | {word[:i] + c + word[i:] for i in cuts for c in letters}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in letters}) - {word}


def plain_variants(counts):
    letters = sorted(set("".join(counts)))
    near = {w: [v for v in edits(w, letters) if v in counts] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, n, len(near[word]), form[word], counts.get(form[word]), root))
    return sorted(rows)


def test_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 40)  # several tiles in a block
    rng = random.Random(3)
    counts = {}
    for _ in range(1500):
        word = "".join(rng.choice("eatzé") for _ in range(rng.choice([6, 7, 7, 8])))
        counts[word] = 5 ** rng.randrange(1, 7) + rng.randrange(3)
    counts |= {"n" * 3000: 7, "n" * 2999: 70, "n" * 2998 + "tn": 9, "ÿ×à": 5, "ÿ×": 30}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling.spelling_variants(rows).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, got)) == plain_variants(counts)
    assert any(r.root != r.form and r.form for r in got)


def test_words_of_texts(spark):
    texts = [None, "", "12 ,,", "Letter LETTER letter-letter l'etter", "Élan-Vital élan ÉLAN", "x" * 50_000, "letterĀletter"] * 2
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = {r.word: r.n for r in spelling.word_counts(docs, min_letters=4, min_count=2).collect()}
    assert got == {"letter": 12, "etter": 2, "Élan": 4, "vital": 2, "élan": 2, "x" * 50_000: 2}


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("no word of six",)], "text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
