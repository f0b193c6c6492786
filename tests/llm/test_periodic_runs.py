"""Periodic runs against brute force.  All texts are made up."""

import random

from pagegrid.llm.periodic_runs import periodic_runs, run_digests, text_runs


def plain_runs(words):
    """Every run of ``words`` by its definition: ``start, length, period``."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(6, 4 * q):
                run = words[i:i + length]
                if not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_words(rng):
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 8, 40])) for _ in range(rng.randrange(0, 60))]
    if words and rng.random() < 0.6:
        at, size = rng.randrange(len(words)), rng.randrange(1, 9)
        words = words[:at] + words[at:at + size] * rng.randrange(1, 8) + words[at:]
    return words


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        texts = [some_words(rng) for _ in range(rng.choice([1, 3, 20]))]
        assert text_runs(texts) == [plain_runs(t) for t in texts]


def test_runs_of_a_table(spark):
    long = "la " * 200_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a b a b a b a b c"), (4, "a b a b a b a b c"), (None, "no no no no no"),
            (5, "so so so so so so"), (6, long), (7, "x\u00a0x x\u00a0x x\u00a0x x\u00a0x x\u00a0x x\u00a0x end")]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, runs string, id int")
    got = sorted(((r.id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "a b c"), (4, [(0, 8, 2)], "a b c"),
        (None, [], "no no no no no"), (5, [(0, 6, 1)], "so"), (6, [(0, 200_000, 1)], "la"),
        (7, [(0, 6, 1)], "x\u00a0x end")], key=str)


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d"), (2, "none")], "doc_id long, text string")
    one, two = run_digests(periodic_runs(docs)).orderBy("id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 6, 8, 2, 4000)
    assert (two.n_runs, two.start, two.exponent_milli) == (0, None, None)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(periodic_runs(empty)).count() == 0
