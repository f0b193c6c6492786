"""Near-duplicate vectors against brute force.  All vectors are made up."""

import numpy as np
import pytest

from pagegrid.llm import embedding_dedup as E

SCHEMA = "vec_id long, embedding array<float>, label int, node int, digest string"


def plain_links(rows, min_cosine):
    """``id, n_links, component`` of every row by comparing all pairs."""
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or []], np.float32).astype(float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None

    units = [unit(v) for _, v, _ in rows]
    links = [[j for j in range(len(rows)) if j != i and None not in (rows[i][2], rows[j][2]) and rows[i][2] == rows[j][2]
              and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
              and units[i] @ units[j] >= min_cosine] for i in range(len(rows))]
    low, found = [None] * len(rows), []
    for i in sorted(range(len(rows)), key=lambda i: rows[i][0]):
        todo = [i]
        while todo:
            k = todo.pop()
            if low[k] is None:
                low[k] = rows[i][0]
                todo += links[k]
    for (vec_id, _, _), linked, least in zip(rows, links, low):
        found.append((vec_id, len(linked), least))
    return sorted(found)


@pytest.mark.parametrize("size", [3, 24, 40])
def test_links_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(E, "TILE", 50)
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(30, size)) * np.linspace(3, 0.3, size)
    rows = []
    for i in range(500):
        v = centres[rng.integers(30)] + rng.normal(size=size) * rng.choice([0, 0.05, 0.2])
        rows.append((1000 - i, v.astype(np.float32).tolist(), int(rng.integers(2))))
    rows += [(2000, None, 1), (2001, [], 1), (2002, [0.0] * size, 1), (2003, [None] + [1.0] * (size - 1), 1),
             (2004, [float("nan")] * size, 1), (2005, rows[0][1], None), (2006, rows[0][1], None), (2007, [1.0], 0), (2008, [2.0], 0),
             (2009, [1.0, float("inf")], 0), (5, rows[0][1], rows[0][2]), (6, [3e38] * size, 7), (7, [1e-40] * size, 7),
             (8, [0.0, 1.0, 0.0], 8), (9, [-0.0, 1.0, 0.0], 8)]
    vectors = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(5)
    got = sorted((r.id, r.n_links, r.component) for r in E.near_vectors(vectors).collect())
    assert got == plain_links(rows, 0.98)
    assert max(n for _, n, _ in got) > 5


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert E.near_vectors(none).count() == 0
    one = spark.createDataFrame([(4, [1.0, 2.0], 1, 1, "")], SCHEMA)
    assert [tuple(r) for r in E.near_vectors(one).collect()] == [(4, 0, 4)]
    twice = spark.createDataFrame([(4, [1.0, 2.0], 1, 1, "")] * 2 + [(None, [2.0, 4.0], 1, 1, "")], SCHEMA)
    assert {tuple(r) for r in E.near_vectors(twice).collect()} == {(4, 2, 4), (None, 2, 4)}


def test_pairs_are_the_same_whatever_is_summed_first():
    rng = np.random.default_rng(1)
    a, b = (E.units(rng.normal(size=(300, 60)) * np.r_[np.full(5, 9), np.ones(55)], None) for _ in range(2))
    for least in (0.5, 0.9, 0.98, 0.999):
        i, j = E.close_pairs(a, b, least)
        assert set(zip(i, j)) == set(zip(*np.nonzero(a @ b.T >= least)))
