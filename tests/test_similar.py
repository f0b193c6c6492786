"""Similar careers against all distances, computed in plain NumPy."""

import numpy as np
import pytest

from pagegrid.operators.similar import MEASURES, similar_careers

SCHEMA = "player_ref string, " + ", ".join(f"{c} long" for c in MEASURES)


# Made-up careers: many short ones, some of them equal, and a few long ones.
@pytest.mark.parametrize("n", [0, 1, 2, 8, 4000])
def test_nearest_careers(spark, n):
    rng = np.random.default_rng(n)
    seasons = np.ceil(rng.exponential(4, n))
    rows = np.column_stack([seasons, *[np.floor(seasons * rng.gamma(2, s, n)) for s in (40, 20, 40)], np.full(n, 3)]).astype(int)
    rows[: n // 10] = rows[:1]
    refs = [f"p{i:05}" for i in rng.permutation(n)]
    got = similar_careers(spark.createDataFrame([(ref, *map(int, r)) for ref, r in zip(refs, rows)], SCHEMA)).collect()
    assert len(got) == n * min(10, max(n - 1, 0)) and len({(r.player_ref, r.similar_ref) for r in got}) == len(got)
    if n > 1:
        spread = rows.std(axis=0)
        at = rows / np.where(spread > 0, spread, np.inf)
        place, good = {ref: i for i, ref in enumerate(refs)}, 0
        tenth = [np.sort(np.delete(np.sqrt(((at - a) ** 2).sum(axis=1)), i))[min(9, n - 2)] for i, a in enumerate(at)]
        for r in got:
            i, j = place[r.player_ref], place[r.similar_ref]
            assert i != j and abs(r.distance - np.linalg.norm(at[i] - at[j])) < 1e-9
            good += r.distance <= tenth[i] + 1e-9
        assert good >= 0.98 * len(got)
        by_player = {}
        for r in sorted(got, key=lambda r: r.pos):
            by_player.setdefault(r.player_ref, []).append((r.pos, r.distance, r.similar_ref))
        assert all([p for p, _, _ in found] == list(range(1, len(found) + 1)) and [f[1:] for f in found] == sorted(f[1:] for f in found)
                   for found in by_player.values())
