"""Links and groups of vectors against all pairs."""

import numpy as np
import pytest

from saleslake.llm import similar_vectors as sv

SCHEMA = "vec_id long, label int, embedding array<double>, node string, links string"


def all_pairs(rows):
    """{vec_id: (links, component)} by comparing every two rows."""
    def unit(v):
        ok = v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
        scaled = np.array(v, float) / max(map(abs, v)) if ok else None
        return scaled / np.linalg.norm(scaled) if ok else None

    units = [unit(v) if label is not None else None for _, label, v in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if units[i] is not None and units[j] is not None and rows[i][1] == rows[j][1] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= sv.LIMIT:
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return {row[0]: (links[i], least[group[i]]) for i, row in enumerate(rows)}


@pytest.mark.parametrize("block", [512, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sv, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 40))
    rows = []
    for spread in (0.0, 0.1, 0.25, 0.33, 0.5):
        for centre in centres:
            rows += [(len(rows) + i, int(rng.integers(2)), (centre + spread * rng.normal(size=40)).tolist()) for i in range(8)]
    rows += [(1000 + i, 1, centres[0].tolist()) for i in range(30)]
    rows += [(2000, None, centres[0].tolist()), (2001, 1, None), (2002, 1, []), (2003, 1, [0.0] * 40), (2004, 1, [float("nan")] * 40)]
    rows += [(2005, 1, [None] + [1.0] * 39), (2006, 1, (2 * centres[0]).tolist()), (2007, 1, [1.0, 2.0]), (2008, 1, [2.0, 4.1]), (2009, 1, [1e200, 2e200])]
    order = rng.permutation(len(rows))
    table = spark.createDataFrame([(*rows[i], "x", "y") for i in order], SCHEMA).repartition(5)
    got = sv.similar_vectors(table).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == all_pairs(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_repeated_and_missing_ids(spark):
    rows = [(None, 1, [1.0, 0.0]), (7, 1, [1.0, 0.0]), (7, 1, [1.0, 0.0]), (8, 1, [0.0, 1.0]), (None, 1, [-1.0, 0.0])]
    got = sv.similar_vectors(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(vec_id={i}, n_links={n}, component_id={c}, kept={k})" for i, n, c, k in [(None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (8, 0, 8, True), (None, 0, None, False)]
    )
    assert sv.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_find_pairs_at_the_limit():
    rng = np.random.default_rng(6)
    a = rng.normal(size=(4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = sv.LIMIT * a + (1 - sv.LIMIT**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    keys = [sv.buckets(side, np.ones(len(side)), 3) for side in (a, b)]
    missed = sum(not set(x) & set(y) for x, y in zip(*[k.tolist() for k in keys]))
    assert missed <= 2
