"""Whitened components against a dense eigensolver, and the results of odd rows."""

import numpy as np

from saleslake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def dense(matrix, count):
    centred = matrix - matrix.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    return values[::-1][:count], centred @ vectors[:, ::-1][:, :count] / np.sqrt(values[::-1][:count])


def test_equals_a_dense_eigensolver(spark, tmp_path):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(300, 20)) * np.linspace(1, 2, 20)).astype(np.float32)
    rows = [(i, row.tolist(), "x") for i, row in enumerate(matrix)]
    odd = [(300, None, "x"), (301, [float("nan")] * 20, "x"), (302, [None] * 20, "x"), (303, [float("inf")] + [0.0] * 19, "x"), (None, matrix[0].tolist(), "x")]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    used = np.vstack([matrix, matrix[:1]])
    grid = (np.floor(1024 * used.astype(float)) + 100000).astype(np.int64)
    values, want = dense(grid, 8)
    found = got[got.vec_id.notna()].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert found.shape == (300, 8)
    signs = np.sign((found * want[:300]).sum(axis=0))
    assert np.abs(found * signs - want[:300]).max() < 1e-9
    first = got[(got.component == 1) & got.vec_id.notna()].sort_values("vec_id")
    assert first.deviation.tolist() == ((301 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)[:300].tolist()
    assert set(got.n) == {301} and got.identity_error.max() < 1e-12 and got.vec_id.isna().sum() == 8
    assert np.allclose(first.explained.iloc[0], values[0] / np.trace(np.cov(grid.T, bias=True)), rtol=1e-12)


def test_equal_variances_and_restarts():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    spectrum = np.concatenate([[9, 9, 9, 5, 4.9], np.linspace(3, 0.1, 295)])
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_eigenvectors(lambda v: matrix @ v, 300, 6)
    assert np.allclose(values, spectrum[:6], atol=1e-11)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)


def test_too_few_or_equal_vectors(spark):
    assert whitening.fit(spark.createDataFrame([], SCHEMA), "embedding") is None
    same = spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3 + [(2, [], "x"), (3, [4.0], "x")], SCHEMA)
    model = whitening.fit(same, "embedding")
    assert model.rows == 3 and len(model.variances) == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "x") for i in range(4)], SCHEMA)
    model = whitening.fit(line, "embedding")
    assert len(model.variances) == 1 and abs(model.variances[0] - 6.25) < 1e-12
    kept = whitening.transform(line.drop("whitened"), "embedding", model).collect()
    assert sorted(round(abs(r.whitened[0]), 6) for r in kept) == [0.447214, 0.447214, 1.341641, 1.341641]
