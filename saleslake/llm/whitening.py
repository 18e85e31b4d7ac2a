"""Whitened principal components of a vector column, found without a covariance matrix.

The eigenvectors of the covariance come from a block Jacobi-Davidson search.
Each step projects the covariance on a small subspace, takes its best
vectors, and extends the subspace by corrections that an inner MINRES solves
for. The covariance is only ever applied to a few vectors at once: every
task multiplies its own centred rows, and Spark adds the results up. The
calling process holds a few dozen vectors, whatever the number of rows.
Components are locked, largest first, once their residual is at rounding level.

Vectors that are NULL or empty or hold a NULL or non-finite entry are left
out, and so are vectors of another length than most. Repeated rows count
each time. Components without any variance are not returned, so equal
vectors, or none, give no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from saleslake.llm.vectors import matrices

TOLERANCE = 1e-13
INNER_STEPS = 2
ROUNDS = 500
BLOCK_BYTES = 1 << 22


@dataclass
class Whitening:
    """A fitted model: component ``i`` is column ``i`` of ``vectors``, largest variance first."""

    rows: int
    totals: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length packed into rows of bounded size, in single precision where that loses nothing."""
    for batch in batches:
        for _, matrix in matrices(batch.column(0)):
            step = max(1, BLOCK_BYTES // (8 * matrix.shape[1]))
            for part in (matrix[i : i + step] for i in range(0, len(matrix), step)):
                with np.errstate(over="ignore"):
                    small = part.astype(np.float32)
                wide = not np.array_equal(small, part)
                yield pa.RecordBatch.from_pydict({"length": [part.shape[1]], "n": [len(part)], "wide": [wide], "data": [(part if wide else small).tobytes()]})


def _added_up(blocks: DataFrame, length: int, columns: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``compute(rows)``, a matrix of ``length`` by ``columns``, over all blocks."""
    names = [f"c{i}" for i in range(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, columns))
        for batch in batches:
            for wide, data in zip(batch.column("wide").to_pylist(), batch.column("data")):
                total += compute(np.frombuffer(data.as_buffer(), np.float64 if wide else np.float32).reshape(-1, length).astype(float))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), *map(pa.array, total.T)], names=["at", *names])

    parts = blocks.mapInArrow(run, "at long, " + ", ".join(f"{c} double" for c in names))
    found = parts.groupBy("at").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    result = np.zeros((length, columns))
    result[found["at"].to_numpy()] = np.column_stack([found[c].to_numpy() for c in names])
    return result


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``known``."""
    basis = np.column_stack(known)
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - basis @ (basis.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size:
            basis = np.column_stack([basis, column / left])
    return basis[:, sum(k.shape[1] for k in known) :]


def _corrections(product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, residuals: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """Approximate solutions of ``(A - value) t = -residual`` orthogonal to ``fixed``, one column each, by MINRES."""
    size = np.linalg.norm(residuals, axis=0)
    now, before, beta = -residuals / size, np.zeros_like(residuals), np.zeros(len(size))
    krylov, small = [], np.zeros((len(size), INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        krylov.append(now)
        image = product(now)
        image = image - fixed @ (fixed.T @ image) - values * now - beta * before
        alpha = (image * now).sum(axis=0)
        image = image - alpha * now
        beta = np.linalg.norm(image, axis=0)
        small[:, step, step], small[:, step + 1, step] = alpha, beta
        if step + 1 < INNER_STEPS:
            small[:, step, step + 1] = beta
        before, now = now, image / np.where(beta > 0, beta, 1)
    first = np.eye(INNER_STEPS + 1)[0]
    weights = [np.linalg.lstsq(t, first * s, rcond=None)[0] for t, s in zip(small, size)]
    return np.column_stack([sum(w * k[:, i] for w, k in zip(weight, krylov)) for i, weight in enumerate(weights)])


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator, and their eigenvectors as columns.

    ``product`` applies the operator to the columns of a matrix.
    """
    count, room = min(count, length), max(8 * count, 64)
    locked, values = np.zeros((length, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(0).normal(size=(length, min(length, 4 * count))), locked)
    image = product(basis)
    for _ in range(ROUNDS):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = count - len(values)
        residuals = image[:, :wanted] - basis[:, :wanted] * theta[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        open_ones = np.linalg.norm(residuals, axis=0) > TOLERANCE * max(theta[0], *values[:1], 0)
        whole = locked.shape[1] + basis.shape[1] == length
        done = wanted if whole or not open_ones.any() else int(np.argmax(open_ones))
        locked, values = np.column_stack([locked, basis[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image, theta, residuals = basis[:, done:], image[:, done:], theta[done:], residuals[:, done:]
        wanted -= done
        if basis.shape[1] + wanted > room:
            basis, image = basis[:, : room // 2], image[:, : room // 2]
        moving = np.linalg.norm(residuals, axis=0) > 0
        fixed = np.column_stack([locked, basis[:, :wanted]])
        new = _orthonormal(_corrections(product, theta[:wanted][moving], residuals[:, moving], fixed), locked, basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values) + 1).normal(size=(length, wanted)), locked, basis)
        basis, image = np.column_stack([basis, new]), np.column_stack([image, product(new)])
    raise RuntimeError(f"{len(values)} of {count} components reached double precision in {ROUNDS} rounds")


def fit(table: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """The leading components of the vectors in ``column``; None without usable vectors."""
    blocks = table.select(F.col(column).cast("array<double>")).mapInArrow(_blocks, "length long, n long, wide boolean, data binary").persist()
    try:
        most = blocks.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
        if most is None:
            return None
        length, n = most
        blocks_used = blocks.where(F.col("length") == length)
        totals = _added_up(blocks_used, length, 1, lambda rows: rows.sum(axis=0)[:, None])[:, 0]
        mean = totals / n

        def product(vectors: np.ndarray) -> np.ndarray:
            return _added_up(blocks_used, length, vectors.shape[1], lambda rows: (rows - mean).T @ ((rows - mean) @ vectors)) / n

        total = _added_up(blocks_used, length, 1, lambda rows: ((rows - mean) ** 2).sum(axis=0)[:, None]).sum() / n
        variances, vectors = leading_eigenvectors(product, length, components) if total > 0 else (np.zeros(0), np.zeros((length, 0)))
        real = variances > 1e-12 * total
        variances, vectors = variances[real], vectors[:, real]
        scaled = vectors / np.sqrt(variances)
        error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max() if len(variances) else 0.0
        return Whitening(n, totals, variances, vectors, float(total), float(error))
    finally:
        blocks.unpersist()


def transform(table: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Rows with a usable vector, with ``whitened``: its place along each component, with unit variance."""
    at = table.columns.index(column)
    mean, scaled = model.totals / model.rows, model.vectors / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column(at)):
                if matrix.shape[1] == len(mean):
                    places = ((matrix - mean) @ scaled).ravel()
                    ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1])
                    kept = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*kept.columns, pa.ListArray.from_arrays(ends, pa.array(places))], names=[*batch.schema.names, "whitened"])

    return table.mapInArrow(run, StructType([*table.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every row of ``embeddings``, on a grid of 1/1024.

    ``deviation`` is the exact squared distance from the mean times the
    squared number of rows; it is NULL where 64 bits can't hold it.
    """
    entry = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100000)
    clean = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = spark.read.parquet(f"{folder}/embeddings.parquet").where(clean).select("vec_id", entry.alias("x"))
    model = fit(grid, "x")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    sums, n = F.array(*[F.lit(int(s)) for s in model.totals]), F.lit(model.rows).cast("long")
    squares = F.zip_with("x", sums, lambda x, s: F.try_multiply(n * x - s, n * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    places = transform(grid, "x", model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return places.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened", explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
