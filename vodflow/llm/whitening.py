"""Whitening of embeddings along their leading components, without ever forming a covariance matrix.

The components are found by the Jacobi-Davidson method. It needs the covariance only as products with a few
vectors, and each product is one pass over the vectors in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vodflow.llm.tables import in_tasks, saved
from vodflow.sources.tables import read_table

log = logging.getLogger(__name__)

STEPS = 256  # whole steps per unit of an embedding's entries
INNER_STEPS = 4
BASIS = 48  # vectors of the search space before it is cut back
MOST_ROUNDS = 200
Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    count: int  # distinct vectors
    sums: list[int]  # of each dimension over these
    components: np.ndarray  # unit vectors, one per column, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity


def orthonormal(vectors: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns of ``against``."""
    known = np.hstack(against)
    out = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    for _ in range(3):
        out = out - known @ (known.T @ out)
        basis, sizes, _ = np.linalg.svd(out, full_matrices=False)
        out = basis[:, sizes > 1e-10]
    return out


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, all columns side by side with one product a step."""
    safe = lambda x: np.where(x == 0, 1.0, x)
    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), right / safe(beta)
    w_old, w, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    c_old = c = np.ones_like(beta)
    s_old = s = np.zeros_like(beta)
    left = beta
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        beta_next = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_old * s * beta
        r1, r2, r3 = np.hypot(delta, beta_next), s * alpha + c_old * c * beta, s_old * beta
        c_old, s_old, c, s = c, s, delta / safe(r1), beta_next / safe(r1)
        w_old, w = w, (v - r3 * w_old - r2 * w) / safe(r1)
        x = x + c * left * w
        left = -s * left
        v_old, v, beta = v, p / safe(beta_next), beta_next
    return x


def leading_eigenpairs(product: Product, size: int, wanted: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors of a symmetric, positive semidefinite matrix.

    Rayleigh-Ritz picks the best vectors of a search space. Those whose residual is down to rounding errors are
    locked; for the others inner MINRES solves the projected correction equations, and the corrections widen
    the space. It ends when nothing left in the space has a larger eigenvalue than the locked vectors.
    """
    wanted = min(wanted, size)
    space = orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, 2 * wanted))), np.zeros((size, 0)))
    image = product(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    scale = 0.0
    for rounds in range(MOST_ROUNDS):
        inner = space.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        scale = max(scale, *theta, *values)
        left = image - space * theta
        left = left - locked @ (locked.T @ left)
        small = np.linalg.norm(left, axis=0) <= 64 * np.finfo(float).eps * scale
        ready = int(np.argmin([*small, False]))  # leading vectors without a residual
        locked, values = np.hstack([locked, space[:, :ready]]), np.concatenate([values, theta[:ready]])
        space, image, theta, left = space[:, ready:], image[:, ready:], theta[ready:], left[:, ready:]
        enough = len(values) >= wanted and (not len(theta) or theta[0] <= np.sort(values)[-wanted])
        if enough or len(values) == size:
            best = np.argsort(-values, kind="stable")[:wanted]
            log.info("components after %d rounds: %s", rounds + 1, values[best])
            return values[best], locked[:, best]
        active = max(1, min(wanted - len(values), len(theta)))
        if space.shape[1] > BASIS:
            space, image = space[:, :2 * wanted], image[:, :2 * wanted]
        near = np.hstack([locked, space[:, :active]])
        project = lambda t: t - near @ (near.T @ t)
        shifts = theta[:active]
        more = minres(lambda t: project(product(project(t)) - shifts * t), -project(left[:, :active]), INNER_STEPS)
        more = orthonormal(project(more), locked, space)
        if not more.shape[1]:
            more = orthonormal(np.random.default_rng(seed + rounds + 1).standard_normal((size, active)), locked, space)
        space, image = np.hstack([space, more]), np.hstack([image, product(more)])
    raise RuntimeError(f"no convergence in {MOST_ROUNDS} rounds")


def on_grid(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x): each vector's entries rounded down to whole STEPS-ths, as long values.

    Vectors that are NULL or empty, hold a NULL, undefined or infinite entry (one of 2^44 or more counts as
    infinite), or differ in length from the commonest one are left out.
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 44)) & (F.size(entries) > 0)
    rows = table.where(usable).select(F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c * STEPS).cast("long")).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (lengths.length if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch of vectors of one length, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_whitening(vectors: DataFrame, wanted: int = 4) -> Whitening | None:
    """The leading components of the distinct vectors ``x``; None if there are no vectors.

    Equal vectors count once. They are stored in blocks, and each product with their centred covariance reads all
    blocks in parallel. A task returns one sum, whatever the number of its rows. Components without any variance
    are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0)).astype(np.int64)
                yield pa.record_batch([pa.array([x.tobytes()]), pa.array([len(x)]), pa.array([x.sum(axis=0).tolist()])], ["block", "rows", "sums"])

    blocks = saved(vectors.select("x").distinct().transform(in_tasks, pack, "block binary, rows long, sums array<long>"), "vector-blocks")
    by_place = blocks.select("rows", F.posexplode("sums")).groupBy("pos").agg(
        F.sum("rows").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")).orderBy("pos").collect()
    if not by_place:
        return None
    n, sums = by_place[0].n, [int(r["sum"]) for r in by_place]
    size, mean = len(sums), np.array([s / n for s in sums])

    def average(add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``add`` over all blocks of centred vectors, divided by their number."""
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [add(np.frombuffer(b, np.int64).reshape(-1, size) - mean) for batch in batches for b in batch.column(0).to_pylist()]
            if parts:
                yield pa.record_batch([pa.array([np.sum(parts, axis=0).tobytes()])], ["part"])

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [np.frombuffer(b) for batch in batches for b in batch.column(0).to_pylist()]
            if parts:
                yield pa.record_batch([pa.array([np.sum(parts, axis=0).tobytes()])], ["part"])

        parts = blocks.select("block").mapInArrow(scan, "part binary").repartition(1)
        return np.frombuffer(parts.mapInArrow(merge, "part binary").collect()[0].part) / n

    def product(w: np.ndarray) -> np.ndarray:
        return average(lambda x: x.T @ (x @ w)).reshape(w.shape)

    trace = float(average(lambda x: np.array([np.sum(x * x)]))[0])
    values, components = leading_eigenpairs(product, size, wanted)
    real = values > 1e-12 * trace
    values, components = values[real], components[:, real]
    error = 0.0
    if len(values):
        scaled = components / np.sqrt(values)
        error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return Whitening(n, sums, components, values, trace, error)


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component: id, component (from 1), deviation, whitened and explained.

    ``deviation`` is the exact sum of (count * x - sum) squared over all dimensions, NULL beyond 64 bits;
    ``explained`` is the component's share of the total variance.
    """
    n, sums, exact = model.count, np.array(model.sums, object), np.array(model.sums, np.float64)
    mean, axes = np.array([s / n for s in model.sums]), model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1)).astype(np.int64)
                if x.shape[1] * (n * float(np.abs(x).max()) + np.abs(exact).max()) ** 2 < 2.0 ** 62:
                    deviation = ((n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
                else:
                    wide = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
                    deviation = [d if d < 1 << 63 else None for d in wide]
                yield pa.record_batch([batch.column(0), pa.array(deviation, pa.int64()), pa.array(((x - mean) @ axes).tolist(), pa.list_(pa.float64()))],
                                      ["id", "deviation", "values"])

    id_type = vectors.schema["id"].dataType.simpleString()
    rows = vectors.transform(in_tasks, project, f"id {id_type}, deviation long, values array<double>")
    shares = F.array(*(F.lit(float(e / model.total_variance)) for e in model.variances))
    return rows.select("id", "deviation", F.posexplode("values").alias("pos", "whitened")).select(
        "id", (F.col("pos") + 1).alias("component"), "deviation", "whitened", F.get(shares, F.col("pos")).alias("explained"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the four leading components, with the fit's size and error."""
    vectors = on_grid(read_table(spark, folder, "embeddings"))
    model = fit_whitening(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return whitened(vectors, model).select(F.col("id").alias("vec_id"), "component", F.lit(model.count).cast("long").alias("n"),
                                           "deviation", "whitened", "explained", F.lit(model.identity_error).alias("identity_error"))
