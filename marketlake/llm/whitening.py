"""Whitening of embeddings: projection on the leading components, each scaled to variance one.

The components come from the Jacobi-Davidson method, which never forms the covariance matrix. It
needs only products of the covariance with a few vectors, and each of those is one Spark job over
the centred rows. A search space is widened by solutions of projected correction equations, which inner
MINRES steps solve for all open components at once; Rayleigh-Ritz picks the best components of the
space, and those whose residual has reached double precision are locked, the largest first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.sources.raw import read_raw

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: A residual below this share of the largest eigenvalue is as small as double precision allows.
PRECISION = 2e-14
#: MINRES steps for a correction equation, and how many search spaces to try before giving up.
INNER_STEPS, OUTER_STEPS = 6, 200
#: Partial sums are added up in so many groups before they reach the driver.
SUM_GROUPS = 16


def quantize(vectors: DataFrame) -> DataFrame:
    """vec_id and vector: the whole numbers floor(64 * c) of each entry c, packed as 64-bit integers.

    The shift by 1,000,000 is left out here, as it has no part in distances or covariances. Vectors
    that are NULL, empty, or hold NULL or a non-finite number are left out; repeated rows stay.
    """
    def pack(batches):
        for batch in batches:
            packed = []
            for vector in batch["embedding"].to_pylist():
                x = None if not vector or None in vector else np.floor(SCALE * np.array(vector, np.float64))
                if x is not None and np.isfinite(x).all() and np.abs(x).max() >= 2**40:
                    raise ValueError("an embedding holds a number too large to whiten")
                packed.append(None if x is None or not np.isfinite(x).all() else x.astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(packed, pa.binary())], ["vec_id", "vector"])

    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .mapInArrow(pack, "vec_id long, vector binary").where(F.col("vector").isNotNull()))


def matrix(column: pa.Array) -> np.ndarray:
    """The packed vectors of a column, which have one length, as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def squared_distances(x: np.ndarray, n: int, total: np.ndarray) -> list[int]:
    """The sum of (n * x - total)^2 for each row, as exact whole numbers of any size."""
    reach = (n * int(np.abs(x).max(initial=0)) + max(map(abs, total.tolist()), default=0)) ** 2 * x.shape[1]
    x, total = (x, total) if reach < 2**63 else (x.astype(object), total.astype(object))
    return ((n * x - total) ** 2).sum(1).tolist()


def summed(packed: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what `measure` returns for a block of them, always an array of one shape.

    Each task adds up its own blocks, and tasks in turn add up groups of those sums, always in the
    same order, so the driver gets at most SUM_GROUPS small arrays.
    """
    def partial(batches):
        total, first = None, None
        for batch in batches:
            if len(batch):
                part = measure(matrix(batch["vector"]))
                total = part if total is None else total + part
                first = first or batch["vector"][0].as_py() + repr(batch["vec_id"][0].as_py()).encode()
        if total is not None:
            yield pa.RecordBatch.from_pydict({"first": [first], "part": [total.tobytes()], "kind": [total.dtype.str], "shape": [list(total.shape)]}, schema)

    def add(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["first"], r["part"]))
        total = sum(np.frombuffer(r["part"], r["kind"]) for r in rows)
        return pa.Table.from_pylist([rows[0] | {"part": total.tobytes()}], schema)

    schema = pa.schema([("first", pa.binary()), ("part", pa.binary()), ("kind", pa.string()), ("shape", pa.list_(pa.int64()))])
    parts = packed.mapInArrow(partial, "first binary, part binary, kind string, shape array<long>")
    group = F.pmod(F.xxhash64("first"), F.lit(SUM_GROUPS)).alias("group")
    rows = sorted(parts.groupBy(group).applyInArrow(add, parts.schema).collect(), key=lambda r: bytes(r["first"]))
    return sum(np.frombuffer(bytes(r["part"]), r["kind"]) for r in rows).reshape(rows[0]["shape"])


def orthonormal(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `vectors` add to the orthonormal columns of `others`."""
    lengths = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, lengths > 0] / lengths[lengths > 0]
    for least in (1e-8, 0.5):  # the second pass removes what rounding left of `others`
        vectors = vectors - others @ (others.T @ vectors)
        left, values, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, values > least]
    return vectors


def corrections(product: Callable, residuals: np.ndarray, values: np.ndarray, found: np.ndarray, steps: int) -> np.ndarray:
    """Solve (1 - QQ')(A - value)(1 - QQ') t = -residual by MINRES, for each column at the same time.

    Q has the columns of `found`. Every step takes one product with all columns.
    """
    away = lambda x: x - found @ (found.T @ x)
    apply = lambda x: away(product(away(x)) - x * values)
    safe = lambda x: np.where(x > 0, x, 1)
    v = away(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v, before = v / safe(beta), np.zeros_like(v)
    eta, old_beta = beta.copy(), np.zeros_like(beta)
    c = c_old = np.ones_like(beta)
    s = s_old = np.zeros_like(beta)
    w = w_old = np.zeros_like(v)
    t = np.zeros_like(v)
    for _ in range(steps):
        following = apply(v)
        alpha = (v * following).sum(0)
        following = following - alpha * v - old_beta * before
        new_beta = np.linalg.norm(following, axis=0)
        d = c * alpha - c_old * s * old_beta
        r1 = np.hypot(d, new_beta)
        r2, r3 = s * alpha + c_old * c * old_beta, s_old * old_beta
        c_old, s_old, c, s = c, s, d / safe(r1), new_beta / safe(r1)
        w_old, w = w, (v - r3 * w_old - r2 * w) / safe(r1)
        t = t + c * eta * w
        eta = -s * eta
        before, v, old_beta = v, following / safe(new_beta), new_beta
    return t


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric operator.

    `product` applies the operator, which must have no negative eigenvalues, to the columns of a matrix.
    """
    wanted = min(wanted, size)
    width = min(size, wanted + 8)  # a few more than wanted keep the last ones apart from what follows
    none = np.zeros((size, 0))
    basis = orthonormal(np.random.default_rng(0).standard_normal((size, width)), none)
    image = product(basis)
    locked, locked_values = none, np.zeros(0)
    for _ in range(OUTER_STEPS):
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = basis @ turn, image @ turn
        largest = max(values.max(initial=0), locked_values.max(initial=0))
        open_ = min(width, size) - locked.shape[1]
        residuals = ritz_image[:, :open_] - ritz[:, :open_] * values[:open_]
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= PRECISION * np.sqrt(size) * largest
        done = int(np.argmin(exact)) if not exact.all() else len(exact)
        locked = np.hstack([locked, ritz[:, :done]])
        locked_values = np.concatenate([locked_values, values[:done]])
        if locked.shape[1] >= wanted:
            order = np.argsort(-locked_values, kind="stable")[:wanted]
            return locked_values[order], locked[:, order]
        keep = max(2 * width, size // 8)  # start again from the best of a search space that has grown too wide
        basis, image = ritz[:, done:], ritz_image[:, done:]
        if basis.shape[1] > 2 * keep:
            basis, image = basis[:, :keep], image[:, :keep]
        residuals, values, exact = residuals[:, done:], values[done:open_], exact[done:]
        todo = ~exact
        near = np.hstack([locked, basis[:, : len(todo)]])
        fresh = corrections(product, residuals[:, todo], values[todo], near, INNER_STEPS)
        fresh = orthonormal(fresh, np.hstack([locked, basis]))
        if fresh.shape[1]:
            basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])
        else:  # nothing can widen the space: renew its images, which rounding has worn
            basis = orthonormal(basis, locked)
            image = product(basis)
    raise ArithmeticError(f"components not found to double precision in {OUTER_STEPS} steps")


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened coordinates on the leading components of all vectors.

    Entries c count as floor(64 * c) + 1,000,000. Returns a row for each vector and component: vec_id,
    component (from 1, by falling variance), n (vectors in all), deviation (n^2 times the squared distance from
    the mean, an exact whole number), whitened, explained (the component's share of the variance) and
    identity_error (largest difference between the covariance of the whitened coordinates and the identity).

    Vectors that are NULL, empty, or hold NULL or a non-finite number take no part. Repeated rows and ids
    each count. Components without variance can't be scaled and are left out, so equal vectors, or a single one,
    give no rows, as does an empty table. Vectors of different lengths raise a ValueError.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    packed = stored(quantize(vectors), "whole")
    n, shortest, longest = packed.agg(F.count(F.lit(1)), F.min(F.length("vector")), F.max(F.length("vector"))).first()
    if shortest != longest:
        raise ValueError("embeddings must have one length")
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    total = summed(packed, lambda x: x.sum(0))
    mean = total / n
    variance = float(summed(packed, lambda x: ((x - mean) ** 2).sum(keepdims=True))[0, 0]) / n

    def product(b: np.ndarray) -> np.ndarray:
        return summed(packed, lambda x: (x - mean).T @ ((x - mean) @ b)) / n

    values, axes = leading_components(product, len(mean), components)
    varied = values > 1e-12 * variance
    values, axes = values[varied], axes[:, varied]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    covariance = summed(packed, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())

    def project(batches):
        width = len(values)
        for batch in batches:
            if len(batch):
                x = matrix(batch["vector"])
                row = pa.array(np.repeat(np.arange(len(x)), width))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(row), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(row), n, np.int64)), pa.array(squared_distances(x, n, total), pa.decimal128(38, 0)).take(row),
                     pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(row), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.mapInArrow(project, schema)


def run_embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components."""
    return whitened(read_raw(spark, sf_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
