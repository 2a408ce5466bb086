"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it; the distances of a pivot are cut into
rings. By the triangle inequality a query's distance to a ring is at least the gap between the ring
and the query's own distance from the pivot, which bounds any inner product in the ring from above. A
query first searches its most promising rings, until those hold enough vectors, and then only the
rings whose bound reaches its k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.sources.raw import read_raw

SCALE = 1024
#: Pivots and ring borders come from a sample of about this many vectors; all vectors are indexed.
SAMPLE = 4000
PIVOTS, RINGS = 32, 8
#: Vectors, and queries, that are compared in one piece.
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 256


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that are far from each other: each next one is the farthest from those before."""
    chosen = [0] if len(sample) else []
    far = ((sample - sample[0]) ** 2).sum(1) if len(sample) else np.zeros(0)
    while chosen and len(chosen) < count and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = np.maximum((vectors**2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(1), 0)
    best = squares.argmin(1)
    return best, np.sqrt(((vectors - pivots[best]) ** 2).sum(1))


def ring_bounds(queries: np.ndarray, pivots: np.ndarray, rings: np.ndarray) -> np.ndarray:
    """Upper bounds of the inner product of each query with any vector of each ring.

    `rings` has a row for each ring: pivot, smallest and largest distance, largest norm.
    """
    pivot, low, high, norm = pivots[rings[:, 0].astype(int)], rings[:, 1], rings[:, 2], rings[:, 3]
    lengths = np.sqrt((queries**2).sum(1))[:, None]
    away = np.sqrt(np.maximum(lengths**2 - 2 * queries @ pivot.T + (pivot**2).sum(1), 0))
    gap = np.maximum(0, np.maximum(away - high, low - away) - 1e-3)
    by_distance = (lengths**2 + norm**2 - gap**2) / 2
    by_pivot = queries @ pivot.T + lengths * high
    return np.minimum(by_distance, by_pivot) + 1  # a score is an integer; 1 covers rounding


def _matrix(column: pa.Array) -> np.ndarray:
    """Quantized vectors, which are stored as little-endian 64-bit integers."""
    return np.array([np.frombuffer(v, "<i8") for v in column.to_pylist()], np.float64)


def quantize(vectors: DataFrame) -> DataFrame:
    """vec_id and vector: floor(1024 * x) of each component, packed. Vectors that are NULL, empty, or hold
    NULL or a non-finite number are left out. Rows that share an id count as one."""
    def pack(batches):
        for batch in batches:
            packed = []
            for vector in batch["embedding"].to_pylist():
                x = None if not vector or None in vector else np.array(vector, np.float64)
                packed.append(None if x is None or not np.isfinite(x).all() else np.floor(SCALE * x).astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(packed, pa.binary())], ["vec_id", "vector"])

    return (vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .mapInArrow(pack, "vec_id long, vector binary").where(F.col("vector").isNotNull())
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def top_k(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """For each vector for which the Column `is_query` holds, the `k` others of the highest inner product.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Vectors shorter than the
    longest one count as ending in zeros. With fewer than k others, all are returned; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    packed = stored(quantize(vectors), "vectors")
    total, longest, shortest = packed.agg(F.count("vector"), F.max(F.length("vector")), F.min(F.length("vector"))).first()
    if longest != shortest:
        packed = packed.withColumn("vector", F.rpad("vector", longest, F.lit(b"\0")))
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < min(1.0, SAMPLE / max(total, 1)) * 1_000_000
    rows = packed.where(draw).orderBy("vec_id").collect() or packed.limit(1).collect()
    sample = _matrix(pa.array([bytes(r["vector"]) for r in rows], pa.binary()))
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = choose_pivots(sample)
    nearest, distance = nearest_pivot(sample, pivots)
    borders = [np.quantile(distance[nearest == p], np.arange(1, RINGS) / RINGS) for p in range(len(pivots))]

    def key(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vector"])
                pivot, away = nearest_pivot(x, pivots)
                ring = [p * RINGS + int(np.searchsorted(borders[p], d, "right")) for p, d in zip(pivot, away)]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], pa.array(ring, pa.int32()), pa.array(away), pa.array(np.sqrt((x**2).sum(1)))],
                    ["vec_id", "vector", "ring", "distance", "norm"])

    keyed = stored(packed.mapInArrow(key, "vec_id long, vector binary, ring int, distance double, norm double"), "keyed")
    stats = keyed.groupBy("ring").agg(F.count(F.lit(1)), F.min("distance"), F.max("distance"), F.max("norm")).orderBy("ring").collect()
    sizes = np.array([r[1] for r in stats])  # at most 256 rings
    rings = np.array([[r[0] // RINGS, *r[2:]] for r in stats], float)
    names = np.array([r[0] for r in stats])

    parts = F.create_map(*[F.lit(int(x)) for n, s in zip(names, sizes) for x in (n, -(-s // BLOCK_VECTORS))])
    blocks = stored(keyed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("ring")])).groupBy("ring", "part").agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("vectors")).select("ring", "vectors"), "blocks")
    queries = keyed.where(is_query).select("vec_id", "vector")

    def visits(later: bool):
        def plan(batches):
            for batch in batches:
                if not len(batch):
                    continue
                bounds = ring_bounds(_matrix(batch["vector"]), pivots, rings)
                order = np.argsort(-bounds, 1, kind="stable")
                held = np.cumsum(sizes[order], 1) - sizes[order]  # vectors in the rings before
                first = np.zeros(bounds.shape, bool)
                np.put_along_axis(first, order, held <= k, 1)
                reached = np.array([-np.inf if s is None else s for s in batch["reached"].to_pylist()])
                query, ring = np.nonzero(~first & (bounds >= reached[:, None]) if later else first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[ring], pa.int32()), *(batch[c].take(pa.array(query)) for c in ("vec_id", "vector", "reached"))],
                    ["ring", "query_id", "query", "reached"])
        return plan

    def best_in_blocks(batches):
        for batch in batches:
            for found, asked in zip(batch["vectors"], batch["queries"]):
                ids = np.array([v["vec_id"].as_py() for v in found])
                x, asked = _matrix(pa.array([v["vector"].as_py() for v in found])), asked.as_py()
                q = _matrix(pa.array([a["query"] for a in asked]))
                if np.abs(x).max() * np.abs(q).max() * x.shape[1] >= 2**53:  # too large for exact floats
                    x, q = x.astype(np.int64), q.astype(np.int64)
                scores, out = (q @ x.T).astype(np.int64), []
                for a, row in zip(asked, scores):
                    fit = np.flatnonzero((ids != a["query_id"]) & (row >= (a["reached"] if a["reached"] is not None else row.min())))
                    if len(fit) > k:  # all that tie with the k-th stay for the order by id
                        fit = fit[row[fit] >= np.partition(row[fit], -k)[-k]]
                    fit = fit[np.lexsort((ids[fit], -row[fit]))[:k]]
                    out += [(a["query_id"], int(ids[i]), int(row[i])) for i in fit]
                yield pa.RecordBatch.from_arrays([pa.array([o[c] for o in out], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

    def search(plan: DataFrame) -> DataFrame:
        piece = F.pmod(F.xxhash64("query_id"), F.lit(-(-total // BLOCK_QUERIES // 100) or 1))
        asked = plan.groupBy("ring", piece.alias("piece")).agg(F.collect_list(F.struct("query_id", "query", "reached")).alias("queries"))
        return blocks.join(asked, "ring").select("vectors", "queries").mapInArrow(best_in_blocks, "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    visit = "ring int, query_id long, query binary, reached long"
    start = queries.withColumn("reached", F.lit(None).cast("long")).mapInArrow(visits(False), visit)
    near = stored(search(start).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "near")
    kth = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
    more = search(queries.join(kth, "vec_id", "left").select("vec_id", "vector", "reached").mapInArrow(visits(True), visit))
    every = near.drop("rank").unionByName(more)
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for each hundredth one."""
    return top_k(read_raw(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
