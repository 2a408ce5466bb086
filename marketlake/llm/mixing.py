"""A mix of documents in which every source holds its target share of all words.

A source's share is reached by taking each of its documents the same number of times on average. The
whole part of that number is taken as it is; for the rest, the cube method draws a balanced sample: it moves the
fractional probabilities of three documents at a time along the null space of the constraints (words
and documents taken), at random in either direction, until one of the three is in or out. What is
left in the end, a few documents of each source, is the landing problem, solved by trying all choices.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.sources.raw import read_raw

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
#: Documents of a source that are sampled in one piece, and those that each piece leaves for the landing.
SHARE_ROWS, RESERVE = 2000, 14
_EPSILON = 1e-9


def word_count(text):
    """Number of words of a text: stretches without space, tab or line break. NULL has none."""
    first_letters = F.regexp_replace(text, r"[\x20\x09-\x0D]*+([^\x20\x09-\x0D])?+[^\x20\x09-\x0D]*+", "$1")
    return F.coalesce(F.length(first_letters), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Iterable[float] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """By source: documents, source_size, and target, its share of all words.

    Sources by code point, NULL last, weigh as in `weights`, over and over. No target exceeds `most` times the
    source's size; what is above goes to the others by weight. One row for each source is worked on.
    """
    weights = list(weights)
    sources = sized.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    sources = sources.withColumn("weight", weight)
    # Sources fill up in rising order of size for their weight. The level that the others share, once those before a
    # source are full, rises as long as that source is overfilled, and falls from then on.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    level = F.max("level").over(everything)
    return sources.select("source", "documents", "source_size",
                          F.least(level * F.col("weight"), (most * F.col("source_size")).cast("double")).alias("target"))


def flight(chance: np.ndarray, sizes: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while their sum, and their sum weighted by size, stay as they are.

    At most two chances stay between 0 and 1. Each keeps its expected value.
    """
    chance, sizes, coins = chance.tolist(), sizes.tolist(), draw.random(len(chance)).tolist()
    live: list[int] = []
    for i, p in enumerate(chance):
        if not _EPSILON < p < 1 - _EPSILON:
            continue
        live.append(i)
        if len(live) < 3:
            continue
        a, b, c = (sizes[j] for j in live)
        step = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        moves = [(j, s) for j, s in zip(live, step) if s]
        up = min((1 - chance[j]) / s if s > 0 else -chance[j] / s for j, s in moves)
        down = min(chance[j] / s if s > 0 else (chance[j] - 1) / s for j, s in moves)
        by = up if coins[i] * (up + down) < down else -down
        for j, s in moves:
            chance[j] += by * s
        live = [j for j in live if _EPSILON < chance[j] < 1 - _EPSILON]
    return np.array(chance)


def landing(chance: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the last few documents: of all choices, one with the least gap in words and documents.

    One document too many or too few counts as much as one word.
    """
    words, count = np.zeros(1), np.zeros(1)
    for size in sizes:  # the sums of all choices; bit i of a choice's number stands for document i
        words, count = np.concatenate([words, words + size]), np.concatenate([count, count + 1])
    best = int((np.abs(words - chance @ sizes) + np.abs(count - chance.sum())).argmin())
    return (best >> np.arange(len(sizes)) & 1).astype(float)


def _sample(last: bool):
    """A function that samples one share of one source's documents; `last` solves the landing problem too."""
    def sample(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        chance, sizes = table["chance"].to_numpy().copy(), table["size"].to_numpy().astype(float)
        name = f"{table['source'][0].as_py()}:{table['share'][0].as_py()}:{len(table)}"
        # Half of the reserve are the largest documents, which would weigh most if left over; the rest follow from the order.
        kept = np.zeros(len(chance), bool)
        kept[np.argsort(-sizes, kind="stable")[: RESERVE // 2]] = True
        kept[np.flatnonzero(~kept)[: RESERVE - RESERVE // 2]] = True
        chance[~kept] = flight(chance[~kept], sizes[~kept], np.random.default_rng(zlib.crc32(name.encode())))
        undecided = (chance > _EPSILON) & (chance < 1 - _EPSILON)
        if last:
            chance[undecided] = landing(chance[undecided], sizes[undecided])
            undecided[:] = False
        chance[~undecided] = chance[~undecided].round()
        return (table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))
                .set_column(table.schema.get_field_index("decided"), "decided", pa.array(~undecided)))
    return sample


def mix_sources(docs: DataFrame, weights: Iterable[float] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """How often to take each document, so that the words of each source come near its target.

    Returns doc_id, size (words), source_size, target (words due to the document's source) and copies, from 0 to
    `most`. NULL and empty texts have size 0. Repeated rows are documents of their own, and reruns over the same
    rows agree, however the rows are stored. An empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized, weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.xxhash64("doc_id", "size")
    rows = (sized.alias("d").join(targets.alias("its"), F.col("d.source").eqNullSafe(F.col("its.source")))
            .select("doc_id", "d.source", "size", "source_size", "target", F.floor(rate).cast("int").alias("whole"),
                    (rate - F.floor(rate)).alias("chance"), draw.alias("draw"),
                    F.ceil(F.col("documents") / SHARE_ROWS).cast("long").alias("shares"), F.lit(False).alias("decided")))
    done: DataFrame | None = None
    while rows is not None:
        shared = rows.withColumn("share", F.pmod(F.xxhash64("draw", "shares"), "shares"))
        pieces = []
        for last in (True, False):  # sources that fit in one share are finished
            part = shared.where((F.col("shares") <= 1) == F.lit(last))
            pieces.append(part.groupBy("source", "share").applyInArrow(_sample(last), shared.schema))
        result = stored(pieces[0].unionByName(pieces[1]), "sampled")
        decided, left = result.where("decided"), result.where("not decided")
        done = decided if done is None else done.unionByName(decided)
        fewer = F.ceil(F.col("shares") * (RESERVE + 2) / SHARE_ROWS).cast("long")
        rows = left.withColumn("shares", fewer).drop("share") if not left.isEmpty() else None
    return done.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies"))


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the words that the mix takes from each."""
    mixed = mix_sources(read_raw(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
