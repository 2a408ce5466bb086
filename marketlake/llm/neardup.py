"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Each document's set of word shingles is sampled by 128 MinHash values. Documents that agree on a band of
four values are candidates; at a similarity of 0.75 one of 32 bands agrees in all but 5 of a million
pairs. The samples are also folded into an odd sketch, a bitmap of parities: the bits that differ
between two sketches count how many samples differ, which sorts out most candidates before their
full sets are compared.

A group of m near copies isn't compared pair by pair. Every member of a band's bucket is first
compared with the one that shares most bands with others; only where that leaves a bucket in several components are
members of different components compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.words import NOT_SPACE, Words, mix, runs, split_words
from marketlake.sources.raw import read_raw

SHINGLE = 5
SIMILAR_PERCENT = 75
BANDS, ROWS_A_BAND = 32, 4
#: Odd sketches fold samples into parity bits, four bits a sample. All documents have a small sketch;
#: candidates that are left between components have a large one.
SMALL, LARGE = BANDS * ROWS_A_BAND, 1024
BITS_A_SAMPLE = 4
#: Pairs go on to the full comparison from this estimate. The standard deviation at a similarity of 0.75 is
#: 0.04 for small and 0.016 for large sketches.
LIKELY_FROM = {SMALL: 0.55, LARGE: 0.68}

_draw = np.random.default_rng(4)
_PLACES = _draw.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _draw.integers(1, 1 << 31, LARGE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, LARGE, dtype=np.uint32)
_ROW_BITS = np.uint64(13)


def distinct_shingles(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes (51 bits) of all rows, and where each row's begin and end.

    A shingle is five words in a row; a text of fewer words is one shingle, and one without words has none.
    """
    h, n = words.hashes, len(words.hashes)
    begin = np.searchsorted(words.rows, np.arange(rows + 1))
    counts = np.diff(begin)
    full = np.flatnonzero(words.rows[: n - SHINGLE + 1] == words.rows[SHINGLE - 1 :]) if n >= SHINGLE else np.zeros(0, np.int64)
    sums = np.zeros(len(full), np.uint64)
    for k, place in enumerate(_PLACES):
        sums += h[full + k] * place
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    short_sums = counts[short].astype(np.uint64)
    for k in range(SHINGLE - 1):
        held = counts[short] > k
        short_sums[held] += h[begin[short[held]] + k] * _PLACES[k]
    hashes = mix(np.concatenate((sums, short_sums))) >> _ROW_BITS
    keyed = np.concatenate((words.rows[full], short)).astype(np.uint64) << (np.uint64(64) - _ROW_BITS) | hashes
    keyed.sort()
    if len(keyed):
        keyed = keyed[np.concatenate(([True], keyed[1:] != keyed[:-1]))]
    cuts = np.searchsorted(keyed, np.arange(rows, dtype=np.uint64) << (np.uint64(64) - _ROW_BITS))
    return keyed & ((np.uint64(1) << (np.uint64(64) - _ROW_BITS)) - np.uint64(1)), np.append(cuts, len(keyed))


def set_names(shingles: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows that have shingles: two sums that together identify the set."""
    held = cuts[:-1][np.diff(cuts) > 0]
    return tuple(np.add.reduceat(mix(shingles + np.uint64(k)), held).astype(np.int64) for k in (1, 2))


def min_hashes(shingles: np.ndarray, cuts: np.ndarray, samples: int) -> np.ndarray:
    """For rows that have shingles: `samples` MinHash values, each mixed with its number."""
    held, short = cuts[:-1][np.diff(cuts) > 0], mix(shingles).astype(np.uint32)
    out = np.empty((len(held), samples), np.uint64)
    for j in range(samples):
        out[:, j] = np.minimum.reduceat((short ^ _SHIFTS[j]) * _FACTORS[j], held)
    return mix(out | np.arange(samples, dtype=np.uint64) << np.uint64(32))


def band_keys(samples: np.ndarray) -> np.ndarray:
    return mix(np.add.reduce(samples.reshape(len(samples), BANDS, ROWS_A_BAND) * _PLACES[:ROWS_A_BAND], 2))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps in which a bit is set if an odd number of samples fall on it."""
    rows, bits = len(samples), samples.shape[1] * BITS_A_SAMPLE
    places = np.arange(rows)[:, None] * bits + (samples % np.uint64(bits)).astype(np.int64)
    parity = (np.bincount(places.ravel(), minlength=rows * bits) & 1).astype(np.uint8)
    return np.packbits(parity).view(np.uint64).reshape(rows, bits // 64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.astype(np.int64).ravel()))


def _sign(batches):
    for batch in batches:
        ids = batch["doc_id"]
        for first, last, data, offsets in runs(batch["text"]):
            shingles, cuts = distinct_shingles(split_words(data, offsets, NOT_SPACE), last - first)
            sizes, own = np.diff(cuts), ids.slice(first, last - first)
            empty = own.filter(pa.array(sizes == 0))
            none = [pa.nulls(len(empty), t) for t in _SIGNED.types[2:]]
            yield pa.RecordBatch.from_arrays([empty, pa.array(np.zeros(len(empty), np.int64)), *none], schema=_SIGNED)
            if len(shingles):
                samples = min_hashes(shingles, cuts, SMALL)
                yield pa.RecordBatch.from_arrays(
                    [own.filter(pa.array(sizes > 0)), pa.array(sizes[sizes > 0]), *map(pa.array, set_names(shingles, cuts)),
                     _lists(band_keys(samples)), _lists(odd_sketches(samples))], schema=_SIGNED)


_SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                     ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])


def _shingle_sets(batches):
    for batch in batches:
        for first, last, data, offsets in runs(batch["text"]):
            shingles, cuts = distinct_shingles(split_words(data, offsets, NOT_SPACE), last - first)
            if len(shingles):
                lists = pa.ListArray.from_arrays(np.unique(cuts).astype(np.int32), pa.array(shingles.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, set_names(shingles, cuts)), lists, _lists(odd_sketches(min_hashes(shingles, cuts, LARGE)))],
                                                 ["set_a", "set_b", "shingles", "large"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of `edges` (a, b) reaches: columns id, component.

    Each round takes over the smallest label among neighbours and then that label's own label, so the
    number of rounds grows with the logarithm of the longest path.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near")))
        best = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        best = stored(best, "labels")
        onward = best.select(F.col("id").alias("via"), F.col("to").alias("onward"))
        moved = stored(best.join(onward, best["to"] == onward["via"]).select(
            "id", F.least("to", "onward").alias("component"), "was"), "labels")
        labels = moved.select("id", "component")
        if moved.where("component != was").isEmpty():
            return labels


def _likely(x: Column, y: Column, samples: int) -> Column:
    """Whether two odd sketches differ in as few bits as those of similar sets."""
    bits = samples * BITS_A_SAMPLE
    most = int(bits / 2 * (1 - np.exp(-4 * samples * (1 - LIKELY_FROM[samples]) / bits)))
    if samples == SMALL:  # short enough to be compiled as one expression
        return sum((F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(bits // 64)), F.lit(0)) <= most
    different = F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(different, F.lit(0), lambda total, n: total + n) <= most


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Returns doc_id, n_shingles, component_id (the smallest id that a chain of links reaches) and kept
    (whether that is the document itself), a row for each row of `docs`. NULL texts and texts without
    words have no shingles and no links. Repeated rows share a component. Rows with a NULL id take
    part as copies only: they get the component of equal texts, if one of those has an id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "signed")

    # Documents with equal sets are one node, named after one of their rows.
    key = ["set_a", "set_b"]
    sets = stored(signed.where("n_shingles > 0").groupBy(key).agg(F.min("row").alias("id"), F.min("doc_id").alias("smallest")), "sets")
    nodes = stored(signed.withColumnRenamed("row", "id").join(sets.select(*key, "id"), [*key, "id"])
                   .select("id", "doc_id", *key, "bands", "sketch"), "nodes")
    sketches = nodes.select("id", "sketch")

    banded = nodes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"), "members")
    # The text that others were made from has the most company over all its bands.
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    centers = members.join(company, "id").groupBy("band").agg(F.max(F.struct("company", "id")).alias("most")).select("band", F.col("most.id").alias("center"))

    # Only the texts of candidates are read again for their full sets.
    involved = nodes.join(members.select("id").distinct(), "id").select(F.col("doc_id").alias("wanted"), *key, "id")
    found = texts.join(involved.select("wanted").distinct().hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    shingles = stored(found.mapInArrow(_shingle_sets, "set_a long, set_b long, shingles array<long>, large array<long>")
                      .join(involved, key).select("id", "shingles", "large").dropDuplicates(["id"]), "shingles")

    def with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
        a = values.select(F.col("id").alias("a"), F.col(name).alias("of_a"))
        b = values.select(F.col("id").alias("b"), F.col(name).alias("of_b"))
        return pairs.join(a, "a").join(b, "b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - common
        return with_both(pairs, shingles, "shingles").where(100 * common >= SIMILAR_PERCENT * union).select("a", "b")

    star = members.join(centers, "band").where("id != center").select(
        F.greatest("id", "center").alias("a"), F.least("id", "center").alias("b")).distinct()
    star = with_both(star, sketches, "sketch").where(_likely(F.col("of_a"), F.col("of_b"), SMALL)).select("a", "b")
    links = stored(confirmed(star), "links")
    labels = components(links)

    placed = members.select("band", "id").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    # In a bucket of two, the only pair has been compared.
    mixed = mixed.where("n > 2 and low < high").select("band")
    rest = stored(placed.join(mixed, "band").join(nodes.select("id", "sketch", "bands"), "id").join(shingles.select("id", "large"), "id"), "rest")
    x, y = rest.alias("x"), rest.alias("y")
    apart = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component"))
                   & _likely(F.col("x.sketch"), F.col("y.sketch"), SMALL)
                   & _likely(F.col("x.large"), F.col("y.large"), LARGE)
                   # A pair that shares several bands counts in the first of them only.
                   & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band"))).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    more = stored(confirmed(apart), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    grouped = sets.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(smallest, "component").select(*key, "component_id")
    linked = signed.where("n_shingles > 0").select("doc_id", "n_shingles", *key).join(named, key).select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat an id and a text one stays. Rows with a NULL id stay, one for each text.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("key"), F.xxhash64("text").alias("copy"))
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("key")).distinct()
    named = rows.join(kept, "key", "left_semi").dropDuplicates(["key", "copy"])
    return named.unionByName(rows.where("key is null").dropDuplicates(["key", "copy"])).select("row.*")


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_raw(spark, sf_dir, "documents"))
