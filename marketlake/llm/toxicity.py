"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are confirmed as toxic, and the unlabelled rest holds more of them. Non-negative
positive-unlabelled learning corrects for that: with the share of toxic texts (the class prior) known,
the risk on clean texts is the risk on unlabelled texts less the part that toxic ones contribute. It can't
be below zero; where it would be, training steps back instead of fitting the noise. The model is
linear over hashed words and beginnings of words.

A text is scored by its most toxic stretch of words. So a long clean text gathers no evidence from
scattered words, and one toxic passage counts wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import LETTERS_DIGITS, Words, mix, runs, span_hashes, split_words
from marketlake.sources.raw import read_raw

#: Bounds of the training sample: confirmed toxic texts, and unlabelled ones (about).
MAX_POSITIVE = 3000
MAX_UNLABELLED = 9000
FEATURE_BITS = 32
#: Stretches have twice as many words, and each begins in the middle of the one before it.
HALF_STRETCH = 100
#: A word counts by its whole and by its first 4 and 6 bytes.
BEGINNINGS = (4, 6)
#: A feature has a weight if so many confirmed toxic texts hold it, and they hold it so many times as
#: often as unlabelled texts do.
MIN_POSITIVE_TEXTS = 5
MIN_LIFT = 4.0
TOXIC_FROM = 0.3


class Model(NamedTuple):
    """Score = sigmoid(bias + sum of the weights of the features that a stretch of words holds)."""

    bias: float
    features: np.ndarray  # rising numbers of features with a weight
    weights: np.ndarray


def _features(words: Words) -> Iterator[np.ndarray]:
    """Numbers of the features of each word: its whole, then its beginnings."""
    shift = np.uint64(64 - FEATURE_BITS)
    yield words.hashes >> shift
    for k, length in enumerate(BEGINNINGS, 1):
        ends = np.minimum(words.starts + length, words.ends)
        yield mix(span_hashes(words.prefix, words.starts, ends) + np.uint64(k)) >> shift


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, row after the last, and distinct (row, feature) pairs."""
    for first, last, data, offsets in runs(column):
        words = split_words(data, offsets, LETTERS_DIGITS)
        rows = words.rows.astype(np.uint64) << np.uint64(FEATURE_BITS)
        pairs = np.unique(np.concatenate([rows | feature for feature in _features(words)]))
        yield first, last, (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def text_margins(column: pa.Array, model: Model) -> np.ndarray:
    """For each text, the evidence of its most toxic stretch of words."""
    out = np.full(len(column), model.bias)
    if not len(model.features):
        return out
    features = model.features.astype(np.uint64)
    likely, coarse = np.zeros(1 << 20, bool), np.uint64(FEATURE_BITS - 20)
    likely[features >> coarse] = True
    for first, last, data, offsets in runs(column):
        words = split_words(data, offsets, LETTERS_DIGITS)
        counts = np.bincount(words.rows, minlength=last - first)
        halves = np.maximum(1, -(-counts // HALF_STRETCH))
        begins = np.cumsum(halves) - halves
        nth = np.arange(len(words.rows)) - (np.cumsum(counts) - counts)[words.rows]
        pairs = []
        for feature in _features(words):
            at = np.flatnonzero(likely[feature >> coarse])
            place = np.minimum(np.searchsorted(features, feature[at]), len(features) - 1)
            same = features[place] == feature[at]
            at, place = at[same], place[same]
            half = nth[at] // HALF_STRETCH
            stretch = begins[words.rows[at]] + half
            pairs += [stretch * len(features) + place, ((stretch - 1) * len(features) + place)[half > 0]]
        stretches, places = np.divmod(np.unique(np.concatenate(pairs)), len(features))
        out[first:last] += np.maximum.reduceat(np.bincount(stretches, model.weights[places], int(halves.sum())), begins)
    return out


def _places(found: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Where those of `found` that are among the rising `features` stand in them."""
    place = np.minimum(np.searchsorted(features, found), len(features) - 1)
    return place[features[place] == found]


def fit_nonnegative_pu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                       steps: int = 300, rate: float = 0.1, shrink: float = 0.0005) -> Model:
    """Train on the feature sets of texts. Without positive or unlabelled texts, every score is the prior."""
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    none = Model(float(np.log(prior / (1 - prior))), np.zeros(0, np.int64), np.zeros(0))
    if not positive or not unlabelled:
        return none
    features, counts = np.unique(np.concatenate(positive), return_counts=True)
    often = counts >= min(MIN_POSITIVE_TEXTS, len(positive))
    features, counts = features[often], counts[often]
    if not len(features):
        return none
    usual = np.bincount(np.concatenate([_places(x, features) for x in unlabelled]), minlength=len(features)) / len(unlabelled)
    features = features[counts / len(positive) >= MIN_LIFT * usual]
    if not len(features):
        return none
    held = [_places(x, features) for x in (*positive, *unlabelled)]
    rows, columns = np.repeat(np.arange(len(held)), [len(x) for x in held]), np.concatenate(held)
    is_positive = np.arange(len(held)) < len(positive)
    n_positive, n_unlabelled = len(positive), len(unlabelled)

    weights, bias = np.zeros(len(features)), none.bias
    moment, spread, bias_moment, bias_spread = np.zeros(len(features)), np.zeros(len(features)), 0.0, 0.0
    for step in range(1, steps + 1):
        margin = bias + np.bincount(rows, weights[columns], len(held))
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)  # the loss of calling a text clean
        clean_risk = as_clean[~is_positive].mean() - prior * as_clean[is_positive].mean()
        # Slopes of the risk by margin: toxic texts called toxic, and the corrected risk on clean ones.
        on_toxic = np.where(is_positive, prior * (toxic - 1) / n_positive, 0)
        on_clean = np.where(is_positive, -prior * toxic / n_positive, toxic / n_unlabelled)
        slope = on_toxic + on_clean if clean_risk >= 0 else -on_clean
        gradient, bias_gradient = np.bincount(columns, slope[rows], len(features)), slope.sum()
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        bias_moment, bias_spread = 0.9 * bias_moment + 0.1 * bias_gradient, 0.99 * bias_spread + 0.01 * bias_gradient**2
        pace, level = rate / (1 - 0.9**step), 1 - 0.99**step
        weights -= pace * moment / (np.sqrt(spread / level) + 1e-5)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * shrink / (np.sqrt(spread / level) + 1e-3), 0)
        bias -= pace * bias_moment / (np.sqrt(bias_spread / level) + 1e-5)
    kept = weights != 0
    return Model(float(bias), features[kept], weights[kept])


def learn_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Model:
    """Train on `docs`, of which `labels` confirms some as toxic (`toxic` = 1).

    The prior is the share of toxic rows among those labelled, unless it is given. At most 3,000
    confirmed texts and about 9,000 unlabelled ones are used, chosen by a hash of their ids; only
    hashed features of those reach the driver. NULL ids and labels teach nothing.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    if prior is None:
        prior = labelled.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.01
    order = F.xxhash64("doc_id", F.lit(7))
    confirmed = labelled.where("toxic = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(MAX_POSITIVE)
    share = min(1.0, MAX_UNLABELLED / max(1, docs.count()))
    sample = (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
              .join(F.broadcast(confirmed.withColumn("confirmed", F.lit(True))), "doc_id", "left")
              .where("confirmed").unionByName(
                  docs.select("doc_id", "text", F.lit(False).alias("confirmed"))
                  .where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000)))

    def features(batches):
        for batch in batches:
            for first, last, rows, found in text_features(batch["text"]):
                cuts = np.searchsorted(rows, np.arange(last - first + 1))
                sets = [found[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch["confirmed"][first:last], pa.array(sets, pa.binary())], ["confirmed", "features"])

    rows = sample.select("text", "confirmed").mapInArrow(features, "confirmed boolean, features binary").collect()
    sets = {kind: [np.frombuffer(x, "<u4") for x in sorted(bytes(r["features"]) for r in rows if r["confirmed"] == kind)] for kind in (True, False)}
    return fit_nonnegative_pu(sets[True], sets[False], prior)


def toxicity_score(text: Column, model: Model) -> Column:
    """Score of each whole text, from 0 to 1, whatever its length; NULL counts as the empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(text_margins(texts, model), -30, 30))))

    return score(text)


def in_held_out_fold(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    docs, labels = read_raw(spark, sf_dir, "documents"), read_raw(spark, sf_dir, "labels")
    held_out = in_held_out_fold(F.col("doc_id"))
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
