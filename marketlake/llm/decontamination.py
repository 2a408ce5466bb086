"""Benchmark passages in documents, found with a full-text index of each shard of documents.

A shard's words become an FM-index: the Burrows-Wheeler transform of the word sequence, in a wavelet
matrix that counts any word before any place in a dozen steps. All benchmark windows are searched
at once, backwards, a word a step. Sampled suffix positions then turn the matches into places in
the documents, and overlapping windows merge into spans.

Words that no benchmark item holds can't be in a match. They end a stretch, and stretches shorter
than the shortest window aren't indexed.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import stored
from marketlake.llm.words import LETTERS_DIGITS, runs, split_words
from marketlake.sources.raw import read_raw

WINDOW = 10
SHARD_BYTES = 1 << 20
#: Benchmark items are searched in blocks of about this many bytes. A task holds one block at a time, and documents are
#: read once for each; nearly all benchmarks fit in one.
BLOCK_BYTES = 8 << 20
SAMPLE_EVERY = 8


class FMIndex:
    """Index of a sequence of integers; counts and locates many patterns at once."""

    def __init__(self, text: np.ndarray):
        """`text` holds integers from 1 on; 0 is kept for the end."""
        text = np.append(text, 0).astype(np.int64)
        self.size = n = len(text)
        rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
        while True:  # sort suffixes by their first 1, 2, 4, ... symbols
            after = np.zeros(n, np.int64)
            after[: max(0, n - step)] = rank[step:] + 1
            key = rank * (n + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate(([0], np.cumsum(np.diff(key[order]) > 0)))
            rank[order] = new
            step *= 2
            if new[-1] == n - 1:
                break
        last = text[order - 1]  # the transform: the symbol before each suffix
        self.bits = max(1, int(text.max()).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=(1 << self.bits)))))
        self.levels, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append(np.concatenate(([0], np.cumsum(ones))))
            self.zeros.append(int(n - ones.sum()))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place in the transform."""
        begin, end = np.zeros(len(places), np.int64), places
        for level, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            bit = (symbols >> (self.bits - 1 - level)) & 1 == 1
            begin_ones, end_ones = ones[begin], ones[end]
            begin = np.where(bit, zeros + begin_ones, begin - begin_ones)
            end = np.where(bit, zeros + end_ones, end - end_ones)
        return end - begin

    def symbol(self, places: np.ndarray) -> np.ndarray:
        """The symbol at each place of the transform."""
        out = np.zeros(len(places), np.int64)
        for ones, zeros in zip(self.levels, self.zeros):
            bit = ones[places + 1] - ones[places]
            places = np.where(bit == 1, zeros + ones[places], places - ones[places])
            out = out << 1 | bit
        return out

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern (rows of symbols, used up to its length)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for k in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbols = patterns[live, k]
            known = symbols < 1 << self.bits
            live, symbols = live[known], symbols[known]
            low[np.setdiff1d(np.flatnonzero((k < lengths) & (low < high)), live, True)] = self.size
            low[live] = self.first[symbols] + self.rank(symbols, low[live])
            high[live] = self.first[symbols] + self.rank(symbols, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where suffixes begin: step back through the text to the next sampled one."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(todo := np.flatnonzero(self.sampled[at] < 0)):
            symbols = self.symbol(at[todo])
            at[todo] = self.first[symbols] + self.rank(symbols, at[todo])
            steps[todo] += 1
        return self.sampled[at] + steps


class Phrases(NamedTuple):
    """Distinct benchmark windows as rows of word numbers, and the items that hold each."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place from 1 on
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray  # item ids, by window: those of window w are items[cuts[w] : cuts[w + 1]]
    cuts: np.ndarray


def benchmark_phrases(ids: list[int], texts: list[str | None]) -> Phrases:
    """The windows of ten words of each item; a shorter item is one window, one without words none."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, data, offsets in runs(pa.array(texts, pa.string())):
        words = split_words(data, offsets, LETTERS_DIGITS)
        hashes.append(words.hashes)
        rows.append(words.rows + first)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    begin = np.searchsorted(rows, np.arange(len(ids) + 1))
    windows, lengths, owners = [], [], []
    for item, a, b in zip(ids, begin[:-1], begin[1:]):
        size = min(WINDOW, b - a)
        for start in range(a, b - size + 1 if size else a):
            windows.append(np.pad(numbers[start : start + size] + 1, (0, WINDOW - size)).astype(np.int32))
            lengths.append(size)
            owners.append(item)
    if not windows:
        return Phrases(vocabulary, np.zeros((0, WINDOW), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64))
    distinct, at, place = np.unique(np.array(windows), axis=0, return_index=True, return_inverse=True)
    held = np.unique(np.stack((place.ravel(), np.array(owners, np.int64)), 1), axis=0)
    return Phrases(vocabulary, distinct, np.array(lengths)[at], held[:, 1], np.searchsorted(held[:, 0], np.arange(len(distinct) + 1)))


_SPAN = pa.struct([("word", pa.int64()), ("words", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
_MATCH = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(_SPAN))])
_MATCH_TYPE = "struct<n_words: long, items: array<long>, spans: array<struct<word: long, words: long, start: long, stop: long>>>"


def match_shard(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> list[dict]:
    """For each text of a shard: its number of words, the items found, and the merged spans."""
    words, n = split_words(data, offsets, LETTERS_DIGITS), len(offsets) - 1
    begin = np.searchsorted(words.rows, np.arange(n + 1))
    out = [{"n_words": int(c), "items": [], "spans": []} for c in np.diff(begin)]
    if not len(phrases.windows) or not len(words.hashes):
        return out
    place = np.searchsorted(phrases.vocabulary, words.hashes)
    place[place == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[place] == words.hashes
    # Stretches of known words within a text, and of those the ones that can hold a window.
    ends = np.append(~known[1:] | (words.rows[1:] != words.rows[:-1]), True)
    stretch = np.cumsum(np.concatenate(([0], ends[:-1])))
    long_enough = np.bincount(stretch, known) >= phrases.lengths.min()
    kept = np.flatnonzero(known & long_enough[stretch])
    if not len(kept):
        return out
    gaps = np.cumsum(np.concatenate(([0], stretch[kept][1:] != stretch[kept][:-1])))
    breaker = len(phrases.vocabulary) + 1
    text = np.full(len(kept) + gaps[-1], breaker)
    text[np.arange(len(kept)) + gaps] = place[kept] + 1
    source = np.zeros(len(text), np.int64)
    source[np.arange(len(kept)) + gaps] = kept

    index = FMIndex(text)
    low, high = index.search(phrases.windows, phrases.lengths)
    found = np.repeat(np.arange(len(low)), high - low)
    if not len(found):
        return out
    within = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    starts = source[index.locate(low[found] + within)]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + phrases.lengths[found], -1)
    hit = np.cumsum(change[:-1]) > 0
    edge = np.concatenate(([True], words.rows[1:] != words.rows[:-1]))
    firsts = np.flatnonzero(hit & (edge | ~np.concatenate(([False], hit[:-1]))))
    lasts = np.flatnonzero(hit & (np.append(edge[1:], True) | ~np.append(hit[1:], False)))
    for a, b in zip(firsts.tolist(), lasts.tolist()):
        row = int(words.rows[a])
        out[row]["spans"].append({"word": a - int(begin[row]), "words": b - a + 1, "start": int(words.starts[a] - offsets[row]),
                                  "stop": int(words.ends[b] - offsets[row])})
    for row, window in np.unique(np.stack((words.rows[starts], found), 1), axis=0).tolist():
        out[row]["items"] += phrases.items[phrases.cuts[window] : phrases.cuts[window + 1]].tolist()
    for row in np.unique(words.rows[starts]).tolist():
        out[row]["items"] = sorted(set(out[row]["items"]))
    return out


def merge_matches(matches: list[dict]) -> dict:
    """Union of what different blocks of the benchmark have found in one text."""
    spans = []
    for s in sorted((s for m in matches for s in m["spans"]), key=lambda s: s["word"]):
        if spans and s["word"] <= spans[-1]["word"] + spans[-1]["words"]:
            last = spans[-1]
            last["words"] = max(last["words"], s["word"] + s["words"] - last["word"])
            last["stop"] = max(last["stop"], s["stop"])
        else:
            spans.append(dict(s))
    return {"n_words": matches[0]["n_words"], "items": sorted({i for m in matches for i in m["items"]}), "spans": spans}


def phrase_blocks(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """The benchmark's windows, built in tasks and stored, and the number of blocks that they are in.

    NULL ids and texts count as no item.
    """
    known = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    blocks = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES

    def build(items: pa.Table) -> pa.Table:
        phrases = benchmark_phrases(items["item_id"].to_pylist(), items["text"].to_pylist())
        return pa.table({"block": items["block"][:1], "phrases": pa.array([pickle.dumps(phrases)], pa.binary())})

    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block")
    return stored(known.select(block, "item_id", "text").groupBy("block").applyInArrow(build, "block long, phrases binary"), "phrases"), blocks


def match_texts(texts: pa.Array, phrases: Phrases) -> list[dict]:
    """What `match_shard` finds in whole texts, a shard at a time."""
    return [match for _, _, data, offsets in runs(texts, SHARD_BYTES) for match in match_shard(data, offsets, phrases)]


def with_matches(docs: DataFrame, benchmark: DataFrame, out: str = "match") -> DataFrame:
    """Add what each whole text holds of the benchmark's items (item_id, text), as the column `out`.

    A struct of n_words, items (ids, sorted) and spans (first word, number of words, and start and
    stop in UTF-8 bytes). Words are runs of letters and digits, A-Z in lower case. A NULL text has no words. Repeated
    rows each get their matches; without documents or without items there are none.
    """
    stored_blocks, blocks = phrase_blocks(benchmark)

    def matcher(sent):
        @F.arrow_udf(_MATCH_TYPE)
        def matches(texts: pa.Array) -> pa.Array:
            return pa.array(match_texts(texts, sent.value), _MATCH)

        @F.arrow_udf(_MATCH_TYPE)
        def more_matches(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            return pa.array([merge_matches(list(x)) for x in zip(earlier.to_pylist(), match_texts(texts, sent.value))], _MATCH)

        return matches, more_matches

    for block in range(blocks):
        rows = stored_blocks.where(F.col("block") == block).collect()  # one block, of bounded size
        phrases = pickle.loads(bytes(rows[0]["phrases"])) if rows else benchmark_phrases([], [])
        matches, more_matches = matcher(docs.sparkSession.sparkContext.broadcast(phrases))
        docs = docs.withColumn(out, more_matches("text", out)) if block else docs.withColumn(out, matches("text"))
        if block < blocks - 1:
            docs = stored(docs, "matched")
    return docs


def without_spans(text: str, match: dict) -> str | None:
    """`text` without its matched spans; None if no other words are left."""
    if sum(s["words"] for s in match["spans"]) == match["n_words"]:
        return None
    data, at, parts = text.encode(), 0, []
    for s in match["spans"]:
        parts.append(data[at : s["start"]])
        at = s["stop"]
    return b"".join([*parts, data[at:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut the benchmark's passages out of `text`; documents that consist of nothing else are dropped.

    Clean documents, other columns and NULL texts stay as they are.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.array([without_spans(t.as_py(), m) if m["spans"] else t.as_py() for t, m in zip(texts, matches.to_pylist())], pa.string())

    cut = cut.asNondeterministic()  # or Spark would run it once for the filter and again for the result
    rows = with_matches(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), benchmark)
    rows = rows.select("row", cut("text", "match").alias("new"), F.size("match.spans").alias("found")).where("found = 0 or new is not null")
    return rows.select(*[F.col("new").alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def run_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    rows = with_matches(read_raw(spark, sf_dir, "documents").select("doc_id", "text"), read_raw(spark, sf_dir, "benchmark"), "m")

    items = F.array_join(F.sort_array(F.transform("m.items", lambda i: i.cast("string"))), ",")
    hit = F.aggregate("m.spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return rows.select("doc_id", F.col("m.n_words").alias("n_words"), hit.alias("n_hit"), F.size("m.items").cast("long").alias("n_items"),
                       F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
