"""Spelling variants: words of a corpus that differ by one letter, each led back to its usual form.

Two words one edit apart have nearly the same letters, so the squared distance of their letter counts
is at most two. Distances of whole blocks of words come from one matrix product (a Gram matrix). A block holds
words that have equally many letters of each of a few groups of letters; one edit leads only to the same or an
adjacent block, and no others are compared. The pairs that pass are then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import python_batches, stored

WORD = re.compile(rb"[a-z\xc0-\xff]+")
NOT_WORD = re.compile(rb"[^a-z\xc0-\xff]")
SHORTEST, LEAST = 5, 3
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 2
STRETCH_BYTES, COUNTED_WORDS = 1 << 20, 400_000
BLOCK_WORDS = 2048
#: Pairs of blocks that a Python worker gets at once.
BATCH_BLOCKS = 500
_BY_FREQUENCY = b"etaoinshrdlcumwfgypbvkjxqz"
#: Columns of a letter-count matrix: a to z have one each, letters with accents share six.
_COLUMN = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])


def stretches(text: str) -> Iterator[bytes]:
    """The text in Latin-1, A-Z in lower case, in pieces that cut no word. Other characters turn into `?`."""
    data, start = text.encode("latin-1", "replace").lower(), 0  # lower() changes only ASCII letters of bytes
    while start < len(data):
        gap = NOT_WORD.search(data, start + STRETCH_BYTES)
        end = gap.end() if gap else len(data)
        yield data[start:end]
        start = end


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """word and n: words (runs of Latin letters, A-Z in lower case) of all texts and their occurrences.

    Words shorter than `shortest` or rarer than `least` are left out. NULL and empty texts have none.
    """
    def count(batches):
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for piece in stretches(text.as_py() or ""):
                    found.update(WORD.findall(piece))
                    if len(found) > COUNTED_WORDS:
                        yield taken(found)
        yield taken(found)

    def taken(found: Counter[bytes]) -> pa.RecordBatch:
        words = [w for w in found if len(w) >= shortest]
        batch = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])
        found.clear()
        return batch

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_groups(count: int) -> np.ndarray:
    """A number for each Latin-1 letter: the letters fall in `count` groups of similar frequency, each with one number.

    The sum over a word tells how many letters of each group it has; no sum of them exceeds 64 bits.
    """
    group = np.arange(256) % count
    for i, letter in enumerate(_BY_FREQUENCY):
        group[letter] = i % count if i // count % 2 == 0 else count - 1 - i % count
    return np.random.default_rng(count).integers(1 << 30, 1 << 40, count)[group]


class Block:
    """Words of a block as padded letter codes, lengths and letter counts."""

    def __init__(self, words: pa.Array):
        texts = [w.encode("latin-1") for w in words.to_pylist()]
        self.lengths = np.array([len(w) for w in texts])
        codes = np.frombuffer(b"".join(texts), np.uint8)
        row = np.repeat(np.arange(len(texts)), self.lengths)
        self.codes = np.zeros((len(texts), self.lengths.max() + 1), np.uint8)
        self.codes[row, np.arange(len(codes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)] = codes
        self.counts = np.bincount(row * 32 + _COLUMN[codes], minlength=32 * len(texts)).reshape(-1, 32).astype(np.float32)
        self.squares = (self.counts**2).sum(1)


def near_pairs(a: Block, b: Block, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words of two blocks that are one inserted, deleted or replaced letter apart.

    With `same`, both are one block, and each of its pairs is given once.
    """
    distances = a.squares[:, None] + b.squares - 2 * (a.counts @ b.counts.T)
    i, j = np.nonzero(distances <= 2)
    if same:
        i, j = i[i < j], j[i < j]
    width = max(a.codes.shape[1], b.codes.shape[1])
    x, y = (np.pad(z.codes, ((0, 0), (0, width - z.codes.shape[1])))[k] for z, k in ((a, i), (b, j)))
    longer = b.lengths[j] - a.lengths[i]
    differ = x != y
    near = (longer == 0) & (differ.sum(1) == 1)
    for by, short, long in ((1, x, y), (-1, y, x)):
        at = np.flatnonzero(longer == by)
        first = differ[at].argmax(1)  # the inserted letter; all that follows is moved by one
        moved = short[at, :-1] != long[at, 1:]
        near[at] = ~(moved & (np.arange(width - 1) >= first[:, None])).any(1)
    return i[near], j[near]


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for all pairs of distinct words one edit apart, each pair in both directions."""
    total = words.count()
    numbers = letter_groups(max(2, round(log2(total + 2) / 3.5)))  # more words, finer blocks
    groups = sorted(set(numbers.tolist()))
    steps = [0, *groups, *(b - a for a in groups for b in groups if a < b)]

    def key(batches):
        for batch in batches:
            keys = [int(numbers[np.frombuffer(w.encode("latin-1"), np.uint8)].sum()) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["word", "n", "key"])

    keyed = stored(words.select("word", "n").mapInArrow(key, "word string, n long, key long"), "keyed")
    parts = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).alias("part")
    blocks = stored(keyed.join(parts, "key").groupBy("key", part).agg(F.collect_list(F.struct("word", "n")).alias("words")), "blocks")
    asking = blocks.select(F.col("words").alias("others"), F.col("part").alias("other_part"), F.explode(F.array(*map(F.lit, steps))).alias("step"),
                           (F.col("key") + F.col("step")).alias("key"))
    # Files of word lists are far smaller than the lists, so their size would suggest a broadcast that no memory holds.
    meeting = blocks.join(asking.hint("merge"), "key").where("step != 0 or part <= other_part")

    def compare(batches):
        last = None
        for batch in batches:
            for key, part, words, others, same in zip(*(batch[c] for c in ("key", "part", "words", "others", "same"))):
                if last != (key, part):
                    last, block = (key, part), Block(words.values.field("word"))
                other = block if same.as_py() else Block(others.values.field("word"))
                i, j = near_pairs(block, other, same.as_py())
                if len(i):
                    (a, n), (b, m) = (([x.values.field(f).take(pa.array(k)) for f in ("word", "n")]) for x, k in ((words, i), (others, j)))
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays([a, b]), pa.concat_arrays([b, a]), pa.concat_arrays([m, n])], ["word", "near", "near_n"])

    return (meeting.select("key", "part", "words", "others", F.expr("step = 0 and part = other_part").alias("same"))
            .mapInArrow(compare, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each word of a table (word, n): its form, root, n, n_near and form_n.

    `n_near` counts the words one edit away. The most frequent of those (ties: the first by code point) is
    the word's form if it is at least twice as frequent; else form and form_n are NULL. `root` follows
    forms to the last one and is the word itself if it has none. Words must consist of Latin-1 letters and be
    distinct; NULL words are left out. An empty table gives no rows.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")), "words")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = F.col("best.near").isNotNull() & (-F.col("best.col1") >= FORM_RATIO * F.col("n"))
    with python_batches(words.sparkSession, BATCH_BLOCKS):
        formed = stored(words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, -F.col("best.col1")).alias("form_n")), "formed")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not roots.where("moved").isEmpty():  # each time, the way to the root is half as long
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return formed.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

