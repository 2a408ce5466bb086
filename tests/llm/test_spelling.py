"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from marketlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_hand(n: dict[str, int]) -> dict:
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def check(words, expected):
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(words).collect()}
    assert found == variants_by_hand(expected)


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 16)  # blocks of several parts
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 7))) for _ in range(500)} | {"x" * 3000, "x" * 2999 + "y", "x" * 2999}
    words |= {"aaaaab", "aaaaba", "ÿÿÿÿÿ", "Éaaaa"}
    n = {w: draw.choice([3, 6, 12, 24, 24, 100, 250]) for w in words}
    table = spark.createDataFrame([*[(w, k, 0) for w, k in n.items()], (None, 5, 0)], "word string, n long, key int").repartition(3)
    check(table, n)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "STRETCH_BYTES", 50)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 20)
    draw = random.Random(5)
    pieces = ["Hello", "hello", "Straße", "ÉCOLE", "école", "naïve", "x÷yyyy", "日本words語", "word's", "tiny", " ", "\n", "-", "😀", "", "9"]
    texts = [None, "", *("".join(draw.choices(pieces, k=400)) for _ in range(12)), "again again again"] + ["same long words"] * 3
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "n long, text string, word string")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert found == {w: k for w, k in expected.items() if len(w) >= 5 and k >= 3}
    assert spelling.count_words(docs.limit(0)).count() == 0


def test_blocks_of_words_are_not_broadcast(spark):
    words = spark.createDataFrame([("house", 9), ("houses", 4), ("mouse", 3)], "word string, n long")
    near = spelling.near_words(words)
    assert near.count() == 4
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
