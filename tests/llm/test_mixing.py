"""Sampling of sources: targets against a plain restatement, and samples that keep to them."""

from __future__ import annotations

import random
import re

import numpy as np

from marketlake.llm.mixing import flight, landing, mix_sources

SCHEMA = "doc_id long, text string, source string, size string, share int"


def plain_targets(sizes: dict) -> dict:
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[n] for n in full)
        left = [n for n in names if n not in full]
        level = rest / sum(weight[n] for n in left)
        above = {n for n in left if level * weight[n] > 3 * sizes[n]}
        if not above:
            return {n: 3 * sizes[n] if n in full else level * weight[n] for n in names}
        full |= above


def test_each_source_comes_near_its_target(spark):
    draw = random.Random(1)
    rows = []
    for source, count in (("hot", 5200), ("b", 300), ("B", 90), ("é", 40), (None, 60), ("tiny", 2), ("none", 3)):
        for _ in range(count):
            words = 0 if source == "none" else draw.choice([1, 3, 10, 40, 200])
            rows.append((len(rows), draw.choice([" ", "\n", "\t \x0b"]).join(["w x"] * words), source, "x", 1))
    rows += [(7, rows[7][1], "hot", "x", 1), (None, None, "b", None, None), (None, " \n ", "b", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    source_of = {r[0]: r[2] for r in rows if r[0] is not None}
    sizes: dict = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    targets = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        if r["doc_id"] is None:
            assert r["size"] == 0
            continue
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and abs(r["target"] - targets[source]) < 1e-6
        assert 0 <= r["copies"] <= 3
        taken[source] += r["copies"] * r["size"]
    for source, target in targets.items():
        longest = 400 if source == "tiny" else 110  # a document of mean length is off at most where there are many
        assert abs(taken[source] - target) <= longest, (source, taken[source], target)

    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(docs.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "  ", "a", " a b\r\nc ", "😀 é é x" * 3, "word " * 50_000, "x" * 100_000, "\n".join("ab")]
    rows = mix_sources(spark.createDataFrame([(i, t, "s", "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}


def test_flight_keeps_totals_and_expected_values():
    draw = np.random.default_rng(3)
    sizes = draw.integers(0, 50, 40).astype(float)
    chance = draw.random(40)
    runs = np.array([flight(chance, sizes, np.random.default_rng(i)) for i in range(3000)])
    assert np.allclose(runs.sum(1), chance.sum()) and np.allclose(runs @ sizes, chance @ sizes)
    assert (((runs > 1e-9) & (runs < 1 - 1e-9)).sum(1) <= 2).all()
    assert np.abs(runs.mean(0) - chance).max() < 0.05


def test_landing_is_the_best_of_all_choices():
    sizes, chance = np.array([5.0, 9.0, 30.0, 2.0]), np.array([0.5, 0.2, 0.4, 0.9])
    cost = lambda x: abs(x @ sizes - chance @ sizes) + abs(x.sum() - chance.sum())
    every = [np.array([i >> k & 1 for k in range(4)], float) for i in range(16)]
    assert cost(landing(chance, sizes)) == min(map(cost, every))
