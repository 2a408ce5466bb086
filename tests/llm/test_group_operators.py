"""Operators that compare rows with each other, against brute force over small tables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import neardup, quotations, sharding, topk


def test_components_and_sizes_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "two words", "Two Words", "two  words more"]
    for _ in range(12):
        base = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(draw.randint(5, 90))]
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 12)):  # chains of changed copies
            base = [w if draw.random() > 0.02 else w + "x" for w in base]
            texts.append(" ".join(base))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (None, texts[8], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = neardup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            i = r["doc_id"]
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), group[i], group[i] == i)
    kept = neardup.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(group))
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_shards_are_balanced_and_keep_copies_together(spark):
    draw = random.Random(6)
    texts = [None, "", "é"] + ["x" * draw.randint(1, 400) + str(i) for i in range(300)] + ["copy"] * 25
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 0), (None, "copy", 0)], "doc_id long, text string, shard int")
    rows = sharding.balanced_shards(docs, shards=7).collect()
    assert len(rows) == docs.count()
    loads, slots, place = [0] * 7, [[] for _ in range(7)], {}
    for r in rows:
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        place.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert max(loads) - min(loads) <= 20
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert all(len(p) == 1 for p in place.values())
    assert {r["doc_id"]: r["size"] for r in rows}[2] == 18
    assert sharding.balanced_shards(docs.limit(0)).count() == 0


def test_differencing_two_shards():
    sizes, trees = sharding.difference([([n, 0], [str(n), None]) for n in (8, 7, 6, 5, 4)], 2)
    assert sorted(sizes) == [14, 16]  # the method's known result for these numbers
    assert sorted(int(m) for t in trees for m in sharding.members(t)) == [4, 5, 6, 7, 8]


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 50)
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(400, 6)).round(2)
    vectors[100:160] = vectors[100]  # copies tie
    vectors[5] *= 40
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] + [0.0] * 5), (903, []), (None, [0.0] * 6), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {tuple(r) for r in topk.top_k(table, F.col("vec_id") % 10 == 0, 7).collect()}
    whole = np.floor(1024 * vectors).astype(np.int64)
    expected = set()
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        expected |= {(q, k, int(i), int(scores[i])) for k, i in enumerate(order, 1)}
    assert found == expected
    assert topk.top_k(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert topk.top_k(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    uneven = spark.createDataFrame([(0, [1.0, 2.0, 3.0]), (1, [2.0]), (2, [0.0, 0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r["vec_id"], r["score"]) for r in topk.top_k(uneven, F.col("vec_id") == 0).orderBy("rank").collect()] == [(2, 3 << 20), (1, 2 << 20)]


def test_conversations_from_quotes(spark):
    # Made-up messages: a thread of three, one with the same opening words, and a reply to an unknown one.
    messages = [(1, "Hello there"), (2, "First answer\n> Hello there"), (3, "And so on\n> First  ANSWER\n>> hello there!"), (4, "Hello there"),
                (5, "Other answer\n> Hello there"), (6, "Why?\n> never seen"), (7, None), (7, None), (None, "x"), (8, "Last\n> > First answer\n> And so on\n")]
    found = {r["message_id"]: r for r in quotations.link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {k: (r["parent_id"], r["conversation_id"], r["depth"]) for k, r in found.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (None, 4, 0), 5: (4, 4, 1), 6: (None, 6, 0), 7: (None, 7, 0), 8: (3, 1, 3)}
    assert found[3]["body"] == "And so on" and found[7]["body"] == ""
    assert quotations.link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_replies_stay_in_their_own_conversation(spark):
    # Made-up conversations of four turns that all open alike and have a turn without words.
    messages = []
    for c in range(60):
        turns = ["Hello", "..." if c % 2 else f"answer {c}", f"question {c}", "Thanks"]
        for t, text in enumerate(turns):
            quoted = [">" * back + " " + turns[t - back] for back in range(1, t + 1)]
            messages.append((10 * c + t, "\n".join([text, *quoted])))
    # The last reply comes much later than what it quotes.
    messages = [(10_000, text) if i == 3 else (i, text) for i, text in messages]
    found = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, text string").repartition(5)).collect()
    parents = {r["message_id"]: r["parent_id"] for r in found}
    expected = {10 * c + t: 10 * c + t - 1 if t else None for c in range(60) for t in range(4)}
    expected[10_000] = expected.pop(3)
    assert {k: v for k, v in parents.items() if v != expected[k]} == {}


def test_partial_quotes_and_people(spark):
    # Made-up mail: id, sender, recipient, text.
    rows = [
        (1, "ann", "bob", "The parcel number is 5512. The lamp came with a dent.\n\nAny news?"),
        (2, "bob", "ann", "We will send\nanother one.\n\nOn Monday Ann wrote:\n> The lamp came\n> with a dent."),
        (3, "cy", "dot", "Any news?"),
        (4, "bob", "ann", "Soon.\r\n> Any news?\r\nReally."),
        (5, "ann", "bob", ">> The lamp came with a dent.\n> Em 1/2/2018, Ann escreveu:\n> We will send another one.\nThank you"),
        (6, "eve", "fay", "> Any news?\nNone"),
        (7, "desk", "all", "Depot 4 stays closed for the whole week."), (8, "gil", "desk", "> Depot 4 stays closed for the whole week.\nWhy?"),
        (9, None, "x", None), (10, "hal", "desk", "> Depot 4 stays closed for the whole week.")]
    mail = spark.createDataFrame([(*r, "k") for r in rows] + [(*rows[1], "k")], "message_id long, sender string, recipient string, text string, key string")
    found = {r["message_id"]: r for r in quotations.link_quotations(mail.repartition(4), with_people=True).collect()}
    assert {k: r["parent_id"] for k, r in found.items()} == {1: None, 2: 1, 3: None, 4: 1, 5: 2, 6: None, 7: None, 8: 7, 9: None, 10: 7}
    assert [found[k]["position"] for k in (1, 2, 4, 5, 7, 8, 10)] == [1, 2, 3, 4, 1, 2, 3]
    assert found[2]["body"] == "We will send\nanother one." and found[5]["body"] == "Thank you"
    alone = {r["message_id"]: r["parent_id"] for r in quotations.link_quotations(mail).collect()}
    assert (alone[2], alone[4], alone[6]) == (1, 3, 3)
