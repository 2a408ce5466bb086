"""Per-document operators against plain restatements, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import bpe, decontamination, extraction, language, secrets, toxicity
from marketlake.llm.boosting import fit_trees

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_BPE = os.path.join(TOKENIZERS, "word_bpe_49k.json")
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
ODD_TEXTS = [None, "", " ", "x", "Ünï   códé\r\n\x1c ΣΑΣ", "the the the", "<|endoftext|> it's 42%", "word " * 30_000]


def odd_docs(spark, texts=ODD_TEXTS):
    """Documents with repeated rows, a NULL id and columns named like the operators' own."""
    rows = [(i, t, "n", 1.0) for i, t in enumerate(texts)] + [(0, texts[0], "n", 1.0), (None, "x", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, new double")


# Byte-pair encoding


def test_lazy_arcs_equal_the_direct_construction():
    draw = random.Random(3)
    for _ in range(30):
        vocab, merges = {c: i for i, c in enumerate("abc")}, []
        while len(merges) < 12:
            pair = draw.choice(list(vocab)), draw.choice(list(vocab))
            if "".join(pair) not in vocab:
                merges.append(pair)
                vocab["".join(pair)] = len(vocab)
        automaton = bpe.MergeAutomaton(vocab, merges)
        arcs = bpe.compile_arcs(vocab, merges)
        for word in ("".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(40)):
            pieces = list(word)
            for a, b in merges:  # apply each merge in order, from the left
                i = 0
                while i < len(pieces) - 1:
                    if (pieces[i], pieces[i + 1]) == (a, b):
                        pieces[i : i + 2] = [a + b]
                    i += 1
            path = automaton.path(word)
            assert path == [vocab[p] for p in pieces], (word, merges)
            assert all(step in arcs for step in zip(path, path[1:]))


def test_each_letter_of_a_word_is_read_once():
    automaton = bpe.MergeAutomaton({"a": 0, "b": 1, "aa": 2, "aaaa": 3, "aab": 4}, [("a", "a"), ("aa", "aa"), ("aa", "b")])
    followed = []
    after = automaton.after
    automaton.after = lambda state, letter: followed.append(letter) or after(state, letter)
    word = "a" * 4001 + "b"
    assert automaton.path(word) == [3] * 1000 + [0, 1]
    assert len(followed) <= 12  # the other letters follow transitions that are in the table by then
    assert automaton.path("") == []
    with pytest.raises(ValueError):
        automaton.path("abc")


def test_encoding_and_decoding_equal_the_tokenizers_library(spark):
    reference = Tokenizer.from_file(WORD_BPE)
    found = {r["doc_id"]: r for r in bpe.token_digests(odd_docs(spark), WORD_BPE).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.token_digests(odd_docs(spark).limit(0), WORD_BPE).count() == 0


# Secrets; all of the credentials below are made up for the test.


@pytest.mark.parametrize("text", ["\u00b2\u00bd", "\u2167", "42 _", "\U0001f600"])
def test_texts_without_letters_have_no_language(text):
    compressors = language._compressors((("en", b"the words of a language"), ("pt", b"as palavras de uma")))
    assert language.identify(text, compressors) == ("und", 0.0)
    assert language.identify(text + "\u00ba", compressors)[0] != "und"


def test_random_strings_are_told_from_words_digests_and_ids():
    encoding, draw = secrets.vocabulary(RANKS), random.Random(3)

    def found(letters, length, count=200):
        words = ["".join(draw.choices(letters, k=length)) for _ in range(count)]
        return sum(any(k == 3 for _, k, _ in secrets.find_secrets(f"is {w}, ok", encoding)) for w in words) / count

    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    assert min(found(upper + lower, 16), found(upper + lower, 32), found(upper + lower + digits, 16), found(upper, 32), found(lower, 32)) > 0.9
    assert found(digits + "ABCDEF", 48) > 0.9
    assert found(digits, 30) == found(digits + "ABCDEF", 32) == found(digits + "ABCDEF", 64) == found(digits + "abcdef", 16) == 0
    plain = ["Donaudampfschifffahrtsgesellschaft", "counterrevolutionaries", "2018-03-05-monthly-report-final", "user_account_settings_page", "==================",
             "123e4567-e89b-12d3-a456-426614174000", "internationalization", "path/to/some/longer/folder"]
    assert [w for w in plain if secrets.find_secrets(w, encoding)] == []


def test_secret_spans_by_kind():
    encoding = secrets.vocabulary(RANKS)

    def kinds(text):
        return [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_secrets(text, encoding)]

    assert kinds('my PassWord = "hunter2hunter2" ok') == [("assign", 'PassWord = "hunter2hunter2')]
    assert kinds("password: secret:abcdefghij") == []  # the first match takes the second keyword
    assert kinds("key AKIA0123456789AB. AKIA12") == [("access", "AKIA0123456789AB")]
    assert kinds("a" * 31 + " " + "0" * 32) == [("hex", "0" * 32)]
    assert kinds("see xK9qZ2vB7wLm4TpR8sNd1 here") == [("random", "xK9qZ2vB7wLm4TpR8sNd1")]
    assert kinds("123e4567-e89b-12d3-a456-426614174000 some_long_name_of_version_12 internationalization") == []


def test_redaction_keeps_clean_rows_and_columns(spark):
    docs = odd_docs(spark, ["clean text", None, "token=abcdefgh1 end"])
    rows = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, RANKS).collect()}
    assert rows == {0: "clean text", 1: None, 2: "[assign] end", None: "x"}
    assert secrets.redact_secrets(docs, RANKS).columns == docs.columns


# Benchmark passages


def brute_force(text, items):
    def words(t):
        return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item, content in items:
        w = words(content)
        size = min(10, len(w))
        for start in range(len(w) - size + 1 if w else 0):
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == w[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(doc), len(hit), sorted(found)


def test_matches_equal_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    items = [(i, " ".join(draw.choices("ab", k=draw.choice([0, 1, 4, 10, 14])))) for i in range(12)] + [(90, None), (91, "Ünï Cödé, x")]
    items += [(92, "b b b b b b b b b b b b"), (92, "b b b b b b b b b b b b")]
    texts = [" ".join(draw.choices("aaabbbc", k=draw.randint(0, 60))) for _ in range(40)] + [None, "", "ünï x Ünï-cödé X!", "b " * 500]
    docs = odd_docs(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 60):  # in one block, and in several that are merged
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = docs.select("doc_id", "text")
        found = decontamination.with_matches(found, benchmark, "m").collect()
        for r in found:
            if r["doc_id"] is not None:
                m = r["m"]
                assert (m["n_words"], sum(s["words"] for s in m["spans"]), m["items"]) == brute_force(texts[r["doc_id"]], items)


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = odd_docs(spark, [f"Before it. {passage.upper()}! After é", passage, None, "clean"])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cleaned = decontamination.remove_passages(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {0: "Before it. ! After é", 2: None, 3: "clean", None: "x"}
    assert decontamination.remove_passages(docs, benchmark.limit(0)).count() == docs.count()


# Learned operators, on made-up languages and insults


def made_up_corpus(n=600):
    draw = random.Random(8)
    words = {k: ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(200)] for k, letters in {"aa": "aeklmn", "bb": "iosrtv"}.items()}
    rows = []
    for i in range(n):
        lang = "aa" if i % 3 else "bb"
        text = draw.choices(words[lang], k=draw.randint(20, 80))
        toxic = i % 5 == 0
        if toxic:
            text[draw.randrange(len(text))] = draw.choice(["grumblefink", "grumblewort"])
        rows.append((i, " ".join(text), lang, int(toxic)))
    return rows


def test_toxicity_on_held_out_rows(spark):
    rows = spark.createDataFrame(made_up_corpus(), "doc_id long, text string, lang string, toxic int")
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("toxic")).alias("toxic"))
    model = toxicity.learn_toxicity(docs.where("doc_id < 450"), labels.where("doc_id < 450"))
    scored = rows.where("doc_id >= 450").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.3) == r["toxic"] for r in scored]) > 0.97
    odd = odd_docs(spark).select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd)


def test_toxicity_does_not_grow_with_length(spark):
    rows = spark.createDataFrame(made_up_corpus(), "doc_id long, text string, lang string, toxic int")
    model = toxicity.learn_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    draw = random.Random(6)
    clean = " ".join("".join(draw.choices("bcdfghaeiou", k=8)) for _ in range(300_000))
    passage = next(r[1] for r in made_up_corpus() if r[3])
    texts = spark.createDataFrame([(0, clean), (1, f"{clean[:1_000_000]} {passage} {clean[1_000_000:]}")], "toxic int, text string")
    assert {r["toxic"]: int(r["s"] >= toxicity.TOXIC_FROM) for r in texts.select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()} == {0: 0, 1: 1}


def test_toxicity_without_examples_is_the_prior(spark):
    docs = odd_docs(spark)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).distinct().count() == 1


def test_language_on_held_out_rows(spark):
    rows = spark.createDataFrame(made_up_corpus(), "doc_id long, text string, lang string, toxic int")
    known = language.learn_dictionaries(rows.where("doc_id < 450"))
    found = rows.where("doc_id >= 450").select("lang", language.language_of(F.col("text"), known).alias("f")).collect()
    assert np.mean([r["f"]["lang"] == r["lang"] for r in found]) > 0.97
    odd = odd_docs(spark, [None, "", "12 %", "ilk"]).select("doc_id", language.language_of(F.col("text"), known)["lang"].alias("k")).collect()
    assert {r["k"] for r in odd if r["doc_id"] in (0, 1, 2)} == {"und"}
    assert language.learn_dictionaries(rows.limit(0)) == {}


def test_language_of_a_long_text_is_that_of_most_of_it(spark):
    rows = made_up_corpus()
    known = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int"))
    compressors = language._compressors(tuple(known.items()))
    whole = {k: " ".join(r[1] for r in rows if r[2] == k) for k in ("aa", "bb")}
    for opening, rest in (("aa", "bb"), ("bb", "aa")):
        assert language.identify(whole[opening][:5000] + " " + whole[rest][:40_000], compressors)[0] == rest


def test_trees_learn_an_exclusive_or():
    rows = np.random.default_rng(1).random((3000, 3))
    answers = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)
    trees = fit_trees(rows[:2000], answers[:2000], np.ones(2000))
    assert ((trees.margin(rows[2000:]) > 0) == answers[2000:]).mean() > 0.95


def page(body, i=0):
    return (f'<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home {i}</a></li></ul></nav>'
            f'<div class="ad">Buy now</div>{body}<footer>&copy; someone</footer></body></html>')


def test_main_text_of_pages(spark):
    draw, words = random.Random(2), "alpha beta gamma, delta epsilon. zeta".split()
    articles = [[" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(draw.randint(1, 6))] for _ in range(120)]
    html = [page("<article><h1>Title</h1>" + "".join(f"<p>{p}" + "</p>" * (i % 2) for p in a) + "</article>", i) for i, a in enumerate(articles)]
    trees = extraction.learn_extraction(spark.createDataFrame([(h,) for h in html], "html string"))
    right = sum(extraction.extract_text(h, trees) == "\n".join(["Title", *a]) for h, a in zip(html, articles))
    assert right >= 0.97 * len(html)
    plain = page('<div class="story"><p>First  long &amp; winding paragraph of words, for a start.</p><p>Second paragraph, with <b>bold</b>\n words. Yes.</p></div>'
                 '<div class="comments"><p>I disagree.</p></div>')
    assert extraction.extract_text(plain, trees) == "First long & winding paragraph of words, for a start.\nSecond paragraph, with bold words. Yes."
    # Text directly in the body, with inline elements, and next to menus and footers.
    assert extraction.extract_text("<body>One<br>Two</body>", trees) == "One Two"
    assert extraction.extract_text("<head><title>t</title><body><p>One</p><p>Two</p></body>", trees) == "One\nTwo"
    first, second = "alpha beta gamma, delta epsilon. zeta " * 8, "beta zeta, gamma alpha. epsilon " * 8
    loose = extraction.extract_text(page(f"{first}<br><img src=x>{second}<b>end</b>"), trees)
    assert loose == " ".join(f"{first} {second} end".split())
    odd = spark.createDataFrame([(None,), ("",), ("<",), ("<p",), ("<div>" * 3000,)], "html string")
    assert odd.select(extraction.main_text(F.col("html"), trees).alias("t")).where("t is null").count() == 0
    assert extraction.learn_extraction(odd) is None


def test_lists_tables_and_captions_stay_in_articles():
    draw, words = random.Random(4), "alpha beta gamma, delta epsilon. zeta".split()
    paragraphs = lambda: [" ".join(draw.choices(words, k=draw.randint(8, 40))) for _ in range(draw.randint(2, 6))]
    html = [page("<article><h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs()) + "</article>", i) for i in range(150)]
    rows = [r for h in html for r in [extraction.training_rows(h, draw)] if r]
    answers = np.concatenate([a for _, a in rows])
    weights = np.where(answers == 1, 0.5 / answers.mean(), 0.5 / (1 - answers.mean()))
    trees = fit_trees(np.concatenate([r for r, _ in rows]), answers, weights)
    added = {"<ul><li>First thing</li><li>Second thing</li></ul>": ["First thing", "Second thing"],
             "<table><tr><th>Year</th><td>2018</td></tr></table>": ["Year", "2018"],
             "<figure><img src=x><figcaption>A view of the town</figcaption></figure>": ["A view of the town"]}
    right = total = 0
    for markup, lines in added.items():
        for i in range(60):
            first, last = paragraphs(), paragraphs()
            inner = ["".join(f"<p>{p}</p>" for p in part) for part in (first, last)]
            found = extraction.extract_text(page(f"<article><h1>Title</h1>{inner[0]}{markup}{inner[1]}</article>", i), trees)
            right += found == "\n".join(["Title", *first, *lines, *last])
            total += 1
    assert right >= 0.97 * total


@pytest.mark.parametrize("piece", ['<a b="', "<a b='x' c=\"", "<!", "<head ", '<svg "', "<", "<a '\">", '<a "><b \'>'])
def test_broken_pages_are_scanned_in_linear_time(piece):
    began = time.process_time()
    extraction.Page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 5


def test_quotes_that_never_close_hide_no_text():
    assert extraction.extract_text('<p>One</p><p class="x>Two</p><p>Three</p><p>&l<b>t;</b></p>', None) == "One\nTwo\nThree\n&lt;"


def test_rare_marked_pages_are_found_for_training(spark):
    plain = spark.range(4000).select(F.concat(F.lit("<body><p>plain text "), "id", F.lit("</p></body>")).alias("html"))
    marked = [(page(f"<article><p>{'alpha beta, gamma. ' * (i + 5)}</p></article>", i),) for i in range(3)]
    assert extraction.learn_extraction(plain.unionByName(spark.createDataFrame(marked, "html string"))) is not None


@pytest.mark.parametrize("source", [
    "<head><title>t</title><body><p>One</p><p>Two</p>", "<head><title>t</title><meta charset=utf-8><p>One</p><p>Two</p>",
    "<head><script>'<body>'</script></head><p>One</p><p>Two</p>", "<p>One</p><svg class='a'/><p>Two</p>", "<p>One</p><svg><path d='z'/>no</svg><p>Two</p>"])
def test_open_heads_and_empty_drawings_hide_no_text(source):
    assert extraction.extract_text(source, None) == "One\nTwo"


@pytest.mark.parametrize("text", ["ab", "a b c", None])
def test_an_untrained_extractor_keeps_all_text(text):
    assert extraction.extract_text(text, None) == (text or "")


def test_arcs_between_tokens_are_worked_out_once(monkeypatch):
    merges = [("a", "b"), ("b", "a"), ("ab", "a"), ("b", "b"), ("ba", "b"), ("ab", "ab")]
    vocab = {t: i for i, t in enumerate(["a", "b", *(x + y for x, y in merges)])}
    automaton, asked = bpe.MergeAutomaton(vocab, merges), []
    monkeypatch.setattr(bpe, "KNOWN_STATES", 4)  # the transition table starts anew all the time
    resolve = automaton._resolve
    monkeypatch.setattr(automaton, "_resolve", lambda x, y, before: asked.append((x, y)) or resolve(x, y, before))
    for word in map("".join, product("ab", repeat=7)):
        path = automaton.path(word)
        assert "".join(list(vocab)[i] for i in path) == word
    assert asked and len(asked) == len(set(asked))
