"""The corpus pipeline over a small made-up corpus with planted cases, and the digests that queries derive."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from marketlake.llm import decontamination, secrets, sharding


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: clean documents, copies, insults, a benchmark passage and a password, all made up."""
    draw, folder = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(draw.choices("aeiklmnorst", k=draw.randint(3, 8))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    docs = [text(draw.randint(30, 120)) for _ in range(400)]
    docs += [f"{text(20)} zgrub vlarg {text(10)} zgrub kroft vlarg {text(20)}" for _ in range(60)]  # 400-459: toxic
    passage = text(14)
    docs += [docs[0], docs[1] + " more", f"{text(30)} {passage} {text(30)}", f"{text(30)} password: hunter22x {text(5)}", None, ""]
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in enumerate(docs)] + [(2, docs[2], "aa", "s", len(docs[2]))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 400)) for i in range(0, 460, 2)], "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    spark.createDataFrame([(1, passage), (2, text(12))], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    return folder, docs, passage


def test_each_stage_does_its_work_and_keeps_clean_documents(spark, corpus):
    folder, texts, passage = corpus
    docs, kept = spark.read.parquet(folder + "/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        kept.append({r["doc_id"]: r for r in docs.collect()})
        assert docs.columns == columns or name == "tokens"
    toxic, unique, clean, redacted, tokens = kept
    assert len(set(range(400, 460)) & set(toxic)) <= 3 and len(set(range(400)) & set(toxic)) >= 396
    assert not {460, 461} & set(unique) and len(set(range(400)) - set(unique)) <= 4 and docs.count() == len(tokens)
    assert passage in unique[462]["text"] and passage not in clean[462]["text"]
    assert redacted[463]["text"].startswith(texts[463][:100]) and "hunter22x" not in redacted[463]["text"]
    changed = [i for i in range(400) if i in redacted and redacted[i]["text"] != texts[i]]
    assert changed == []
    assert set(tokens) == set(redacted) and all(r["n_tokens"] > 0 for i, r in tokens.items() if (redacted[i]["text"] or "").strip())
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()) == sorted(r["doc_id"] for r in docs.collect())


def test_an_empty_corpus_goes_through(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_query_columns_equal_plain_restatements(spark, corpus):
    folder, texts, _ = corpus
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r["doc_id"]: r for r in decontamination.run_benchmark_contamination(spark, folder).collect()}
    assert (found[462]["n_hit"], found[462]["n_items"], found[462]["items_sha256"], found[462]["contaminated"]) == (14, 1, sha("1"), True)
    assert (found[464]["n_words"], found[464]["items_sha256"], found[464]["contaminated"]) == (0, sha(""), False)

    scanned = {r["doc_id"]: r for r in secrets.run_secret_scan(spark, folder).collect()}
    at = texts[463].index("password")
    assert (scanned[463]["n_assign"], scanned[463]["base_sha256"]) == (1, sha(f"assign:{at}:{at + len('password: hunter22x')}"))
    assert scanned[0]["base_sha256"] == sha("") and scanned[0]["spans"] == ""

    dealt = sharding.run_balanced_shards(spark, folder).collect()
    assert len(dealt) == len(texts) + 1 and {r["law"] for r in dealt} == {"bytes"}
    assert all((r["size"], r["text_crc32"]) == (len((texts[r["doc_id"]] or "").encode()) + 16, zlib.crc32((texts[r["doc_id"]] or "").encode())) for r in dealt)
