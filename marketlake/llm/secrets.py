"""Secrets in texts: known forms, and random strings that a tokenizer can't compress.

A byte-pair vocabulary spends few characters on each token of a random string, and many on words. So
strings with a low ratio of characters to tokens are reported, once digests and identifiers of
known forms are set aside.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.raw import read_raw

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A random string has at least 16 characters and under 2 characters a token. Letters of one case, which may be a
#: long word, need 24.
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ONE_CASE = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)=*")
ONE_CASE_CHARS = 24
MIN_CHARS_PER_TOKEN = 2.0
#: Known digests and identifiers are no secrets: hexadecimal digests and trace ids by their length, UUIDs, numbers, and
#: names made of words and numbers with separators.
HARMLESS = re.compile(r"(?:[0-9a-fA-F]{16}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
                      r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9]+[-_/=+]*|(?:[A-Za-z]+|[0-9]+)(?:[-_/=+]+(?:[A-Za-z]+|[0-9]+))+[-_/=+]*")


@lru_cache(maxsize=2)
def vocabulary(rank_file: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a `.tiktoken` rank file."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Spans (start, kind's place in KINDS, end) in code points, in order of start, then kind.

    A random string counts only where it overlaps no span of the known forms.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = tuple(spans)
    for m in RANDOM.finditer(text):
        word = m[0]
        if len(word) < ONE_CASE_CHARS and ONE_CASE.fullmatch(word) or HARMLESS.fullmatch(word) or any(a < m.end() and m.start() < b for a, _, b in known):
            continue
        if len(word) < MIN_CHARS_PER_TOKEN * len(encoding.encode_ordinary(word)):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def secret_spans(text: Column, rank_file: str) -> Column:
    """The secrets of each whole text, as an array of (kind, start, stop); empty for NULL."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    @F.arrow_udf("array<struct<kind: string, start: int, stop: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        encoding = vocabulary(rank_file)
        return pa.array([[{"kind": KINDS[k], "start": a, "stop": b} for a, k, b in find_secrets(t.as_py() or "", encoding)]
                         for t in texts], kind)

    return spans(text)


def redact_secrets(docs: DataFrame, rank_file: str) -> DataFrame:
    """Replace every secret in `text` by `[kind]`; other columns, rows and clean texts stay as they are.

    Overlapping secrets are replaced together, under the name of the first. NULL stays NULL.
    """
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        encoding, out = vocabulary(rank_file), []
        for text in texts.to_pylist():
            parts, at = [], 0
            for start, kind, stop in find_secrets(text or "", encoding):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, stop)
            out.append("".join(parts) + text[at:] if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", redacted("text"))


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, and all spans."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.arrow_udf("struct<n_assign: long, n_access: long, n_hex: long, base_sha256: string, spans: string>")
    def digest(found: pa.Array) -> pa.Array:
        out = []
        for spans in found.to_pylist():
            kinds = [s["kind"] for s in spans]
            told = [f"{s['kind']}:{s['start']}:{s['stop']}" for s in spans]
            base = ",".join(t for t, k in zip(told, kinds) if k != "random")
            out.append({**{f"n_{k}": kinds.count(k) for k in KINDS[:3]},
                        "base_sha256": hashlib.sha256(base.encode()).hexdigest(), "spans": ",".join(told)})
        return pa.array(out, pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                                        ("base_sha256", pa.string()), ("spans", pa.string())]))

    docs = read_raw(spark, sf_dir, "documents")
    return docs.select("doc_id", digest(secret_spans(F.col("text"), ranks)).alias("found")).select("doc_id", "found.*")
