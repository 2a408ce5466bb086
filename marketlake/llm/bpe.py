"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton reads tokens: its states are tokens, and an arc x -> y exists where y may follow x in a
correct encoding. Merges are compiled one after another. The gadget for a merge (a, b) -> ab removes
the arc a -> b, lets ab follow whatever a may follow, and gives ab the arcs that b has at that time.
So each text has exactly one path, which is its encoding, and decoding reads the path's labels.

Words are read letter by letter, so the automaton is made deterministic over letters: a state holds every
token that may be under way, each with the token before it. A letter leads from one state to the next,
and no letter is read twice.

A vocabulary of 49,000 tokens has 2.4 billion possible arcs, of which a corpus uses few. A state is
therefore built when it is first met, its arcs by following the gadgets backwards, and then kept in
the transition table. `compile_arcs` builds all arcs in order, for small vocabularies.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.raw import read_raw

#: Words whose encodings a task keeps at hand; the table is emptied when it is full.
KNOWN_WORDS = 160_000
#: States kept in the transition table; it starts anew when it is full.
KNOWN_STATES = 60_000
#: Ends of tokens kept after each token before them; the table is emptied when it is full.
KNOWN_ENDS = 150_000

#: The part of a packed number that holds the letters read, and the bits of a letter.
_NODE, _LETTER = (1 << 32) - 1, 21

#: What `parts` says of a token that no merge makes.
_LETTER_ALONE = (-1, 0, 0)

#: Characters at which str.split() cuts, though they are no white space.
_CONTROL = re.compile("[\x1c-\x1f]")


class _State(dict):
    """What may be under way after some letters of a word; as a dictionary, the next state for each letter.

    `under_way` has, for each token that may be under way, the token before it and the letters read, packed into
    one number. `token` is the one that ends here if the word's marked end doesn't follow, or -1.
    """

    __slots__ = ("automaton", "under_way", "token", "final")

    def __init__(self, automaton: MergeAutomaton, under_way: tuple[int, ...], token: int):
        self.automaton, self.under_way, self.token, self.final = automaton, under_way, token, None

    def __missing__(self, letter: str) -> _State:
        state = self[letter] = self.automaton.after(self, letter)
        return state


class _Ends(dict):
    """For each token under way, packed as in a state: the token that ends there and may follow the one before it, or -1."""

    def __init__(self, automaton: MergeAutomaton, tokens: list[int]):
        super().__init__()
        self.automaton, self.tokens = automaton, tokens

    def __missing__(self, item: int) -> int:
        token = self.tokens[item & _NODE]
        if token >= 0 and item > _NODE and not self.automaton.may_follow((item >> 32) - 1, token):
            token = -1
        if len(self) >= KNOWN_ENDS:
            self.clear()
        self[item] = token
        return token


class MergeAutomaton:
    """Transition table over the letters of words, compiled from a vocabulary and its ordered merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.merges = len(merges)
        self.gadgets: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        tokens = dict(vocab)
        for rank, (a, b) in enumerate(merges):
            left, right = vocab[a], vocab[b]
            if a in tokens and b in tokens and self._resolve(left, right, rank):
                self.gadgets[left << 32 | right] = rank
                self.parts[vocab[a + b]] = (rank, left, right)
            else:  # earlier merges leave nothing to this one, so no text has its token
                tokens.pop(a + b, None)
        #: Tokens by their letters: a node for each beginning of a token, with the tokens that it completes.
        self.nodes: dict[int, int] = {}
        self.inner, self.last, self.length = [-1], [-1], {}
        for token, number in tokens.items():
            marked = bool(end) and token.endswith(end)
            letters, node = token.removesuffix(end) if marked else token, 0
            for letter in letters:
                node = self.nodes.setdefault(node << _LETTER | ord(letter), len(self.inner))
                if node == len(self.inner):
                    self.inner.append(-1)
                    self.last.append(-1)
            if node:
                self.length[number] = len(letters)
                (self.last if marked else self.inner)[node] = number
        if not end:
            self.last = self.inner
        self.inner_ends = _Ends(self, self.inner)
        self.last_ends = _Ends(self, self.last) if end else self.inner_ends
        self.states: dict[tuple[int, ...], _State] = {}
        self.start = _State(self, (0,), -1)

    def may_follow(self, x: int, y: int) -> bool:
        """Whether the arc x -> y is left after all merges."""
        return self._resolve(x, y, self.merges)

    def _resolve(self, x: int, y: int, before: int) -> bool:
        """Whether the arc x -> y is there before the merge number `before`."""
        gadgets, parts = self.gadgets.get, self.parts.get
        while gadgets(x << 32 | y, before) >= before:
            x_made, _, x_right = parts(x, _LETTER_ALONE)
            y_made, y_left, y_right = parts(y, _LETTER_ALONE)
            if x_made < y_made:  # y took over the arcs that led to its left part
                if x == y_left == y_right:
                    return False
                before, y = y_made, y_left
            elif x_made > y_made:  # x took over the arcs of its right part
                before, x = x_made, x_right
            elif x_made < 0:
                return True
            else:
                before, x, y = x_made, x_right, y_left
        return False

    @staticmethod
    def _completed(under_way: tuple[int, ...], ends: _Ends) -> int:
        """The token that ends here and may follow the one before it: there is one at most, or -1."""
        for item in under_way:
            if (token := ends[item]) >= 0:
                return token
        return -1

    def after(self, state: _State, letter: str) -> _State:
        """The state to which a letter leads."""
        step, code = self.nodes.get, ord(letter)
        under_way = tuple([i & ~_NODE | node for i in state.under_way if (node := step((i & _NODE) << _LETTER | code))])
        token = self._completed(under_way, self.inner_ends)
        if token >= 0:
            under_way += (token + 1 << 32,)
        known = self.states.get(under_way)
        if known is None:
            if len(self.states) >= KNOWN_STATES:
                for old in (self.start, *self.states.values()):
                    old.clear()
                self.states.clear()
            known = self.states[under_way] = _State(self, under_way, token)
        return known

    def path(self, word: str) -> list[int]:
        """The tokens of a word, of which the last carries the mark of a word's end.

        Each letter is one transition. The tokens are then read off from the end, as each state names the
        token that ends there. A letter outside the vocabulary is a ValueError.
        """
        state, ends = self.start, []
        for letter in word:
            state = state[letter]
            ends.append(state.token)
        if ends:
            if state.final is None:
                state.final = self._completed(state.under_way, self.last_ends)
            ends[-1] = state.final
        steps, at = [], len(ends)
        while at:
            token = ends[at - 1]
            if token < 0:
                raise ValueError(f"the vocabulary has no path for {word!r}")
            steps.append(token)
            at -= self.length[token]
        return steps[::-1]


def compile_arcs(vocab: dict[str, int], merges: list[tuple[str, str]]) -> set[tuple[int, int]]:
    """All arcs, by applying every merge gadget in order: the direct construction."""
    made = {a + b for a, b in merges}
    base = [i for token, i in vocab.items() if token not in made]
    follow = {x: set(base) for x in base}
    for a, b in merges:
        left, right, both = vocab[a], vocab[b], vocab[a + b]
        if left not in follow or right not in follow[left]:
            continue
        after = set(follow[right])
        follow[left].discard(right)
        for nexts in (*follow.values(), after):
            if left in nexts and (nexts is not follow[left] or left != right):
                nexts.add(both)
        follow[both] = after
    return {(x, y) for x, ys in follow.items() for y in ys}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes get characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordTokenizer:
    """A vocabulary file with word ends, lower-casing and byte-level letters, run by the automaton."""

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as content:
            spec = json.load(content)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], pairs, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.labels = [labels.get(i, "") for i in range(max(labels) + 1)]
        self.letters = dict(enumerate(byte_letters()))
        self.known = _Known(self)

    def word_ids(self, chunk: str) -> bytes:
        """Token ids of a stretch without white space, as little-endian 32-bit integers."""
        words = [chunk] if chunk.isalpha() else self.WORDS.findall(chunk)
        if len(words) != 1:
            return b"".join(map(self.known.__getitem__, words))
        path = self.automaton.path(words[0].encode().decode("latin-1").translate(self.letters))
        return pack(f"<{len(path)}I", *path)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian 32-bit integers."""
        if self.special_parts and "<|" in text:
            parts = self.special_parts.split(text)
            return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self._plain(p) for p in parts)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # A capital sigma becomes the same letter everywhere, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return b"".join(map(self.known.__getitem__, self.WORDS.findall(text) if _CONTROL.search(text) else text.split()))

    def decode(self, ids: bytes) -> str:
        """The labels along the path, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Known(dict):
    """Encodings of words met lately: when it is full, words not met again since are dropped."""

    def __init__(self, tokenizer: WordTokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.earlier = dict(self)
            self.clear()
        ids = self[word] = self.earlier.get(word) or self.tokenizer.word_ids(word)
        return ids


class _Loaded:
    """A tokenizer that each task loads when it first needs it, and that goes with the task.

    Python workers outlive their tasks, so a tokenizer kept by the module would take memory from all later stages.
    """

    def __init__(self, file: str):
        self.file = file
        self.tokenizer: WordTokenizer | None = None

    def get(self) -> WordTokenizer:
        self.tokenizer = self.tokenizer or WordTokenizer(self.file)
        return self.tokenizer


def encode_texts(text: Column, file: str) -> Column:
    """Token ids of each whole text as binary (little-endian 32-bit integers); empty for NULL."""
    loaded = _Loaded(file)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = loaded.get().encode
        return pa.array([encode(t.as_py() or "") for t in texts], pa.binary())

    return ids(text)


def decode_ids(ids: Column, file: str) -> Column:
    """The text that token ids (binary, as of `encode_texts`) stand for; empty for NULL."""
    loaded = _Loaded(file)

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        decode = loaded.get().decode
        return pa.array([decode(i.as_py() or b"") for i in column], pa.string())

    return texts(ids)


def token_digests(docs: DataFrame, file: str) -> DataFrame:
    """doc_id, number of tokens, and SHA-256 of the ids and of the decoded text, for each document.

    NULL counts as the empty text, which has no tokens. Repeated rows give repeated results.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    loaded = _Loaded(file)

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digest(texts: pa.Array) -> pa.Array:
        bpe, out = loaded.get(), []
        for text in texts:
            ids = bpe.encode(text.as_py() or "")
            out.append({"n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                        "decoded_sha256": hashlib.sha256(bpe.decode(ids).encode()).hexdigest()})
        return pa.array(out, kind)

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def run_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the 49,000-word vocabulary."""
    return token_digests(read_raw(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
