"""Byte-pair encoding and decoding with an automaton over token labels.

The automaton starts with one state and an arc for every single character.  Each merge
(a, b) then changes it by one gadget: the state that ``a`` leads to loses its ``b`` arc,
and a new label ``ab`` starts wherever ``a`` starts and leads where ``b`` led before.  What
is left after the last merge accepts exactly the label sequences that encoding produces,
one for each word, and a state is known by the last label read.

States and their arcs are not written out (there would be billions).  A gadget is one
table entry, and whether a state has an arc is worked out from the gadgets the first time
it is asked and then kept in the transition table.  A word is encoded by following arcs from
its first character to its last; exactly one path gets there.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
#: Words whose ids a Python worker keeps, and the longest among them: together they bound
#: its memory, whatever the texts hold.
CACHED_WORDS = 200_000
CACHED_CHARS = 40
ROWS_AT_ONCE = 500
SLICE_CHARS = 1 << 20
_ODD_SPACE = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACES = regex.compile(f"[^{''.join(map(chr, _WHITE_SPACE))}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes are themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeAutomaton:
    """Encodes words, given as byte letters, into labels of a merge list."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.born: dict[str, int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.gadgets: dict[tuple[str, str], int] = {}
        for step, (a, b) in enumerate(merges):
            if a + b in self.born:
                raise ValueError(f"two merges make {a + b!r}")
            self.born[a + b], self.halves[a + b], self.gadgets[a, b] = step, (a, b), step
        self.longest = max(map(len, self.born), default=1)
        #: All labels, and each beginning of one with the labels that it starts with.
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self.starting: dict[str, tuple[str, ...]] = {}
        for label in self.born:
            self.trie.add_word(label)
            for end in range(1, len(label) + 1):
                if (head := label[:end]) not in self.starting:
                    shorter = self.starting.get(head[:-1], (label[0],))
                    self.starting[head] = (head, *shorter) if head in self.born else shorter
        #: Arcs found so far, by state and label.
        self.table: dict[str, bool] = {}

    def has_arc(self, state: str, label: str) -> bool:
        """Whether the state after label ``state`` has an arc ``label``.

        A state has the cuts made to the label itself, and those that its second half
        had when the label was made; a label is cut where it was cut itself, or where its
        first half was when the label was made.
        """
        last = len(self.born)
        x, x_until = state, last
        while x:
            y, y_until = label, last
            while y:
                if (step := self.gadgets.get((x, y))) is not None and step < x_until and step <= y_until:
                    return False
                y_until, y = self.born.get(y, last), self.halves.get(y, ("", ""))[0]
            x_until, x = self.born.get(x, last), self.halves.get(x, ("", ""))[1]
        return True

    def encode(self, word: str) -> list[str]:
        """The labels of the one path that spells the word.

        The longest arc is followed first.  As one path at most leads to each place, a
        place from which the word can't be finished is left once and never tried again.
        """
        text = word + WORD_END
        size, last = len(text), len(word) - 1
        labels, closed = [""], set()
        table, starting, prefix, longest = self.table, self.starting, self.trie.longest_prefix, self.longest
        at = 0
        while at < size:
            ahead = text[at : at + longest]
            for label in starting.get(ahead[: prefix(ahead)]) or (text[at],):
                if at == last and len(label) == 1:
                    label += WORD_END
                end = at + len(label)
                if last < end < size or end in closed:
                    continue
                key = f"{labels[-1]} {label}"
                if (arc := table.get(key)) is None:
                    arc = table[key] = self.has_arc(labels[-1], label)
                if arc:
                    labels.append(label)
                    at = end
                    break
            else:
                closed.add(at)
                at -= len(labels.pop())
        if len(table) > 2 * CACHED_WORDS:
            table.clear()
        return labels[1:]


class BpeCodec:
    """Encoding and decoding as a lower-casing BPE tokenizer file describes them."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        split = next(p["pattern"]["Regex"] for p in described["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in described["model"]["merges"]]
        self.automaton = MergeAutomaton(merges)
        self.ids: dict[str, int] = described["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.labels = {i: label for label, i in (self.ids | self.special).items()}
        self._split = regex.compile(f"{split}|\n")
        self._marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self._letters = byte_letters()
        self._known: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}
        self._parts: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of the whole text; none for null or empty."""
        parts = [np.zeros(0, np.int32)]
        for words in _words(text):
            found = list(map(self._known.get, words))
            if None in found:
                new = self._learn(list({w for w, ids in zip(words, found) if ids is None}))
                found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
            parts.append(np.fromiter(chain.from_iterable(found), np.int32))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the ids, with a space between them."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))

    def forget_older(self) -> None:
        """Keeps only the words seen last: Python workers outlive the tasks that filled them."""
        self._older = {}

    def _learn(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """Ids of distinct runs of text without white space, kept for later texts.

        When too many are kept, those not seen since the last time go.
        """
        new = {w: ids for w in words if (ids := self._older.get(w)) is not None}
        unknown = [w for w in words if w not in new]
        if self._marks.search(" ".join(unknown)):
            new.update((w, self._marked(w)) for w in unknown)
        else:
            new.update(zip(unknown, self._plain(unknown)))
        if len(self._known) > CACHED_WORDS:
            self._known, self._older = {}, self._known
        self._known.update((w, ids) for w, ids in new.items() if len(w) <= CACHED_CHARS)
        return new

    def _marked(self, word: str) -> tuple[int, ...]:
        """Ids of a word that may hold special tokens."""
        ids: list[int] = []
        start = 0
        for mark in self._marks.finditer(word):
            ids += (*self._plain([word[start : mark.start()]])[0], self.special[mark[0]])
            start = mark.end()
        return (*ids, *self._plain([word[start:]])[0])

    def _plain(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of words without special tokens, which are split as lines of one text."""
        lowered = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower()
        known, found, ids = self._parts.get, [], []
        for part in self._split.findall(lowered):
            if part == "\n":
                found.append(tuple(ids))
                ids = []
            else:
                ids += known(part) or self._part(part)
        return [*found, tuple(ids)]

    def _part(self, part: str) -> tuple[int, ...]:
        if len(self._parts) > CACHED_WORDS:
            self._parts.clear()
        plain = part.isascii() and part.isprintable()
        letters = part if plain else "".join([self._letters[b] for b in part.encode("utf-8")])
        ids = tuple(map(self.ids.__getitem__, self.automaton.encode(letters)))
        if len(part) <= CACHED_CHARS:
            self._parts[part] = ids
        return ids


def _words(text: str | None) -> Iterator[list[str]]:
    """The text's runs without white space, in lists of bounded length."""
    text, start = text or "", 0
    odd = _ODD_SPACE.search(text) is not None
    while start < len(text):
        end = start + SLICE_CHARS
        while end < len(text) and not text[end].isspace():
            end += 1
        piece = text[start:end]
        yield _SPACES.findall(piece) if odd else piece.split()
        start = end


@lru_cache(maxsize=2)
def _codec(tokenizer_file: str) -> BpeCodec:
    return BpeCodec(tokenizer_file)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_token_ids(docs: DataFrame, column: str = "token_ids", tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole ``text`` (an empty array for null)."""
    path = tokenizer_file or default_tokenizer()

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path)
        for batch in texts:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                yield pd.Series([codec.encode(t) for t in batch[start : start + ROWS_AT_ONCE]], dtype=object)

    encode.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    # Marked as not deterministic only so that the plan never runs it once per use.
    return docs.withColumn(column, F.pandas_udf(encode, "array<int>").asNondeterministic()("text"))


def with_decoded_text(encoded: DataFrame, column: str = "decoded", ids: str = "token_ids", tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` with the text of its token ids."""
    path = tokenizer_file or default_tokenizer()

    def decode(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path)
        for batch in rows:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch[start : start + ROWS_AT_ONCE]
                yield pd.Series(["" if r is None else codec.decode(r) for r in part], dtype=object)

    decode.__annotations__ = {"rows": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return encoded.withColumn(column, F.pandas_udf(decode, "string")(ids))


def _round_trip(column: str, fields: str, describe: Callable[[np.ndarray, str], tuple], tokenizer_file: str | None) -> Column:
    """A struct of what ``describe`` makes of each text's ids and of the text they decode to.

    Encoding and decoding share one function, so a task has one Python worker and one codec.
    """
    path = tokenizer_file or default_tokenizer()
    names = [field.split()[0] for field in fields.split(", ")]

    def code(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(path)
        for batch in texts:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                ids = map(codec.encode, batch[start : start + ROWS_AT_ONCE])
                yield pd.DataFrame([describe(i, codec.decode(i)) for i in ids], columns=names)
        codec.forget_older()

    code.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(code, fields).asNondeterministic()(column)


def with_round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` of each whole ``text`` and the text ``decoded`` from them."""
    found = _round_trip("text", "token_ids array<int>, decoded string", lambda ids, decoded: (ids, decoded), tokenizer_file)
    return docs.drop("token_ids", "decoded").withColumn("_coded", found).select("*", "_coded.*").drop("_coded")


def _digests(ids: np.ndarray, decoded: str) -> tuple[int, str, str]:
    numbers = " ".join(map(str, ids.tolist()))
    return ids.size, hashlib.sha256(numbers.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def encoding_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text decoded from them."""
    found = _round_trip("text", "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests, tokenizer_file)
    return docs.select("doc_id", found.alias("coded")).select("doc_id", "coded.*")


def bpe_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encoding_digests(spark.read.parquet(f"{base_dir}/documents.parquet"))
