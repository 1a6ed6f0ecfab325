"""Exact token counts at every prefix of a text.

For byte-pair vocabularies the tokens of a prefix are found from those of shorter
prefixes: exactly one token can end a prefix such that the pair it forms with the last
token before it would survive encoding.  One pass over a text therefore gives the count
of every prefix, and truncation or budget questions are answered from the stored counts.

Tokens never reach across a space that follows other text, so the pass runs once per
distinct word and a text's counts are sums over its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 800_000
SLICE_CHARS = 1 << 20


class PrefixCounter:
    """Prefix counts for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = range(model.get_piece_size())
        plain = [i for i in pieces if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.rank):
            raise ValueError(f"{model_file} has pieces that reach from one word into the next")
        lengths: dict[str, set[int]] = {}
        for piece in self.rank:
            lengths.setdefault(piece[-3:], set()).add(len(piece))
        self._lengths = {tail: sorted(found | {1, 2}, reverse=True) for tail, found in lengths.items() if len(tail) == 3}
        self._split: dict[str, tuple[str, str] | None] = {}
        self._pairs: dict[str, bool] = {}
        self._words: dict[str, np.ndarray] = {}
        self._totals: dict[str, int] = {}

    def merged(self, text: str, stop: int = 1) -> list[str]:
        """The pieces of a short text by the merge rules themselves, down to ``stop``
        pieces: best pair first, the leftmost among equals."""
        parts = list(text)
        while len(parts) > stop:
            best, i = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == np.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merge into this one; none if it never comes about."""
        if piece not in self._split:
            halves = self.merged(piece, stop=2) if len(piece) > 1 else ["", ""]
            self._split[piece] = tuple(halves) if len(halves) == 2 else None
        return self._split[piece]

    def _survives(self, before: str, piece: str) -> bool:
        """Whether encoding leaves ``before`` and ``piece`` as two pieces side by side:
        no part at the end of one merges with a part at the start of the other before
        both are used up inside their own piece."""
        x, x_used = before, np.inf
        while x:
            y, y_used = piece, np.inf
            while y:
                if (rank := self.rank.get(x + y)) is not None and rank < x_used and rank <= y_used:
                    return False
                y_used, y = self.rank.get(y), self._halves(y)[0]
            x_used, x = self.rank.get(x), self._halves(x)[1]
        return True

    def word_counts(self, word: str) -> list[int]:
        """Tokens of word[:1], word[:2], ..., word."""
        last, counts = [""], [0]
        rank, pairs, lengths = self.rank, self._pairs, self._lengths
        for end in range(1, len(word) + 1):
            for n in lengths.get(word[end - 3 : end], (2, 1)) if end > 2 else range(end, 0, -1):
                start = end - n
                if start < 0:
                    continue
                piece = word[start:end]
                if piece in rank:
                    cost = 1
                elif n == 1:
                    cost = len(piece.encode("utf-8", "surrogatepass"))
                else:
                    continue
                key = last[start] + "\n " + piece
                if (fits := pairs.get(key)) is None:
                    fits = pairs[key] = self._halves(piece) is not None and self._survives(last[start], piece)
                if fits:
                    last.append(piece)
                    counts.append(counts[start] + cost)
                    break
        if len(pairs) > 4 * CACHED_WORDS:
            pairs.clear()
        return counts[1:]

    def _word(self, word: str) -> np.ndarray:
        if word not in self._words:
            if len(self._words) > CACHED_WORDS:
                self._words.clear()
            self._words[word] = np.array(self.word_counts(word), dtype=np.int64)
        return self._words[word]

    def _total(self, word: str) -> int:
        """The count at the word's last prefix."""
        if (total := self._totals.get(word)) is None:
            if len(self._totals) > CACHED_WORDS:
                self._totals.clear()
            total = self._totals[word] = self.word_counts(word)[-1]
        return total

    def total(self, text: str | None) -> int:
        """The count at the last prefix: the tokens of the whole text."""
        return sum(sum(map(self._total, words)) for words in _words(text))

    def prefixes(self, text: str | None) -> np.ndarray:
        """Tokens of text[:1], text[:2], ..., text."""
        parts, before = [], 0
        for words in _words(text):
            for word in words:
                parts.append(self._word(word) + before)
                before = int(parts[-1][-1])
        return np.concatenate(parts)[1:] if parts else np.zeros(0, dtype=np.int64)


def _words(text: str | None) -> Iterator[list[str]]:
    """The text's words, each with the spaces before it, after the space that the model
    puts before every text; in lists of bounded length."""
    if not text:
        return
    text, start = SPACE + text.replace(" ", SPACE), 0
    while start < len(text):
        end = start + SLICE_CHARS
        while end < len(text) and not (text[end] == SPACE != text[end - 1]):
            end += 1
        yield re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text[start:end])
        start = end


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def with_token_count(docs: DataFrame, column: str = "n_tokens", model_file: str | None = None) -> DataFrame:
    """``docs`` with the exact token count of each whole ``text`` (0 for null or empty)."""
    path = model_file or default_model()

    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(path)
        for batch in texts:
            yield pd.Series([counter.total(t) for t in batch], dtype="int64")

    counts.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(column, F.pandas_udf(counts, "long")("text"))


def with_prefix_counts(docs: DataFrame, column: str = "prefix_tokens", model_file: str | None = None) -> DataFrame:
    """``docs`` with the token count of every prefix of ``text``, one entry per character.

    The entries answer ``tokens_of_prefix`` and ``longest_prefix`` for any length or
    budget without encoding again.  Null and empty texts have no entries.
    """
    path = model_file or default_model()

    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(path)
        for batch in texts:
            yield pd.Series([counter.prefixes(t) for t in batch], dtype=object)

    counts.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(column, F.pandas_udf(counts, "array<bigint>")("text"))


def tokens_of_prefix(prefix_tokens: str, n_chars: int | Column) -> Column:
    """Tokens of the first ``n_chars`` characters (of the whole text, if it is shorter)."""
    at = F.least(F.lit(n_chars), F.size(prefix_tokens)).cast("int")
    return F.when(at <= 0, F.lit(0)).otherwise(F.try_element_at(prefix_tokens, at)).cast("long")


def longest_prefix(prefix_tokens: str, budget: int | Column) -> Column:
    """The most characters whose tokens fit the budget."""
    fits = F.transform(prefix_tokens, lambda tokens, i: F.when(tokens <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0)).cast("int")


def token_counts(spark: SparkSession, base_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_token_count(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
