"""Hashed subword features and the linear softmax trained on their averaged vectors.

A word is the bag of its character n-grams (three to five characters, where the space on
either side of the word counts as a character) and the word itself, each hashed to a row
of one embedding table.  A word's vector is the mean of those rows, a passage's vector the
mean of its words' vectors, and a softmax over two classes reads the passage vector.
Words never seen in training still share most of their n-grams with words that were.

A trained model is linear in the embedding rows, so scoring needs only one number per row:
the difference between the two class logits that the row contributes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import eq

import numpy as np

NGRAMS = (3, 4, 5)
SLICE_CHARS = 1 << 18
#: Words whose logit a Python worker keeps during a task, and the longest among them.
CACHED_WORDS = 100_000
CACHED_CHARS = 40
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0x100000001B3, dtype=np.uint64))
_SPACE = 32


@dataclass
class SubwordModel:
    """Logit per hashed subword, and the bias: all that scoring needs.

    ``repeat`` is the logit that marks a word equal to the one before it (none: the
    model does not look at repeats).
    """

    logits: np.ndarray
    bias: float
    lower: bool
    repeat: float | None = None
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def word_logits(self, text: str | None) -> np.ndarray:
        """One logit per word of the whole text."""
        parts = [self._of(words) for words in text_words(text, self.lower)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def forget(self) -> None:
        """Drops the kept words: Python workers outlive the tasks that filled them."""
        self._known.clear()

    def _of(self, words: list[str]) -> np.ndarray:
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        found = list(map(self._known.get, words))
        if None in found:
            unknown = list({w for w, x in zip(words, found) if x is None})
            rows, at = subword_rows(unknown, self.logits.size)
            sums = np.bincount(at, self.logits[rows], len(unknown))
            new = dict(zip(unknown, (sums / np.bincount(at, minlength=len(unknown))).tolist()))
            self._known.update((w, x) for w, x in new.items() if len(w) <= CACHED_CHARS)
            found = [new[w] if x is None else x for w, x in zip(words, found)]
        values = np.array(found)
        if self.repeat is not None:
            again = repeated(words)
            values[again] = (values[again] + self.repeat) / 2
        return values


def sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0))))


def text_words(text: str | None, lower: bool) -> Iterator[list[str]]:
    """The words of the whole text, in lists of bounded length."""
    text, start = text or "", 0
    while start < len(text):
        end = start + SLICE_CHARS
        if end < len(text):
            space = text.rfind(" ", start, end)
            end = space if space > start else end
        piece = text[start:end]
        if words := (piece.lower() if lower else piece).split():
            yield words
        start = end


def repeated(words: list[str]) -> np.ndarray:
    """Which words equal the word before them."""
    return np.fromiter((False, *map(eq, words, islice(words, 1, None))), bool, len(words))


def _bucket(h: np.ndarray, size: int) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * _MULTIPLIER
    return ((h >> np.uint64(33)) % np.uint64(size)).astype(np.int64)


def subword_rows(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(embedding row, index of its word) of every subword of every word."""
    text = f" {' '.join(words)} "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    space = codes == _SPACE
    gaps = np.flatnonzero(space)
    starts = gaps[:-1] + 1
    word_of = np.repeat(np.arange(gaps.size), np.diff(gaps, append=codes.size))
    place = np.arange(codes.size) - gaps[word_of] - 1
    rows = [_bucket(np.add.reduceat(np.where(space, 0, codes * _POWERS[place & 63]), starts), size)]
    at = [np.arange(starts.size)]
    for n in NGRAMS:
        count = codes.size - n + 1
        if count <= 0:
            break
        h, inside = codes[:count] + np.uint64(n), ~space[1 : 1 + count]
        for k in range(1, n):
            h = h * _MULTIPLIER + codes[k : k + count]
            if 1 < k < n - 1:
                inside = inside & ~space[k : k + count]
        kept = np.flatnonzero(inside)
        rows.append(_bucket(h[kept], size))
        at.append(word_of[kept + 1])
    return np.concatenate(rows), np.concatenate(at)


class _Bag:
    """A training text: its subword rows in word order, with their weights."""

    def __init__(self, text: str, size: int, lower: bool, repeats: bool, by_word: bool):
        words = [w for part in text_words(text, lower) for w in part]
        self.n_words = len(words)
        if not words:
            return
        rows, at = subword_rows(words, size)
        weight = 1.0 / np.bincount(at, minlength=len(words))[at]
        if repeats:
            again = repeated(words)
            weight[again[at]] /= 2
            extra = np.flatnonzero(again)
            rows, at = np.r_[rows, np.full(extra.size, size)], np.r_[at, extra]
            weight = np.r_[weight, np.full(extra.size, 0.5)]
        order = np.argsort(at, kind="stable")
        self.rows, self.at, self.weight = rows[order].astype(np.int32), at[order].astype(np.int32), weight[order].astype(np.float32)
        self.whole = None
        if not by_word:
            self.whole = self.passage(0, self.n_words)
            del self.rows, self.at, self.weight

    def passage(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct rows of the words first..last-1, with their weights in the mean."""
        if self.whole and last - first == self.n_words:
            return self.whole
        a, b = np.searchsorted(self.at, [first, last])
        rows, at = np.unique(self.rows[a:b], return_inverse=True)
        found = rows, (np.bincount(at, self.weight[a:b]) / (last - first)).astype(np.float32)
        if last - first == self.n_words:
            self.whole = found
        return found


def train(
    texts: list[str],
    labels: list[int],
    *,
    window: int | None,
    lower: bool,
    repeats: bool = False,
    size: int = 1 << 18,
    dim: int = 8,
    rate: float = 15.0,
    least_steps: int = 18_000,
    usual: float = 0.5,
    seed: int = 7,
) -> SubwordModel:
    """Stochastic gradient descent on embeddings and softmax together.

    With ``window`` a text is as positive as its most positive passage of that many
    words: each step updates on that passage (in the first epoch on a random one,
    as scores say nothing yet).  Without it the whole text is one passage.  Small samples are
    gone through more often, until ``least_steps`` updates are made.  ``usual`` is the share of label 1 assumed
    where the sample has only one class or no row.
    """
    wanted = np.asarray(labels, dtype=int)
    if wanted.size == 0 or wanted.min() == wanted.max():
        share = (wanted.sum() + usual) / (wanted.size + 1)
        return SubwordModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))), lower, 0.0 if repeats else None)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (size + 1, dim))
    softmax = rng.normal(0, 0.3, (dim, 2))
    softmax[:, 0] = -softmax[:, 1]
    bags = [_Bag(t, size, lower, repeats, by_word=window is not None) for t in texts]
    bias, steps = np.zeros(2), 0
    epochs = max(4, -(-least_steps // max(1, len(bags))))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            bag, y = bags[i], wanted[i]
            if not bag.n_words:
                continue
            first, last = 0, bag.n_words
            if window and bag.n_words > window:
                if steps % 100 == 0:
                    logits = table @ (softmax[:, 1] - softmax[:, 0])
                if epoch == 0:
                    first = int(rng.integers(0, bag.n_words - window + 1))
                else:
                    each = np.bincount(bag.at, logits[bag.rows] * bag.weight, bag.n_words)
                    first = int(np.argmax(passage_means(each, window)))
                last = first + window
                steps += 1
            rows, weight = bag.passage(first, last)
            vectors = table[rows]
            mean = weight @ vectors
            chance = mean @ softmax + bias
            chance = np.exp(chance - chance.max())
            error = chance / chance.sum() - (np.arange(2) == y)
            table[rows] = vectors - step * weight[:, None] * (softmax @ error)
            softmax -= 0.002 * step * np.outer(mean, error)
            bias -= 0.002 * step * error
    logits = (table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    return SubwordModel(logits[:size], float(bias[1] - bias[0]), lower, float(logits[size]) if repeats else None)


def passage_means(values: np.ndarray, window: int) -> np.ndarray:
    """Means of every run of ``window`` values; of all values if there are fewer."""
    if values.size <= window:
        return values.mean(keepdims=True)
    total = np.cumsum(np.r_[0.0, values])
    return (total[window:] - total[:-window]) / window
