"""An index of a sequence of word numbers that finds phrases from their last word to their first."""

from __future__ import annotations

import numpy as np

# Number that stands between stretches of text; phrases never hold it.
SEPARATOR = 0
# Every so many positions the index stores where a suffix begins.
_SAMPLED = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; separators count as all different."""
    n = len(text)
    gaps = text == SEPARATOR
    rank = np.where(gaps, np.cumsum(gaps), text + gaps.sum())
    step = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-step or None] = rank[step:] + 1
        key = rank * (ahead.max(initial=0) + 1) + ahead
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1 or step >= n:
            return order
        step = min(2 * step, n)


class WaveletMatrix:
    """Counts how often a number below ``numbers`` occurs among the first ones of a sequence."""

    def __init__(self, values: np.ndarray, numbers: int):
        self.levels: list[tuple[int, int, np.ndarray]] = []  # bit, zeros, ones before each place
        # Levels for all numbers asked for, not just those that occur: others would be taken for one of these.
        for bit in reversed(range(max(1, (numbers - 1).bit_length()))):
            ones = values >> bit & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, len(values) - int(before[-1]), before))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often numbers[i] is among the first ends[i] values."""
        start = np.zeros(len(numbers), np.int64)
        for bit, zeros, before in self.levels:
            one = (numbers >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            ends = np.where(one, zeros + before[ends], ends - before[ends])
        return ends - start


class FMIndex:
    """Finds all places of phrases in ``text``, a sequence of numbers below ``numbers`` that ends in a separator."""

    def __init__(self, text: np.ndarray, numbers: int):
        places = suffix_array(text)
        self.last = text[places - 1]  # the word before each suffix, in order of the suffixes
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=numbers))])
        self.words = WaveletMatrix(self.last, numbers)
        # A walk back stops at the start of its stretch at the latest.
        self.sampled = (places % _SAMPLED == 0) | (self.last == SEPARATOR)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = places[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; phrases are rows, filled up at the end."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            rows = np.flatnonzero((lengths >= step) & (high > low))
            word = phrases[rows, lengths[rows] - step]
            low[rows] = self.before[word] + self.words.rank(word, low[rows])
            high[rows] = self.before[word] + self.words.rank(word, high[rows])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes with these numbers begin."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(rows := np.flatnonzero(~self.sampled[at])):
            word = self.last[at[rows]]
            at[rows] = self.before[word] + self.words.rank(word, at[rows])
            steps[rows] += 1
        return self.samples[self.sample_rank[at]] + steps
