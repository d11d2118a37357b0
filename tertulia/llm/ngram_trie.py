"""A two-level n-gram trie in Elias-Fano form, with its levels in memory-mapped files.

The upper level holds the contexts, sorted.  A monotone pointer for each
context says where its successors begin in the lower level, where each is
stored relative to its context: as a short fingerprint that only has to be
unique among that context's successors, beside a quantised count.
"""

from __future__ import annotations

import tempfile

import numpy as np

_EXACT = 1024
_STEP = np.log(1.001)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Counts as 16-bit codes: exact up to 1,024, then within 0.05 percent."""
    counts = np.asarray(counts, dtype=np.float64)
    steps = np.round(np.log(np.maximum(counts, _EXACT) / _EXACT) / _STEP)
    return np.where(counts <= _EXACT, counts, _EXACT + steps).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    """The counts that codes from ``quantise`` stand for."""
    codes = codes.astype(np.float64)
    return np.where(codes <= _EXACT, codes, _EXACT * np.exp((codes - _EXACT) * _STEP))


def _mapped(level: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that vanishes with its last reader."""
    if not level.size:
        return level
    with tempfile.TemporaryFile() as file:
        level.tofile(file)
        file.flush()
        return np.memmap(file, dtype=level.dtype, mode="r", shape=level.shape)


def _search(low: np.ndarray, high: np.ndarray, is_below) -> np.ndarray:
    """First index in each range ``[low, high)`` where ``is_below(index, query)`` is false."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        below = is_below(middle, open_)
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


class EliasFano:
    """A monotone sequence of unsigned integers: high parts in unary, low parts as whole bytes."""

    def __init__(self, values: np.ndarray, universe: int):
        self.length = len(values)
        spare = max(0, (max(universe, 1) // max(self.length, 1)).bit_length() - 1)
        self.low_bytes = -(-spare // 8)
        self.shift = np.uint64(8 * self.low_bytes)
        high = values >> self.shift if self.low_bytes < 8 else np.zeros(self.length, np.uint64)
        top = int(high[-1]) + 1 if self.length else 1
        unary = np.zeros(self.length + top, dtype=np.uint8)
        unary[high.astype(np.int64) + np.arange(self.length)] = 1
        self.unary = _mapped(np.packbits(unary))
        self.low = _mapped(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]))
        # A zero closes each high part: where the values that share it end.
        zeros = np.flatnonzero(np.unpackbits(self.unary, count=len(unary)) == 0)
        self.ends = zeros - np.arange(len(zeros))

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), dtype=np.uint8)
        out[:, : self.low_bytes] = self.low[at]
        return out.reshape(-1).view(np.uint64)

    def get(self, at: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.ends, at, side="right").astype(np.uint64)
        return self._low(at) | (high << self.shift if self.low_bytes < 8 else np.uint64(0))

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1."""
        if not self.length:
            return np.full(len(values), -1)
        high = (values >> self.shift if self.low_bytes < 8 else np.zeros(len(values), np.uint64)).astype(np.int64)
        inside = high < len(self.ends)
        high = np.where(inside, high, 0)
        last = self.ends[high]
        first = np.where(high > 0, self.ends[high - 1], 0)
        target = values & np.uint64((1 << (8 * self.low_bytes)) - 1)
        at = _search(first, last, lambda index, query: self._low(index) < target[query])
        hit = inside & (at < last)
        hit[hit] = self._low(at[hit]) == target[hit]
        return np.where(hit, at, -1)


class NgramTrie:
    """Counts of word pairs, given sorted by context and then by successor, each pair once."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray):
        opens = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])[: len(contexts)])
        self.contexts = EliasFano(contexts[opens], 1 << 64)
        pointers = np.append(opens, len(contexts)).astype(np.uint64)
        self.pointers = EliasFano(pointers, len(contexts) + 1)
        self.successors = _mapped(successors)
        self.codes = _mapped(quantise(counts))

    def codes_of(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The quantised count of each pair, 0 for pairs never seen."""
        at = self.contexts.find(contexts)
        codes = np.zeros(len(contexts), dtype=np.uint16)
        known = np.flatnonzero(at >= 0)
        if not len(known):
            return codes
        first = self.pointers.get(at[known]).astype(np.int64)
        last = self.pointers.get(at[known] + 1).astype(np.int64)
        wanted = successors[known]
        found = _search(first, last, lambda index, query: self.successors[index] < wanted[query])
        hit = found < last
        hit[hit] = self.successors[found[hit]] == wanted[hit]
        codes[known[hit]] = self.codes[found[hit]]
        return codes
