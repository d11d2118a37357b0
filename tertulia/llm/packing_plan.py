"""Decide how documents of given lengths share training sequences.

Only the histogram of lengths matters, so a plan is as large as the number of
distinct lengths allows and takes the same time for any number of documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Plan(NamedTuple):
    """Where documents go: those of one length, in any fixed order, fill its slots one after another.

    Slot row ``i`` takes ``counts[i]`` documents of ``lengths[i]`` tokens and puts
    them at ``offsets[i]`` of the sequences ``sequences[i], sequences[i] + 1, ...``.
    """

    lengths: np.ndarray
    counts: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Every way that one, two or three of ``lengths`` fill a sequence exactly; unused places hold 0."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    found = [np.array([[capacity, 0, 0]])] if present[capacity] else []
    for small in [0, *lengths[lengths <= capacity // 3]]:
        middle = np.arange(max(small, 1), (capacity - small) // 2 + 1)
        middle = middle[present[middle] & present[capacity - small - middle]]
        found.append(np.column_stack([capacity - small - middle, middle, np.full(len(middle), small)]))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest, in squares, to the histogram.

    Multiplicative updates keep every count non-negative and lower the error
    in each round.
    """
    weights = (patterns > 0).astype(float)
    gather = lambda values: (values[patterns] * weights).sum(axis=1)
    target = gather(histogram.astype(float))
    repeats = target / max(len(patterns), 1)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), (weights * repeats[:, None]).ravel(), len(histogram))
        repeats *= target / np.maximum(gather(made), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray, capacity: int) -> Plan:
    """Pack ``histogram[n]`` documents of ``n`` tokens, for ``n`` from 1 to ``capacity``.

    Patterns that fill a sequence are repeated as the fit says, rounded up while
    documents last; best fit, longest first, packs what they leave.
    """
    left = histogram.astype(np.int64).copy()
    patterns = full_patterns(np.flatnonzero(left), capacity)
    repeats = fit_repeats(patterns, left)
    slots: list[tuple[int, int, int, int]] = []
    used = 0
    order = np.argsort(-repeats, kind="stable")
    for (a, b, c), wish in zip(patterns[order].tolist(), np.ceil(repeats[order]).astype(int).tolist()):
        times = wish
        for length, need in {a: 1 + (a == b) + (a == c), b: 1 + (a == b) + (b == c), c: 1 + (a == c) + (b == c)}.items():
            if length:
                times = min(times, int(left[length]) // need)
        if times > 0:
            offset = 0
            for length in (a, b, c):
                if length:
                    slots.append((length, times, used, offset))
                    left[length] -= times
                    offset += length
            used += times

    # Sequences with the same room left, as ranges of numbers.
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    has_room = np.zeros(capacity + 1, dtype=bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        waiting = int(left[length])
        while waiting:
            if not has_room[length:].any():
                fresh = -(-waiting // (capacity // length))
                room[capacity].append((used, fresh))
                has_room[capacity] = True
                used += fresh
            space = length + int(np.argmax(has_room[length:]))
            first, count = room[space].pop()
            take = min(count, waiting)
            slots.append((length, take, first, capacity - space))
            if take < count:
                room[space].append((first + take, count - take))
            has_room[space] = bool(room[space])
            room[space - length].append((first, take))
            has_room[space - length] = True
            waiting -= take
    table = np.array(slots, dtype=np.int64).reshape(-1, 4)
    return Plan(*table[np.argsort(table[:, 0], kind="stable")].T)
