"""A two-tag linear-chain conditional random field whose texts are mostly background.

Tag 1 marks toxic tokens.  A few marker words have weights of their own, and
every other word shares one.  So a text is given by its marker words and the
gaps between them, and a gap is one precomputed power of the step matrix:
exact forward-backward marginals cost as much as there are markers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Words on either side of a marker that training looks at.
REACH = 3
# After so many background words the tags before them no longer matter.
LONGEST_GAP = 64


class Chain(NamedTuple):
    """Log weight of tag 1 for each kind of word (0: background), and of each step between tags."""

    words: np.ndarray
    steps: np.ndarray


def training_windows(texts: list[tuple[int, int, list[int], list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows around markers as word kinds and tags, with how often each occurs.

    ``texts`` has a label, a number of words, and the places and kinds of the
    markers.  Markers in toxic texts carry tag 1, all other words tag 0.
    """
    size = 2 * REACH + 1
    seen: dict[tuple, int] = {}
    for label, n_words, places, kinds in texts:
        kind_at = dict(zip(places, kinds))
        for place in places:
            window = tuple(kind_at.get(place + i, 0) for i in range(-REACH, REACH + 1))
            seen[label, window] = seen.get((label, window), 0) + 1
        plain = max(n_words // size - len(places), 0)
        seen[0, (0,) * size] = seen.get((0, (0,) * size), 0) + plain
    kinds = np.array([window for _, window in seen]).reshape(-1, size)
    tags = (kinds > 0) & np.array([label == 1 for label, _ in seen])[:, None]
    return kinds, tags.astype(int), np.array(list(seen.values()), dtype=float)


def fit(kinds: np.ndarray, tags: np.ndarray, weights: np.ndarray, n_kinds: int, rounds: int = 300, ridge: float = 1.0) -> Chain:
    """Maximum likelihood, with a ridge penalty, by gradient steps with momentum."""
    words, steps = np.zeros(n_kinds), np.zeros((2, 2))
    words[0] = -3.0
    speed = [np.zeros_like(words), np.zeros_like(steps)]
    scale = [np.zeros_like(words), np.zeros_like(steps)]
    size = kinds.shape[1]
    total = weights.sum()
    pairs = tags[:, :-1] * 2 + tags[:, 1:]
    seen_words = np.bincount(kinds.ravel(), (tags * weights[:, None]).ravel(), n_kinds)
    seen_steps = np.bincount(pairs.ravel(), np.repeat(weights, size - 1), 4).reshape(2, 2)
    for number in range(1, rounds + 1):
        lit = np.stack([np.ones(kinds.shape), np.exp(words[kinds])], axis=2)
        move = np.exp(steps)
        ahead, back = np.empty_like(lit), np.ones_like(lit)
        ahead[:, 0] = lit[:, 0]
        for t in range(1, size):
            ahead[:, t] = (ahead[:, t - 1] @ move) * lit[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(size - 2, -1, -1):
            back[:, t] = (back[:, t + 1] * lit[:, t + 1]) @ move.T
            back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
        both = ahead * back
        chance = both[:, :, 1] / both.sum(axis=2)
        joint = ahead[:, :-1, :, None] * move * (lit[:, 1:] * back[:, 1:])[:, :, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        slopes = [
            seen_words - np.bincount(kinds.ravel(), (chance * weights[:, None]).ravel(), n_kinds) - ridge * words,
            seen_steps - np.einsum("w,wtab->ab", weights, joint) - ridge * steps,
        ]
        for value, slope, v, s in zip((words, steps), slopes, speed, scale):
            slope = slope / max(total, 1.0)
            v += 0.1 * (slope - v)
            s += 0.01 * (slope**2 - s)
            value += 0.1 * (v / (1 - 0.9**number)) / (np.sqrt(s / (1 - 0.99**number)) + 1e-9)
    return Chain(words, steps)


def gap_powers(chain: Chain) -> np.ndarray:
    """Step matrices over 0, 1, 2, ... background words, each ending in a step to the next word."""
    move = np.exp(chain.steps)
    through = move * np.array([1.0, np.exp(chain.words[0])])
    out = [move / move.sum()]
    for _ in range(LONGEST_GAP):
        out.append(through @ out[-1])
        out[-1] /= out[-1].sum()
    return np.array(out)


def marginals(chain: Chain, powers: np.ndarray, n_words: int, places: list[int], kinds: list[int]) -> list[float]:
    """The chance of tag 1 at each marker, given the whole text."""
    lit = [(1.0, float(np.exp(chain.words[k]))) for k in kinds]
    gap = lambda n: powers[min(n, LONGEST_GAP)]
    # Before the first word there is no step, so the leading gap starts from its first word.
    start = np.ones(2)
    if places[0]:
        start = np.array([1.0, np.exp(chain.words[0])]) @ gap(places[0] - 1)
    ahead = [start * lit[0]]
    for i in range(1, len(places)):
        now = (ahead[-1] @ gap(places[i] - places[i - 1] - 1)) * lit[i]
        ahead.append(now / now.sum())
    rest = n_words - places[-1] - 1
    back = gap(rest - 1) @ np.array([1.0, np.exp(chain.words[0])]) if rest else np.ones(2)
    out = [0.0] * len(places)
    for i in range(len(places) - 1, -1, -1):
        both = ahead[i] * back
        out[i] = float(both[1] / both.sum())
        if i:
            back = gap(places[i] - places[i - 1] - 1) @ (back * lit[i])
            back = back / back.sum()
    return out
