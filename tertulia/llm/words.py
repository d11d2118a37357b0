"""Split a batch of texts into words and hash them, all with array arithmetic.

A batch's texts lie one after another in one byte buffer.  Words are runs of
bytes that a 256-entry table marks; every separator used here is ASCII, so in
UTF-8 the byte rule equals the character rule.  Hashes are polynomial
(Rabin-Karp) over 64-bit integers, read off prefix sums, so their cost does
not depend on how many words or windows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xC2B2AE3D27D4EB4F | 1
_SPAN = 1 << 20


class Alphabet(NamedTuple):
    """Which bytes form words, and the value each byte adds to a hash."""

    is_word: np.ndarray
    values: np.ndarray


class Words(NamedTuple):
    """Words of a batch: row ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``fold_case`` hashes A-Z as a-z."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return Alphabet(is_word, values)


WHITE_SPACE = b" \t\n\x0b\x0c\r"
EXACT = alphabet(WHITE_SPACE, fold_case=False)
FOLDED = alphabet(WHITE_SPACE, fold_case=True)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


# Powers of each base and their inverses, made where they are first used: they are too large to send along with every task.
_LADDERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _up_to(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    if count > _SPAN:
        return _powers(base, count), _powers(pow(base, -1, 1 << 64), count)
    if base not in _LADDERS:
        _LADDERS[base] = _powers(base, _SPAN), _powers(pow(base, -1, 1 << 64), _SPAN)
    up, down = _LADDERS[base]
    return up[:count], down[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and where each row starts in them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of whole rows of about ``size`` text bytes, to bound working memory."""
    _, offsets = text_buffer(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    """Every word of every row with its 64-bit hash."""
    inside = letters.is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    opens[offsets[filled]] = inside[offsets[filled]]
    closes[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    del opens, closes, inside
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        last = max(int(np.searchsorted(ends, base + _SPAN - 1, side="right")), done + 1)
        span = int(ends[last - 1] - base)
        up, down = _up_to(_BASE, span)
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(letters.values[data[base : base + span]] * up, out=sums[1:])
        hashes[done:last] = (sums[ends[done:last] - base] - sums[starts[done:last] - base]) * down[starts[done:last] - base]
        done = last
    return Words(np.searchsorted(starts, offsets), starts, ends, mix(hashes))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one row, and the word each run starts at."""
    count = len(words.hashes)
    if count < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = _up_to(_WINDOW_BASE, count)
    sums = np.zeros(count + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up, out=sums[1:])
    hashes = mix((sums[width:] - sums[:-width]) * down[: count - width + 1])
    whole = np.ones(count - width + 1, dtype=bool)
    # A run is cut off by the end of its row when it starts within the last width - 1 words.
    for back in range(1, width):
        cut = words.bounds[1:-1] - back
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
    at = np.flatnonzero(whole)
    return hashes[at], at
