"""64-bit hashes of word shingles, computed for many texts at once.

Words are what stands between ASCII white space, with A-Z in lower case. A text's
set holds its distinct runs of ``WORDS_PER_SHINGLE`` words, or its whole sequence
of words as one member when it has fewer.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WORDS_PER_SHINGLE = 5
BYTES_AT_ONCE = 1 << 21

_M = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20_11)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_WORD_FACTORS = _rng.integers(1, 1 << 63, WORDS_PER_SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, base & _M, dtype=np.uint64)]))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, long enough for the largest text so far."""

    up = _powers(_BASE, 1)
    down = _powers(pow(_BASE, -1, 1 << 64), 1)

    @classmethod
    def reach(cls, count: int) -> None:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: Iterable[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty for no words or no text."""
    out: list[np.ndarray] = []
    batch: list[bytes] = []
    size = 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(batch[-1]) + 1
        if size >= BYTES_AT_ONCE:
            out += _hash_batch(batch)
            batch, size = [], 0
    return out + _hash_batch(batch) if batch else out


def _hash_batch(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    _Powers.reach(len(data) + 1)
    space = _IS_SPACE[data]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    running = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * _Powers.up[: len(data)])])
    words = mix((running[end] - running[start]) * _Powers.down[start])
    last_byte = np.cumsum([len(t) + 1 for t in texts])
    cuts = np.concatenate([[0], np.searchsorted(start, last_byte, side="right")])
    n = WORDS_PER_SHINGLE
    whole = max(0, len(words) - n + 1)
    runs = np.zeros(whole, dtype=np.uint64)
    for j in range(n):
        runs += words[j : j + whole] * _WORD_FACTORS[j]
    runs = mix(runs)
    out = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last - first >= n:
            out.append(np.unique(runs[first : last - n + 1]))
        elif last > first:
            short = np.sum(words[first:last] * _WORD_FACTORS[: last - first], dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(last - first)], dtype=np.uint64)))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out
