"""Vectorised 64-bit hashes of words and of runs of consecutive words.

Words are the runs of bytes other than ASCII white space in the UTF-8 text. Hashes are the
same in every process. Both steps are polynomial hashes modulo 2**64 taken from running sums,
so a run of any length costs the same few array operations.
"""

from __future__ import annotations

import functools

import numpy as np

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))


@functools.lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``base`` and of its inverse modulo 2**64."""
    def up(b: int) -> np.ndarray:
        p = np.full(size, b, np.uint64)
        p[0] = 1
        return np.cumprod(p)

    return up(base), up(pow(base, -1, 1 << 64))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, wherever it stands."""
    up, down = _powers(base, 1 << max(12, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``, in order."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return _span_hashes(_BYTE_VALUES[data], edges[::2], edges[1::2], _BYTE_BASE)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words, by its first word; none if there are fewer."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _span_hashes(words, starts, starts + length, _WORD_BASE)
