"""Hash the words of many texts at once.

Words are runs of bytes outside a set of ASCII separators, with A-Z in lower
case.  UTF-8 never uses ASCII bytes inside a longer character, so texts can be
cut as bytes.  Hashes have 64 bits and depend on the words alone, so all tasks
agree on them.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Separators: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

# Bytes hashed at a time.
_SEGMENT = 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


class Words(NamedTuple):
    """Word hashes of all texts in order, and where each text's words begin (one more entry than texts)."""

    hashes: np.ndarray
    bounds: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values() -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    letters[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mixed(letters + np.uint64(1))


_LETTERS = _letter_values()


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, from the first."""
    return np.cumprod(np.full(size, _ODD)), np.cumprod(np.full(size, _INVERSE))


def _segment_words(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start places and hashes of the words in ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Nearly all segments have the usual size or less; longer ones hold a very long word.
    powers, inverses = _powers(_SEGMENT + 4096) if len(data) <= _SEGMENT + 4096 else _powers.__wrapped__(len(data))
    totals = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * powers[:len(data)], out=totals[1:])
    return starts, mixed((totals[ends] - totals[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, separators: np.ndarray) -> Words:
    """Hash every word of ``texts``, a string array without nulls."""
    joined = np.frombuffer("\n".join(texts.to_pylist()).encode() + b"\n", dtype=np.uint8)
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    places, hashes, at = [], [], 0
    while at < len(joined):
        stop = min(at + _SEGMENT, len(joined))
        while stop < len(joined) and not separators[joined[stop - 1]]:
            stop += 1
        starts, found = _segment_words(joined[at:stop], separators)
        places.append(starts + at)
        hashes.append(found)
        at = stop
    places = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
    bounds = np.searchsorted(places, np.concatenate(([0], np.cumsum(lengths))))
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; run i starts at word i."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k:k + count]
    return mixed(total)
