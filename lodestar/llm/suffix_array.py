"""Suffix arrays by induced sorting, in whole-array steps.

A suffix is *smaller* when it sorts before the one that starts a character later,
and *larger* otherwise; a smaller one right after a larger one is a *leftmost
smaller* suffix.  Once these are in order, two sweeps over the character buckets
put all others in place: a suffix goes to its bucket in the order in which the
suffix one character later is met.  Whatever a bucket sends on is sent at once.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0xD6E8FEB86659FD93)


class Hashes:
    """Hashes of any stretch of a text in constant time, to compare stretches."""

    def __init__(self, text: np.ndarray):
        powers = np.cumprod(np.full(len(text), _BASE))
        self.totals = np.concatenate(([np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers)))
        self.inverses = np.cumprod(np.full(len(text) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64))))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.totals[start + length] - self.totals[start]) * self.inverses[start]


def _ordered(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of whole numbers from 0 to ``most``, and the numbers in that order."""
    bits = len(keys).bit_length()
    if most.bit_length() + bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    # Numbers that carry their places sort several times faster than places sort by their numbers.
    packed = keys << bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << bits) - 1), packed >> bits


def _put(array: np.ndarray, suffixes: np.ndarray, chars: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Append ``suffixes`` to their characters' buckets; ``edge`` is where each goes on, moving by ``step``."""
    order = np.argsort(chars, kind="stable")
    chars = chars[order]
    first = np.flatnonzero(np.concatenate(([True], chars[1:] != chars[:-1])))
    count = np.diff(np.append(first, len(chars)))
    array[edge[chars] + step * (np.arange(len(chars)) - np.repeat(first, count))] = suffixes[order]
    edge[chars[first]] += step * count


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    starts = np.concatenate(([0], ends[:-1]))
    array = np.full(len(text), -1, dtype=np.int64)
    seeds_of = np.bincount(text[seeds], minlength=len(ends))
    by_char = seeds[np.argsort(text[seeds], kind="stable")]
    seed_ends = np.cumsum(seeds_of)

    def send(batch: np.ndarray, kind: bool, edge: np.ndarray, step: int) -> None:
        before = batch[batch > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            _put(array, before, text[before], edge, step)

    head = starts.copy()
    for char in range(len(ends)):
        done = starts[char]
        while done < head[char]:
            done, batch = head[char], array[done:head[char]]
            send(batch, False, head, 1)
        if seeds_of[char]:
            send(by_char[seed_ends[char] - seeds_of[char]:seed_ends[char]], False, head, 1)
    tail = ends - 1
    for char in range(len(ends) - 1, -1, -1):
        done = ends[char] - 1
        while done > tail[char]:
            done, batch = tail[char], array[tail[char] + 1:done + 1][::-1]
            send(batch, True, tail, -1)
        send(array[starts[char]:head[char]][::-1], True, tail, -1)
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of their suffixes.

    ``text`` holds small whole numbers above 0 and ends with its only 0.
    """
    size = len(text)
    if size == 1:
        return np.zeros(1, dtype=np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.ones(size, dtype=bool)
    smaller[:size - 1] = np.repeat(text[change] < text[change + 1], np.diff(np.concatenate(([-1], change))))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text))
    # The stretches from one leftmost smaller suffix to the next, sorted by a first sweep.
    rough = _induce(text, smaller, leftmost, ends)
    number = np.full(size, -1, dtype=np.int64)
    number[leftmost] = np.arange(len(leftmost))
    rough[0] = size - 1  # sent by no other suffix
    order = number[rough]
    order = order[order >= 0]
    stretch = np.diff(np.append(leftmost, size - 1)) + 1
    stretch[-1] = 1
    names = Hashes(text).of(leftmost, np.minimum(stretch, size - leftmost))[order]
    differs = np.concatenate(([True], (names[1:] != names[:-1]) | (stretch[order][1:] != stretch[order][:-1])))
    rank = np.empty(len(leftmost), dtype=np.int64)
    rank[order] = np.cumsum(differs) - 1
    # The same problem over those names, halved each time: pairs of names get names.
    span = 1
    while rank.max(initial=0) + 1 < len(rank):
        after = np.zeros(len(rank), dtype=np.int64)
        after[:-span] = rank[span:] + 1
        order, keys = _ordered(rank * (len(rank) + 1) + after, len(rank) * (len(rank) + 1))
        rank[order] = np.cumsum(np.concatenate(([True], keys[1:] != keys[:-1]))) - 1
        span *= 2
    seeds = np.empty_like(leftmost)
    seeds[rank] = leftmost
    array = _induce(text, smaller, seeds, ends)
    array[0] = size - 1
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the place sorted before it and the length of their common prefix.

    Lengths below ``least`` may be given as less than they are.

    Lengths are worked out only where the characters before the two places
    differ; one place further on, a common prefix is one shorter.
    """
    size = len(text)
    before = np.empty(size, dtype=np.int64)
    before[array[1:]], before[array[0]] = array[:-1], array[0]
    place = np.arange(size)
    fresh = np.flatnonzero((place == 0) | (before == 0) | (text[place - 1] != text[before - 1]) | (before == place)
                           | (before[place - 1] + 1 != before))
    hashes = Hashes(text)
    fresh = fresh[(np.maximum(fresh, before[fresh]) + least <= size) & (before[fresh] != fresh)]
    fresh = fresh[hashes.of(fresh, least) == hashes.of(before[fresh], least)]
    length = np.full(len(fresh), least)
    step = 1 << (size.bit_length() - 1)
    while step:
        a, b = fresh + length, before[fresh] + length
        fits = np.flatnonzero(np.maximum(a, b) + step <= size)
        same = fits[hashes.of(a[fits], step) == hashes.of(b[fits], step)]
        length[same] += step
        step >>= 1
    reach = np.zeros(size, dtype=np.int64)
    reach[fresh] = fresh + length
    return before, np.maximum(np.maximum.accumulate(reach) - place, 0)
