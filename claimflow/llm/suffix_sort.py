"""External induced suffix sorting that finds every repeated string of a given length.

The suffixes of a text are ordered by induction: once the suffixes at the
local minima of the text are sorted, one pass forwards and one backwards over
the order derive all others.  Sorting those few is the recursive step: their
segments get names, and the string of names is sorted by joining the names of
neighbours again and again.  Suffix tuples (position, common prefix with the
one before) wait in a priority queue that moves to disk, and the text and its
types are files mapped into memory.  The names and the result are whole arrays
in memory, so a shard has to be far smaller than the memory of its task.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

ALPHABET = 256


def on_disk(values: np.ndarray) -> np.ndarray:
    """The same array in an unnamed temporary file of this process, which vanishes with the array."""
    with tempfile.TemporaryFile() as file:
        mapped = np.memmap(file, values.dtype, "w+", shape=max(len(values), 1))
    mapped[:len(values)] = values
    return np.asarray(mapped)[:len(values)]


def order_of(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of pairs of numbers from 0 to their count, and whether each differs from the one before."""
    n = len(first)
    bits = n.bit_length()
    if 3 * bits < 64:  # one plain sort of numbers that carry their place is several times faster
        packed = np.sort((first << 2 * bits) | (second << bits) | np.arange(n))
        order = packed & ((1 << bits) - 1)
        pairs = packed >> bits
    else:
        pairs = first << 32 | second
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
    return order, np.append(False, pairs[1:] != pairs[:-1])


class SuffixQueue:
    """Suffix tuples by first byte, in order of arrival, which induction makes their sorted order.

    Beyond ``most`` tuples in memory, the waiting ones move to disk.
    """

    def __init__(self, most: int) -> None:
        self._waiting: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ALPHABET)]
        self._most, self._held = most, 0

    def push(self, byte: int, positions: np.ndarray, common: np.ndarray) -> None:
        self._waiting[byte].append((positions, common))
        self._held += len(positions)
        if self._held > self._most:
            self._waiting = [[(on_disk(np.concatenate([p for p, _ in w])), on_disk(np.concatenate([c for _, c in w])))]
                             if w else [] for w in self._waiting]
            self._held = 0

    def pop(self, byte: int) -> tuple[np.ndarray, np.ndarray] | None:
        """All tuples that wait under ``byte``, or None."""
        waiting, self._waiting[byte] = self._waiting[byte], []
        if not waiting:
            return None
        return tuple(np.concatenate(parts) for parts in zip(*waiting))


class SuffixSorter:
    """Sorts the suffixes of ``text`` by their first ``depth`` bytes at least."""

    def __init__(self, text: np.ndarray, depth: int, most_in_memory: int = 1 << 24) -> None:
        self.text, self.depth, self.most = on_disk(text), depth, most_in_memory
        ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
        runs = np.diff(ends, prepend=-1)
        rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
        #: Whether a suffix is smaller than the next one.
        self.rising = on_disk(np.repeat(rising, runs))
        self.run_ends = ends
        self.minima = np.flatnonzero(self.rising[1:] & ~self.rising[:-1]) + 1

    def _run(self, position: int) -> int:
        """How often the byte at ``position`` follows itself from there on."""
        return int(self.run_ends[np.searchsorted(self.run_ends, position)] - position + 1)

    def _induce(self, queue: SuffixQueue, scanned: np.ndarray, common: np.ndarray, rising: bool, since: np.ndarray) -> None:
        """Queue the suffix before each scanned one, if it is of the wanted type.

        Its common prefix with the last one queued under the same byte is one
        more than the least common prefix scanned since; ``since`` keeps that
        minimum per byte from call to call.
        """
        before = scanned - 1
        wanted = np.flatnonzero((scanned > 0) & (self.rising[before] == rising))
        first = self.text[before[wanted]]
        order = np.argsort(first, kind="stable")
        least = common.min()
        bounds = np.searchsorted(first[order], np.arange(ALPHABET + 1))
        for byte in range(ALPHABET):
            at = wanted[order[bounds[byte]:bounds[byte + 1]]]
            if not len(at):
                since[byte] = min(since[byte], least)
                continue
            lows = np.minimum.reduceat(common[:at[-1] + 1], np.append(0, at[:-1] + 1))
            lows[0] = min(lows[0], since[byte])
            since[byte] = common[at[-1] + 1:].min(initial=self.depth)
            queue.push(byte, before[at], np.minimum(lows + 1, self.depth))

    def _drain(self, queue: SuffixQueue, byte: int, rising: bool, since: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan all suffixes queued under ``byte``, with those that they add under the same byte."""
        found = []
        while (waiting := queue.pop(byte)) is not None:
            found.append(waiting)
            self._induce(queue, *waiting, rising, since)
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int16)
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def order(self, minima: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Suffixes from the largest down, in pieces, each with its common prefix with the one before.

        ``minima`` are the suffixes at the local minima in ascending order.
        """
        queue, since = SuffixQueue(self.most), np.full(ALPHABET, -1, np.int16)
        last = len(self.text) - 1
        queue.push(int(self.text[last]), np.array([last]), np.zeros(1, np.int16))
        since[self.text[last]] = 0
        bounds = np.searchsorted(self.text[minima], np.arange(ALPHABET + 1))
        falling: list[tuple[np.ndarray, np.ndarray]] = []
        for byte in range(ALPHABET):
            larger = self._drain(queue, byte, False, since)
            falling.append((on_disk(larger[0]), on_disk(larger[1])))
            own, own_common = minima[bounds[byte]:bounds[byte + 1]], common[bounds[byte]:bounds[byte + 1]].copy()
            if len(own):
                own_common[0] = self._seam(larger[0], own[0])
                self._induce(queue, own, own_common, False, since)
        queue, since = SuffixQueue(self.most), np.full(ALPHABET, -1, np.int16)
        for byte in reversed(range(ALPHABET)):
            rising = self._drain(queue, byte, True, since)
            if len(rising[0]):
                yield rising
            positions, shared = falling[byte]
            if len(positions):
                positions, shared = positions[::-1], np.append(np.int16(0), shared[:0:-1])
                shared[0] = self._seam(positions[:1], rising[0][-1]) if len(rising[0]) else 0
                self._induce(queue, positions, shared, True, since)
                yield positions, shared
            falling[byte] = None

    def _seam(self, falling: np.ndarray, rising: int) -> int:
        """Common prefix of the last falling and a rising suffix of one first byte: their shorter run of it."""
        return min(self._run(falling[-1]), self._run(rising), self.depth) if len(falling) else 0

    def _same(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``most``."""
        length, live, n = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), len(self.text)
        while len(live):
            x, y = a[live] + length[live], b[live] + length[live]
            inside = np.maximum(x, y) < n
            live, x, y = live[inside], x[inside], y[inside]
            live = live[self.text[x] == self.text[y]]
            length[live] += 1
            live = live[length[live] < most[live]]
        return length

    def sorted_minima(self) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes at the local minima in ascending order, and common prefixes with the one before."""
        minima, n = self.minima, len(self.minima)
        if not n:
            return minima, np.zeros(0, np.int16)
        # Ordering by first byte only makes induction sort the segments between minima.
        number = np.full(len(self.text), -1, np.int32)
        number[minima] = np.arange(n)
        rough = minima[np.argsort(self.text[minima], kind="stable")]
        parts = [number[p] for p, _ in self.order(rough, np.zeros(n, np.int16))]
        order = np.concatenate([p[p >= 0] for p in parts])[::-1]
        # Equal segments get the same name; a segment reaches to the next minimum, that one included.
        lengths = np.diff(minima, append=len(self.text)) + 1
        a, b = order[:-1], order[1:]
        alike = np.where(lengths[a] == lengths[b], lengths[a], 0)
        differs = (alike == 0) | (self._same(minima[a], minima[b], alike) < alike)
        names = np.empty(n, np.int64)
        names[order] = np.append(0, np.cumsum(differs))
        # Sort the string of names: each round joins the names of neighbours into names of twice the reach.
        levels, reach = [names.astype(np.int32)], 1
        while names.max() < n - 1 and reach < n and (minima[reach:] - minima[:-reach]).min() < self.depth:
            order, differs = order_of(names, np.append(names[reach:] + 1, np.zeros(reach, np.int64)))
            names = np.empty(n, np.int64)
            names[order] = np.cumsum(differs)
            levels.append(names.astype(np.int32))
            reach *= 2
        return minima[order], self._common_of_names(order, levels)

    def _common_of_names(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefixes of neighbours in ``order``: whole shared names first, then single bytes."""
        minima, n = np.append(self.minima, len(self.text)), len(self.minima)
        a, b = order[:-1].copy(), order[1:].copy()
        for level in reversed(range(len(levels))):
            names = np.append(levels[level], np.int32(-1))
            same = (names[np.minimum(a, n)] == names[np.minimum(b, n)]) & (np.maximum(a, b) < n)
            a += same << level
            b += same << level
        a, b = np.minimum(a, n), np.minimum(b, n)
        whole = np.minimum(minima[a] - minima[order[:-1]], minima[b] - minima[order[1:]])
        rest = self._same(minima[order[:-1]] + whole, minima[order[1:]] + whole, np.maximum(self.depth - whole, 0))
        return np.append(0, np.minimum(whole + rest, self.depth)).astype(np.int16)

    def repeated(self) -> np.ndarray:
        """Whether the ``depth`` bytes from each position on also start at another position."""
        found = np.zeros(len(self.text), bool)
        previous = np.zeros(0, np.int64)
        for positions, common in self.order(*self.sorted_minima()):
            equal = np.flatnonzero(common >= self.depth)
            found[positions[equal]] = True
            found[np.append(previous, positions)[equal + len(previous) - 1]] = True
            previous = np.array(positions[-1:])
        return found
