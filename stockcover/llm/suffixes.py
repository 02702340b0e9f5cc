"""Suffix order of a text by external induced sorting, for texts larger than memory.

The order is only needed up to a given depth: suffixes that agree that far may come in any order.

A suffix is *rising* if it is smaller than the one after it, else *falling*; a valley is a rising
suffix after a falling one. The order of the valleys induces the order of all others: the queue of
suffix tuples is served by smallest first symbol, then by age, and each suffix served puts the one
before it into the queue. To order the valleys, the same induction sorts the substrings between
them; their ranks form a shorter text, which is sorted by recursion, or directly once it is small.

Queues and arrays beyond ``IN_MEMORY`` bytes lie in unnamed temporary files, next to Spark's own
spill files. They vanish with the task, and a task run again starts afresh.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

IN_MEMORY = 64 << 20
SORTED_DIRECTLY = 8 << 20  # symbols
PIECE = 1 << 20  # suffixes handled at once


def temporary_file():
    folders = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=folders[0] if os.path.isdir(folders[0]) else None)


def array(size: int, kind: type) -> np.ndarray:
    """An array of zeros, in a file when large."""
    return np.zeros(size, kind) if size * np.dtype(kind).itemsize <= IN_MEMORY else np.memmap(temporary_file(), kind, "w+", shape=size)


class SuffixQueue:
    """A priority queue of positions by first symbol, then by age, whose older part is on disk."""

    def __init__(self):
        self.parts: dict[int, list] = defaultdict(list)
        self.held, self.file = 0, None

    def push(self, symbols: np.ndarray, positions: np.ndarray) -> None:
        if not len(positions):
            return
        order = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[order], positions[order]
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        for symbol, start, end in zip(symbols[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(symbols)]):
            self.parts[symbol].append(positions[start:end])
        self.held += positions.nbytes
        if self.held > IN_MEMORY:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or temporary_file()
        self.file.seek(0, os.SEEK_END)
        for parts in self.parts.values():
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = (self.file.tell(), len(part))
                    self.file.write(np.ascontiguousarray(part).data)
        self.held = 0

    def _read(self, part) -> np.ndarray:
        if isinstance(part, np.ndarray):
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(8 * part[1]), np.int64)

    def serve(self, symbol: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """The positions of one symbol in order, those pushed meanwhile included."""
        while parts := self.parts.pop(symbol, None):
            if newest_first:
                parts = [part[::-1] for part in map(self._read, reversed(parts))]
            group, size = [], 0
            for part in map(self._read, parts):
                group.append(part)
                size += len(part)
                if size >= PIECE:
                    yield np.concatenate(group)
                    group, size = [], 0
            if group:
                yield np.concatenate(group)


def valleys(text: np.ndarray) -> np.ndarray:
    """Positions of the valleys in ascending order."""
    found, rising, after = [], False, -1  # the end of the text is smaller than any symbol
    for end in range(len(text), 0, -PIECE):
        start = max(0, end - PIECE)
        part = text[start:end].astype(np.int64)
        step = np.sign(np.r_[part[1:], after] - part)  # 1 rising, -1 falling, 0 like the next
        if step[-1] == 0:
            step[-1] = 1 if rising else -1
        known = np.where(step != 0, np.arange(len(step)), len(step))
        up = step[np.minimum.accumulate(known[::-1])[::-1]] > 0
        before = np.r_[text[start - 1] if start else -1, part[:-1]]
        found.append(start + np.flatnonzero(up & (before > part)))
        rising, after = bool(up[0]), int(part[0])
    return np.concatenate(found[::-1]) if found else np.empty(0, np.int64)


def _before(text: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    positions = positions[positions > 0] - 1
    return positions, text[positions], text[positions + 1]


def induce(text: np.ndarray, seeds: np.ndarray) -> tuple[list[int], SuffixQueue, SuffixQueue]:
    """From valleys in order: the symbols, the falling suffixes ascending and the rising descending."""
    symbols = np.unique(np.concatenate([np.unique(text[i:i + PIECE]) for i in range(0, len(text), PIECE)])).tolist()
    queue, given, falling, rising = SuffixQueue(), SuffixQueue(), SuffixQueue(), SuffixQueue()
    for start in range(0, len(seeds), PIECE):
        given.push(text[seeds[start:start + PIECE]], seeds[start:start + PIECE])
    queue.push(text[-1:], np.array([len(text) - 1]))
    for symbol in symbols:
        for part in queue.serve(symbol):
            falling.push(text[part], part)
            positions, own, after = _before(text, part)
            queue.push(own[own >= after], positions[own >= after])
        for part in given.serve(symbol):
            positions, own, after = _before(text, part)
            queue.push(own[own > after], positions[own > after])
    kept = SuffixQueue()
    for symbol in reversed(symbols):
        for part in queue.serve(symbol):
            rising.push(text[part], part)
            positions, own, after = _before(text, part)
            queue.push(own[own <= after], positions[own <= after])
        for part in falling.serve(symbol, newest_first=True):
            kept.push(text[part], part)
            positions, own, after = _before(text, part)
            queue.push(own[own < after], positions[own < after])
    return symbols, kept, rising


def _rank_substrings(text: np.ndarray, stars: np.ndarray) -> tuple[np.ndarray, int]:
    """For each valley in text order the rank of the substring up to the next valley, and how many differ."""
    symbols, _, rising = induce(text, stars)
    number = array(len(text), np.int32 if len(text) < 1 << 31 else np.int64)
    number[stars] = np.arange(len(stars))
    ranks, rank, last = array(len(stars), np.int64), -1, None
    ends = np.r_[stars[1:], len(text) - 1]
    for symbol in reversed(symbols):  # descending
        for part in rising.serve(symbol):
            part = part[(part > 0) & (text[part - 1] > text[part])]
            if not len(part):
                continue
            at = number[part]
            before = np.r_[at[0] if last is None else last, at[:-1]]
            size = ends[at] - stars[at]
            same = size == ends[before] - stars[before]
            left, offset = np.flatnonzero(same), 0
            while len(left):
                equal = text[stars[at[left]] + offset] == text[stars[before[left]] + offset]
                same[left[~equal]] = False
                offset += 1
                left = left[equal & (size[left] >= offset)]
            if last is None:
                same[0] = False
            ranks[at] = rank + np.cumsum(~same)
            rank, last = int(ranks[at[-1]]), at[-1]
    for start in range(0, len(ranks), PIECE):
        ranks[start:start + PIECE] = rank - ranks[start:start + PIECE]
    return ranks, rank + 1


def _sort_directly(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix order by multiplying the length that ranks stand for."""
    rank, size = np.asarray(text, np.int64) + 1, 1
    while True:
        top = int(rank.max()) + 1
        joined = max(2, int(63 / np.log2(top)))  # as many ranks as fit into a key
        key = rank.copy()
        for step in range(size, joined * size, size):
            key *= top
            key[:-step] += rank[step:]
        order = np.argsort(key)
        key = key[order]
        rank[order] = 1 + np.r_[0, np.cumsum(key[1:] != key[:-1])]
        size *= joined
        if size >= min(depth, len(rank)) or rank[order[-1]] == len(rank):
            return order


def _sort_ranks(ranks: np.ndarray, distinct: int, depth: int) -> np.ndarray:
    """Order of the suffixes of a text of ranks."""
    if len(ranks) <= SORTED_DIRECTLY:
        return _sort_directly(ranks, depth) if len(ranks) > 1 else np.arange(len(ranks))
    # Two digits for each rank keep the number of symbols small; the text still is shorter.
    base = int(np.ceil(np.sqrt(distinct)))
    digits = array(2 * len(ranks), np.int32)
    digits[::2], digits[1::2] = ranks // base, ranks % base
    order, filled = array(len(ranks), np.int64), 0
    for part in sorted_suffixes(digits, 2 * depth):
        part = part[part % 2 == 0] // 2
        order[filled:filled + len(part)] = part
        filled += len(part)
    return order


def sorted_suffixes(text: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Positions of all suffixes, ascending by their first ``depth`` symbols, in parts."""
    if not len(text):
        return
    stars = valleys(text)
    if len(stars):
        ranks, distinct = _rank_substrings(text, stars)
        stars = stars[_sort_ranks(ranks, distinct, depth // 2 + 1)]  # valleys are two apart at least
    symbols, falling, rising = induce(text, stars)
    for symbol in symbols:
        yield from falling.serve(symbol, newest_first=True)
        yield from rising.serve(symbol, newest_first=True)
