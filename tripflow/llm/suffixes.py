"""Suffix order by induced sorting, with queues that move to disk as they grow."""

from __future__ import annotations

import tempfile

import numpy as np

#: Entries that a queue holds in memory before it writes them to its file.
IN_MEMORY = 1 << 20


class Queue:
    """Positions that wait for their character's turn, first in, first out."""

    def __init__(self):
        self.recent, self.size, self.file = [], 0, None

    def add(self, positions: np.ndarray) -> None:
        self.recent.append(positions)
        self.size += len(positions)
        if self.size > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            np.concatenate(self.recent).tofile(self.file)
            self.recent, self.size = [], 0

    def take(self) -> np.ndarray:
        """All positions added so far; the queue is empty afterwards."""
        parts = self.recent or [np.empty(0, np.int32)]
        if self.file:
            self.file.seek(0)
            parts = [np.fromfile(self.file, np.int32), *parts]
            self.file.close()
        self.__init__()
        return np.concatenate(parts)


def _spread(queues: list[Queue], positions: np.ndarray, symbols: np.ndarray) -> None:
    """Add positions to the queues of their symbols and keep their order."""
    if len(positions):
        order = np.argsort(symbols, kind="stable")
        found, starts = np.unique(symbols[order], return_index=True)
        for symbol, part in zip(found.tolist(), np.split(positions[order], starts[1:])):
            queues[symbol].add(part)


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, from the order of those where the text starts to rise."""
    waiting, falling = [Queue() for _ in range(symbols)], []
    seeds_of = np.searchsorted(text[seeds], np.arange(symbols + 1))
    # Upwards: a suffix that falls comes after the one that follows it in the text.
    for c in range(symbols):
        wave, done = waiting[c].take(), []
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[~rising[before]]
            same = text[before] == c
            _spread(waiting, before[~same], text[before[~same]])
            wave = before[same]
        falling.append(np.concatenate(done) if done else np.empty(0, np.int32))
        before = seeds[seeds_of[c] : seeds_of[c + 1]]
        before = before[before > 0] - 1
        _spread(waiting, before, text[before])
    # Downwards: a suffix that rises comes before the one that follows it.
    parts = []
    for c in range(symbols - 1, -1, -1):
        wave, done = waiting[c].take(), []
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[rising[before]]
            same = text[before] == c
            _spread(waiting, before[~same], text[before[~same]])
            wave = before[same]
        before = falling[c][::-1]
        before = before[before > 0] - 1
        before = before[rising[before]]
        _spread(waiting, before, text[before])
        parts += [*done, falling[c][::-1]]
    # Nothing follows the end of the text, which comes first.
    return np.concatenate([*parts, np.array([len(text) - 1], np.int32)])[::-1]


def _ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names, told apart up to ``depth`` names."""
    rank, step = names.astype(np.int64), 1
    while step < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        values, rank = np.unique(rank * (len(rank) + int(names.max()) + 2) + after, return_inverse=True)
        if len(values) == len(rank):
            break
        step *= 2
    return rank


def suffix_order(text: np.ndarray, symbols: int, depth: int) -> np.ndarray:
    """The suffixes of ``text`` in order, as far as their first ``depth`` symbols tell them apart.

    ``text`` holds integers below ``symbols`` and ends in its only 0.
    """
    step = np.sign(np.diff(text.astype(np.int32)))
    # A run of equal symbols rises if what follows it is larger.
    turns = np.where(step != 0, np.arange(len(step)), len(step))
    turns = np.minimum.accumulate(turns[::-1])[::-1]
    rising = np.append(np.append(step, -1)[turns] > 0, True)
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]).astype(np.int32) + 1

    # First the stretches between such starts are sorted, from any order of their first symbols.
    rough = _induce(text, rising, starts[np.argsort(text[starts], kind="stable")], symbols)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    sorted_starts = rough[is_start[rough]]
    length = np.zeros(len(text), np.int32)
    length[starts] = np.diff(np.append(starts, len(text) - 1)) + 1
    a, b = sorted_starts[:-1], sorted_starts[1:]
    same = length[a] == length[b]
    left, at = np.flatnonzero(same), 0
    while len(left):
        left = left[length[a[left]] > at]
        differ = text[a[left] + at] != text[b[left] + at]
        same[left[differ]] = False
        left, at = left[~differ], at + 1
    names = np.zeros(len(text), np.int64)
    names[sorted_starts] = np.append(0, np.cumsum(~same))
    # Equal stretches are told apart by what follows them: the names are sorted in turn.
    order = starts[np.argsort(_ranks(names[starts], depth), kind="stable")]
    return _induce(text, rising, order, symbols)


def repeated_windows(pieces: list[bytes], size: int) -> list[np.ndarray]:
    """For each piece, where windows of ``size`` bytes start that are found more than once in all pieces."""
    lengths = np.array([len(p) for p in pieces])
    # 0 ends the text, 1 each piece; bytes follow.
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int16) + 2
    ends = np.cumsum(lengths + 1) - 1
    text[ends], text[-1] = 1, 0
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths + 1)
    order = suffix_order(text, 258, size)
    order = order[order < len(piece)]
    order = order[order + size <= ends[piece[order]]]
    # Equal windows are neighbours now; their common prefix is measured up to the window's size.
    # Eight bytes are compared at a time, the last ones once more if need be.
    step = 8 if size >= 8 else 1
    raw = b"\0".join(pieces) + bytes(step)
    some = np.ndarray(len(raw) - step + 1, f"<u{step}", raw, strides=(1,))
    left = np.arange(len(order) - 1)
    for at in [*range(0, size - step, step), size - step]:
        left = left[some[order[left] + at] == some[order[left + 1] + at]]
    found = np.unique(np.concatenate([order[left], order[left + 1]]))
    starts = found - (ends - lengths)[piece[found]]
    return np.split(starts, np.searchsorted(piece[found], np.arange(1, len(pieces))))
