"""Splitting many texts into words at once, on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of text that are split at once; a longer text is split by itself.
SPLIT_BYTES = 4_000_000


def bytes_but(*gaps: int | tuple[int, int]) -> np.ndarray:
    """A table of all byte values, false for those given (single values or inclusive ranges)."""
    table = np.ones(256, bool)
    for gap in gaps:
        first, last = gap if isinstance(gap, tuple) else (gap, gap)
        table[first : last + 1] = False
    return table


@dataclass
class Words:
    """Words in order, with A-Z in lower case."""

    words: pa.StringArray
    text: np.ndarray  # the text of each word, by its place in the column
    piece: np.ndarray  # a number that is shared by the words of one piece of a text only


def _split(texts: pa.StringArray, word: np.ndarray, stop: np.ndarray | None) -> Words:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return Words(pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int64))
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    inside = word[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # No word goes on from one text to the next.
    held = offsets[:-1] < offsets[1:]
    starts, ends = offsets[:-1][held], offsets[1:][held] - 1
    first[starts], last[ends] = inside[starts], inside[ends]
    begins = np.flatnonzero(first)
    lengths = np.flatnonzero(last) - begins + 1
    text = np.searchsorted(offsets, begins, side="right") - 1
    places = np.zeros(len(begins) + 1, np.int32)
    np.cumsum(lengths, out=places[1:])
    words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(places), pa.py_buffer(_LOWER[raw[inside]]))
    piece = text if stop is None else text + np.searchsorted(np.flatnonzero(stop[raw]), begins)
    return Words(words, text, piece)


def split_words(texts: pa.Array, word: np.ndarray, stop: np.ndarray | None = None) -> Iterator[tuple[int, int, Words]]:
    """The words of a column of texts, a number of texts at a time: first text, number of texts, words.

    ``word`` tells which bytes make up words, ``stop`` which bytes end a piece
    of text besides its end. A null text has no words. Bytes of one character
    must not be told apart, so only ASCII characters can separate.
    """
    texts = texts.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, int(offsets[at]) + SPLIT_BYTES, side="right")) - 1)
        yield at, end - at, _split(texts.slice(at, end - at), word, stop)
        at = end
