"""Packing tokenized documents by harmonic classes, without any exchange between tasks.

A piece of ``n`` tokens is in the class of the sequences that hold
``size // n`` pieces as long as it, and a sequence of a class takes exactly that
many. Documents are cut so that their pieces nearly fill their class's share.
Each task fills sequences by itself: it keeps one open sequence per class, and
what is in those at its end is cut once more, to fill whole sequences and
sequences of a power of two tokens. So no task needs to know of another, and a
task that is run again packs its documents in the same way.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.packing import encoder
from tripflow.plans.tables import read_table

#: Tokens of padding that one cut less is worth.
CUT_COST = 4

PLACES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_TYPES = [pa.int64()] * 7
_NAMES = [c.split()[0] for c in PLACES.split(", ")]

#: Sequences that one task can number.
_SEQUENCES_OF_A_TASK = 2**40


@functools.cache
def cuts(size: int, cut_cost: float = CUT_COST) -> list[tuple[int, ...]]:
    """For each length up to ``size``, the pieces to cut it into, longest first.

    They have the least padding, counting each cut as ``cut_cost`` tokens. A
    piece's padding is what it leaves of its class's share of a sequence.
    """
    shares = sorted({size // k for k in range(1, size + 1)}, reverse=True)
    spare = [0.0] + [size / (size // n) - n for n in range(1, size + 1)]
    cost, pieces = [0.0], [()]
    for n in range(1, size + 1):
        best, first = spare[n], n
        for share in shares:
            if share < n and spare[share] + cut_cost + cost[n - share] < best:
                best, first = spare[share] + cut_cost + cost[n - share], share
        cost.append(best)
        pieces.append((first, *pieces[n - first]))
    return pieces


def _powers(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << i for i in reversed(range(n.bit_length())) if n >> i & 1]


class Packer:
    """The sequences that one task fills."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next, self.cuts = size, first_sequence, cuts(size)
        self.open: dict[int, list[tuple]] = {}  # pieces per sequence -> pieces that wait for a full one
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        """Put pieces into a sequence of their own."""
        offset = 0
        for doc, start, ids, n_doc in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, zlib.crc32(ids), n_doc, self.next, offset))
            offset += length
        self.next += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        n, start, view = len(ids) // 4, 0, memoryview(ids)
        for length in (*[self.size] * (n // self.size), *self.cuts[n % self.size]):
            # A copy of the piece, so that a long text does not stay in memory for its rest.
            piece = (doc, start, bytes(view[4 * start : 4 * (start + length)]), n)
            fill = self.size // length
            if fill == 1:
                self.close([piece])
            else:
                waiting = self.open.setdefault(fill, [])
                waiting.append(piece)
                if len(waiting) == fill:
                    self.close(self.open.pop(fill))
            start += length

    def finish(self) -> None:
        """Cut the pieces that still wait into full sequences and ones of a power of two tokens."""
        waiting = [piece for _, pieces in sorted(self.open.items(), reverse=True) for piece in pieces]
        self.open = {}
        total = sum(len(ids) // 4 for _, _, ids, _ in waiting)
        rooms = [self.size] * (total // self.size) + _powers(total % self.size)
        for room in rooms:
            held = []
            while room:
                doc, start, ids, n = waiting.pop()
                take = min(room, len(ids) // 4)
                held.append((doc, start, ids[: 4 * take], n))
                if ids[4 * take :]:
                    waiting.append((doc, start + take, ids[4 * take :], n))
                room -= take
            self.close(held)

    def take(self) -> pa.RecordBatch:
        """The places found since the last call."""
        columns, self.rows = list(zip(*self.rows)) or [()] * len(_TYPES), []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)


def _packed(path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, TaskContext.get().partitionId() * _SEQUENCES_OF_A_TASK)
        encode, end = encoder(path).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode([t or "" for t in part.column("text").to_pylist()])):
                    packer.add(doc, ids + end)
                yield packer.take()
        packer.finish()
        yield packer.take()

    return run


def pack_by_class(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Places of all documents' tokens in sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``, other columns are ignored;
    ``tokenizer`` is the path of a byte-level vocabulary, as ranks, that every
    worker can read. Every document ends in ``end_id``; a null or empty text is
    that token alone. Each row is packed, also one that repeats another or has
    no id; a text of any length is cut into as many pieces as it takes. A
    sequence is full but for a few tokens, or holds a power of two tokens.
    ``size`` must be a power of two itself.
    """
    if size & (size - 1) or size < 1:
        raise ValueError(f"size must be a power of two, not {size}")
    return docs.select("doc_id", "text").mapInArrow(_packed(tokenizer, size, end_id), PLACES)


def harmonic_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_by_class(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
