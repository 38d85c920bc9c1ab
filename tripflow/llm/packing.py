"""Packing tokenized documents into training sequences of a fixed length.

The plan is made from the histogram of piece lengths, not from the pieces: it
has at most one count per length, however many documents there are. Best fit
over those counts fills sequences with the longest lengths first, each going to
the fullest sequences that still have room. Pieces then take the planned slots
by their rank among the pieces of the same length.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.text import stored
from tripflow.plans.tables import read_table

#: Chunks of text whose token ids a Python worker remembers.
REMEMBERED = 400_000
# A space before anything but white space always begins a token of a byte-level vocabulary.
_CHUNK = re.compile(r" (?=\S)")
_SPACES = re.compile(r" \s| $")
# How that kind of vocabulary splits text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    Words recur, so the ids of each chunk between spaces are remembered; the
    tokenizer sees only chunks that are new, all those of a batch as one text.
    Special tokens, from the JSON file beside the ranks, are one id also within
    a text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as described:
            special = {t["content"]: t["id"] for t in json.load(described)["added_tokens"]}
        self.tokenizer = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.known: dict[str, bytes] = {}

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks, each with the space before it."""
        ids = np.array(self.tokenizer.encode_ordinary(" " + " ".join(chunks)), "<u4")
        ends = np.cumsum([len(x.encode()) + 1 for x in chunks])
        cuts = [0, *(4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1)).tolist()]
        raw = ids.tobytes()
        self.known.update(zip(chunks, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        docs, new = [], set()
        for text in texts:
            if self.special.search(text):
                docs.append(((), [np.array(self.tokenizer.encode(text, allowed_special="all"), "<u4").tobytes()], ()))
                continue
            chunks = _CHUNK.split(text) if _SPACES.search(text) else text.split(" ")
            ids = list(map(known.get, chunks))
            # What stands before the first space has none before it, so it is encoded by itself.
            ids[0] = np.array(self.tokenizer.encode_ordinary(chunks[0]), "<u4").tobytes()
            missing = [i for i, x in enumerate(ids) if x is None]
            new.update([chunks[i] for i in missing])
            docs.append((chunks, ids, missing))
        if new:
            self.learn(list(new))
        for chunks, ids, missing in docs:
            for i in missing:
                ids[i] = known[chunks[i]]
        return [b"".join(ids) for _, ids, _ in docs]


def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"


def _pieces(path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ranks = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part, rows = batch.slice(at, 64), []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % size or size, n + 1, size)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc, piece, a, b - a, zlib.crc32(memoryview(ids)[4 * a : 4 * b]), task, ranks[b - a]))
                        ranks[b - a] += 1
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in PIECES.split(", ")])

    return run


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length in sequences of ``size``.

    Returns ``(length, first_rank, count, first_sequence, offset)``: the pieces
    of that length from ``first_rank`` on go to consecutive sequences, each at
    ``offset``. Sequences with the same filling are handled as one group.
    """
    slots, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, count)
    free: list[int] = []  # the keys of room, sorted
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect.bisect_left(free, length)
            if i < len(free):
                gap = free[i]
                first, n = room[gap].pop()
                if not room[gap]:
                    del room[gap], free[i]
            else:
                # No room anywhere: as many new sequences as hold the rest.
                gap, first, n = size, sequences, -(-left // (size // length))
                sequences += n
            used = min(n, left)
            slots.append((length, rank, used, first, size - gap))
            rank, left = rank + used, left - used
            for space, start, count in ((gap - length, first, used), (gap, first + used, n - used)):
                if count and space:
                    if space not in room:
                        bisect.insort(free, space)
                    room.setdefault(space, []).append((start, count))
    return slots


def _placed(slots: list[tuple[int, int, int, int, int]]):
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    # Ranks of all lengths on one line, so that one search finds a slot.
    starts = (table[:, 0].astype(object) * 2**48 + table[:, 1]).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(starts, length * 2**48 + rank, side="right") - 1
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(table[at, 3] + rank - table[at, 1]), pa.array(table[at, 4])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return run


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenized pieces of all documents and their places in sequences of ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    byte-level vocabulary, as ranks, that every worker can read. Every document ends in
    ``end_id``; a null or empty text is that token alone. Only longer documents
    are cut, the rest of the division coming first. Each row is packed, also
    one that repeats another.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, size, end_id), PIECES), "token-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # One row per task and length; the ranks of a task follow those of the tasks before it.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranked = pieces.join(offsets, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "task")
    return ranked.mapInArrow(
        _placed(plan(counts, size)), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
