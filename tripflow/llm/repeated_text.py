"""Removing every byte string of a given length that is found more than once.

Windows of that length are dealt to shards by content: each goes with the
smallest hash of the 40-byte strings in it, so equal windows always meet, and a
run of neighbouring windows travels as one piece of text. Equal pieces count
once. Where different pieces share a smallest hash, their suffixes are sorted by
induced sorting, and windows with a common prefix of the full length are found
side by side. A shard is sorted in blocks of whole groups.

A common phrase can be the smallest hash of very many pieces. Such a group is
dealt again by the smallest hash in another order, which equal windows share as
well, until its parts are small enough to be sorted in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.near_duplicates import mixed
from tripflow.llm.suffixes import repeated_windows
from tripflow.llm.text import stored
from tripflow.plans.tables import read_table

#: Bytes of the strings whose smallest hash names a window's shard.
ANCHOR = 40
#: Bytes of text that are sorted at once, and more only if one group needs it.
BLOCK = 4_000_000
#: Bytes of different pieces with one smallest hash above which they are dealt again.
LARGEST_GROUP = 8_000_000
#: Orders of the hashes; pieces that all of them leave together are nearly equal.
ORDERS = 16

_BYTES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1


def anchor_hashes(text: bytes) -> np.ndarray:
    """A hash of the 40 bytes from each place on."""
    of = {1: _BYTES[np.frombuffer(text, np.uint8)]}
    for n in (1, 2, 4, 8, 16):
        of[2 * n] = of[n][:-n] * np.uint64(pow(_BASE, n, 2**64)) + of[n][n:]
    return mixed(of[32][:-8] * np.uint64(pow(_BASE, 8, 2**64)) + of[8][32:])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    n = 1
    while 2 * n <= width:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    return np.minimum(values[: len(values) - (width - n)], values[width - n :]) if width > n else values


def _raw(text: str | bytes) -> bytes:
    return text if isinstance(text, bytes) else text.encode()


def _pieces(size: int, order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text_no, text in zip(batch.column("text_no").to_pylist(), batch.column("text").to_pylist()):
                raw = _raw(text)
                if len(raw) < size:
                    continue
                hashes = anchor_hashes(raw)
                if order:
                    hashes = mixed(hashes ^ np.uint64(order * _BASE % 2**64))
                least = smallest(hashes, size - ANCHOR + 1)
                a = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
                b = np.append(a[1:], len(least)) + size - 1
                # A smallest hash that stands in the text twice can mean repetition inside one piece.
                values, times = np.unique(hashes[hashes <= least.max()], return_counts=True)
                again = np.isin(least[a], values[times > 1])
                named = [xxhash.xxh3_64_intdigest(raw[i:j]) - 2**63 for i, j in zip(a.tolist(), b.tolist())]
                parts.append((np.full(len(a), text_no), least[a].view(np.int64), np.array(named, np.int64), a, b, again))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["text_no", "anchor", "piece", "a", "b", "again"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = []
        for text, pieces in zip(batch.column("text").to_pylist(), batch.column("pieces").to_pylist()):
            raw = _raw(text)
            cut += [(p["anchor"], p["piece"], raw[p["a"] : p["b"]]) for p in pieces]
        columns = zip(*cut) if cut else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["anchor", "piece", "bytes"])


def runs(starts: np.ndarray, size: int) -> list[dict[str, int]]:
    """The stretches that windows of ``size`` from sorted ``starts`` cover together."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > size)
    first, last = np.append(starts[0], starts[breaks + 1]), np.append(starts[breaks], starts[-1]) + size
    return [{"a": int(a), "b": int(b)} for a, b in zip(first, last)]


def _sorted_blocks(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            spans = [runs(s, size) for s in repeated_windows([x[2] for x in block], size)]
            kept = [(x[0], x[1], s) for x, s in zip(block, spans) if s]
            columns = zip(*kept) if kept else [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), SPANS))], names=["anchor", "piece", "spans"])

        block, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "bytes"))):
                if held > BLOCK and row[0] != block[-1][0]:
                    yield found()
                    block, held = [], 0
                block.append(row)
                held += len(row[2])
        if block:
            yield found()

    return run


SPANS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))


def repeated_spans(texts: DataFrame, size: int, order: int = 0) -> DataFrame:
    """``text_no`` and the ``spans`` (bytes from ``a`` to ``b``) that repeated windows cover.

    ``texts`` has distinct ``text``s (strings or bytes) and their ``text_no``.
    ``order`` chooses the order in which hashes are the smallest.
    """
    pieces = stored(texts.mapInArrow(_pieces(size, order), "text_no long, anchor long, piece long, a int, b int, again boolean"), "text-pieces")
    # Most smallest hashes belong to one piece only, which then repeats nothing and goes no further.
    met = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).filter("n > 1 or again").select("anchor")
    pieces = stored(pieces.join(met, "anchor", "left_semi"), "met-pieces")
    distinct = stored(pieces.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("text_no", "a", "b")).alias("one"), F.max("again").alias("again")), "distinct-pieces")
    sums = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("again").alias("again"), F.sum(F.col("one.b") - F.col("one.a")).alias("size"))
    large = (F.col("kinds") > 1) & (F.col("size") > LARGEST_GROUP) & F.lit(order + 1 < ORDERS)
    groups = stored(sums.filter("kinds > 1 or again").select("anchor", large.alias("large")), "piece-groups")

    def cut(anchors: DataFrame) -> DataFrame:
        wanted = distinct.select("anchor", "piece", "one").join(anchors.select("anchor"), "anchor").groupBy("one.text_no").agg(F.collect_list(F.struct("anchor", "piece", "one.a", "one.b")).alias("pieces"))
        return texts.join(wanted, "text_no").mapInArrow(_cut, "anchor long, piece long, bytes binary")

    shards = cut(groups.filter("not large")).repartition("anchor").sortWithinPartitions("anchor")
    in_part = shards.mapInArrow(_sorted_blocks(size), "anchor long, piece long, spans array<struct<a:int,b:int>>")
    if not groups.filter("large").isEmpty():
        dealt = stored(cut(groups.filter("large")).withColumn("text_no", F.monotonically_increasing_id()), "large-groups")
        again = repeated_spans(dealt.select("text_no", F.col("bytes").alias("text")), size, order + 1)
        in_part = in_part.unionByName(dealt.join(again, "text_no").select("anchor", "piece", "spans"))
    # A piece found twice is repeated as a whole.
    whole = distinct.filter("n > 1").select("anchor", "piece", F.lit(None).cast("array<struct<a:int,b:int>>").alias("spans"))
    verdicts = stored(whole.unionByName(in_part.join(whole.select("anchor", "piece"), ["anchor", "piece"], "left_anti")), "repeated-pieces")
    covered = pieces.join(verdicts, ["anchor", "piece"]).select(
        "text_no",
        F.explode(
            F.when(F.col("spans").isNull(), F.array(F.struct("a", "b"))).otherwise(
                F.transform("spans", lambda s: F.struct((s["a"] + F.col("a")).alias("a"), (s["b"] + F.col("a")).alias("b")))
            )
        ).alias("span"),
    )
    return covered.groupBy("text_no").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, copies, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "whole", "spans"))):
            raw, merged = text.encode(), []
            for s in [{"a": 0, "b": len(raw)}] if copies else spans or []:
                if merged and s["a"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s["b"])
                else:
                    merged.append([s["a"], s["b"]])
            cuts = [0, *[x for s in merged for x in s], len(raw)]
            rest = b"".join([raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])])
            rows.append((len(raw), len(raw) - len(rest), len(merged), hashlib.sha256(rest).hexdigest(), rest))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), *[pa.array(c, t) for c, t in zip(columns, types)]], names=["text_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "rest"])


def without_repeated_text(docs: DataFrame, size: int = 200) -> DataFrame:
    """What is left of each document when repeated strings of ``size`` bytes are removed.

    ``docs`` needs ``doc_id`` and ``text``. All strings are judged on the texts
    as they are, and every copy goes, the first one included. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches),
    ``kept_sha256`` and ``rest``, the bytes that are left. Null counts as
    empty. Rows that repeat are copies of each other like any two documents.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.unhex(F.md5("text")))
    distinct = rows.groupBy("text_id").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    # The numbers are stored with the texts, so they never change.
    texts = stored(distinct.withColumn("text_no", F.monotonically_increasing_id()), "distinct-texts")
    whole = (F.col("copies") > 1) & (F.octet_length("text") >= size)
    marked = texts.join(repeated_spans(texts.select("text_no", "text"), size), "text_no", "left").select("text_id", "text", whole.alias("whole"), "spans")
    left = marked.mapInArrow(_remaining, "text_id binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string, rest binary")
    return rows.select("doc_id", "text_id").join(left, "text_id").drop("text_id")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of 200-byte strings that are found elsewhere too."""
    return without_repeated_text(read_table(spark, data_dir, "documents")).drop("rest")
