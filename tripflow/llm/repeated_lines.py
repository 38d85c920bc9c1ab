"""Removing lines that repeat an earlier line, exactly or but for one word.

Two lines that are one word apart become equal when that word is left out. So
each line's variants with one word missing are joined as hashed keys, and the
place of the missing word tells whether equal variants really are one edit
apart. Such lines also share their first or their last half, which is checked
first: only lines that share a half with a different line send out variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import stored
from tripflow.plans.tables import read_table

#: Shorter lines go only if they are repeated exactly.
MIN_WORDS = 8

# Kinds of variants: the whole line, one word missing to be replaced, one word missing for good.
_WHOLE, _REPLACED, _MISSING = 0, 1, 2

# Seeds that keep the kinds of keys apart; missing words use their place.
_FIRST_HALF, _LAST_HALF, _ANY_PLACE = 2**32, 2**32 + 1, 2**32 + 2

WHERE = ["doc", "text_hash", "line"]


def _key(words: list[bytes], seed: int) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words), seed) - 2**63


def halves(words: list[bytes]) -> list[int]:
    """Keys of which lines one edit apart share at least one, also if their lengths differ by one."""
    sizes = {len(words) // 2, (len(words) - 1) // 2}
    return [k for n in sizes for k in (_key(words[:n], _FIRST_HALF), _key(words[-n:], _LAST_HALF))]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text_hash, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "text_hash", "text"))):
            for i, line in enumerate((text or "").encode().split(b"\n")):
                if words := line.split():
                    rows.append((doc, text_hash, i, xxhash.xxh3_128_digest(line), halves(words) if len(words) >= MIN_WORDS else None))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*WHERE, "line_id", "halves"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text_hash, text, lines in zip(*(batch.column(c).to_pylist() for c in ("doc", "text_hash", "text", "lines"))):
            split = text.encode().split(b"\n")
            for i in lines:
                words = split[i].split()
                rows.append((doc, text_hash, i, _WHOLE, _key(words, _ANY_PLACE)))
                for at in range(len(words)):
                    less = words[:at] + words[at + 1 :]
                    rows.append((doc, text_hash, i, _REPLACED, _key(less, at)))
                    # Without one of two equal neighbours a line is the same; one key is enough.
                    if not at or words[at] != words[at - 1]:
                        rows.append((doc, text_hash, i, _MISSING, _key(less, _ANY_PLACE)))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int8(), pa.int64()]
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*WHERE, "kind", "key"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove: ``doc``, ``text_hash`` and ``lines`` (numbers from 0).

    ``docs`` needs ``doc`` (a long, never null), ``text_hash`` and ``text``. A
    line goes if it equals an earlier one, or if its first copy is one word
    away from an earlier line. Earlier means a smaller ``doc``, then a higher
    place in the text. Blank lines stay.
    """
    lines = stored(docs.select("doc", "text_hash", "text").mapInArrow(_lines, "doc long, text_hash long, line int, line_id binary, halves array<long>"), "lines")
    # One row per distinct line, with its first place.
    first = stored(lines.groupBy("line_id").agg(F.min(F.struct(*WHERE)).alias("first"), F.max("halves").alias("halves")), "distinct-lines")

    sides = first.select("line_id", "first", F.explode("halves").alias("half"))
    # A line has each of its halves once, so a half counted twice belongs to two lines.
    shared = sides.groupBy("half").count().filter("count > 1").select("half")
    candidates = sides.join(shared, "half", "left_semi").select("first.*").groupBy("doc", "text_hash").agg(F.collect_set("line").alias("lines"))
    variants = stored(
        docs.select("doc", "text_hash", "text").join(candidates, ["doc", "text_hash"]).mapInArrow(_variants, "doc long, text_hash long, line int, kind byte, key long"),
        "line-variants",
    )
    # Most keys occur once; only the others need places compared.
    repeated = variants.groupBy("key").count().filter("count > 1").select("key")
    variants = stored(variants.join(repeated, "key", "left_semi"), "shared-variants")
    own = F.struct(*WHERE)
    of = lambda kind: F.min(F.when(F.col("kind") == kind, own)).alias(f"first_{kind}")
    earliest = variants.groupBy("key").agg(of(_WHOLE), of(_REPLACED), of(_MISSING))
    close = (
        F.when(F.col("kind") == _REPLACED, F.col(f"first_{_REPLACED}") < own)
        .when(F.col("kind") == _MISSING, F.col(f"first_{_WHOLE}") < own)
        .otherwise(F.col(f"first_{_MISSING}") < own)
    )
    near = variants.join(earliest, "key").filter(close).select(own.alias("first")).distinct().withColumn("near", F.lit(True))

    verdicts = first.select("line_id", "first").join(near, "first", "left")
    gone = lines.select(*WHERE, "line_id").join(verdicts, "line_id").filter(F.col("near").isNotNull() | (own != F.col("first")))
    return gone.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("lines"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total, removed = [], [], []
        for text, lines in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            split, gone = (text or "").split("\n"), set(lines or ())
            total.append(sum(1 for x in split if x.encode().split()))
            removed.append(len(gone))
            texts.append("\n".join([x for i, x in enumerate(split) if i not in gone]) if gone else text)
        columns = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        names = [n for n in batch.schema.names if n not in ("text", "gone")]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *columns.values()], names=[*names, *columns])


def with_lines_once(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines``, ``n_removed`` and ``_rest``, all other columns.

    A null or empty text has no lines and stays as it is. A row without an id
    comes after all others. Rows that repeat both id and text are treated alike.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("text_hash"), "doc_id", "text", F.struct(*rest, F.lit(0).alias("_")).alias("_rest")
    )
    marked = rows.join(repeated_lines(rows).withColumnRenamed("lines", "gone"), ["doc", "text_hash"], "left").select("doc_id", "_rest", "text", "gone")
    schema = marked.select("doc_id", "_rest", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")).schema
    return marked.mapInArrow(_without, schema)


def documents_with_lines_once(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, with all their columns; those left without any line go."""
    left = with_lines_once(docs).filter("n_removed = 0 or n_removed < n_lines")
    return left.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_rest").getField(c).alias(c) for c in docs.columns])


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one."""
    return with_lines_once(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("_rest")
