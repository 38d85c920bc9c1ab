"""Near-duplicate documents by min-max hashing of their word shingles.

One permutation of the shingles gives two values that two sets share with a
probability equal to their Jaccard similarity: the smallest and the largest
hash. Thirty-two permutations so give sixty-four values. Groups of values
(bands) put similar documents in common buckets; links are confirmed on the
full shingle sets.

Documents with equal sets are one class, so exact copies cost nothing. Within a
bucket every class is compared with the class that has most copies. Only
classes that this leaves outside that class's component are then compared with all
others around it, in blocks, so that no link is lost and large groups of copies
never become rows of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.text import stored
from tripflow.plans.tables import read_table

PERMUTATIONS = 32
#: Two permutations, so four values, make a band: 16 bands miss a pair of similarity 0.85 once in 100,000.
BAND_PERMUTATIONS = 2

#: Classes outside their centre's component that are held in memory at once.
BLOCK = 256

# Odd multipliers and offsets of the permutations, and random values for bytes and word places.
_RANDOM = np.random.default_rng(20240229)
_MULTIPLY = _RANDOM.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RANDOM.integers(0, 2**64 - 1, PERMUTATIONS, dtype=np.uint64)
_PLACES = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles.

    A-Z count as lower case. A text of fewer words is one shingle; a null text
    or one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    size = min(size, len(found))
    hashed = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    n = len(found) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mixed(total + hashed[i : i + n] * _PLACES[i % 64])
    return np.unique(total)


def bands(values: np.ndarray) -> list[int]:
    """One hash per band of a non-empty set."""
    turned = mixed(values * _MULTIPLY[:, None] + _ADD[:, None])
    both = np.stack([turned.min(axis=1), turned.max(axis=1)], axis=1).reshape(-1, 2 * BAND_PERMUTATIONS)
    total = np.arange(len(both), dtype=np.uint64)
    for column in both.T:
        total = mixed(total * np.uint64(31) + column)
    return total.view(np.int64).tolist()


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, keys = [], [], []
            for text in batch.column("text"):
                s = shingles(text.as_py(), size)
                ids.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                counts.append(len(s))
                keys.append(bands(s) if len(s) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "set_id", "n_shingles", "bands"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), size).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                p, q = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(p) + len(q) - len(np.union1d(p, q))
                similar.append(100 * both >= percent * (len(p) + len(q) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return run


def _between(percent: int):
    """Links between the first rows of a block (turn 0) and all others of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, index = None, [], None
        for batch in batches:
            a, b = [], []
            for centre, block, turn, node, part, raw in zip(*(batch.column(c).to_pylist() for c in ("centre", "block", "turn", "node", "part", "shingles"))):
                if key != (centre, block):
                    key, held, index = (centre, block), [], None
                found = np.frombuffer(raw, np.uint64)
                if not turn:
                    held.append((node, part, found))
                    continue
                if index is None:
                    # All shingles held, sorted, and whose they are.
                    values = np.concatenate([x[2] for x in held])
                    order = np.argsort(values, kind="stable")
                    index = values[order], np.repeat(np.arange(len(held)), [len(x[2]) for x in held])[order]
                    sizes, parts, nodes = np.array([len(x[2]) for x in held]), np.array([x[1] for x in held]), np.array([x[0] for x in held])
                first, last = np.searchsorted(index[0], found), np.searchsorted(index[0], found, side="right")
                n = last - first
                places = np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
                both = np.bincount(index[1][places], minlength=len(held))
                linked = (100 * both >= percent * (sizes + len(found) - both)) & (parts != part)
                a += nodes[linked].tolist()
                b += [node] * int(linked.sum())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """Each document's component of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``. Two documents are linked if their
    shingle sets have a Jaccard similarity of ``percent`` or more. Returns
    ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable) and ``kept`` (whether that is the document itself). A
    document without words is linked with nothing. Rows that share a doc_id
    count as one document; a row without an id joins its copies only.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = stored(
        docs.mapInArrow(_signatures(shingle_words), "doc_id long, text_hash long, set_id binary, n_shingles long, bands array<long>"),
        "shingle-signatures",
    )
    # A class of equal sets is named by its smallest doc_id.
    classes = stored(
        signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.max("n_shingles").alias("n"), F.max_by("bands", "doc_id").alias("bands"), F.min_by("text_hash", "doc_id").alias("text_hash")),
        "shingle-classes",
    )
    placed = classes.filter("node is not null").select("node", "n", "copies", F.explode("bands").alias("bucket"))
    centres = placed.groupBy("bucket").agg(F.max(F.struct("copies", -F.col("node"), "n")).alias("c"), F.count("*").alias("members")).filter("members > 1")
    members = stored(placed.join(centres, "bucket").select("bucket", "node", "n", (-F.col("c").getField("col2")).alias("centre"), F.col("c.n").alias("centre_n")), "shared-buckets")

    wanted = members.select("node").distinct().join(classes.select("node", "text_hash"), "node")
    texts = docs.withColumnRenamed("doc_id", "node").join(wanted, ["node", "text_hash"]).select("node", "text")
    sets = stored(texts.mapInArrow(_full_sets(shingle_words), "node long, shingles binary"), "shingle-sets")

    def confirmed(pairs: DataFrame, n_a, n_b) -> DataFrame:
        # Sets whose sizes differ by more cannot be similar enough.
        pairs = pairs.filter((100 * n_a >= percent * n_b) & (100 * n_b >= percent * n_a)).select("a", "b").distinct()
        full = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        return stored(full.mapInArrow(_confirm(percent), "a long, b long"), "near-duplicate-links")

    to_centre = members.filter("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b"), "centre_n", "n")
    links = confirmed(to_centre, F.col("centre_n"), F.col("n"))
    found = components(links)

    part = lambda c: F.coalesce("component", c)
    known = members.join(found.withColumnRenamed("id", "node"), "node", "left").withColumn("part", part("node")).drop("component")
    known = known.join(found.withColumnRenamed("id", "centre"), "centre", "left").withColumn("centre_part", part("centre")).drop("component")
    known = stored(known.select("bucket", "node", "n", "part", "centre", (F.col("part") != F.col("centre_part")).alias("outside")), "bucket-parts")
    # Bucket mates have the same centre. Those outside are dealt to blocks, and each block meets all
    # classes of its centre, one after the other.
    near_centre = known.groupBy("centre", "node").agg(F.max("outside").alias("outside"), F.max("part").alias("part"))
    outside = near_centre.filter("outside")
    n_blocks = outside.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    mates = near_centre.filter("node != centre").join(n_blocks, "centre")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = mates.filter("outside").select("centre", own.alias("block"), F.lit(0).alias("turn"), "node", "part").unionByName(
        mates.select("centre", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("turn"), "node", "part")
    )
    blocks = dealt.join(sets, "node").repartition("centre", "block").sortWithinPartitions("centre", "block", "turn")
    links = links.unionByName(stored(blocks.mapInArrow(_between(percent), "a long, b long"), "near-duplicate-links"))

    groups = classes.select("set_id", "node").join(components(links).withColumnRenamed("id", "node"), "node", "left")
    named = signed.drop("bands").join(groups.select("set_id", F.coalesce("component", "node").alias("component_id")), "set_id", "left")
    named = named.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return named.select("doc_id", "text_hash", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns, whatever their names.

    Of rows that repeat an id and its text, one stays.
    """
    # Both never null, so that rows meet and are told apart by the same shuffle.
    keys = lambda text_hash: [F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(text_hash, F.col("doc_id").isNull()).alias("hash")]
    kept = near_duplicates(docs, shingle_words, percent).filter("kept").select(*keys("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), *keys(F.xxhash64("text")))
    return rows.join(kept, ["id", "hash"], "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")
