"""Ranked search of many queries in all documents.

Documents are indexed in blocks: for each term of a block, the documents that
hold it and how often. A search joins the terms of the queries to the index, so
only their lists move, and ranks each block by itself, one term at a time from
the rarest on. A query stops taking in documents once those it has not met yet
cannot reach the best ones any more; from then on only the documents met so far
get the scores of the other, common terms. The best of all blocks follow from
the best of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.text import NOT_ALPHANUMERIC, lower_ascii, stored, words
from tripflow.llm.word_arrays import bytes_but, split_words
from tripflow.plans.tables import read_table

#: Terms, with repeats, after which a block ends.
BLOCK_TERMS = 2_000_000
#: Queries that are ranked together in one task.
QUERIES_AT_ONCE = 2_000

# Bytes of terms: letters, digits and everything outside ASCII.
TERM_BYTES = bytes_but((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

# A row with the term '' describes the block's documents: their ids and lengths.
INDEX = "block long, term string, docs array<int>, counts array<int>, ids array<long>"
_NO_ID = 2**63 - 1


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))


def _block(number: int, ids: list[pa.Array], terms: list[pa.Array], docs: list[np.ndarray], n_docs: int) -> pa.RecordBatch:
    encoded = pa.chunked_array(terms, pa.string()).combine_chunks().dictionary_encode()
    doc = np.concatenate(docs)
    pairs, counts = np.unique(encoded.indices.to_numpy().astype(np.int64) * n_docs + doc, return_counts=True)
    n_terms = len(encoded.dictionary)
    starts = np.searchsorted(pairs, np.arange(n_terms + 1, dtype=np.int64) * n_docs)
    lengths = np.bincount(doc, minlength=n_docs)
    ids = pa.concat_arrays(ids)
    no_ids = pa.nulls(n_terms, pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n_terms + 1, number, np.int64)),
            pa.concat_arrays([encoded.dictionary, pa.array([""])]),
            pa.concat_arrays([_lists(pairs % n_docs, starts), _lists(lengths, np.array([0, n_docs]))]),
            pa.concat_arrays([_lists(counts, starts), pa.nulls(1, pa.list_(pa.int32()))]),
            pa.concat_arrays([no_ids, pa.ListArray.from_arrays(pa.array([0, n_docs], pa.int32()), ids)]),
        ],
        names=[c.split()[0] for c in INDEX.split(", ")],
    )


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    ids, terms, docs, n_docs = [], [], [], 0
    for batch in batches:
        for at, n, found in split_words(batch.column("text"), TERM_BYTES):
            ids.append(batch.column("doc_id").slice(at, n).cast(pa.int64()))
            terms.append(found.words)
            docs.append(found.text + n_docs)
            n_docs += n
            if sum(map(len, terms)) >= BLOCK_TERMS:
                yield _block(number, ids, terms, docs, n_docs)
                number, ids, terms, docs, n_docs = number + 1, [], [], [], 0
    if n_docs:
        yield _block(number, ids, terms, docs, n_docs)


def search_index(docs: DataFrame) -> DataFrame:
    """The terms of all texts with the documents that hold them, block by block, as a stored table."""
    return stored(docs.select("doc_id", "text").mapInArrow(_indexed, INDEX), "search-index")


def best_of_block(terms: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best for a query, and their scores.

    ``terms`` has for each term of the query, rarest first, the documents that
    hold it (rising numbers) and what it adds to their scores. All documents
    with the k-th best score or a better one are returned.
    """
    scores = np.zeros(n_docs, np.int64)
    most = np.array([added.max(initial=0) for _, added in terms] + [0], np.int64)
    left = np.cumsum(most[::-1])[::-1]  # what a document can still get from each term on
    met, k = None, min(k, n_docs)
    for i, (docs, added) in enumerate(terms):
        if met is None:
            scores[docs] += added
            # A document not met so far would stay below the k best, equal scores included.
            if left[i + 1] < np.partition(scores, n_docs - k)[n_docs - k]:
                met = np.flatnonzero(scores)
        elif len(docs):
            at = np.minimum(np.searchsorted(docs, met), len(docs) - 1)
            held = docs[at] == met
            scores[met[held]] += added[at[held]]
    least = max(1, int(np.partition(scores, n_docs - k)[n_docs - k]))
    best = np.flatnonzero(scores >= least)
    return best, scores[best]


def _ranked(k: int, n_total: int, terms_total: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        about = table.filter(pc.equal(table["term"], "")).slice(0, 1)
        lengths, ids = about["docs"][0].values.to_numpy(), about["ids"][0].values.fill_null(_NO_ID).to_numpy()
        norm = 50 + 50 * lengths.astype(np.int64) * n_total // max(terms_total, 1)
        table = table.filter(pc.not_equal(table["term"], "")).sort_by([("weight", "descending"), ("term", "ascending")])
        lists, queries = [], {}
        for i, (weight, docs, counts, items) in enumerate(zip(*(table[c] for c in ("weight", "docs", "counts", "items")))):
            docs, tf = docs.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            lists.append((docs, weight.as_py() * (1_000_000_000 * tf // (1000 * tf + 20 * norm[docs]))))
            for item in items.as_py():
                queries.setdefault(item, []).append(i)
        rows = [], [], []
        for item, terms in queries.items():
            docs, scores = best_of_block([lists[i] for i in terms], len(lengths), k)
            order = np.lexsort((ids[docs], -scores))[:k]
            rows[0].extend([item] * len(order))
            rows[1].append(ids[docs[order]])
            rows[2].append(scores[order])
        found = np.concatenate([*rows[1], np.empty(0, np.int64)])
        scores = np.concatenate([*rows[2], np.empty(0, np.int64)])
        return pa.table({"item_id": pa.array(rows[0], table["items"].type.value_type), "doc_id": pa.array(found, pa.int64(), mask=found == _NO_ID), "score": pa.array(scores)})

    return run


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of letters, digits and
    characters outside ASCII, with A-Z in lower case. A document gets more for
    a rare term, for one that it repeats, and for being short (BM25 with k1 = 2
    and b = 0.5, in whole numbers). Equal scores go by rising ``doc_id``, those
    without an id last. Each row of ``docs`` is a document, also one that
    repeats another; rows of ``items`` with the same id, null included, are one
    item. Null and empty texts have no terms: as documents they are never
    found, as items they find nothing. A text of any length is indexed whole.
    """
    index = search_index(docs)
    lengths = index.filter("term = ''").select(F.explode("docs").alias("n")).filter("n > 0")
    n_total, terms_total = lengths.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    query = items.select("item_id", F.explode(F.array_distinct(words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC))).alias("term")).distinct()
    query = stored(query, "search-terms")
    groups = max(1, -(-query.select("item_id").distinct().count() // QUERIES_AT_ONCE))
    by_term = (
        query.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int"))
        .groupBy("term", "part")
        .agg(F.collect_list(F.struct("item_id")).alias("items"))
    )
    df = index.join(query.select("term").distinct(), "term").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_total) + 2) / (2 * F.col("df") + 1))).cast("long")
    # Every group of queries also gets the rows that describe the documents.
    about = docs.sparkSession.range(groups).select(F.lit("").alias("term"), F.col("id").cast("int").alias("part"))
    wanted = stored(by_term.join(df, "term").withColumn("weight", weight).drop("df").unionByName(about, allowMissingColumns=True), "search-weights")
    found = (
        index.join(wanted.withColumn("items", F.col("items.item_id")), "term")
        .groupBy("block", "part")
        .applyInArrow(
            _ranked(k, n_total, terms_total),
            T.StructType([items.schema["item_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]),
        )
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
