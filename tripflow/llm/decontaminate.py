"""Finding benchmark passages in training documents.

Items are cut into windows of consecutive words. A window occurs in a document
only where its rarest word occurs, so that word alone is joined (the shortest
prefix that exact containment needs when words are ordered by rarity). The
place of the word in the window and the document's length bound where the
window can stand, and the words there are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.phrases import anchored, phrase_places
from tripflow.llm.text import NOT_ALPHANUMERIC, lower_ascii, stored, words
from tripflow.plans.tables import read_table


def item_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Distinct windows (``phrase``) of ``window`` words with the ``items`` that hold them.

    An item of fewer words is one window; an item without words has none.
    """
    item = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (
        item.select("item_id", "w", F.explode(starts).alias("i"))
        .select("item_id", F.array_join(F.slice("w", F.col("i"), window), " ").alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("items"))
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, the words covered by benchmark windows and the items they come from.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Returns ``doc_id``, ``text_hash``, ``copies`` (rows with this id
    and text), ``n_words``, ``n_hit`` and ``items`` (sorted). Null and empty
    texts have no words and no hits; items with a null id count as hits but
    are not listed. With an empty benchmark no document is hit.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    phrases = stored(anchored(docs, item_windows(benchmark, window)), "benchmark-windows")
    found = phrase_places(docs, phrases, ["doc_id", "text_hash"]).filter(F.col("phrase").isNull() | (F.col("there") == F.col("phrase")))
    per_doc = found.groupBy("doc_id", "text_hash").agg(
        F.count_if(F.col("phrase").isNull()).alias("copies"),
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("phrase").isNotNull(), F.struct("start", (F.col("start") + F.col("phrase_words")).alias("end"))))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Spans are sorted by start: each adds what lies beyond the end of those before it.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
            F.greatest(acc["end"], s["end"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )
    return per_doc.select("doc_id", "text_hash", "copies", "n_words", covered.alias("n_hit"), "items")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns, whatever their names."""
    hit = benchmark_hits(docs, benchmark, window).filter("n_hit > 0").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("id").eqNullSafe(F.col("row.doc_id")) & (F.col("hash") == F.xxhash64("row.text"))
    return rows.join(hit, same, "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
