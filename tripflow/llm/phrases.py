"""Finding many known phrases in documents through their rarest words.

A phrase can only stand where each of its words stands, so looking up one rare
word of it finds all its places at little cost. Documents are exploded into
words that probe a broadcast table of those rare words; each match is compared
word for word in place. No document text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import NOT_ALPHANUMERIC, lower_ascii, stored, words

#: Rows of the phrase table that are broadcast at once; a longer table takes several passes.
BROADCAST_ROWS = 200_000


def blocks(df: DataFrame, rows: int = BROADCAST_ROWS) -> list[DataFrame]:
    """Split a stored frame into parts small enough to broadcast."""
    n = max(1, -(-df.count() // rows))
    if n == 1:
        return [df]
    return [df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i) for i in range(n)]


def word_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each ``word`` of the vocabulary occurs in all texts, ignoring case."""
    found = docs.select(F.explode_outer(F.split("text", NOT_ALPHANUMERIC)).alias("word")).select(F.coalesce(F.lower("word"), F.lit("")).alias("word"))
    counts = [
        found.join(F.broadcast(part), "word").groupBy("word").agg(F.count("*").alias("n"))
        for part in blocks(stored(vocabulary.select("word").distinct(), "phrase-vocabulary"))
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def anchored(docs: DataFrame, phrases: DataFrame, anchors: int = 1) -> DataFrame:
    """One row per phrase and each of its ``anchors`` rarest words.

    ``phrases`` has ``phrase`` (lower-case words joined by spaces, distinct)
    and any other columns. Added are ``anchor``, the rare word without regard
    to case, ``anchor_rank`` and ``anchor_at``, its rank (from 0) and its place in
    the phrase, ``rarest``, all of the phrase's rare words with their places
    (``at``), and ``phrase_words``, the number of words.
    """
    placed = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("at", "word")).withColumn("word", F.lower("word"))
    counts = word_counts(docs, placed)
    rarest = (
        placed.join(counts, "word", "left")
        .groupBy("phrase", "word")
        .agg(F.min("at").alias("at"), F.max(F.coalesce("n", F.lit(0))).alias("n"))
        .groupBy("phrase")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "at", "word"))), 1, anchors).alias("rarest"))
        .select("phrase", "rarest", F.posexplode("rarest").alias("anchor_rank", "r"))
    )
    return phrases.join(rarest, "phrase").select(
        phrases["*"],
        "rarest",
        "anchor_rank",
        F.col("r.word").alias("anchor"),
        F.col("r.at").alias("anchor_at"),
        F.size(F.split("phrase", " ")).alias("phrase_words"),
    )


def phrase_places(docs: DataFrame, phrases: DataFrame, keys: list[str]) -> DataFrame:
    """Every place where an anchor's phrase could stand, and one row per document besides.

    Returns the key columns, ``n_words``, the phrase's columns, ``start`` (the
    word where the phrase would begin, from 0) and ``there``, the document's
    lower-case words from there on, as many as the phrase has. The row that
    stands for the document itself has a null ``phrase``, so documents without
    any match stay in the result and are read only once.
    """
    # An empty word ends every document. It matches the one empty anchor.
    tokens = docs.select(*keys, F.array_append(words(F.col("text"), NOT_ALPHANUMERIC), F.lit("")).alias("tokens"))
    placed = tokens.select("*", F.posexplode_outer("tokens").alias("at", "token")).withColumn("anchor", F.coalesce(F.lower("token"), F.lit("")))
    spark = docs.sparkSession
    end = spark.range(1).select(
        *[
            (F.lit("") if f.name == "anchor" else F.lit(0) if f.name in ("anchor_at", "phrase_words") else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in phrases.schema
        ]
    )
    out = None
    for i, part in enumerate(blocks(phrases)):
        known = part.unionByName(end) if i == 0 else part
        start = F.col("at") - F.col("anchor_at")
        fits = (start >= 0) & (start + F.col("phrase_words") < F.size("tokens"))
        found = (
            placed.join(F.broadcast(known), "anchor")
            .filter(fits)
            .select(
                *keys,
                (F.size("tokens") - 1).cast("long").alias("n_words"),
                *[c for c in phrases.columns if c not in ("anchor", "anchor_at")],
                start.cast("long").alias("start"),
                F.when(fits, lower_ascii(F.array_join(F.slice("tokens", F.greatest(start, F.lit(0)) + 1, F.col("phrase_words")), " "))).alias("there"),
            )
        )
        out = found if out is None else out.unionByName(found)
    return out
