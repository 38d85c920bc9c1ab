"""Mining phrases whose words stand together more often than apart.

Texts are dealt into shards of a bounded number of words, and each shard gets an
index of its word sequences. Shards first count their pairs of words, under
hashes. Pairs that are rare in the whole corpus are left out, so that only the
rest grows to phrases of three and four words in each shard; a phrase cannot be
more frequent than the pairs in it. Counts of the shards are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.phrase_index import PhraseIndex, Phrases, index_text
from tripflow.llm.text import stored
from tripflow.llm.word_arrays import bytes_but, split_words
from tripflow.plans.tables import read_table

#: Words after which a shard ends.
SHARD_WORDS = 1_500_000
#: Words in the longest phrase.
LONGEST = 4

# Punctuation and line ends part pieces of text; spaces and tabs part words.
_STOPS = [ord(c) for c in ".,;:!?"] + [(0x0A, 0x0D)]
PIECE_ENDS = ~bytes_but(*_STOPS)
WORD_BYTES = bytes_but(0x20, 0x09, *_STOPS)

# ``words`` holds all different words, a line each, the first ``lang_words[0]`` in the first language and so on.
# Word i is number i + 1 in the text of ``length`` numbers.
SHARDS = "shard long, langs array<string>, lang_words array<long>, words binary, length long, left binary, right binary"


def _compressed(data: bytes) -> bytes:
    """Compressed bytes after the number of bytes they were."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 as compressed bytes, all their lowest bytes first."""
    return _compressed(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(_restored(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel().astype(np.int64)


def _shard(number: int, words: list[pa.Array], langs: list[pa.Array], pieces: list[np.ndarray]) -> pa.RecordBatch:
    word = pa.chunked_array(words, pa.string()).combine_chunks().dictionary_encode()
    lang = pa.chunked_array(langs, pa.string()).combine_chunks().dictionary_encode()
    n_words, piece = len(word.dictionary), np.concatenate(pieces)
    pairs, symbol = np.unique(lang.indices.to_numpy().astype(np.int64) * n_words + word.indices.to_numpy(), return_inverse=True)
    # A 0 before each piece and one at the end.
    at = np.arange(len(piece)) + 1 + np.cumsum(np.diff(piece, prepend=piece[0]) != 0)
    text = np.zeros(at[-1] + 2, np.int64)
    text[at] = symbol + 1
    index = index_text(text, len(pairs) + 1)
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([number]),
            one(lang.dictionary),
            one(pa.array(np.bincount(pairs // n_words, minlength=len(lang.dictionary)))),
            pa.array([_compressed("\n".join(word.dictionary.take(pa.array(pairs % n_words)).to_pylist()).encode())]),
            pa.array([len(text)]),
            pa.array([_packed(index.left)]),
            pa.array([_packed(index.right)]),
        ],
        names=[c.split()[0] for c in SHARDS.split(", ")],
    )


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    words, langs, pieces, last = [], [], [], 0
    for batch in batches:
        for at, _, found in split_words(batch.column("text"), WORD_BYTES, PIECE_ENDS):
            if not len(found.words):
                continue
            words.append(found.words)
            langs.append(batch.column("lang").take(pa.array(found.text + at)).cast(pa.string()))
            pieces.append(found.piece + last)
            last = int(pieces[-1][-1]) + 1
            if sum(map(len, words)) >= SHARD_WORDS:
                yield _shard(number, words, langs, pieces)
                number, words, langs, pieces, last = number + 1, [], [], [], 0
    if words:
        yield _shard(number, words, langs, pieces)


class Shard:
    """A shard's index and its words, from a row of the stored shards."""

    def __init__(self, row: dict[str, pa.Scalar]):
        lang_words = row["lang_words"].values.to_numpy()
        self.langs = row["langs"].values.take(pa.array(np.repeat(np.arange(len(lang_words)), lang_words)))
        self.words = pa.array(_restored(row["words"].as_py()).decode().split("\n"))
        left, right = (_unpacked(row[side].as_py(), row["length"].as_py()) for side in ("left", "right"))
        self.index = PhraseIndex(left, right, len(self.words) + 1)
        lang, word = (pd.util.hash_array(names.to_numpy(zero_copy_only=False)) for names in (self.langs, self.words))
        self.hashes = np.append(np.uint64(0), word * np.uint64(3) + lang)

    def hashed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Hashes of word pairs, the same in every shard.

        Of 40 bits, which take less room in a shuffle. Rare pairs that share one
        are still rare together, unless there are many times 2**40 pairs.
        """
        mixed = self.hashes[first] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[second]
        return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(24)).view(np.int64)

    def counted(self, phrases: Phrases) -> pa.Table:
        words = [self.words.take(pa.array(w - 1)) for w in phrases.words]
        return pa.table({"lang": self.langs.take(pa.array(phrases.words[0] - 1)), "phrase": pc.binary_join_element_wise(*words, " "), "n": phrases.n})


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            shard = Shard({name: batch.column(name)[i] for name in batch.schema.names})
            pairs = shard.index.to_the_right(shard.index.single_words(), last=True)
            number = pa.array(np.full(len(pairs.n), batch.column("shard")[i].as_py(), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(shard.hashed(*pairs.words)), pa.array(pairs.n), number], names=["pair", "n", "shard"])


def _phrase_counts(frequent: pa.Table, shards: pa.Table) -> pa.Table:
    """All words of a shard, and its phrases in which every pair of neighbours is frequent in the corpus."""
    shard = Shard(shards.to_batches()[0].slice(0, 1).to_struct_array()[0])
    known = np.unique(frequent["pair"].to_numpy())
    is_frequent = lambda first, second: np.isin(shard.hashed(first, second), known)
    single = shard.index.single_words()
    pairs = shard.index.to_the_right(single)
    pairs = pairs.where(is_frequent(*pairs.words))
    # Phrases grow to the left and to the right in turn.
    found, longer, left = [single, pairs], pairs, True
    for length in range(3, LONGEST + 1):
        longer = (shard.index.to_the_left if left else shard.index.to_the_right)(longer, last=length == LONGEST)
        longer = longer.where(is_frequent(*(longer.words[:2] if left else longer.words[-2:])))
        found.append(longer)
        left = not left
    totals = pa.table({"lang": shard.langs, "n": single.n}).group_by("lang").aggregate([("n", "sum")])
    totals = pa.table({"lang": totals["lang"], "phrase": pa.array([""] * len(totals)), "n": totals["n_sum"]})
    return pa.concat_tables([totals, *map(shard.counted, found)])


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """How often each phrase of up to four words occurs in all texts of a language, if at least ``least`` times.

    Returns ``lang``, ``phrase`` (words joined by spaces) and ``n``; the row
    with an empty phrase counts all words of the language.
    """
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    shards = stored(texts.mapInArrow(_indexed, SHARDS), "phrase-shards")
    pairs = shards.mapInArrow(_pair_counts, "pair long, n long, shard long")
    # Equal hashes of different pairs can only add a pair that is counted exactly later on.
    everywhere = F.sum("n").over(Window.partitionBy("pair"))
    frequent = pairs.select("shard", "pair", everywhere.alias("n")).filter(F.col("n") >= least).select("shard", "pair")
    counted = frequent.groupBy("shard").cogroup(shards.groupBy("shard")).applyInArrow(_phrase_counts, "lang string, phrase string, n long")
    counts = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.filter((F.col("n") >= least) | (F.col("phrase") == "")), "phrase-counts")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language by how firmly their words hold together.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A-Z is
    lower-cased, spaces and tabs part words, punctuation and line ends part
    pieces, and no phrase goes beyond a piece. A phrase found ``a`` times is cut
    in two: with ``l`` and ``r`` places of its parts, the score is
    2,000,000 a / (l + r), rounded down, for the cut where that is lowest (the
    first of these). Phrases of under ``least`` places are left out, and those
    that stand within one longer phrase in at least 80 of 100 places. Equal
    scores go by more places, then by the phrase's bytes.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``. A null language is ``und``. Null and empty
    texts have no words, rows that are repeated count each time, and a text of
    any length is read whole.
    """
    counts = phrase_counts(docs, least)
    parts = counts.filter("phrase != ''")
    phrases = parts.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1).withColumnRenamed("n", "a")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"),
    )
    cut = cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # As decimals, products do not overflow.
    exact = "CAST(2000000 * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r) AS LONG)"
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("lowest"))
    # What holds for any longer phrase holds for one that is longer by one word.
    within = (
        phrases.filter(F.size("words") > 2)
        .select("lang", "a", F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words")))).alias("part"))
        .groupBy("lang", F.array_join("part", " ").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(within, ["lang", "phrase"], "left").filter("longer IS NULL OR 5 * CAST(longer AS DECIMAL(19, 0)) < 4 * CAST(a AS DECIMAL(19, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
