"""Quality rules: does a document look like text of its language?

A document's mix of character classes and of common words is compared with the
median mix of all documents of its language, by Jensen-Shannon distance (0:
the same, 1: nothing in common). Short texts have unsteady mixes and are not
judged by them. Plain counts of words, symbols and repetition come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import let, stored, words
from tripflow.plans.tables import read_table

# Common words by language code; a language that is not listed is judged by characters alone.
COMMON_WORDS = {
    "de": ["der", "die", "und", "das", "den", "ist", "mit", "von"],
    "en": ["the", "and", "of", "to", "in", "is", "that", "for"],
    "es": ["de", "la", "que", "el", "en", "los", "una", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "une", "que"],
}

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

#: Texts below these lengths are not judged by their mix.
MIN_CHARS = 200
MIN_MIX_WORDS = 60
#: Largest distance from the language's median mix.
MAX_CHAR_DISTANCE = 0.24
MAX_WORD_DISTANCE = 0.4


def repeated_words(w: Column, window: int = WINDOW) -> Column:
    """Words that lie in windows of ``window`` words found twice or more, the first one included."""
    starts = F.sequence(F.lit(1), F.size(w) - window + 1)

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            placed,
            lambda p: F.filter(p, lambda x, i: F.get(p, i - 1)["h"].eqNullSafe(x["h"]) | F.get(p, i + 1)["h"].eqNullSafe(x["h"])),
        )
        ends = F.aggregate(
            F.array_sort(F.transform(again, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct((acc["n"] + i + window - F.greatest(acc["end"], i)).alias("n"), (i + window).alias("end")),
            lambda acc: acc["n"],
        )
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), ends).otherwise(0)

    return F.when(F.size(w) > window, let(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, window))), covered)).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules need; null and empty texts count as 0 everywhere."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    common = F.lit(None)
    for code, listed in COMMON_WORDS.items():
        common = F.when(F.col("lang") == code, F.array(*map(F.lit, listed))).otherwise(common)
    counts = let(
        F.filter("_words", lambda x: F.length(x) <= 4),
        lambda short: F.transform(common, lambda c: F.size(F.filter(short, lambda x: x == c))),
    )
    split = docs.select("*", words(F.col("text")).alias("_words"))
    return split.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.length(text).cast("long").alias("n_all_chars"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[0-9]")).cast("long").alias("n_digits"),
        counts.alias("n_common"),
    )


def shares() -> tuple[list[Column], list[Column]]:
    """A document's mix of character classes and of common words, each adding up to 1."""
    rest = F.col("n_all_chars") - F.col("n_capitals") - F.col("n_digits") - F.col("n_symbols")
    chars = [c / F.col("n_all_chars") for c in (F.col("n_capitals"), F.col("n_digits"), F.col("n_symbols"), F.col("n_all_chars") - F.col("word_chars"), rest - (F.col("n_all_chars") - F.col("word_chars")))]
    size = max(map(len, COMMON_WORDS.values()))
    listed = [F.coalesce(F.get("n_common", F.lit(i)), F.lit(0)) / F.col("n_words") for i in range(size)]
    return chars, [*listed, 1 - sum(listed, F.lit(0.0))]


def distance(p: list[Column], q: list[Column]) -> Column:
    """Jensen-Shannon distance of two mixes."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    total = sum((part(a, b) + part(b, a) for a, b in zip(p, q)), F.lit(0.0))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judged(measured: DataFrame) -> DataFrame:
    """Measured documents with ``base_failed``, both distances and ``kept``.

    The medians of a language are taken over all its documents that are long
    enough. Distances are null, and do not count, for shorter texts. A null or
    unknown language shares one group.
    """
    chars, common = shares()
    long_enough = (F.col("n_all_chars") >= MIN_CHARS) & (F.col("n_words") >= MIN_MIX_WORDS)
    middle = lambda c: F.percentile_approx(c, 0.5, 1000)
    known = F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("")
    mixes = measured.filter(long_enough).groupBy(known.alias("_lang")).agg(*[middle(c).alias(f"_c{i}") for i, c in enumerate(chars)], *[middle(c).alias(f"_w{i}") for i, c in enumerate(common)])
    # At most one row per listed language and one more.
    out = measured.withColumn("_lang", known).join(F.broadcast(mixes), "_lang", "left")
    out = out.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
            "char_distance": F.when(long_enough, distance(chars, [F.col(f"_c{i}") for i in range(len(chars))])),
            "word_distance": F.when(long_enough, distance(common, [F.col(f"_w{i}") for i in range(len(common))])),
        }
    )
    odd = (F.coalesce("char_distance", F.lit(0.0)) > MAX_CHAR_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    return out.withColumn("kept", ~F.col("base_failed") & ~odd).drop("_lang", *mixes.columns)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    # Measured under names of its own, so that extra columns of any name stay as they are.
    row = docs.select(F.struct("*").alias("_row"), "text", "lang")
    return judged(stored(measures(row).drop("text"), "measured-documents")).filter("kept").select("_row.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judged(stored(measures(docs).drop("text"), "document-measures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance"
    )
