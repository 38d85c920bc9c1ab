"""Finding licence notices in documents.

Each notice is a template, indexed by its rarest words and their places in it.
A rare word in a document proposes where a template would begin; the template's
other rare words must stand at their own places from there, its mandatory
phrase must be present, and the share of its words that agree is the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.phrases import anchored, phrase_places
from tripflow.llm.text import stored
from tripflow.plans.tables import read_table

# Exact phrases that count wherever they stand, and their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

# Notices as their licences word them: label, words, and the phrase that must be present.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "released under the terms of the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
]

# Licence identifiers as source files tag them (SPDX-License-Identifier), and their labels.
TAGS = [
    ("mit", "mit"),
    ("apache 2 0", "apache-2.0"),
    ("bsd 2 clause", "bsd"),
    ("bsd 3 clause", "bsd"),
    ("gpl 2 0", "gpl-2.0"),
    ("gpl 3 0", "gpl-3.0"),
    ("lgpl 2 1", "lgpl"),
    ("lgpl 3 0", "lgpl"),
    ("mpl 2 0", "mpl-2.0"),
    ("isc", "isc"),
    ("unlicense", "unlicense"),
]
NOTICES += [(label, f"spdx license identifier {tag}", f"spdx license identifier {tag}") for tag, label in TAGS]

#: Rare words per notice that can propose a place for it.
ANCHORS = 3
#: Share of a notice's words that must agree.
MIN_SCORE = 0.8


def licence_notices(docs: DataFrame) -> DataFrame:
    """Per document, the places of the licence phrases, the licences found and the best score.

    ``docs`` needs ``doc_id`` and ``text``. A document without words, or
    without a notice, has no places, empty labels and score 0. Rows that
    repeat are each returned.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    known = spark.createDataFrame(
        [(p, label, "", True) for p, label in PHRASES] + [(n, label, key, False) for label, n, key in NOTICES],
        "phrase string, label string, key_phrase string, exact boolean",
    )
    index = stored(anchored(docs, known, ANCHORS).filter("anchor_rank = 0 or not exact"), "licence-index")
    placed = phrase_places(docs, index, ["doc_id", "text_hash"])

    there = F.split("there", " ")
    stands = [F.lower(F.get(there, F.get("rarest", F.lit(i))["at"])).eqNullSafe(F.get("rarest", F.lit(i))["word"]) for i in range(ANCHORS)]
    rare_agree = sum((s.cast("int") for s in stands), F.lit(0)) >= 2
    has_key = F.concat(F.lit(" "), "there", F.lit(" ")).contains(F.concat(F.lit(" "), "key_phrase", F.lit(" ")))
    # These conditions have no lambdas, so they run inside the join and few rows leave it.
    found = placed.filter(F.col("phrase").isNull() | F.when(F.col("exact"), F.col("there") == F.col("phrase")).otherwise(rare_agree & has_key))

    exact = F.col("exact")
    per_doc = found.groupBy("doc_id", "text_hash").agg(
        F.count_if(F.col("phrase").isNull()).alias("copies"),
        F.max("n_words").alias("n_words"),
        F.count_if(exact).alias("places"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"),
        F.collect_set(F.when(exact, F.col("label"))).alias("base"),
        F.collect_set(F.when(~exact, F.struct("label", "phrase", "there"))).alias("candidates"),
    )

    def share(c: Column) -> Column:
        pairs = F.arrays_zip(F.split(c["there"], " ").alias("a"), F.split(c["phrase"], " ").alias("b"))
        return F.size(F.filter(pairs, lambda x: x["a"] == x["b"])) / F.size(pairs)

    scored = F.transform("candidates", lambda c: F.struct(c["label"].alias("label"), share(c).alias("score")))
    notices = per_doc.withColumn("notices", F.filter(scored, lambda c: c["score"] >= MIN_SCORE))
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    return notices.select(
        "doc_id",
        "text_hash",
        "copies",
        "n_words",
        "places",
        "first_word",
        "last_word",
        listed(F.col("base")).alias("base_labels"),
        listed(F.array_union("base", F.col("notices.label"))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    found = licence_notices(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        (F.col("places") / F.col("copies")).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
