"""Phrase counts and scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tripflow.llm import phrase_mining as mining
from tripflow.llm.phrase_index import index_text

RANDOM = random.Random(23)


def test_phrases_grow_at_both_ends():
    for _ in range(60):
        symbols = RANDOM.choice([2, 3, 6, 40])
        text = [0, *RANDOM.choices(range(symbols), k=RANDOM.randint(1, 200)), 0]
        index = index_text(np.array(text), symbols)
        grams = lambda k: Counter(g for g in zip(*(text[i:] for i in range(k))) if 0 not in g)
        found = lambda p: {tuple(w): n for *w, n in zip(*(x.tolist() for x in [*p.words, p.n]))}
        single = index.single_words()
        for second, third, fourth in (("right", "left", "right"), ("left", "left", "left"), ("left", "right", "left"), ("right", "right", "right")):
            grow = lambda p, side, last=False: getattr(index, "to_the_" + side)(p, last)
            pairs = grow(single, second)
            triples = grow(pairs, third)
            assert found(pairs) == grams(2) and found(triples) == grams(3) and found(grow(triples, fourth, True)) == grams(4)


def expected(rows, least, best):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = (text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inner = set()
    for (lang, w), a in frequent.items():
        for k in range(2, len(w)):
            inner.update((lang, w[i : i + k]) for i in range(len(w) - k + 1) if 100 * a >= 80 * counts[lang, w[i : i + k]])
    found = {}
    for (lang, w), a in frequent.items():
        if (lang, w) not in inner:
            cuts = [(2_000_000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    return {
        (lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, rows in found.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best])
    }


@pytest.mark.parametrize("shard, least, best", [(1_500_000, 5, 2000), (150, 5, 20), (700, 2, 2000)])
def test_same_as_plain_counting(spark, monkeypatch, shard, least, best):
    monkeypatch.setattr(mining, "SHARD_WORDS", shard)
    words = ["a", "B", "of", "the", "É", "é", "x-y", "new", "york", " ", "İx"]
    rows = [(RANDOM.choice(["en", "de", None, "und", ""]), "".join(RANDOM.choice(words) + RANDOM.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\n"]) for _ in range(RANDOM.randint(0, 90)))) for _ in range(70)]
    rows += [("en", "New York City hall"), ("en", None), (None, None), ("de", ""), ("de", " ,.\n")] + [("fr", "one two three four five")] * 9 + [("en", "the of " * 3000)]
    docs = spark.createDataFrame([(i, l, t, 1) for i, (l, t) in enumerate(rows)], "doc_id long, lang string, text string, n int").repartition(3)
    found = [tuple(r) for r in mining.collocations(docs, least, best).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, least, best)


def test_no_texts_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("en", "a b")], "text string, lang string")
    assert mining.collocations(docs.limit(0)).count() == 0
    assert mining.collocations(docs).count() == 0
