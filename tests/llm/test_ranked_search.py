"""Ranked search against scores worked out for every document and item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripflow.llm import ranked_search as search
from tripflow.llm.word_arrays import bytes_but, split_words

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randint(1, 5))) for _ in range(400)]
# A few words are far more frequent than others.
SHARES = [1 / (i + 1) for i in range(len(WORDS))]
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, SHARES, k=n))


def terms(text):
    return TERM.findall((text or "").encode().lower())


def expected(docs, items, k):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, words in wanted.items():
        scores = []
        for d, c in counts:
            m = 100 - 50 + (50 * c.total() * n_total) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in words & c.keys()
            )
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        out.update((item, i + 1, d, -s) for i, (s, _, _, d) in enumerate(sorted(scores)[:k]))
    return out


@pytest.mark.parametrize("k, block, queries", [(3, 2_000_000, 2000), (10, 500, 2), (1000, 300, 5)])
def test_same_as_scoring_everything(spark, monkeypatch, k, block, queries):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", queries)
    copy = prose(50)
    docs = [(i, prose(RANDOM.randint(1, 120))) for i in range(150)]
    docs += [(200 - i, copy) for i in range(12)] + [(300, None), (301, ""), (302, "... \n"), (303, prose(6000)), (None, copy), (7, docs[7][1]), (304, "É-É É9 A_b")]
    items = [(1, copy[:90]), (2, prose(30)), (3, prose(5).upper()), (4, None), (5, "?"), (6, "unknownword"), (2, prose(4)), (None, prose(9)), (8, WORDS[0]), (9, "é9")]
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, term int").repartition(2)
    found = search.ranked_search(table, spark.createDataFrame(items, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(docs, items, k)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search.ranked_search(docs, items).collect()] == [("x", 1, 1)]


def test_common_terms_add_no_documents():
    rare, common = (np.arange(5), np.full(5, 1000)), (np.arange(100), np.arange(100))
    docs, scores = search.best_of_block([rare, common], 100, 3)
    assert docs.tolist() == [2, 3, 4] and scores.tolist() == [1002, 1003, 1004]


def test_words_of_a_sliced_column():
    texts = ["skipped", None, "Ab  cd", "", "e.F g", "h"]
    found = []
    for at, n, x in split_words(pa.array(texts).slice(1), bytes_but(0x20, 0x2E), ~bytes_but(0x2E)):
        found += zip((x.text + at).tolist(), x.words.to_pylist(), x.piece.tolist())
    assert [(t, w) for t, w, _ in found] == [(1, "ab"), (1, "cd"), (3, "e"), (3, "f"), (3, "g"), (4, "h")]
    pieces = [p for _, _, p in found]
    assert pieces[0] == pieces[1] and pieces[3] == pieces[4] and len(set(pieces)) == 4
