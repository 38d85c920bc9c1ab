"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripflow.llm import (
    decontaminate,
    licences,
    near_duplicates,
    packing,
    pseudo_likelihood,
    quality,
    repeated_lines,
    repeated_text,
    suffixes,
    surrogates,
)
from tripflow.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(800)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


PASSAGE = prose(60)
BASE = prose(120).split()
# A chain: each text is close to the next one, the ends are not close enough.
CHAIN = [" ".join(BASE[: 120 - 6 * i]) for i in range(4)]
TEXTS = [
    None, "", " \n\t ", "one", "Two words", *CHAIN, CHAIN[0], prose(80) + "\n" + PASSAGE + "\n" + prose(90),
    prose(30) + "\n" + PASSAGE.upper() + "\nÉcole İstanbul CC BY cc by", PASSAGE + "\nlast", "ab" * 900, prose(5000), prose(40) + "\r\n  x  ",
]
ROWS = [(i, t, "en" if i % 3 else None, "s", None) for i, t in enumerate(TEXTS)]
# One row twice, and one without an id.
ROWS += [ROWS[10], (None, prose(50), "en", None, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_suffix_order_of_random_strings():
    for _ in range(200):
        letters = RANDOM.choice([[1], [1, 2], [1, 2, 3], list(range(1, 257))])
        text = np.array(RANDOM.choices(letters, k=RANDOM.randint(1, 50)) + [0], np.int16)
        assert suffixes.suffix_order(text, 258, 1000).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_repeated_text_is_removed_everywhere(docs, nothing):
    size, seen, expected = 200, Counter(), Counter()
    raw = [(d, (t or "").encode()) for d, t, *_ in ROWS]
    for _, x in raw:
        seen.update(x[i : i + size] for i in range(len(x) - size + 1))
    for d, x in raw:
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - size + 1):
            if seen[x[i : i + size]] > 1:
                gone[i : i + size] = True
        rest = bytes(b for b, g in zip(x, gone) if not g)
        expected[d, len(x), len(x) - len(rest), int((gone[:-1] & ~gone[1:]).sum()), hashlib.sha256(rest).hexdigest()] += 1
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert rows_of(repeated_text.without_repeated_text(docs), *columns) == expected
    assert repeated_text.without_repeated_text(nothing).count() == 0


def test_pieces_around_a_common_phrase_are_sorted_in_small_groups(spark, monkeypatch):
    phrase, shared = prose(16), prose(40)
    texts = [f"{prose(40)} {phrase} {shared if i % 50 == 0 else prose(40)}" for i in range(400)]
    sort = repeated_text._sorted_blocks

    def watched(size):
        def run(batches):
            held = Counter()

            def passed():
                for batch in batches:
                    for anchor, piece in zip(batch.column("anchor").to_pylist(), batch.column("bytes").to_pylist()):
                        held[anchor] += len(piece)
                    assert max(held.values(), default=0) <= 20_000
                    yield batch

            yield from sort(size)(passed())

        return run

    monkeypatch.setattr(repeated_text, "_sorted_blocks", watched)
    monkeypatch.setattr(repeated_text, "LARGEST_GROUP", 20_000, raising=False)
    got = repeated_text.without_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    windows = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for r in got:
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - 199) if windows[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert r.n_removed == len(gone)


def test_near_duplicates_follow_chains(docs, nothing):
    sets = []
    for d, t, *_ in ROWS:
        w = (t or "").encode().lower().split()
        sets.append((d, {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()))
    group = {d: d for d, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 85 * len(x | y) and a is not None and b is not None:
                    group[a] = group[b] = min(group[a], group[b])
    expected = Counter((d, len(x), group[d], group[d] == d) for d, x in sets)
    assert group[8] == 5
    assert rows_of(near_duplicates.near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept") == expected
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_stages_keep_columns_of_any_name_and_no_repeated_row(spark):
    texts = [PASSAGE, PASSAGE + " end", prose(70), None, "", prose(50)]
    rows = [(i, t, i, "x", "y", "z", 1.0) for i, t in enumerate(texts)]
    rows += [rows[0], rows[2], rows[2], (None, texts[5], 9, "x", "y", "z", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, _id string, hash string, row string, text_hash double")
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.id, r.hash) for r in left.collect()) == [(False, i, i, "y") for i in (0, 2, 3, 4)] + [(False, 5, 5, "y")]
    clean = decontaminate.without_benchmark(docs, spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"))
    assert clean.columns == docs.columns and sorted(r.id for r in clean.collect()) == [2, 2, 2, 3, 4, 5, 9]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 60: 50}


def test_lines_that_repeat_but_for_one_word(spark):
    line = "the quick brown fox jumps over the lazy dog today"
    texts = [line + "\nshort line", line.replace("fox", "cat") + "\nshort lines", "quick brown fox jumps over the lazy dog today\n\nnew", None, line.replace("fox", "cat").replace("dog", "hen"), "short line"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, line int")
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.with_lines_once(docs).collect()}
    assert got[0] == (texts[0], 0) and got[1] == ("short lines", 1) and got[2] == ("\nnew", 1) and got[3] == (None, 0)
    # Two words from the first line, but one from the second, which is earlier too.
    assert got[4] == ("", 1) and got[5] == ("", 1)
    left = repeated_lines.documents_with_lines_once(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 1, 2, 3}


@pytest.mark.parametrize("window", [3, 10])
def test_benchmark_windows_found_exactly(spark, docs, nothing, window):
    items = [(1, PASSAGE), (2, "CC BY"), (2, "CC BY"), (3, None), (4, "..."), (None, "two"), (5, "école")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = WORD.findall((text or "").encode().lower())
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(item)
    expected = Counter()
    for d, t, *_ in ROWS:
        w, hit, found = WORD.findall((t or "").encode().lower()), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        expected[d, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None))] += 1
    got = Counter()
    for r in decontaminate.benchmark_hits(docs, benchmark, window).collect():
        got[r.doc_id, r.n_words, r.n_hit, tuple(r["items"])] += r.copies
    assert got == expected
    assert decontaminate.benchmark_hits(nothing, benchmark).count() == 0
    kept = decontaminate.without_benchmark(docs, benchmark, window)
    assert kept.columns == docs.columns and kept.count() == sum(n for k, n in expected.items() if not k[2])


def test_quality_counts(docs, nothing):
    expected = Counter()
    for d, t, *_ in ROWS:
        w, at = re.findall(r"[^\x20\x09-\x0D]+", t or ""), {}
        for i in range(len(w) - 7):
            at.setdefault(tuple(w[i : i + 8]), []).append(i)
        again = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
        expected[d, len(w), sum(map(len, w)), len(again)] += 1
    measured = quality.measures(docs)
    assert rows_of(measured, "doc_id", "n_words", "word_chars", "n_repeat_words") == expected
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.good_documents(nothing).count() == 0


def test_text_unlike_its_language_is_rejected(spark):
    rows = [(i, "The " + prose(150), "en") for i in range(30)] + [(99, re.sub(r" ", "### ", prose(150)), "en")]
    kept = {r.doc_id for r in quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert kept == set(range(30))


def test_licence_notices(spark, nothing):
    rows = [(1, "x Released under the MIT License. cc-by, CC BY cc by"), (2, None), (3, "no licence"), (4, "all rights reserved " * 3)]
    rows += [(5, "Released under the terms of the MIT License"), (6, "// SPDX-License-Identifier: Apache-2.0"), (7, "SPDX-License-Identifier: MIT"), (8, "the SPDX license identifier")]
    got = {r.doc_id: r for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].places, got[1].first_word, got[1].last_word, got[1].labels, got[1].base_labels) == (3, 6, 10, "cc-by,mit", "cc-by")
    assert (got[2].n_words, got[2].places, got[2].labels, got[2].score) == (0, 0, "", 0.0)
    assert got[3].labels == "" and (got[4].places, got[4].last_word) == (3, 6)
    assert [got[i].labels for i in (5, 6, 7, 8)] == ["mit", "apache-2.0", "mit", ""]
    assert licences.licence_notices(nothing).count() == 0


def test_packing_is_a_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    path, size = os.path.join(folder, "byte_bpe_50k.tiktoken"), 128
    for text in ["a  b", "a \n b", " x\n  y ", "a\n \n b\t c  ", "don't  's 's", "x 　y \x1c z", "", "a <|endoftext|> b<|endoftext|><|endoftext|>\n c"]:
        ids = np.frombuffer(packing.Encoder(path).encode([text])[0], "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    pieces = packing.pack(docs, path, size).collect()
    lengths = Counter()
    for r in pieces:
        lengths[r.doc_id] += r.length
    expected = Counter()
    for d, t, *_ in ROWS:
        expected[d] += len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
    assert lengths == expected
    filled = {}
    for r in pieces:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in map(sorted, filled.values()):
        ends = [0, *np.cumsum([n for _, n in places])]
        assert [at for at, _ in places] == ends[:-1] and ends[-1] <= size
    assert packing.pack(nothing, path).count() == 0


# All entities below are made up for the test.
def test_surrogates_keep_format_and_identity(spark, nothing):
    rows = [
        (1, "Mrs. Smith, +1 (743) 555-3824, a.b@mail.example", 5),
        (2, "(743) 555-3824 or A.B@mail.example at 10.1.2.3, Mr. Smith", 5),
        (3, None, 5), (4, "no data 12", 5),
    ]
    got = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string, n int"), "key").collect()}
    phones = [re.search(r"\(\d{3}\) \d{3}-\d{4}", got[i].text)[0] for i in (1, 2)]
    assert phones[0] == phones[1] != "(743) 555-3824" and "+1 (" in got[1].text
    assert re.search(r"\S+@\S+", got[1].text)[0] == re.search(r"\S+@\S+", got[2].text)[0]
    assert re.match(r"Mrs\. \w+na,", got[1].text) and re.search(r"Mr\. \w+n$", got[2].text) and "Smith" not in got[1].text + got[2].text
    assert got[3].text is None and got[4].text == rows[3][1] and got[4].n_entities == 0
    assert surrogates.with_surrogates(nothing, "key").count() == 0


def test_a_person_keeps_one_surrogate_and_no_part_of_the_name(spark):
    texts = [
        "Mr. John Smith called. Later Mr. Smith and John left; Smith's car, not Smithson's. Mrs. Anna-Maria O'Neil Jones met Smith.",
        "Call 020 7946 0018, +44 20 7946 0958 or 07700 900123; card 3782 822463 10005 or 378282246310005.",
        "John Smith has no title here, but Госпожа Иванова has.",
    ]
    # Extra columns with names that are used on the way.
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    found = surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string, _text_id string, row string, numbers string"), "key")
    assert found.columns == ["doc_id", "_text_id", "row", "numbers", "text", "n_entities"]
    got = {r.doc_id: r for r in found.collect()}
    first = re.fullmatch(r"Mr\. (\w+) (\w+) called\. Later Mr\. (\w+) and (\w+) left; (\w+)'s car, not Smithson's\. Mrs\. (\w+) (\w+) (\w+) met (\w+)\.", got[0].text)
    john, smith, again, john2, smith2, anna, neil, jones, smith3 = first.groups()
    assert smith == again == smith2 == smith3 != john == john2 and smith != "Smith" and john != "John"
    assert all(part.endswith("na") for part in (anna, neil, jones)) and smith.endswith("n") and (got[0]._text_id, got[0].row) == ("x", "y")
    numbers = re.findall(r"\+?\d[\d ]+\d", got[1].text)
    for new, old in zip(numbers, re.findall(r"\+?\d[\d ]+\d", texts[1]), strict=True):
        assert new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    assert re.sub(" ", "", numbers[3]) == numbers[4]
    assert got[2].text.startswith("John Smith has") and re.search(r"Госпожа \w+ва has", got[2].text) and "Иванова" not in got[2].text
    with pytest.raises(ValueError):
        surrogates.with_surrogates(found, "")


def test_numbers_never_share_a_surrogate(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "concat('555-', lpad(id % 100, 2, '0'), '-', lpad(id, 4, '0')) AS text")
    new = {r.text for r in surrogates.with_surrogates(rows, "key").collect()}
    assert len(new) == 3000 and not new & {r.text for r in rows.collect()}


def test_names_never_share_a_surrogate(spark, monkeypatch):
    # Made-up names: the letters spell the row's number.
    rows = spark.range(5000).selectExpr("id AS doc_id", "concat('Mr. X', translate(id, '0123456789', 'abcdefghij')) AS text")
    replaced = lambda: {r.text for r in surrogates.with_surrogates(rows, "key").collect()}
    assert len(replaced()) == 5000
    # Also if only a hundred can be drawn.
    monkeypatch.setattr(surrogates, "keyed", lambda key, *parts: F.crc32(F.concat_ws(" ", *[p for p in parts if not isinstance(p, str)])) % 100)
    assert len(replaced()) == 5000


def test_likelihood_prefers_the_order_of_the_corpus(spark, nothing):
    follow = {w: RANDOM.sample(VOCABULARY, 3) for w in VOCABULARY}

    def chained(n):
        out = [RANDOM.choice(VOCABULARY)]
        while len(out) < n:
            out.append(RANDOM.choice(follow[out[-1]]))
        return out

    known = [chained(400) for _ in range(150)]
    held_out = [chained(400) for _ in range(20)]
    mixed = [RANDOM.sample(x, len(x)) for x in held_out]
    corpus = spark.createDataFrame([(" ".join(x),) for x in known], "text string")
    texts = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(held_out + mixed)], "doc_id long, text string")
    scores = {r.doc_id: r.per_word for r in pseudo_likelihood.pseudo_likelihood(texts, corpus).collect()}
    score = lambda ids: np.mean([scores[i] for i in ids])
    assert score(range(20)) > score(range(20, 40)) + 0.1
    assert pseudo_likelihood.pseudo_likelihood(nothing).count() == 0


def test_likelihood_tells_every_word_from_the_others(spark):
    # Made-up texts that differ in one word: 300 common ones and 300 that occur once each.
    common = [f"word{i}" for i in range(300)]
    corpus = spark.createDataFrame([(" ".join(RANDOM.sample(common, 200)),) for _ in range(100)], "text string")
    texts = [f"word1 word2 {w} word3 word4" for w in common + [f"{w}xq" for w in common]]
    rows = pseudo_likelihood.pseudo_likelihood(spark.createDataFrame([*enumerate(texts), (600, None), (601, " ")], "doc_id long, text string"), corpus).collect()
    scores = {r.doc_id: r.log_likelihood for r in rows}
    assert min(scores[i] for i in range(300)) > max(scores[i] for i in range(300, 600)) + 3
    assert {(r.n_words, r.log_likelihood, r.per_word) for r in rows if r.doc_id >= 600} == {(0, 0.0, None)}


def test_likelihood_holds_few_texts_at_once():
    texts = [None, "", "a" * 10, "b" * 3_000_000, "c" * 2_000_000, "d" * 9_000_000, "e"] * 2
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    parts = list(pseudo_likelihood.few_at_once(iter([batch, batch.slice(0, 0)]), "text"))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert all(p.num_rows == 1 or sum(len(t or "") for t in p.column("text").to_pylist()) <= pseudo_likelihood.BYTES for p in parts)
    # However many rows a batch has, a step needs memory for a few of them only.
    rows = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(["one two " * 50_000] * 40)], names=["doc_id", "text"])
    encoded = pseudo_likelihood._encode(np.empty(0, np.int64), np.zeros(256 * 256))(iter([rows]))
    assert [b.num_rows for b in encoded] == [10] * 4
