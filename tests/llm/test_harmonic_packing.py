"""Harmonic packing is a round trip with little padding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tripflow.llm.harmonic_packing import CUT_COST, Packer, cuts, pack_by_class

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(1, 9))) for _ in range(300)]


def check_sequences(places, size):
    """Each sequence is gapless from 0 and nearly full, or holds a power of two tokens."""
    held = {}
    for r in places:
        held.setdefault(r[5], []).append((r[6], r[2]))
    padding = 0
    for pieces in map(sorted, held.values()):
        ends = np.cumsum([0] + [n for _, n in pieces]).tolist()
        assert [at for at, _ in pieces] == ends[:-1] and 0 < ends[-1] <= size
        if ends[-1] & (ends[-1] - 1):
            padding += size - ends[-1]
    return padding


@pytest.mark.parametrize("size", [1, 2, 8, 256, 2048])
def test_every_length_is_cut_into_pieces_that_fill_their_share(size):
    for n, pieces in enumerate(cuts(size)):
        assert sum(pieces) == n and all(p > 0 for p in pieces)
        # Never worse than powers of two, which leave no padding.
        assert sum(size / (size // p) - p + CUT_COST for p in pieces) <= CUT_COST * n.bit_count() + 1e-9


@pytest.mark.parametrize("documents", [0, 1, 7, 3000])
def test_no_token_is_lost_and_few_are_padding(documents):
    packer, texts = Packer(2048, 5), {}
    for doc in range(documents):
        texts[doc] = np.array(RANDOM.choices(range(50_000), k=min(int(RANDOM.expovariate(1 / 900)) + 1, 9000)), "<u4").tobytes()
        packer.add(doc, texts[doc])
    packer.finish()
    reached = dict.fromkeys(texts, 0)
    for doc, start, length, crc, n, _, _ in sorted(packer.rows):
        assert start == reached[doc] and n == len(texts[doc]) // 4
        assert crc == zlib.crc32(texts[doc][4 * start : 4 * (start + length)])
        reached[doc] += length
    assert all(reached[doc] == len(ids) // 4 for doc, ids in texts.items())
    assert check_sequences(packer.rows, 2048) <= 0.005 * sum(reached.values())


def test_packed_table_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    texts = [None, "", " \n", "one <|endoftext|> two", *(" ".join(RANDOM.choices(WORDS, k=RANDOM.randint(1, 900))) for _ in range(60)), "ab " * 20_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    # An extra column whose name clashes with one of the result.
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    found = [tuple(r) for r in pack_by_class(docs, path).collect()]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces, at = sorted(r for r in found if r[0] == doc), 0
        for _, start, length, crc, n, _, _ in pieces:
            assert (start, n, crc) == (at, len(ids), zlib.crc32(ids[at : at + length].tobytes()))
            at += length
        assert at == len(ids)
    assert check_sequences(found, 2048) <= 0.005 * sum(r[2] for r in found)
    odd = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in pack_by_class(odd, path).collect() if r.start == 0) == ["3", "3", "None"]
    assert pack_by_class(docs.limit(0), path).count() == 0
    with pytest.raises(ValueError):
        pack_by_class(docs, path, size=1000)
