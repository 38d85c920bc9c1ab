"""Scoring documents by how well the words around each word foretell it.

A small network reads the two words on each side of a gap and gives every word
of the vocabulary its probability there. A document's score is the sum of its
words' log-probabilities.

The vocabulary comes from word counts over all documents. Words too rare for it
share one entry and are told apart by their spelling, letter by letter. A word's
probability is that of its group among the groups, times its own in the group,
so that a word costs two short sums, not one over the whole vocabulary.

Spark tasks train the network on their share of the documents, and Spark adds up
their changes. Every document is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.text import stored
from tripflow.plans.tables import read_table

#: Places of the words that are read, seen from the gap.
AROUND = (-2, -1, 1, 2)
#: Words in the vocabulary make up at least this share of all words.
LEAST_SHARE = 1e-5
#: Entries that are no words: the edge of a document, and any rare word.
EDGE, RARE = 0, 1
#: Hidden units; the last one is always 1.
WIDTH = 16
#: Times that the tasks' changes are added up.
ROUNDS = 3
#: Words that a small corpus is repeated to, at most ``REPEATS`` times.
ENOUGH_WORDS, REPEATS = 4_000_000, 20
#: Words of one training step, words that are held at once, and words that make a further training task worthwhile.
STEP, HELD, TASK_WORDS = 8192, 1_000_000, 20_000_000
#: Words that are scored at once.
SCORED = 131_072
#: Bytes of texts or entries that are worked on at once; a text's words take about ten times as much memory.
BYTES = 4_000_000
#: Words whose groups are weighed together, few enough for the processor's cache.
AT_ONCE = 2048
#: Rows of the network that travel together.
BLOCK = 4096


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False).view(np.int64) if words else np.empty(0, np.int64)


def letter_pairs(words: list[bytes]) -> np.ndarray:
    """Each letter with the one before it; a blank stands before and after a word."""
    letters = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    return letters[:-1] * 256 + letters[1:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(items: np.ndarray, n: np.ndarray, letters: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(items), pa.array(n, pa.int64()), pa.array(np.full(len(n), letters))], names=["item", "n", "letters"])

    def counted() -> Iterator[pa.RecordBatch]:
        found, first, n = np.unique(word_hashes(held), return_index=True, return_counts=True)
        yield rows(found, n, False)
        # Different words spell much like rare ones do.
        yield rows(*np.unique(letter_pairs([held[i] for i in first]), return_counts=True), True)

    held = []
    for batch in batches:
        for text in batch.column("text"):
            held += split_words(text.as_py())
            if len(held) >= HELD:
                yield from counted()
                held = []
    if held:
        yield from counted()


def few_at_once(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``BYTES`` in the column, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end


def _encode(vocabulary: np.ndarray, spelling: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries of each text's words, and the log-probability of how its rare words are spelled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches, "text"):
            texts = [split_words(text.as_py()) for text in batch.column("text")]
            ends = np.cumsum([0] + [len(x) for x in texts])
            words = [w for x in texts for w in x]
            hashes = word_hashes(words)
            at = np.searchsorted(vocabulary, hashes)
            known = np.append(vocabulary, 0)[at] == hashes
            known &= at < len(vocabulary)
            entries = np.where(known, at + 2, RARE).astype(np.int32)
            spelled, rare = np.zeros(len(words) + 1), np.flatnonzero(~known)
            if len(rare):
                found = [words[i] for i in rare]
                first = np.cumsum([0] + [len(w) + 1 for w in found[:-1]])
                spelled[rare + 1] = np.add.reduceat(spelling[letter_pairs(found)], first)
            spelled = np.cumsum(spelled)[ends]
            columns = [batch.column("doc_id"), pa.array([entries[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()), pa.array(np.diff(spelled), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "entries", "spelled"])

    return run


def gaps(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words around each word (one row per place), and the words."""
    edge = np.full(max(AROUND), EDGE, np.int32).tobytes()
    line = np.frombuffer(edge + edge.join(texts) + edge, np.int32)
    at = np.flatnonzero(line != EDGE)
    return np.stack([line[at + place] for place in AROUND]), line[at]


class Network:
    """One row of numbers per entry and place, per group, and per entry as an outcome, in this order."""

    def __init__(self, rows: np.ndarray, side: int) -> None:
        self.rows, self.side, n = rows, side, side * side
        self.inputs = rows[: len(AROUND) * n].reshape(len(AROUND), n, WIDTH)
        self.groups = rows[len(AROUND) * n :][:side]
        self.members = rows[len(AROUND) * n + side :].reshape(side, side, WIDTH)

    @classmethod
    def untrained(cls, counts: np.ndarray) -> Network:
        """A network that gives each entry its share of all words, whatever stands around it."""
        side = int(np.ceil(np.sqrt(len(counts))))
        net = cls(np.zeros((len(AROUND) * side**2 + side + side**2, WIDTH), np.float32), side)
        net.inputs[..., :-1] = np.random.default_rng(7).normal(0, 0.2, net.inputs[..., :-1].shape)
        seen = np.zeros(side**2)
        seen[: len(counts)] = counts
        seen = seen.reshape(side, side) + 1e-3
        net.groups[:, -1] = np.log(seen.sum(axis=1) / seen.sum())
        net.members[..., -1] = np.log(seen / seen.sum(axis=1, keepdims=True))
        return net

    def hidden(self, around: np.ndarray) -> np.ndarray:
        out = self.inputs[0].take(around[0], axis=0)
        for table, words in zip(self.inputs[1:], around[1:]):
            out += table.take(words, axis=0)
        np.tanh(out, out=out)
        out[:, -1] = 1
        return out

    def by_group(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order that puts words of a group together, and in this order each word's group and place in it."""
        group, member = np.divmod(words, np.int32(self.side))
        order = np.argsort(group.astype(np.uint16), kind="stable")
        return order, group[order], member[order]

    def parts(self, group: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Each group with the stretch of its words, which stand together."""
        ends = np.searchsorted(group, np.arange(self.side + 1, dtype=group.dtype)).tolist()
        return ((g, slice(a, b)) for g, (a, b) in enumerate(zip(ends, ends[1:])) if b > a)

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        out = np.empty(len(words))
        for a in range(0, len(words), SCORED):
            some = slice(a, a + SCORED)
            order, group, member = self.by_group(words[some])
            hidden, total = self.hidden(around[:, some].take(order, axis=1)), np.empty(len(order))
            for b in range(0, len(order), AT_ONCE):
                few = slice(b, b + AT_ONCE)
                total[few] = _log_share(self.groups, hidden[few], group[few])
            for g, part in self.parts(group):
                for b in range(part.start, part.stop, AT_ONCE):
                    few = slice(b, min(b + AT_ONCE, part.stop))
                    total[few] += _log_share(self.members[g], hidden[few], member[few])
            out[some][order] = total
        return out

    def learn(self, around: np.ndarray, words: np.ndarray, squares: Network, rate: float = 0.08) -> None:
        """One step towards the given words; ``squares`` holds the sums of squared slopes."""

        def step(rows: np.ndarray, sums: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
            total = sums[at] + slope * slope
            sums[at] = total
            rows[at] -= rate * slope / np.sqrt(total + 1e-8)

        order, group, member = self.by_group(words)
        around = around.take(order, axis=1)
        hidden = self.hidden(around)
        back, slope = np.empty_like(hidden), np.zeros_like(self.groups)
        for a in range(0, len(words), AT_ONCE):
            few = slice(a, a + AT_ONCE)
            error = _error(self.groups, hidden[few], group[few])
            np.matmul(error.T, self.groups, out=back[few])
            slope += error @ hidden[few]
        step(self.groups, squares.groups, slope)
        for g, few in self.parts(group):
            error = _error(self.members[g], hidden[few], member[few])
            back[few] += error.T @ self.members[g]
            step(self.members[g], squares.members[g], error @ hidden[few])
        back *= 1 - hidden * hidden
        for table, sums, seen in zip(self.inputs, squares.inputs, around):
            order = np.argsort(seen)
            seen = seen[order]
            first = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
            step(table, sums, np.add.reduceat(back.take(order, axis=0), first), seen[first])


def _logits(rows: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """One column per word, of values whose exponentials can be summed."""
    logits = rows @ hidden.T
    # Hidden units are at most 1, so these sums bound the values; they are mostly small enough.
    if not np.abs(rows).sum(axis=1).max() < 80:
        logits -= logits.max(axis=0)
    return logits


def _log_share(rows: np.ndarray, hidden: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the share that each word's chosen row has."""
    logits = _logits(rows, hidden)
    own = logits[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(logits, out=logits).sum(axis=0))


def _error(rows: np.ndarray, hidden: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The share of each row for each word, less 1 for the chosen row."""
    shares = _logits(rows, hidden)
    np.exp(shares, out=shares)
    shares *= 1 / shares.sum(axis=0)
    shares[chosen, np.arange(len(chosen))] -= 1
    return shares


def _batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for batch in batches:
        for text in batch.column("entries").to_pylist():
            held.append(text)
            size += len(text) // 4
            if size >= HELD:
                yield held
                held, size = [], 0
    if size:
        yield held


def _train(rows: np.ndarray, side: int, repeats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Changes to the network by a task's documents, with a mark on each row that changed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, squares, random = Network(rows.copy(), side), Network(np.zeros_like(rows), side), np.random.default_rng(7)
        for texts in _batches_of(batches):
            around, words = gaps(texts)
            for _ in range(repeats):
                order = random.permutation(len(words))
                for a in range(0, len(order), STEP):
                    some = order[a : a + STEP]
                    net.learn(around[:, some], words[some], squares)
        changed = squares.rows.any(axis=1)
        change = np.column_stack([net.rows - rows, changed]).astype(np.float32)
        for block, a in enumerate(range(0, len(rows), BLOCK)):
            if changed[a : a + BLOCK].any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([change[a : a + BLOCK].tobytes()], pa.binary())], names=["block", "change"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, change in zip(batch.column("block").to_pylist(), batch.column("change").to_pylist()):
            sums[block] = sums.get(block, 0) + np.frombuffer(change, np.float32)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["block", "change"])


def trained(encoded: DataFrame, counts: np.ndarray) -> Network:
    """A network trained on all documents, given how often each entry occurs."""
    net, n = Network.untrained(counts), int(counts.sum())
    repeats = min(REPEATS, -(-ENOUGH_WORDS // max(n, 1)))
    tasks = max(encoded.sparkSession.sparkContext.defaultParallelism, n // ROUNDS // TASK_WORDS) if n > ENOUGH_WORDS else 1
    for turn in range(ROUNDS if n else 0):
        share = encoded.filter(F.pmod(F.xxhash64("entries"), F.lit(ROUNDS)) == turn).select("entries").coalesce(tasks)
        changes = share.mapInArrow(_train(net.rows, net.side, repeats), "block int, change binary")
        for row in changes.repartition("block").mapInArrow(_add_up, "block int, change binary").toLocalIterator():
            change = np.frombuffer(row["change"], np.float32).reshape(-1, WIDTH + 1)
            # The mean over the tasks that met the row's word.
            net.rows[row["block"] * BLOCK :][: len(change)] += change[:, :-1] / np.maximum(change[:, -1:], 1)
    return net


def _score(rows: np.ndarray, side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network(rows, side)
        for batch in few_at_once(batches, "entries"):
            texts = batch.column("entries").to_pylist()
            n = np.array([len(x) // 4 for x in texts], np.int64)
            ends = np.cumsum(np.append(0, n))
            sums = np.append(0, np.cumsum(net.log_probabilities(*gaps(texts))))[ends]
            total = np.where(n > 0, np.diff(sums) + batch.column("spelled").to_numpy(), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(total)], names=["doc_id", "n_words", "log_likelihood"])

    return run


def pseudo_likelihood(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and its mean ``per_word``.

    ``docs`` needs ``doc_id`` and ``text``. The network is trained on the texts
    of ``corpus``, by default on ``docs`` itself. A null or blank text has no
    words, a sum of 0 and a null mean.
    """
    source = docs if corpus is None else corpus
    counts = stored(source.select("text").mapInArrow(_count, "item long, n long, letters boolean").groupBy("letters", "item").agg(F.sum("n").alias("n")), "word-counts")
    n_words = counts.filter("not letters").agg(F.sum("n")).first()[0] or 0
    # No more words than 1 / LEAST_SHARE can have that share.
    common = counts.filter("not letters").filter(F.col("n") >= max(2, n_words * LEAST_SHARE)).select("item", "n").orderBy("item").toArrow()
    vocabulary, seen = common["item"].to_numpy(), common["n"].to_numpy()
    pairs = counts.filter("letters").select("item", "n").toArrow()
    spelling = np.ones(256 * 256)
    spelling[pairs["item"].to_numpy()] += pairs["n"].to_numpy()
    spelling = np.log(spelling.reshape(256, 256) / spelling.reshape(256, 256).sum(axis=1, keepdims=True)).reshape(-1)

    entries = lambda df: df.select("doc_id", "text").mapInArrow(_encode(vocabulary, spelling), "doc_id long, entries binary, spelled double")
    encoded = stored(entries(source.withColumn("doc_id", F.lit(None).cast("long")) if corpus is not None else docs), "word-entries")
    net = trained(encoded, np.concatenate([[0, n_words - seen.sum()], seen]))
    scored = (encoded if corpus is None else entries(docs)).mapInArrow(_score(net.rows, net.side), "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood(read_table(spark, data_dir, "documents"))
