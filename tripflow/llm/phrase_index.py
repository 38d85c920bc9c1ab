"""An index of word sequences that grows phrases at both ends.

The words of a text are numbered. Its suffixes are put in order, and so are
those of the reversed text; kept is only which word stands before each. All
places of a phrase are neighbours in either order. The words before them give
the phrases that are longer by one word, how often each occurs, and where its
places lie in both orders, so a phrase can grow to the left and to the right in
turn. Orders go by three words, which is enough for phrases of up to four.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words by which suffixes are ordered; phrases can have one more.
DEPTH = 3


def words_before(text: np.ndarray, symbols: int) -> np.ndarray:
    """The word before each suffix of ``text``, suffixes in order of their first words.

    ``text`` holds numbers below ``symbols`` and begins and ends in 0.
    """
    if symbols**DEPTH >= 2**63:
        raise ValueError(f"too many different words for one index: {symbols}")
    key = np.zeros(len(text), np.int64)
    for i in range(DEPTH):
        key = key * symbols + np.roll(text, -i)
    return np.roll(text, 1)[np.argsort(key)]


@dataclass
class Phrases:
    """Different phrases of one length: their words, how often they occur, and where their places begin in either order."""

    words: list[np.ndarray]
    n: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases([w[chosen] for w in self.words], self.n[chosen], self.forward[chosen], self.backward[chosen])


class PhraseIndex:
    """Phrases of a text from the words before its suffixes (``left``) and those of the reversed text (``right``)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, symbols: int):
        self.left, self.right, self.symbols = left, right, symbols
        self.counts = np.bincount(left, minlength=symbols)

    def single_words(self) -> Phrases:
        """Every word but 0."""
        begins = np.cumsum(self.counts) - self.counts
        return Phrases([np.arange(1, self.symbols)], self.counts[1:], begins[1:], begins[1:])

    def _extended(self, before: np.ndarray, begins: np.ndarray, n: np.ndarray, others: np.ndarray, last: bool):
        """For each longer phrase: the phrase it comes from, the new word, its count, and its places in both orders."""
        phrase = np.repeat(np.arange(len(n)), n)
        first = np.cumsum(n) - n
        rows = np.arange(len(phrase)) + (begins - first)[phrase]
        key = phrase * self.symbols + before[rows]
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        source, word = np.divmod(key[starts], self.symbols)
        count = np.diff(np.append(starts, len(key)))
        real = word > 0
        # In the other order, longer phrases follow each other by their new word.
        there = others[source] + starts - first[source]
        here = there
        if not last:
            # The k-th suffix with some word before it becomes the k-th suffix that begins with this word.
            place = np.empty(len(before), np.int64)
            place[np.argsort(before, kind="stable")] = np.arange(len(before))
            here = place[rows[order[starts]]]
        return source[real], word[real], count[real], here[real], there[real]

    def to_the_left(self, of: Phrases, last: bool = False) -> Phrases:
        """All phrases of one word and one of ``of``. The ``last`` ones cannot grow any more."""
        source, word, n, here, there = self._extended(self.left, of.forward, of.n, of.backward, last)
        return Phrases([word, *[w[source] for w in of.words]], n, here, there)

    def to_the_right(self, of: Phrases, last: bool = False) -> Phrases:
        """All phrases of one of ``of`` and one word."""
        source, word, n, here, there = self._extended(self.right, of.backward, of.n, of.forward, last)
        return Phrases([*[w[source] for w in of.words], word], n, there, here)


def index_text(text: np.ndarray, symbols: int) -> PhraseIndex:
    """The index of a text whose pieces are parted by 0; phrases never hold a 0."""
    return PhraseIndex(words_before(text, symbols), words_before(text[::-1], symbols), symbols)
