"""Runs of periodic words: passages that repeat at least three times in a row.

A maximal pair is two equal passages that can't go on alike on either side. If a passage's
second occurrence starts within half its length of the first, both lie in one periodic stretch,
and the pair's ends are that stretch's ends. So the runs are read off from the maximal pairs
without extending anything. The pairs come from the tree of longest-common-prefix intervals over
the sorted suffixes of a text's words. It is built from the leaves up; each of its nodes keeps its
places in lists by the word to their left, and only places from different lists and different
children make a pair.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word, as a pattern. ``bytes.split()`` gives the same words.
WORD = r"[^\x20\x09-\x0D]+"
#: Repeats a run has at least, and words.
REPEATS = 3
LEAST_WORDS = 24
#: The shortest passage that the two occurrences of a pair can share in such a run.
SHARED = LEAST_WORDS - LEAST_WORDS // REPEATS

RUNS = "array<struct<start: long, length: long, period: long>>"
BATCH_BYTES = 4 << 20


class Places:
    """The places of one interval, in order: all of them, and those behind each word."""

    __slots__ = ("all", "behind")

    def __init__(self, place: int, word: int):
        self.all, self.behind = [place], {word: [place]}

    def add(self, other: Places) -> None:
        for word, places in other.behind.items():
            own = self.behind.setdefault(word, [])
            for place in places:
                insort(own, place)
                insort(self.all, place)

    def near(self, place: int, word: int, reach: int, before: list[int]) -> Iterator[int]:
        """Places at most ``reach`` from ``place`` that stand behind another word than ``word``.

        ``reach`` is at most half the shared passage. Its occurrences on one side of ``place``
        are then one period apart, and all but the first of them stand behind the same word. So
        the first place and the last one name all words there are to look at.
        """
        for low, high in ((place - reach, place), (place, place + reach)):
            first, last = bisect_left(self.all, low), bisect_right(self.all, high) - 1
            if first <= last:
                for other in {before[self.all[first]], before[self.all[last]]} - {word}:
                    list_ = self.behind[other]
                    yield from list_[bisect_left(list_, low) : bisect_right(list_, high)]


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the number of words that are compared."""
    ranks = np.unique(words, return_inverse=True)[1]
    step, size = 1, len(words)
    while True:
        keys = ranks * (size + 1)
        keys[:-step] += ranks[step:] + 1
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        ranks = np.empty(size, np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        step *= 2
        if ranks[order[-1]] == size - 1 or step >= size:
            return order


def shared_with_previous(words: list[int], order: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one sorted before it."""
    size = len(words)
    previous = np.full(size, -1, np.int64)
    previous[order[1:]] = order[:-1]
    shared, length = [0] * size, 0
    for place, other in enumerate(previous.tolist()):
        if other < 0:
            length = 0
            continue
        end = size - max(place, other)
        while length < end and words[place + length] == words[other + length]:
            length += 1
        shared[place] = length
        length -= length > 0
    return np.array(shared, np.int64)[order]


def maximal_pairs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(first, second, length)`` of the maximal pairs that lie in a run."""
    order = sorted_suffixes(words)
    known = words.tolist()
    shared = shared_with_previous(known, order)
    before = [-1, *known[:-1]]

    def join(node: Places, child: Places, length: int) -> Iterator[tuple[int, int, int]]:
        large, small = (node, child) if len(node.all) >= len(child.all) else (child, node)
        for place in small.all:
            for other in large.near(place, before[place], length // (REPEATS - 1), before):
                yield min(place, other), max(place, other), length
        large.add(small)
        return large

    # Intervals of a shorter shared passage hold no run: only what lies between them is built.
    open_: list[tuple[int, Places]] = []
    last: Places | None = None
    ends = np.append(shared[1:], 0)
    for at in np.flatnonzero((shared >= SHARED) | (ends >= SHARED)).tolist():
        place, following = int(order[at]), int(ends[at])
        last = Places(place, before[place])
        while open_ and open_[-1][0] > following:
            length, node = open_.pop()
            last = yield from join(node, last, length)
        if open_ and open_[-1][0] == following:
            open_[-1] = following, (yield from join(open_[-1][1], last, following))
        elif following >= SHARED:
            open_.append((following, last))


def may_repeat(words: np.ndarray) -> bool:
    """Whether any ``SHARED`` words in a row may occur twice; never false if they do."""
    hashes, width = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < SHARED:
        step = min(width, SHARED - width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        width += step
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    following = count()
    ids = np.array([numbers[word] if word in numbers else numbers.setdefault(word, next(following)) for word in words], np.int64)
    if not may_repeat(ids):
        return []
    periods: dict[tuple[int, int], int] = {}
    for first, second, length in maximal_pairs(ids):
        period = second - first
        if length + period >= LEAST_WORDS:
            # The same stretch also has pairs that are several periods apart.
            stretch = first, length + period
            periods[stretch] = min(period, periods.get(stretch, period))
    return sorted((start, length, period) for (start, length), period in periods.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs, and of each run its first period, unless another run repeats it."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of every whole text, and the text without repeats.

    A run is a stretch of words with smallest period ``period`` (words that far apart are equal),
    of at least ``LEAST_WORDS`` words and ``REPEATS`` periods, that neither neighbouring word
    continues. ``runs`` lists start (number of the first word), length and period, by start, then
    period. ``collapsed`` joins all words by one blank but those that a run has after its first
    period. Words end at blanks, tabs and line ends. Null and empty texts have no runs and an
    empty ``collapsed``. Every row counts by itself. Columns of these names are replaced.
    """

    @F.arrow_udf(f"runs {RUNS}, collapsed binary")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

        def packed(rows: list[tuple[list, bytes]]) -> pa.Array:
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found] for found, _ in rows]
            texts = pa.array([text for _, text in rows], pa.binary())
            return pa.StructArray.from_arrays([pa.array(runs, kind), texts], ["runs", "collapsed"])

        for batch in batches:
            rows, size = [], 0
            for text in batch:
                words = (text.as_py() or b"").split()
                runs = word_runs(words)
                rows.append((runs, without_repeats(words, runs)))
                size += len(rows[-1][1])
                if size >= BATCH_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    kept = [name for name in docs.columns if name not in ("runs", "collapsed")]
    found = find(F.col(text_col).cast("binary"))
    found = docs.select(*kept, found.alias("_found"))
    return found.select(*kept, "_found.runs", F.col("_found.collapsed").cast("string").alias("collapsed"))
