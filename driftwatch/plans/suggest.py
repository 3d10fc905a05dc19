"""New variables worth having: passages that many of an account's searches repeat."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions import PLACEHOLDER, template_problem
from driftwatch.session import ship_with_tasks

#: Characters of a placeholder with a name of one letter, ``{{ v }}``.
PLACEHOLDER_LENGTH = 7
#: Rows after which a batch of tails goes back to Spark.
TAILS = 5_000
# White space changes places with the lowest characters, so that a sorted list has all texts that go
# on after a whole word next to each other. Applying it twice gives the text back.
_WHITE = " \t\n\f\r"
_LOW = "\x00\x01\x02\x03\x04"
_SWAP = str.maketrans(_WHITE + _LOW, _LOW + _WHITE)
_WORD = re.compile(f"[^{_LOW}]+")


def _tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What follows from each word on, up to the next word with a placeholder."""
    for batch in batches:
        rows = []
        for account, pos, copies, text in zip(*(column.to_pylist() for column in batch.columns)):
            text, end = text.translate(_SWAP), 0
            for word in reversed(list(_WORD.finditer(text))):
                if "{{" in word[0]:
                    end = 0
                else:
                    end = end or word.end()
                    rows.append((account, word[0], text[word.start():end], pos, copies))
            if len(rows) >= TAILS:
                yield _tail_batch(rows)
                rows = []
        yield _tail_batch(rows)


def _tail_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [], [], [])
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["account_id", "word", "tail", "pos", "copies"])


def _shared(a: str, b: str) -> int:
    """Length of the whole words that both texts begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    if all(low == len(text) or text[low] in _LOW for text in (a, b)):
        return len(a[:low].rstrip(_LOW))
    return len(a[:max(a.rfind(white, 0, low) for white in _LOW) + 1].rstrip(_LOW))


class _Passages:
    """Passages of one account that begin with the same word, from their sorted tails.

    ``open`` holds the passages that the latest tail begins with, shortest first, each with its
    length, the number of its first tail, its searches so far and the most searches of a longer one.
    """

    def __init__(self):
        self.open: list[list[int]] = []
        self.latest: dict[int, int] = {}
        self.text, self.count = "", 0

    def close(self, length: int) -> Iterator[tuple[str, int]]:
        """End passages longer than ``length``; yield those that no longer one has as many searches as."""
        while self.open and self.open[-1][0] > length:
            size, first, searches, longer = self.open.pop()
            if searches > longer:
                yield self.text[:size], searches
            if not self.open or self.open[-1][0] < length:
                self.open.append([length, first, 0, 0])
            above = self.open[-1]
            above[2], above[3] = above[2] + searches, max(above[3], searches)

    def add(self, pos: int, copies: int, text: str) -> Iterator[tuple[str, int]]:
        yield from self.close(_shared(self.text, text))
        self.text = text
        if not self.open or self.open[-1][0] < len(text):
            self.open.append([len(text), self.count, 0, 0])
        self.open[-1][2] += copies
        before = self.latest.get(pos)
        if before is not None:
            # The longest passage that holds both of the search's tails has counted it twice.
            low, high = 0, len(self.open) - 1
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if self.open[middle][1] <= before else (low, middle - 1)
            self.open[low][2] -= copies
        self.latest[pos] = self.count
        self.count += 1


def _by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, str, int]]]:
    """Passages of sorted tails with their accounts and searches, in one list for each batch."""
    key, group = None, _Passages()
    for batch in batches:
        found = []
        for account, word, tail, pos, copies in zip(*(column.to_pylist() for column in batch.columns)):
            if (account, word) != key:
                found += [(key[0], *passage) for passage in group.close(0)]
                key, group = (account, word), _Passages()
            found += [(account, *passage) for passage in group.add(pos, copies, tail)]
        yield found
    yield [(key[0], *passage) for passage in group.close(0)]


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that save text; each also without its first word, as ``part`` of a longer one."""
    for found in _by_word(batches):
        rows = []
        for account, text, searches in found:
            if searches * (len(text) - PLACEHOLDER_LENGTH) > len(text):
                rest = text[_WORD.match(text).end():].lstrip(_LOW)
                rows += [(account, text.translate(_SWAP), searches, False), (account, rest.translate(_SWAP), searches, True)]
        columns = zip(*rows) if rows else ([], [], [], [])
        types = (pa.int64(), pa.string(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["account_id", "fragment", "searches", "part"])


def suggested_vars(pulled: DataFrame) -> DataFrame:
    """Passages of whole words worth a variable, with the characters that it would save.

    ``pulled`` holds templates (account_id, pos, query) with unique (account_id, pos); invalid ones
    don't count. A passage has no placeholder in or at its words. It saves its length less that of a
    placeholder in each search, and costs its length once. Of passages that lie in one another and
    occur in equally many searches only the longest is listed.

    The tails of all texts are sorted by account and first word, and neighbours tell which passages
    repeat: one row for each word instead of one for each passage. Equal templates are counted
    first. A tail is as long as what follows its word, so the sorted text grows with the square of a
    template's length.
    """
    ship_with_tasks(__name__)
    valid = pulled.where(F.col("query").isNotNull() & template_problem(F.col("query")).isNull())
    texts = valid.groupBy("account_id", "query").agg(F.min("pos").alias("pos"), F.count("*").alias("copies"))
    marked = texts.select("account_id", "pos", "copies", F.regexp_replace("query", PLACEHOLDER, "{{").alias("text"))
    tails = marked.mapInArrow(_tails, "account_id long, word string, tail string, pos long, copies long")
    dealt = tails.repartition("account_id", "word").sortWithinPartitions("account_id", "word", "tail")
    found = dealt.mapInArrow(_repeated, "account_id long, fragment string, searches long, part boolean")
    whole = found.groupBy("account_id", "fragment", "searches").agg(F.max("part").alias("part")).where(~F.col("part"))
    length = F.char_length("fragment")
    saved = F.col("searches") * (length - PLACEHOLDER_LENGTH) - length
    return whole.select("account_id", "fragment", "searches", saved.cast("long").alias("saved"))
