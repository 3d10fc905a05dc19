"""Merge two edits of one text word by word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.session import ship_with_tasks

ship_with_tasks(__name__)

WORD = re.compile(r"[^ \t\n\r]+")


def common_words(base: list[str], side: list[str]) -> dict[int, int]:
    """Places of a longest common subsequence: of several, the one that comes first in ``base``,
    then in ``side``."""
    # Words that one text lacks match nothing, so the table only covers the others.
    shared = set(base) & set(side)
    rows = [i for i, word in enumerate(base) if word in shared]
    columns = [j for j, word in enumerate(side) if word in shared]
    longest = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in reversed(range(len(rows))):
        below, current = longest[i + 1], longest[i]
        for j in reversed(range(len(columns))):
            current[j] = below[j + 1] + 1 if base[rows[i]] == side[columns[j]] else max(below[j], current[j + 1])
    found, j = {}, 0
    for i, place in enumerate(rows):
        # The first equal word leaves the most to match, so if it can't be taken none can.
        match = next((k for k in range(j, len(columns)) if side[columns[k]] == base[place]), None)
        if match is not None and longest[i + 1][match + 1] + 1 == longest[i][j]:
            found[place], j = columns[match], match + 1
    return found


def merge_words(base: str, one: str, other: str) -> str | None:
    """The text with both sides' edits, or null if both changed the same place differently."""
    base, one, other = (WORD.findall(text) for text in (base, one, other))
    in_one, in_other = common_words(base, one), common_words(base, other)
    kept = [(-1, -1, -1), *((i, in_one[i], in_other[i]) for i in sorted(in_one.keys() & in_other.keys())), (len(base), len(one), len(other))]
    merged: list[str] = []
    for before, after in pairwise(kept):
        old, left, right = (words[a + 1 : b] for words, a, b in zip((base, one, other), before, after))
        if left != old and right != old and left != right:
            return None
        merged += right if left == old else left
        merged += base[after[0] : after[0] + 1]
    return " ".join(merged)


def merge_texts(base: Column, one: Column, other: Column) -> Column:
    """:func:`merge_words` of three text columns; null where one of them is null."""

    @F.arrow_udf("string")
    def merged(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns))
            yield pa.array([None if None in row else merge_words(*row) for row in rows], pa.string())

    return merged(base, one, other)
