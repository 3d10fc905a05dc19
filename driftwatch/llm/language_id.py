"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent n-grams (one to three letters, words bounded) in order. A
document gets the language whose profile its own lies closest to: the distance sums how far
each of its n-grams is out of place, and counts a missing one as the whole profile's length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.flat_text import flat_slices

PROFILE = 300
UNKNOWN = "und"
#: Up to so many possible n-grams are counted in a plain table instead of by sorting.
TABLE_CELLS = 1 << 22
_POINT_BITS = 21

#: Language profiles: each language's n-grams, the most frequent first.
Profiles = dict[str, list[int]]


@cache
def _letters() -> np.ndarray:
    """The small letter of every code point that is a letter, 0 for all others."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if unicodedata.category(char)[0] == "L":
            small = char.lower()
            table[point] = ord(small) if len(small) == 1 else point
    return table


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small letters of all texts with one 0 around each word, and each text's offsets."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    text_of = np.cumsum(np.bincount(offsets[1:-1], minlength=len(data) + 1))[:-1] if len(offsets) > 2 else np.zeros(len(data), np.int64)
    leads = (data & 0xC0) != 0x80
    text_of = text_of[leads]
    # A 0 before each text keeps the last word of one from running into the next.
    letters = _letters()[points]
    new_text = np.flatnonzero(np.diff(text_of, prepend=-1))
    letters = np.insert(letters, new_text, 0)
    text_of = np.insert(text_of, new_text, text_of[new_text])
    # Of neighbouring zeros the last stays: at a new text its own, which also bounds the text before.
    keep = np.ones(len(letters), bool)
    keep[:-1] = (letters[:-1] != 0) | (letters[1:] != 0)
    letters, text_of = letters[keep], text_of[keep]
    return np.append(letters, np.uint32(0)), np.searchsorted(text_of, np.arange(len(offsets)))


def grams(letters: np.ndarray) -> np.ndarray:
    """All n-grams of one to three characters inside bounded words, as packed code points."""
    one = letters.astype(np.uint64)
    two = one[:-1] | (one[1:] << np.uint64(_POINT_BITS))
    three = two[:-1] | (one[2:] << np.uint64(2 * _POINT_BITS))
    inner = letters != 0
    return np.concatenate([one[inner], two[inner[:-1] | inner[1:]], three[inner[1:-1]]])


def count_grams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of many texts and how often each occurs."""
    alphabet, codes = np.unique(letters, return_inverse=True)
    size = len(alphabet)
    if size**3 > TABLE_CELLS:
        return np.unique(grams(letters), return_counts=True)
    wide = alphabet.astype(np.uint64)
    found, counts = [], []
    inner = letters != 0
    keys, valid = codes.astype(np.int64), inner
    for n in range(3):
        if n == 1:
            keys, valid = codes[:-1] + size * codes[1:], inner[:-1] | inner[1:]
        elif n == 2:
            keys, valid = keys[:-1] + size * size * codes[2:], inner[1:-1]
        table = np.bincount(keys[valid], minlength=1)
        used = np.flatnonzero(table)
        packed, rest = np.zeros(len(used), np.uint64), used
        for place in range(n + 1):
            packed |= wide[rest % size] << np.uint64(place * _POINT_BITS)
            rest = rest // size
        found.append(packed)
        counts.append(table[used])
    return np.concatenate(found), np.concatenate(counts)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> Profiles:
    """Profiles of all languages in ``docs``, from every whole text with a language.

    Counts are summed inside each task first. What comes to the driver is ``size`` n-grams
    for each language. Ties go to the smaller n-gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            for code, language in enumerate(languages.dictionary.to_pylist()):
                texts = batch.column(1).filter(pa.compute.equal(languages.indices, code))
                for data, offsets in flat_slices(texts):
                    found, counts = count_grams(letter_runs(data, offsets)[0])
                    names = pa.array([language] * len(found), pa.string())
                    yield pa.RecordBatch.from_arrays([names, pa.array(found.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counted = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: Profiles = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def text_profiles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text's profile one after the other, and each text's offsets."""
    letters, bounds = letter_runs(data, offsets)
    profiles = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found, counts = np.unique(grams(letters[first : last + 1]), return_counts=True)
        profiles.append(found[np.argsort(-counts, kind="stable")[:size]])
    ends = np.cumsum([0, *map(len, profiles)])
    return np.concatenate(profiles), ends


def distances(found: np.ndarray, ends: np.ndarray, profile: np.ndarray, size: int) -> np.ndarray:
    """How far each text's n-grams are out of place in one language profile, on average, from 0 to 1."""
    places = np.arange(len(found)) - np.repeat(ends[:-1], np.diff(ends))
    order = np.argsort(profile)
    at = np.minimum(np.searchsorted(profile[order], found), len(profile) - 1)
    there = profile[order][at] == found
    off = np.where(there, np.abs(order[at] - places), size)
    total = np.concatenate([[0], np.cumsum(off)])
    return (total[ends[1:]] - total[ends[:-1]]) / np.maximum(np.diff(ends) * size, 1)


def identify(text: Column | str, profiles: Profiles, size: int = PROFILE) -> Column:
    """Language of a text column: a struct of ``lang`` and ``score``.

    Whole texts are read. The score is 1 minus the mean share by which n-grams are out of
    place, so 1 means the profiles are equal. Null, texts without a letter and any text when
    no profile is known give ``und`` with score 0. Ties go to the first language by name.
    """
    names = sorted(profiles)
    tables = [np.array(profiles[name], np.int64).view(np.uint64) for name in names]

    @F.arrow_udf("lang string, score double")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for data, offsets in flat_slices(texts):
                found, ends = text_profiles(data, offsets, size)
                known = np.diff(ends) > 0
                if tables:
                    apart = np.array([distances(found, ends, table, size) for table in tables])
                    langs = [names[i] if ok else UNKNOWN for i, ok in zip(apart.argmin(0).tolist(), known.tolist())]
                    scores = np.where(known, 1 - apart.min(0), 0.0)
                else:
                    langs, scores = [UNKNOWN] * len(known), np.zeros(len(known))
                yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    # Catalyst copies a deterministic function into every filter on its result and runs it there again.
    return nearest.asNondeterministic()(text)
