"""Split texts into the pieces that byte-level BPE encodes one by one, and encode each distinct piece once.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found from the character classes of neighbouring characters instead of a regex search.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import regex

from driftwatch.llm.flat_text import gather_spans, span_hashes

OTHER, SPACE, LETTER, NUMBER = range(4)
#: Distinct pieces a worker process remembers before it starts anew: some 20 MB.
CACHE_PIECES = 500_000

#: Encodes byte spans ``(data, starts, ends)`` to flat ids and their number for each span.
SpanEncoder = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@cache
def char_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.zeros(0x110000, np.uint8)
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    # One object for each character would take 100 MB in every worker.
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    for pattern, value in ((r"\p{White_Space}+", SPACE), (r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for match in regex.finditer(pattern, text):
            classes[points[match.start() : match.end()]] = value
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions in ``data`` at which a piece starts; ``offsets`` delimit the texts."""
    if not len(data):
        return np.zeros(0, np.int64)
    # A null byte after the last text stands for "nothing follows" in the look-ahead.
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    at_byte = np.cumsum(widths) - widths
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(at_byte, offsets)] = True
    classes = char_classes()[points]
    space = classes == SPACE
    starts = first[:-1].copy()
    # A character of another class starts a piece, unless it takes the blank before it along.
    starts[1:] |= (classes[1:] != classes[:-1]) & ((points[:-1] != 0x20) | space[1:])
    # Of white space before a text goes on, the last character stands apart.
    starts[:-1] |= space[:-1] & ~space[1:] & ~first[1:-1]
    quotes = np.flatnonzero((points == 0x27) & starts)
    if len(quotes):
        padded = np.append(points, [0, 0, 0])
        inside = np.append(first, [True, True])
        one = padded[quotes + 1]
        two = padded[quotes + 2]
        same_text = ~inside[quotes + 1]
        short = same_text & np.isin(one, [ord(c) for c in "stmd"])
        pairs = [(ord("r"), ord("e")), (ord("v"), ord("e")), (ord("l"), ord("l"))]
        long = same_text & ~inside[quotes + 2] & np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])
        starts[quotes[short | long] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        starts[after[after < len(points)]] = True
    return at_byte[starts]


class PieceCache:
    """Ids of the distinct pieces met so far, by the 64-bit hash of their bytes.

    ``split`` finds where pieces start, given the bytes of texts and their offsets."""

    def __init__(self, encode: SpanEncoder, split: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_starts):
        self.encode, self.split = encode, split
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, and the offsets of each text in them."""
        starts = self.split(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        distinct, example, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        slots = self._slots(distinct, data, starts[example], ends[example])[which]
        counts = self.counts[slots]
        ids = self.ids[gather_spans(self.starts[slots], counts)]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[np.searchsorted(starts, offsets)]

    def _slots(self, distinct: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.hashes) > CACHE_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        if not known.all():
            new = ~known
            ids, counts = self.encode(data, starts[new], ends[new])
            places = at[new]
            self.hashes = np.insert(self.hashes, places, distinct[new])
            self.starts = np.insert(self.starts, places, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, places, counts)
            self.ids = np.concatenate([self.ids, ids])
            at += np.cumsum(new) - new
        return at
