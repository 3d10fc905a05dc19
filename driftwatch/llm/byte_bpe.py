"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Distinct pieces of the texts lie in padded matrices, one for each range of lengths. In every
round each row merges its leftmost pair of lowest rank, found by hashed lookup of id pairs,
and closes up by one column; rows without a known pair are done and leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.llm.flat_text import binary_array, flat_slices, gather_spans
from driftwatch.llm.pieces import PieceCache

NO_PAIR = np.iinfo(np.int32).max
#: Closing up a row costs its length, so longer pieces merge through a heap instead.
MATRIX_WIDTH = 256
MATRIX_CELLS = 1 << 19
ID_BYTES = 4


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file: base64 of a token's bytes and its rank on each line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


class PairTable:
    """Open-addressing hash table from pairs of ids to the id they merge to."""

    def __init__(self, lefts: np.ndarray, rights: np.ndarray, merged: np.ndarray):
        bits = max(10, int(len(merged) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NO_PAIR, np.int32)
        keys = self._key(lefts, rights)
        slots, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == -1]
            self.keys[slots[free]] = keys[free]
            self.values[slots[free]] = merged[free]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) & self.mask
        # Keys that claimed one slot at once overwrote each other; the last one has it.
        self.values[slots] = merged

    @staticmethod
    def _key(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        return (lefts.astype(np.int64) << 32) | (rights.astype(np.int64) & 0xFFFFFFFF)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or ``NO_PAIR``. Padding is -1 and has no pair."""
        keys = self._key(lefts, rights)
        slots = self._slot(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        found[rights < 0] = NO_PAIR
        return found


class ByteBpe:
    """The merges and token bytes of one vocabulary, and the pieces encoded so far."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_lengths = np.array([len(token) for token in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.cache = PieceCache(self.encode_spans)

    @cached_property
    def table(self) -> PairTable:
        """Every way to put a token together from two others."""
        ranks = self.ranks
        pairs = (
            number
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
            for number in (ranks[token[:cut]], ranks[token[cut:]], rank)
        )
        return PairTable(*np.fromiter(pairs, np.int32).reshape(-1, 3).T)

    @cached_property
    def pair_ids(self) -> dict[tuple[int, int], int]:
        """The same as a dictionary, for pieces that merge one pair at a time."""
        keys = self.table.keys[self.table.keys != -1]
        lefts, rights = keys >> 32, keys & 0xFFFFFFFF
        return dict(zip(zip(lefts.tolist(), rights.tolist()), self.table.find(lefts, rights).tolist()))

    def encode_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each byte span, merged as one piece: flat ids and their number per span."""
        lengths = ends - starts
        counts = np.zeros(len(starts), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        width = 1
        while width <= MATRIX_WIDTH:
            rows = np.flatnonzero((lengths <= width) & (lengths > width // 2))
            step = max(1, MATRIX_CELLS // width)
            for first in range(0, len(rows), step):
                chosen = rows[first : first + step]
                columns = np.arange(width)
                inside = columns < lengths[chosen][:, None]
                cells = np.where(inside, starts[chosen][:, None] + columns, 0)
                done += self._merge_rows(chosen, np.where(inside, self.byte_ids[data[cells]], np.int32(-1)))
            width *= 2
        for row in np.flatnonzero(lengths > MATRIX_WIDTH):
            ids = self._merge_long(self.byte_ids[data[starts[row] : ends[row]]].tolist())
            done.append((np.array([row]), np.array([ids], np.int32)))
        for rows, matrix in done:
            counts[rows] = (matrix >= 0).sum(1)
        before = np.cumsum(counts) - counts
        ids = np.zeros(int(counts.sum()), np.int32)
        for rows, matrix in done:
            used = matrix >= 0
            ids[(before[rows][:, None] + np.arange(matrix.shape[1]))[used]] = matrix[used]
        return ids, counts

    def _merge_rows(self, rows: np.ndarray, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge until no row has a known pair; returns finished rows with their padded ids."""
        done = []
        pairs = self.table.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows) and pairs.shape[1]:
            at = pairs.argmin(1)
            lowest = pairs[np.arange(len(rows)), at]
            active = lowest != NO_PAIR
            if not active.all():
                done.append((rows[~active], ids[~active]))
                rows, ids, pairs, at, lowest = rows[active], ids[active], pairs[active], at[active], lowest[active]
                if not len(rows):
                    return done
            each = np.arange(len(rows))
            ids[each, at] = lowest
            ids = _without(ids, at + 1)
            pairs = _without(pairs, at)
            before = np.flatnonzero(at > 0)
            pairs[before, at[before] - 1] = self.table.find(ids[before, at[before] - 1], ids[before, at[before]])
            after = np.flatnonzero(at < pairs.shape[1])
            pairs[after, at[after]] = self.table.find(ids[after, at[after]], ids[after, at[after] + 1])
        done.append((rows, ids))
        return done

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long piece: a heap of pairs over a linked list."""
        following = [*range(1, len(ids)), -1]
        previous = list(range(-1, len(ids) - 1))
        find = self.pair_ids.get
        heap = [(rank, i) for i in range(len(ids) - 1) if (rank := find((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = following[i]
            if ids[i] < 0 or j < 0 or find((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j] = rank, -1
            following[i] = k = following[j]
            if k >= 0:
                previous[k] = i
                if (after := find((rank, ids[k]))) is not None:
                    heapq.heappush(heap, (after, i))
            if (p := previous[i]) >= 0 and (ahead := find((ids[p], rank))) is not None:
                heapq.heappush(heap, (ahead, p))
        return [token for token in ids if token >= 0]

    def decode_ids(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts and the offsets of each text in them."""
        lengths = self.token_lengths[ids]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.token_bytes[gather_spans(self.token_starts[ids], lengths)], total[offsets]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> ByteBpe:
    """One vocabulary for all tasks of a worker process."""
    return ByteBpe(rank_file)


def encode(text: Column | str, rank_file: bytes) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Whole texts are encoded, of any length. Null and the empty text give no ids (an empty
    binary). Special tokens are never produced.
    """

    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = vocabulary(rank_file)
        for texts in batches:
            for data, offsets in flat_slices(texts):
                ids, bounds = bpe.cache.encode_texts(data, offsets)
                yield binary_array(ids.astype("<u4"), bounds)

    return encode_texts(text)


def decode(token_ids: Column | str, rank_file: bytes) -> Column:
    """Bytes of packed token ids as :func:`encode` gives them; null counts as no ids.

    An id outside the vocabulary is an error, as there are no bytes for it.
    """

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = vocabulary(rank_file)
        for packed in batches:
            for data, offsets in flat_slices(packed):
                yield binary_array(*bpe.decode_ids(np.frombuffer(data.tobytes(), "<u4"), offsets // ID_BYTES))

    return decode_ids(token_ids)


def encode_and_decode(text: Column | str, rank_file: bytes) -> Column:
    """A struct of ``token_ids`` and the bytes they decode to (``decoded``), made in one worker."""

    @F.arrow_udf("token_ids binary, decoded binary")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = vocabulary(rank_file)
        for texts in batches:
            for data, offsets in flat_slices(texts):
                ids, bounds = bpe.cache.encode_texts(data, offsets)
                columns = [binary_array(ids.astype("<u4"), bounds), binary_array(*bpe.decode_ids(ids, bounds))]
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    return there_and_back(text)


def token_count(token_ids: Column | str) -> Column:
    """Number of packed token ids."""
    return (F.octet_length(token_ids) / ID_BYTES).cast("long")


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``matrix`` without one cell in each row."""
    keep = np.ones(matrix.shape, bool)
    keep[np.arange(len(matrix)), column] = False
    return matrix[keep].reshape(len(matrix), -1)
