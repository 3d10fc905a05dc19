"""Pack documents into sequences of a fixed length by harmonic packing.

Lengths fall into classes by how many of them fit into a sequence: class k holds those up to a
k-th of the capacity, and each of its sequences takes exactly k pieces. A length that would leave
a class's sequences too empty is cut: its first part is as long as the next class allows. So
sequences fill up in the order in which documents come, and each task packs its own documents
without knowing any others.

What a task's last, incomplete sequences hold is cut into pieces whose lengths are powers of two,
classes of the same kind. A sequence that is not full is then itself a power of two long, which
needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from driftwatch.llm.flat_text import flat_slices
from driftwatch.llm.token_store import piece_encoder

CAPACITY = 2048
#: Tokens of padding that a full class may leave in a sequence.
SLACK = 64
ID_BYTES = 4
#: A task numbers its sequences from its own multiple of this.
TASK_SEQUENCES = 1 << 40

PACKED = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class Piece(NamedTuple):
    """Ids from ``start`` on of a document with ``total`` ids, packed as 32-bit integers."""

    doc_id: object
    start: int
    total: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, lengths: list[int]) -> Iterator[Piece]:
        at = 0
        for length in lengths:
            yield self._replace(start=self.start + at, ids=self.ids[at * ID_BYTES : (at + length) * ID_BYTES])
            at += length


def harmonic_lengths(length: int, capacity: int = CAPACITY, slack: int = SLACK) -> list[int]:
    """Cut a length into ones of which whole numbers fill a sequence up to ``slack``."""
    lengths = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        fitting = capacity // rest
        part = rest if capacity - fitting * rest <= slack else capacity // (fitting + 1)
        lengths.append(part)
        rest -= part
    return lengths


def halved_lengths(length: int) -> list[int]:
    """The powers of two that add up to a length, largest first."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]


class HarmonicPacker:
    """The incomplete sequence of every class. ``capacity`` is a power of two."""

    def __init__(self, capacity: int = CAPACITY, slack: int = SLACK):
        self.capacity, self.slack = capacity, slack
        self.open: dict[int, list[Piece]] = {}

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Take a document in; yields the sequences that it completes."""
        for piece in document.cut(harmonic_lengths(document.length, self.capacity, self.slack)):
            fitting = self.capacity // piece.length
            held = self.open.setdefault(fitting, [])
            held.append(piece)
            if len(held) == fitting:
                yield self.open.pop(fitting)

    def finish(self) -> Iterator[list[Piece]]:
        """Sequences of all that is left: full ones, and ones that are a power of two long."""
        halved: dict[int, list[Piece]] = {}
        for held in self.open.values():
            for piece in held:
                for part in piece.cut(halved_lengths(piece.length)):
                    halved.setdefault(part.length, []).append(part)
        self.open = {}
        for length, parts in halved.items():
            full = self.capacity // length
            at = 0
            for taken in [full] * (len(parts) // full) + halved_lengths(len(parts) % full):
                yield parts[at : at + taken]
                at += taken


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, slack: int = SLACK,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    Every whole text is encoded and ``end_id`` added. ``start`` and ``length`` tell which of the
    document's ``doc_tokens`` ids the piece holds (``token_ids``, packed as little-endian unsigned
    32-bit integers); ``sequence_id`` and ``offset`` tell where it lies. A sequence has at most
    ``capacity`` ids without gaps. Those whose length is no power of two are meant to be padded to
    ``capacity``; at most ``slack`` ids are missing there.

    Null texts count as empty and give the end id alone. Rows that repeat an id are packed each.
    Which documents share a sequence depends on how ``docs`` is partitioned. An empty table gives
    no rows. Columns other than the id are left out.
    """
    id_type = docs.schema[id_col].dataType
    names = [id_col, *(field.split()[0] for field in PACKED.split(", "))]
    kinds = [to_arrow_type(id_type), *[pa.int64()] * 5, pa.binary()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, _ = piece_encoder(tokenizer)
        packer = HarmonicPacker(capacity, slack)
        sequence = TaskContext.get().partitionId() * TASK_SEQUENCES

        def placed(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for pieces in sequences:
                offset = 0
                for piece in pieces:
                    rows.append((piece.doc_id, piece.start, piece.length, piece.total, sequence, offset, piece.ids))
                    offset += piece.length
                sequence += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        def documents(keys: list, ids: np.ndarray, bounds: list[int]) -> Iterator[list[Piece]]:
            for key, first, last in zip(keys, bounds, bounds[1:]):
                yield from packer.add(Piece(key, 0, last - first, ids[first:last].tobytes()))

        for batch in batches:
            keys, done = batch.column(0).to_pylist(), 0
            for data, offsets in flat_slices(batch.column(1)):
                ids, bounds = cache.encode_texts(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                yield from placed(documents(keys[done : done + len(bounds) - 1], ids, bounds.tolist()))
                done += len(bounds) - 1
        yield from placed(packer.finish())

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(pack, f"`{id_col}` {id_type.simpleString()}, {PACKED}")
