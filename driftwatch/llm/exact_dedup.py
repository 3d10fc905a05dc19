"""Exact duplicates: full texts meet in Patricia tries, dealt out by length and content hash.

Every task first inserts its own texts into a trie, so of many copies in one task only one
goes on. The distinct texts then meet their owner, the task that holds all texts of one
length and content hash, which inserts them again. Keys start with that hash and length, so
each subtree below the root is a share of the hashes. When a trie outgrows its memory, its
largest subtree is handed on and freed; the owner merges what was handed on in parts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

BLANKS = r"[ \t-\r]+"
TRIE_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
HASH_BYTES = 8
KEY_BYTES = HASH_BYTES + 8


class Node:
    """An edge's bytes, the edges below it and, if a text ends here, its smallest id and copies."""

    __slots__ = ("children", "copies", "label", "smallest")

    def __init__(self, label: bytes):
        self.label, self.children, self.smallest, self.copies = label, {}, None, 0


class PatriciaTrie:
    """Byte strings with the smallest identifier and the number of copies of each."""

    def __init__(self):
        self.root = Node(b"")
        self.held: dict[int, int] = {}

    def __bool__(self) -> bool:
        return bool(self.root.children)

    def insert(self, key: bytes, smallest, copies: int) -> None:
        node, at, size = self.root, 0, len(key)
        while at < size:
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.held[key[0]] = self.held.get(key[0], 0) + size - at + 100
                node = child
                break
            if not key.startswith(child.label, at):
                shared = len(os.path.commonprefix([child.label, key[at : at + len(child.label)]]))
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
            at += len(child.label)
            node = child
        if smallest is not None and (node.smallest is None or smallest < node.smallest):
            node.smallest = smallest
        node.copies += copies

    def bytes_held(self) -> int:
        return sum(self.held.values())

    def take_largest(self) -> Iterator[tuple[bytes, object, int]]:
        """Remove the largest subtree below the root; yields its texts."""
        return self.take(max(self.held, key=self.held.get))

    def take(self, first: int) -> Iterator[tuple[bytes, object, int]]:
        self.held.pop(first)
        open_ = [(b"", self.root.children.pop(first))]
        while open_:
            prefix, node = open_.pop()
            key = prefix + node.label
            if node.copies:
                yield key, node.smallest, node.copies
            open_ += [(key, child) for child in node.children.values()]

    def take_all(self) -> Iterator[tuple[bytes, object, int]]:
        for first in list(self.root.children):
            yield from self.take(first)


def normalised(text: Column) -> Column:
    """The text with each run of blanks, tabs and line ends as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), BLANKS, " ")


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= BATCH_BYTES or len(held) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256``, ``keep_id`` and ``group_size``."""
    id_type: DataType = docs.schema[id_col].dataType
    kind = id_type.simpleString()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            trie = PatriciaTrie()
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    value = text.as_py()
                    head = hashlib.blake2b(value, digest_size=HASH_BYTES).digest() + len(value).to_bytes(8, "big")
                    trie.insert(head + value, key, 1)
                    while trie.bytes_held() > trie_bytes:
                        yield from trie.take_largest()
            yield from trie.take_all()

        schema = pa.schema([("head", pa.binary()), ("value", pa.binary()), ("smallest", batch_type(id_type)), ("copies", pa.int64())])
        parts = ((key[:KEY_BYTES], key[KEY_BYTES:], smallest, copies) for key, smallest, copies in rows())
        yield from _batches(parts, schema, lambda row: len(row[1]))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            trie, current = PatriciaTrie(), None
            for batch in batches:
                for head, value, smallest, copies in zip(*(column.to_pylist() for column in batch.columns)):
                    if head != current:  # rows come in the order of their heads: what is held is complete
                        yield from trie.take_all()
                        current = head
                    trie.insert(head + value, smallest, copies)
            yield from trie.take_all()

        schema = pa.schema([("text_sha256", pa.string()), ("keep_id", batch_type(id_type)), ("group_size", pa.int64())])
        parts = ((hashlib.sha256(key[KEY_BYTES:]).hexdigest(), smallest, copies) for key, smallest, copies in rows())
        yield from _batches(parts, schema, lambda row: 100)

    texts = docs.select(F.col(id_col), normalised(F.col(text_col)).cast("binary"))
    partial = texts.mapInArrow(combine, f"head binary, value binary, smallest {kind}, copies long")
    dealt = partial.repartition("head").sortWithinPartitions("head")
    return dealt.mapInArrow(own, f"text_sha256 string, keep_id {kind}, group_size long")


def batch_type(kind: DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the row that stays of each group of equal texts.

    Texts are equal when they are identical after :func:`normalised`; null counts as empty.
    Adds ``text_sha256`` (of the normalised text), ``keep_id`` (the smallest id of the group),
    ``group_size`` and ``kept``; columns of these names are replaced. Rows that repeat the
    smallest id can't be told apart and all stay. Null ids lose against any other; where a
    group has no other, its rows stay.
    """
    result = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    marked = result.withColumn("text_sha256", F.sha2(normalised(F.col(text_col)), 256))
    # A hot text repeats on the left only, where adaptive execution splits a skewed join.
    joined = marked.join(distinct_texts(docs, id_col, text_col), "text_sha256")
    return joined.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
