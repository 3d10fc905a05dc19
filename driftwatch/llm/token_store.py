"""Token store: all documents' ids as one concatenated array, with Elias-Fano document bounds.

The array is cut into blocks of whole documents. Each block is a row of a Parquet table, so
Spark's writer commits it and any file system Spark knows can hold it:

* ``part``, ``block``: place of the block; documents ascend by id over parts and blocks;
* ``ids_before``: ids of the same part before this block;
* ``ids``: the ids, as 16-bit integers where the vocabulary allows it, else 32-bit;
* ``ends``: for each document, where it ends in ``ids`` (Elias-Fano);
* ``first_doc_id``, ``doc_ids``: the documents' ids, as distances from the first (Elias-Fano);
* ``null_doc_ids``: how many documents without an id come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.elias_fano import EliasFano
from driftwatch.llm.flat_text import binary_array, flat_slices
from driftwatch.llm.pieces import PieceCache

BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = (
    "part int, block int, n_docs long, n_ids long, ids_before long, id_bytes int, ids binary, ends binary, "
    "first_doc_id long, doc_ids binary, null_doc_ids long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a byte-level BPE tokenizer, as the tokenizers library stores it."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def piece_encoder(definition: str) -> tuple[PieceCache, int]:
    """The library's encoding of distinct pieces, kept for all tasks of a worker, and bytes an id takes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = data.tobytes()
        pieces = [text[start:end].decode("utf-8", "replace") for start, end in zip(starts.tolist(), ends.tolist())]
        ids = [encoding.ids for encoding in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for piece in ids for i in piece), np.int32, int(counts.sum())), counts

    return PieceCache(encode), 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def _block(doc_ids: list[int | None], ids: list[np.ndarray], lengths: np.ndarray, id_bytes: int) -> dict:
    known = np.array([doc_id for doc_id in doc_ids if doc_id is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    return {
        "n_docs": len(doc_ids),
        "n_ids": int(lengths.sum()),
        "id_bytes": id_bytes,
        "ids": np.concatenate(ids).astype(f"<u{id_bytes}").tobytes(),
        "ends": EliasFano.of(np.cumsum(lengths)).to_bytes(),
        "first_doc_id": first,
        "doc_ids": EliasFano.of(known.view(np.uint64) - np.uint64(first % (1 << 64))).to_bytes(),
        "null_doc_ids": len(doc_ids) - len(known),
    }


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to it and write the store to a new folder.

    Null texts count as empty and give the end id alone. Documents without an id come first;
    documents that share an id follow one another in any order. An empty table gives an
    empty store. ``id_col`` holds integers of up to 64 bits.
    """
    schema = pa.schema(
        [(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, BLOCK_SCHEMA.split(", "))]
    )

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, id_bytes = piece_encoder(tokenizer)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            nonlocal block, before
            row = {"part": part, "block": block, "ids_before": before} | _block(doc_ids, ids, np.concatenate(lengths), id_bytes)
            block, before = block + 1, before + row["n_ids"]
            for held in (doc_ids, ids, lengths):
                held.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            keys, done = batch.column(0).to_pylist(), 0
            for data, offsets in flat_slices(batch.column(1)):
                values, bounds = cache.encode_texts(data, offsets)
                ids.append(np.insert(values, bounds[1:], end_id))
                lengths.append(np.diff(bounds) + 1)
                doc_ids += keys[done : done + len(bounds) - 1]
                done += len(bounds) - 1
                if sum(map(len, ids)) >= BLOCK_IDS:
                    yield flush()
        if doc_ids:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write_blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``token_ids`` (packed as little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_start"))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                bounds = np.concatenate([[0], EliasFano.from_bytes(row["ends"]).values().astype(np.int64)])
                distances = EliasFano.from_bytes(row["doc_ids"]).values()
                keys = (distances + np.uint64(row["first_doc_id"] % (1 << 64))).view(np.int64)
                doc_ids = pa.concat_arrays([pa.nulls(row["null_doc_ids"], pa.int64()), pa.array(keys)])
                starts = row["part_start"] + row["ids_before"] + bounds[:-1]
                columns = [doc_ids, pa.array(starts), pa.array(np.diff(bounds)), binary_array(ids, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    # One row for each task that wrote the store, so always small enough to broadcast.
    placed = blocks.join(F.broadcast(starts), "part")
    columns = ["ids", "ends", "first_doc_id", "doc_ids", "null_doc_ids", "id_bytes", "ids_before", "part_start"]
    return placed.select(*columns).mapInArrow(read_blocks, DOCUMENT_SCHEMA)
