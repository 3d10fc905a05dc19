"""Align the token ids that two tokenizers give for the same text.

Side A is a byte-level BPE vocabulary, side B a sentencepiece model. Both sides' tokens cover
the same bytes (a blank and the text, as B puts a blank in front), so the byte offsets at which
tokens of both end are the places where the sequences can be cut alike. Each side has a
dictionary from end to token index, kept as a table over byte offsets. The keys that both have,
in order, slice both id lists into groups, and within each group every A token is linked to the
B tokens whose bytes it shares.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm import byte_bpe
from driftwatch.llm.flat_text import binary_array, flat_slices, gather_spans
from driftwatch.llm.pieces import PieceCache
from driftwatch.session import materialize

BLANK = 0x20
#: Most id pairs whose counts every worker holds: 17 MB. Rarer ones are looked up by a join.
COMMON_PAIRS = 1_000_000

RESULTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
ALIGNED = ", ".join(f"{name} long" for name in RESULTS[:-1]) + ", groups string, rare array<struct<a: int, b: int, links: int>>"


def read_model(path: str | None = None) -> bytes:
    """The content of a sentencepiece model file."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


def blank_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts and runs of blanks start: no piece of the model goes on behind a blank that
    follows another character, so what lies between can be encoded by itself."""
    blank = data == BLANK
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    starts[offsets[offsets < len(data)]] = True
    return np.flatnonzero(starts)


class Tokens(NamedTuple):
    """Ids of all texts of a slice, the offsets of each text in them and the bytes they end at."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class Aligner:
    """Both tokenizers with the pieces they have encoded so far."""

    def __init__(self, rank_file: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.bpe = byte_bpe.vocabulary(rank_file)
        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        pieces = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(self.model.id_to_piece(list(range(size))))
        ]
        self.piece_lengths = np.array([len(piece) for piece in pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.cache = PieceCache(self._encode_spans, blank_starts)
        numbers = [b"%d" % i for i in range(max(size, len(self.bpe.token_lengths)))]
        self.digits = np.frombuffer(b"".join(number + b"," for number in numbers), np.uint8)
        self.digit_lengths = np.array([len(number) + 1 for number in numbers], np.int64)

    def _encode_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = data.tobytes()
        # The letter in front keeps a span's own blanks; it is always one token.
        spans = ["a" + text[start:end].decode() for start, end in zip(starts.tolist(), ends.tolist())]
        ids = [encoded[1:] for encoded in self.model.encode(spans, num_threads=1)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for span in ids for i in span), np.int32, int(counts.sum())), counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Tokens, Tokens]:
        """Both sides' tokens of texts that each start with a blank. A text that B's tokens don't
        give back has none on either side."""
        b_ids, b_bounds = self.cache.encode_texts(data, offsets)
        ends = np.concatenate([[0], np.cumsum(self.piece_lengths[b_ids])])
        same = ends[b_bounds[1:]] - ends[b_bounds[:-1]] == np.diff(offsets)
        b_ids, b_bounds = _texts_where(same, b_ids, b_bounds)
        data, offsets = _texts_where(same, data, offsets)
        wrong = self.piece_bytes[gather_spans(self.piece_starts[b_ids], self.piece_lengths[b_ids])] != data
        if wrong.any():
            wrong = np.concatenate([[0], np.cumsum(wrong)])
            same = wrong[offsets[1:]] == wrong[offsets[:-1]]
            b_ids, b_bounds = _texts_where(same, b_ids, b_bounds)
            data, offsets = _texts_where(same, data, offsets)
        a_ids, a_bounds = self.bpe.cache.encode_texts(data, offsets)
        return (
            Tokens(a_ids, a_bounds, np.cumsum(self.bpe.token_lengths[a_ids])),
            Tokens(b_ids, b_bounds, np.cumsum(self.piece_lengths[b_ids])),
        )

    def describe(self, a: Tokens, b: Tokens, a_cuts: np.ndarray, b_cuts: np.ndarray, cut_bounds: np.ndarray) -> pa.Array:
        """The groups of every text as ``a1,a2|b1;a3|b2,b3``; cuts count the tokens up to each group's end."""
        ids = np.concatenate([a.ids, b.ids])
        # A group's tokens of A come first, then those of B: each moves by the other side's tokens before it.
        a_group, b_group = np.searchsorted(a_cuts, np.arange(len(a.ids)), "right"), np.searchsorted(b_cuts, np.arange(len(b.ids)), "right")
        places = np.concatenate([np.arange(len(a.ids)) + np.append(0, b_cuts)[a_group], np.arange(len(b.ids)) + a_cuts[b_group]])
        ordered = np.empty(len(ids), np.int64)
        ordered[places] = ids
        lengths = self.digit_lengths[ordered]
        text = self.digits[gather_spans((np.cumsum(self.digit_lengths) - self.digit_lengths)[ordered], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        text[ends[a_cuts + np.append(0, b_cuts)[:-1]] - 1] = ord("|")
        text[ends[a_cuts + b_cuts] - 1] = ord(";")
        # The separator behind a text's last group goes.
        bounds = ends[np.append(0, a_cuts + b_cuts)[cut_bounds]]
        keep = np.ones(len(text), bool)
        keep[bounds[1:][np.diff(bounds) > 0] - 1] = False
        return binary_array(text[keep], bounds - np.append(0, np.cumsum(np.diff(bounds) > 0))).cast(pa.string())


def _texts_where(kept: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, those not ``kept`` empty."""
    if kept.all():
        return values, offsets
    lengths = np.diff(offsets)
    return values[np.repeat(kept, lengths)], np.concatenate([[0], np.cumsum(lengths * kept)])


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before every byte offset at which tokens of both sides end."""
    size = int(a_ends[-1]) + 1 if len(a_ends) else 0
    a_index, b_index = np.zeros(size, np.int64), np.zeros(size, np.int64)
    a_index[a_ends] = np.arange(1, len(a_ends) + 1)
    b_index[b_ends] = np.arange(1, len(b_ends) + 1)
    common = np.flatnonzero((a_index > 0) & (b_index > 0))
    return a_index[common], b_index[common]


def linked_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that share bytes: between one end of either side and the next there
    is exactly one token of each."""
    is_end = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 0, bool)
    is_end[a_ends] = is_end[b_ends] = True
    ends = np.flatnonzero(is_end)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


@lru_cache(maxsize=1)
def _aligner(rank_file: bytes, model: bytes) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(rank_file, model)


def _blank_first(text_col: str) -> Column:
    text = F.col(text_col).cast("string")
    return F.when(F.is_valid_utf8(text) & (F.octet_length(text) > 0), F.concat(F.lit(" "), text))


def _distinct_links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct id pairs (A's id times 2^32 plus B's); then for each text and pair in it, in order
    of texts, the text, the pair's place and its links."""
    a_tokens, b_tokens = linked_tokens(a.ends, b.ends)
    pairs, place = np.unique((a.ids[a_tokens].astype(np.int64) << 32) | b.ids[b_tokens], return_inverse=True)
    owner = np.searchsorted(a.bounds, a_tokens, "right") - 1
    found, links = np.unique(owner * max(len(pairs), 1) + place, return_counts=True)
    return pairs, found // max(len(pairs), 1), found % max(len(pairs), 1), links


def _both_ids(pairs: np.ndarray) -> list[pa.Array]:
    return [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32))]


def pair_documents(docs: DataFrame, rank_file: bytes, model: bytes, text_col: str = "text") -> DataFrame:
    """``a``, ``b`` and ``documents``: in how many rows tokens of these two ids are linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(rank_file, model)
        for batch in batches:
            for data, offsets in flat_slices(batch.column(0)):
                pairs, _, place, _ = _distinct_links(*aligner.encode(data, offsets))
                documents = pa.array(np.bincount(place, minlength=len(pairs)))
                yield pa.RecordBatch.from_arrays([*_both_ids(pairs), documents], ["a", "b", "documents"])

    partial = docs.select(_blank_first(text_col)).mapInArrow(count, "a int, b int, documents long")
    return partial.groupBy("a", "b").agg(F.sum("documents").alias("documents"))


def align_documents(
    docs: DataFrame, rank_file: bytes, model: bytes, text_col: str = "text", common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """``docs`` with the alignment of every whole text.

    * ``n_a``, ``n_b``: tokens of each side; ``n_groups``: slices between common ends;
    * ``groups``: the slices in order, as ``a1,a2|b1;a3|b2,b3``;
    * ``n_links``: pairs of tokens that share bytes;
    * ``count_sum``: over all links, in how many rows of ``docs`` their two ids are linked;
    * ``n_best``: links whose count is the highest that their A id has with any B id.

    Null and empty texts, and texts that B's tokens don't give back (they hold U+2581, or are no
    valid UTF-8), have no tokens: zeros and no groups. Repeated rows count each. Columns of
    ``docs`` with the names above are replaced.
    """
    pairs = materialize(pair_documents(docs, rank_file, model, text_col))
    # One row for each id of A, so never more than its vocabulary.
    best = pairs.groupBy("a").agg(F.max("documents").alias("best"))
    pairs = pairs.join(F.broadcast(best), "a").select("a", "b", "documents", (F.col("documents") == F.col("best")).alias("is_best"))
    least = _least_common(pairs, common_pairs)
    table = docs.sparkSession.sparkContext.broadcast(_lookup_table(pairs.where(F.col("documents") >= least).toArrow()))

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(rank_file, model)
        keys, documents, is_best = table.value
        for batch in batches:
            for data, offsets in flat_slices(batch):
                a, b = aligner.encode(data, offsets)
                a_cuts, b_cuts = common_ends(a.ends, b.ends)
                cut_bounds = np.searchsorted(a_cuts, a.bounds, "right")
                pairs, text, place, links = _distinct_links(a, b)
                at = np.searchsorted(keys, pairs)
                known = keys[at] == pairs
                of_text = np.searchsorted(text, np.arange(len(offsets)))
                sums = [
                    np.diff(np.append(0, np.cumsum(links * weight[place]))[of_text])
                    for weight in (np.ones(len(pairs), np.int64), is_best[at] & known, documents[at] * known)
                ]
                unknown = ~known[place]
                items = pa.StructArray.from_arrays([*_both_ids(pairs[place[unknown]]), pa.array(links[unknown].astype(np.int32))], ["a", "b", "links"])
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(unknown))[of_text].astype(np.int32)), items)
                numbers = [np.diff(a.bounds), np.diff(b.bounds), np.diff(cut_bounds), *sums]
                groups = aligner.describe(a, b, a_cuts, b_cuts, cut_bounds)
                yield pa.StructArray.from_arrays([*map(pa.array, numbers), groups, rare], [*RESULTS, "rare"])

    kept = [name for name in docs.columns if name not in RESULTS]
    aligned = docs.select(*kept, align(_blank_first(text_col)).alias("_aligned")).select(*kept, "_aligned.*")
    if least <= 1:
        return aligned.drop("rare")
    return _add_rare(aligned, pairs.where(F.col("documents") < least)).select(*kept, *RESULTS)


def _lookup_table(pairs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted id pairs, their counts and whether they are their A id's best. The last entry stands
    behind all pairs, so that a search always ends at an entry."""
    keys = (pairs["a"].to_numpy().astype(np.int64) << 32) | pairs["b"].to_numpy()
    order = np.argsort(keys)
    return (
        np.append(keys[order], np.iinfo(np.int64).max),
        np.append(pairs["documents"].to_numpy()[order], 0),
        np.append(pairs["is_best"].to_numpy()[order], False),
    )


def _least_common(pairs: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs are linked in that many rows."""
    sizes = pairs.groupBy(F.floor(F.log2("documents")).alias("size")).agg(F.count("*").alias("pairs")).collect()
    held, least = 0, 1 << 62
    for size, count in sorted(((row["size"], row["pairs"]) for row in sizes), reverse=True):
        if held + count > most:
            return least
        held, least = held + count, 1 << size
    return 1


def _add_rare(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Complete the sums by pairs that are in few rows each, so that no join key is hot. Equal
    groups have equal sums, so they are looked up once."""
    key = F.sha2("groups", 256)
    texts = aligned.where(F.size("rare") > 0).groupBy(key.alias("_key")).agg(F.first("rare").alias("rare"))
    links = texts.select("_key", F.inline("rare")).join(pairs, ["a", "b"])
    more = links.groupBy("_key").agg(
        F.sum(F.col("links") * F.col("documents")).alias("_sum"),
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("_best"),
    )
    joined = aligned.withColumn("_key", key).join(more, "_key", "left")
    return joined.withColumns({
        "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0)),
        "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)),
    })
