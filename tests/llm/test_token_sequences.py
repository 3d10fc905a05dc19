"""Aligned tokenizers, packed sequences and periodic runs against plain computations.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftwatch.llm import alignment, byte_bpe, packing, periodic, token_store

ODD_TEXTS = [
    None, "", " ", "a", " a", "a ", "  two  blanks ", "line\n next\n\n\tline", "é🙂中文 ²½ ñandú", "x▁y", "<s> hi </s>", "<|endoftext|>",
    "\x00 \x1c b", "'tis don't ''s", "same text", "same text", "　 wide  blank", "!" * 600, "ab" * 700,
]


@pytest.fixture(scope="module")
def texts():
    parts = ["the", "ing", "Un", " ", "  ", "\n", ".", "1", "é", "中", "🙂", "'s", "▁", "ción", " a", "schreib"]
    chosen = random.Random(8)
    weights = [4, 4, 2, 12, 1, 1, 2, 1, 1, 1, 1, 1, 0.05, 2, 3, 2]
    return ODD_TEXTS + ["".join(chosen.choices(parts, weights, k=chosen.randint(0, 40))) for _ in range(300)]


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    loaded.encode_special_tokens = True
    return loaded


def docs_of(spark, texts):
    return spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)


def plain_alignment(text, tokenizer, ranks, model):
    """Groups and links of one text, token by token."""
    if not text:
        return [], []
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    sides = [(i, ranks.token_lengths[i]) for i in a], [
        (i, 1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode())) for i in b]
    joined = b"".join(
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b)
    if joined != (" " + text).encode():
        return [], []
    spans = [[(i, end - size, end) for (i, size), end in zip(side, np.cumsum([size for _, size in side]))] for side in sides]
    links = [(i, j) for i, start, end in spans[0] for j, first, last in spans[1] if start < last and first < end]
    cuts = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    groups = [[[i for i, start, end in side if low < end <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
    return groups, links


@pytest.mark.parametrize("common_pairs", [alignment.COMMON_PAIRS, 20, 0])
def test_alignment_equals_token_by_token_comparison(spark, texts, tokenizer, common_pairs):
    ranks, model_file = byte_bpe.read_ranks(), alignment.read_model()
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    expected = [plain_alignment(text, tokenizer, byte_bpe.vocabulary(ranks), model) for text in texts]
    documents = Counter(pair for _, links in expected for pair in set(links))
    best = {}
    for (a, _), count in documents.items():
        best[a] = max(count, best.get(a, 0))
    rows = alignment.align_documents(docs_of(spark, texts), ranks, model_file, common_pairs=common_pairs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        groups, links = expected[row.doc_id]
        assert row.groups == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(group[side]) for group in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.count_sum == sum(documents[pair] for pair in links)
        assert row.n_best == sum(documents[pair] == best[pair[0]] for pair in links)


def test_alignment_of_an_empty_table(spark):
    empty = docs_of(spark, ["x"]).where("false")
    assert alignment.align_documents(empty, byte_bpe.read_ranks(), alignment.read_model()).count() == 0


@pytest.mark.parametrize("capacity", [packing.CAPACITY, 64])
def test_packed_pieces_give_back_every_document(spark, texts, tokenizer, capacity):
    docs = docs_of(spark, [*texts, " long text" * 3000]).unionByName(docs_of(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    rows = packing.pack_documents(docs, token_store.read_tokenizer(), capacity=capacity).collect()
    found = {}
    for row in sorted(rows, key=lambda row: row.start):
        assert row.length == len(row.token_ids) // 4 and row.start == len(found.setdefault(row.doc_id, b"")) // 4
        found[row.doc_id] += bytes(row.token_ids)
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[doc_id], "<u4").tolist() == ids
        assert {row.doc_tokens for row in rows if row.doc_id == doc_id} == {len(ids)}
    sequences = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    padded = [length for length in sequences.values() if length & (length - 1)]
    assert max(sequences.values()) == capacity
    assert all(capacity - packing.SLACK <= length for length in padded)


def test_classes_take_a_fixed_number_of_pieces():
    for length in range(1, 5000):
        parts = packing.harmonic_lengths(length)
        assert sum(parts) == length
        assert all(packing.CAPACITY - packing.CAPACITY // part * part <= packing.SLACK for part in parts)
        assert sum(packing.halved_lengths(length)) == length


def plain_runs(words):
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_all_periods(spark):
    chosen = random.Random(4)
    texts = [None, "", "a " * 23, "a " * 24, "\n a\tb " * 500, "a " * 5000 + "b", ("x " * 30 + "y ") * 5, "a b " * 30]
    for _ in range(600):
        words = [str(chosen.randrange(chosen.choice([1, 2, 6]))) for _ in range(chosen.randint(0, 150))]
        for _ in range(chosen.randint(0, 3)):
            start, period, times = chosen.randint(0, len(words)), chosen.randint(1, 15), chosen.randint(2, 9)
            words[start : start + period * times] = words[start : start + period] * times
        texts.append("  ".join(words))
    for row in periodic.find_runs(docs_of(spark, texts)).collect():
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in repeated)
    assert periodic.find_runs(docs_of(spark, ["x"]).where("false")).count() == 0


def test_digests_of_packed_and_aligned_documents(spark, tokenizer):
    """The jobs over the documents table carry digests of what the operators give."""
    from driftwatch.llm import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in jobs.pack_sequences(spark, root).collect():
        ids = np.array([*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert row.doc_tokens == len(ids) and row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    ranks, model = byte_bpe.vocabulary(byte_bpe.read_ranks()), sentencepiece.SentencePieceProcessor(model_proto=alignment.read_model())
    rows = jobs.align_token_ids(spark, root).collect()
    assert len(rows) == len(texts)
    for row in sorted(rows, key=lambda row: row.n_links)[:100]:
        groups, _ = plain_alignment(texts[row.doc_id], tokenizer, ranks, model)
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
