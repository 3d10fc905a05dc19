"""The whole pipeline over a small documents table that the test builds."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["found_language", "copy", "copies", "source_size", "target", "kept", "keep_id", "group_size", "text_sha256"]


def test_stages_keep_clean_documents_and_other_columns(spark, scratch_dir):
    chosen = random.Random(2)
    words = "the river runs past old mills and quiet gardens where people walk on summer evenings while boats drift slowly toward distant harbour lights".split()
    clean = {i: " ".join(chosen.choices(words, k=80)) for i in range(60)}
    copies = {100 + i: clean[i].replace(" ", "  ") for i in range(5)} | {200 + i: clean[i] + " end" for i in range(5)}
    odd = {300: None, 301: "", 302: "12 34 ?!"}
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}") for i, text in (clean | copies | odd).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHING])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", *CLASHING]
        kept = docs.collect()
        assert all(row[column] == f"{column} {row.doc_id}" for row in kept for column in CLASHING)
        ids = sorted({row.doc_id for row in kept})
        expected = {"language": [*clean, *copies], "exact copies": [*clean, *range(200, 205)]}.get(name, list(clean))
        assert ids == sorted(expected) if name != "mix" else set(ids) <= set(expected)
    tokens = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {row.doc_id: row.text for row in tokens}.items() <= clean.items()
    total = sum(len(text.split()) for text in clean.values())
    assert abs(sum(len(row.text.split()) for row in tokens) - 1.5 * total) <= 0.1 * total
