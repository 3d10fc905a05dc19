"""Prepare a document corpus for training, one written stage after the other.

``run(spark, root)`` reads ``root``'s documents table. Every stage's result is written as
Parquet to shared storage and read again as the next stage's documents, so a lost executor
costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm import byte_bpe, exact_dedup, language_id, mixing, near_dup
from driftwatch.llm.ship import ship_package
from driftwatch.session import materialize, new_run_dir
from driftwatch.sources.batches import small_batches

#: Texts whose n-grams are further out of place than this in every language are in none of them.
LEAST_LANGUAGE_SCORE = 0.25
#: Columns that stages work with. All others pass through under other names, so they can't clash.
USED = ("doc_id", "text", "lang", "source")


def _plain_names(docs: DataFrame) -> DataFrame:
    return docs.toDF(*(name if name in USED else f"other_{i}" for i, name in enumerate(docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts in none of the corpus's languages, empty ones included; name missing languages."""
    small_batches(spark)
    profiles = language_id.learn_profiles(docs)
    rows = _plain_names(docs)
    found = rows.withColumn("found_language", language_id.identify("text", profiles))
    known = found.where((F.col("found_language.lang") != language_id.UNKNOWN) & (F.col("found_language.score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "found_language.lang")).select(rows.columns).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    small_batches(spark)
    rows = _plain_names(docs)
    return exact_dedup.exact_duplicates(rows).where("kept").select(rows.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word passages."""
    small_batches(spark)
    dropped = materialize(near_dup.near_duplicates(docs).where(~F.col("kept")).select(F.col("id").alias("doc_id")))
    return docs.join(near_dup.small(dropped), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    rows = _plain_names(docs)
    plan = mixing.mix_plan(materialize(mixing.document_sizes(rows)))
    taken = mixing.copies(rows, plan).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return taken.select(rows.columns).toDF(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    small_batches(spark)
    coded = byte_bpe.encode_and_decode("text", byte_bpe.read_ranks())
    docs = docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")
    return docs.select("doc_id", byte_bpe.token_count("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root``."""
    ship_package(spark)
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
