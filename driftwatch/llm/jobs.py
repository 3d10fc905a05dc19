"""Corpus jobs over the tables below one folder: each takes ``(spark, root)`` and returns a DataFrame.

``documents`` has doc_id, text, lang and source; ``labels`` has doc_id and quality (1 good, 0
bad); ``embeddings`` has vec_id and embedding. Tokenizer files come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm import alignment, byte_bpe, exact_dedup, language_id, line_quality, metric_search, mixing, near_dup, packing, pii, token_store
from driftwatch.llm.ship import ship_package
from driftwatch.session import materialize, new_run_dir
from driftwatch.sources.batches import small_batches

#: From this probability on a document counts as good.
GOOD = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    small_batches(spark)
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """One of ``folds`` parts of a table, by the checksum of the id's text; fixed for good."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoded bytes."""
    coded = byte_bpe.encode_and_decode("text", byte_bpe.read_ranks())
    docs = table(spark, root, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")
    return docs.select(
        "doc_id",
        byte_bpe.token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: certain spans by kind, their digest, and all spans."""
    docs = table(spark, root, "documents")
    place = F.struct("start", F.array_position(F.array(*map(F.lit, pii.KINDS)), F.col("kind")).alias("rank"), F.col("end"), "kind", "certain")
    grouped = pii.personal_data(docs).groupBy("id").agg(F.sort_array(F.collect_list(place)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = docs.select("doc_id").join(grouped, F.col("doc_id") == F.col("id"), "left")
    spans = F.coalesce("spans", F.array())
    certain = F.filter("spans", lambda s: s["certain"])
    counts = [
        F.coalesce(F.size(F.filter("spans", _certain_of(kind))), F.lit(0)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS
    ]
    found = found.withColumn("spans", F.when(F.size(spans) > 0, F.col("spans")))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.coalesce(listed(certain), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("spans")), F.lit("")).alias("spans"),
    )


def _certain_of(kind: str):
    return lambda span: span["certain"] & (span["kind"] == kind)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    held_out = fold("doc_id", 4) == 2
    docs = table(spark, root, "documents")
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of them is held out from learning."""
    held_out = fold("doc_id", 5) == 0
    docs = table(spark, root, "documents")
    model = line_quality.fit_quality(docs, table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), line_quality.score_quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document among those that share 80 % of their word pairs."""
    found = near_dup.near_duplicates(table(spark, root, "documents"), words=2, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    found = exact_dedup.exact_duplicates(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = table(spark, root, "embeddings")
    return metric_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store and list from it where each one lies."""
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(table(spark, root, "documents"), path, token_store.read_tokenizer())
    stored = token_store.read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    sizes = materialize(mixing.document_sizes(table(spark, root, "documents")))
    plan = mixing.mix_plan(sizes)
    mixed = mixing.copies(sizes, plan, id_col="doc_id", source_col="source")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def align_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """How the ids of a byte-level and of a piece vocabulary correspond in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    aligned = alignment.align_documents(docs, byte_bpe.read_ranks(), alignment.read_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counts = [name for name in alignment.RESULTS if name != "groups"]
    return aligned.select("doc_id", *counts, digest.alias("groups_sha256"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(table(spark, root, "documents"), token_store.read_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
