"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source gets a share of all words by its weight. A source whose target is a multiple of
its size repeats all its documents that often; for the rest of the target it takes the
documents whose hash is below a threshold. The threshold comes from histograms: words by
source and hash bucket, then by finer buckets inside the one bucket that the rest ends in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.session import materialize

WORD = r"[^ \t-\r]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
#: Bits of the hash that one histogram tells apart, and the number of histograms.
BUCKET_BITS = 12
LEVELS = 4
HASH_BITS = BUCKET_BITS * LEVELS
#: A plan of up to so many sources (a few MB) is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, parted by blanks, tabs and line ends; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(id_col: str) -> Column:
    """A hash of ``HASH_BITS`` bits by which documents are taken; the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 64 - HASH_BITS)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``hash`` of every document, as the plan needs them."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), document_hash(id_col).alias("hash")
    )


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Words each source shall give: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in the order of their names, null last,
    get the weights in turn. Together they shall give ``share`` times all words, but none
    more than ``most`` times its own; what is above goes to the others by weight.

    A target is ``min(most * source_size, level * weight)`` with one level for all. Sources
    reach their limit in the order of limit to weight, so the level is the one at the first
    source that stays below its limit when all before it have reached theirs.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    used = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    gone = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = limited.withColumn("level", (budget - used) / (F.sum("weight").over(everything) - gone))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    level = F.coalesce(F.min(fits).over(everything)["level"], F.lit(float("inf")))
    return levels.select("source", "source_size", F.least(F.col("limit"), level * F.col("weight")).alias("target"))


def _joinable(plan: DataFrame) -> DataFrame:
    """A plan to join documents with: broadcast while it has few sources."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def mix_plan(sizes: DataFrame, **targets) -> DataFrame:
    """For each source how often all its documents are taken (``whole``), and the hash below
    which they are taken once more (``threshold``), besides the columns of :func:`source_targets`.

    ``sizes`` has ``source``, ``size`` and ``hash``; it is read once for each histogram.
    """
    plan = source_targets(sizes, **targets)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("threshold", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        plan = _refine(sizes, materialize(plan), HASH_BITS - level * BUCKET_BITS, last=level == LEVELS)
    return materialize(plan.drop("rest"))


def _refine(sizes: DataFrame, plan: DataFrame, shift: int, last: bool) -> DataFrame:
    """Move each source's threshold to the start of the bucket in which its rest ends.

    ``threshold`` is where the last histogram's boundary bucket starts; its documents alone
    are summed, by the next bits of their hash.
    """
    bounds = plan.select(F.col("source").alias("of"), "threshold", "rest")
    inside = F.shiftright("hash", shift + BUCKET_BITS) == F.shiftright("threshold", shift + BUCKET_BITS)
    open_ = sizes.join(_joinable(bounds), F.col("source").eqNullSafe(F.col("of")) & inside & (F.col("rest") > 0))
    buckets = open_.groupBy("of", F.shiftright("hash", shift).alias("bucket")).agg(
        F.sum("size").alias("words"), F.first("rest").alias("rest")
    )
    up_to = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
    # In the last histogram the boundary bucket is as good as one document: it is taken if that comes nearer.
    fits = up_to - (F.col("words") / 2 if last else F.lit(0)) <= F.col("rest")
    taken = buckets.withColumn("fits", fits).groupBy("of").agg(
        F.coalesce(F.sum(F.when(F.col("fits"), F.col("words"))), F.lit(0)).alias("taken"),
        F.min(F.when(~F.col("fits"), F.col("bucket"))).alias("boundary"),
        F.max("bucket").alias("highest"),
    )
    moved = plan.join(taken, F.col("source").eqNullSafe(F.col("of")), "left")
    start = F.shiftleft(F.coalesce("boundary", F.col("highest") + 1), shift)
    return moved.select(
        *[c for c in plan.columns if c not in ("threshold", "rest")],
        F.coalesce(start, "threshold").alias("threshold"),
        (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("rest"),
    )


def copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` with ``copies`` (how often the mix takes each), ``source_size`` and ``target``.

    ``plan`` is that of :func:`mix_plan` over the same documents. No text is looked at: the hash
    of the id decides, so reruns agree, and rows that repeat an id are taken alike. Documents
    without a source are a source of their own. Columns of the added names are replaced.
    """
    bounds = plan.select(*[F.col(name).alias(f"mix_{name}") for name in ("source", "source_size", "target", "whole", "threshold")])
    joined = docs.join(_joinable(bounds), F.col(source_col).eqNullSafe(F.col("mix_source")), "left")
    extra = (document_hash(id_col) < F.col("mix_threshold")).cast("int")
    added = {"copies": F.col("mix_whole") + extra, "source_size": F.col("mix_source_size"), "target": F.col("mix_target")}
    return joined.withColumns(added).drop(*bounds.columns)
