"""Skew-safe joins and numbering for tables keyed by account.

One account may hold a large share of all searches. A plain shuffle join or window on
``account_id`` would send all of that account's rows to a single task, so:

* :func:`hot_keys` finds the heaviest keys with a map-side-combined count and keeps at
  most ``max_hot`` of them (a provable bound, so the list is brought to the driver once
  per job and broadcast as a tiny relation).
* :func:`salted_join` spreads each hot key of the large side over several salt values
  and replicates only the matching lookup rows, so every task gets a bounded share.
  Keys beyond the ``max_hot`` heaviest still join exactly, just unsplit.
* :func:`number_by_name` computes ``row_number()`` per group in name order; a hot group
  is cut into deterministic name ranges numbered separately and shifted by the sizes of
  the ranges before them, so no group has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per key above which a key is split across tasks.
DEFAULT_ROWS_PER_TASK = 250_000
# A hot key has at least this share of all rows, so there are at most 100,000 of them.
LEAST_SHARE = 1e-5
# Names looked at for each range that a hot key's names are cut into.
NAMES_PER_RANGE = 64

_SALT = "_salt"
_SALTS = "_salts"


@dataclass(frozen=True)
class HotKeys:
    """Heavy keys of a job with the number of salts each is spread over.

    Holds at most ``1 / LEAST_SHARE`` rows, so it is kept on the driver and joined as a
    small local relation (broadcast) wherever it is needed.
    """

    schema: T.StructType
    rows: tuple[tuple, ...]
    rows_per_task: int = DEFAULT_ROWS_PER_TASK

    @property
    def keys(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != _SALTS]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), self.schema)


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> HotKeys:
    """The keys with more rows of ``df`` than one task should have: more than
    ``rows_per_task`` and than ``LEAST_SHARE`` of all.

    One aggregation over the key columns only (combined map-side); what comes to the
    driver is bounded by the share.
    """
    keys = list(keys)
    counts = df.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    heavy = counts.filter(F.col("_rows") > rows_per_task)
    found = heavy.select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias(_SALTS))
    if len(heavy.take(1)):
        least = LEAST_SHARE * df.count()
        if least > rows_per_task:
            rows_per_task = int(least)
            found = heavy.filter(F.col("_rows") > rows_per_task).select(
                *keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias(_SALTS))
    return HotKeys(found.schema, tuple(tuple(r) for r in found.collect()), rows_per_task)


def hot_accounts(*tables: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> HotKeys:
    """Hot ``account_id`` values over the row tables of a job (narrow scans only).

    Compute this once per job from the base tables and pass it to every
    :func:`salted_join`, so derived inputs are never scanned again just to find their
    heavy keys.
    """
    ids = None
    for t in tables:
        part = t.select("account_id")
        ids = part if ids is None else ids.unionByName(part)
    return hot_keys(ids, ["account_id"], rows_per_task=rows_per_task)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Sequence[str | Column] = (),
    hot: HotKeys | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """``big.join(small, keys, how)`` where ``big`` may be skewed on ``keys``.

    ``small`` should hold few rows per key (a per-account lookup). ``spread`` names
    columns of ``big`` that vary within a key (such as ``pos``); their hash picks a
    row's salt. ``how`` is one of inner, left, left_semi, left_anti: joins that keep
    ``big`` on the left, so replicating ``small`` rows per salt cannot duplicate output.
    ``hot`` (from :func:`hot_keys` or :func:`hot_accounts`) is computed from ``big`` when
    not given; with no hot key this is a plain join.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support how={how!r}")
    keys = list(keys)
    if hot is None:
        hot = hot_keys(big, keys, rows_per_task=rows_per_task)
    if not hot.rows:
        return big.join(small, keys, how)
    hot_df = F.broadcast(hot.frame(big.sparkSession))
    # Hashing row content keeps salts deterministic, so a retried task reproduces them.
    spread_cols = [F.col(c) if isinstance(c, str) else c for c in spread] or [
        F.col(c) for c in big.columns
    ]
    # Hot keys may name a prefix of the join keys (an account inside a wider scope).
    salted_big = big.join(hot_df, hot.keys, "left").withColumn(
        _SALT,
        F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*spread_cols), F.col(_SALTS)).cast("int")
        ),
    ).drop(_SALTS)
    salted_small = small.join(hot_df, hot.keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1))
    ).drop(_SALTS)
    return salted_big.join(salted_small, keys + [_SALT], how).drop(_SALT)


@dataclass(frozen=True)
class NameSplits:
    """Per hot key, ascending names that cut its names into ranges of similar size: about
    one for each ``rows_per_task`` rows of a hot key."""

    schema: T.StructType
    rows: tuple[tuple, ...]

    @property
    def keys(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != "_bounds"]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), self.schema)


def name_splits(names: DataFrame, hot: HotKeys, name_col: str = "name") -> NameSplits:
    """Boundaries of each hot key's names, from an even sample of them chosen by hash
    (``names`` holds the key columns and ``name_col``). Empty when there is no hot key."""
    keys = hot.keys
    schema = T.StructType([f for f in hot.schema.fields if f.name in keys] + [
        T.StructField("_bounds", T.ArrayType(T.StringType()))
    ])
    if not hot.rows:
        return NameSplits(schema, ())
    hot_df = F.broadcast(hot.frame(names.sparkSession))
    one_in = max(1, hot.rows_per_task // NAMES_PER_RANGE)
    sample = names.filter(F.pmod(F.xxhash64(name_col), F.lit(one_in)) == 0).join(hot_df, keys)
    sorted_names = sample.groupBy(*keys, _SALTS).agg(F.array_sort(F.collect_set(name_col)).alias("_names"))
    size = F.size("_names")
    cuts = F.transform(F.sequence(F.lit(1), F.greatest(F.col(_SALTS) - 1, F.lit(1))),
                       lambda i: F.get(F.col("_names"), F.floor(i * size / F.col(_SALTS)).cast("int")))
    bounds = sorted_names.select(*keys, F.array_distinct(cuts).alias("_bounds"))
    return NameSplits(schema, tuple(tuple(r) for r in bounds.collect()))


def number_by_name(
    df: DataFrame,
    group: Sequence[str],
    first: Column,
    name_col: str,
    out_col: str,
    splits: NameSplits | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based ``row_number()`` over ``group`` ordered by the boolean
    ``first`` (false first) and then ``name_col`` (byte order); ``group + name`` must be
    unique.

    Without splits this is a plain window. With splits, a hot group is cut into
    buckets that are contiguous ranges of the order (``first``, then the ranges
    of names), so each bucket is numbered in its own task and shifted by the sizes of
    the buckets before it. Bucket numbers depend only on row content, which keeps the
    result deterministic under recomputation.
    """
    group = list(group)
    order = [first, F.col(name_col)]
    if splits is None or not splits.rows:
        return df.withColumn(out_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    bounds = F.broadcast(splits.frame(df.sparkSession))
    name = F.col(name_col)
    name_bucket = F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b <= name)), F.lit(0))
    width = F.coalesce(F.size(F.col("_bounds")), F.lit(0)) + 1
    bucket = F.when(first, width).otherwise(F.lit(0)) + name_bucket
    bucketed = df.join(bounds, splits.keys, "left").withColumn("_bucket", bucket.cast("int")).drop("_bounds")
    sizes = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    numbered = bucketed.withColumn("_local", local).join(sizes, [*group, "_bucket"])
    return numbered.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_bucket", "_local", "_offset"
    )
