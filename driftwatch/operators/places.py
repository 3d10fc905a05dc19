"""Places of rows in an order over a whole table, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.skew import HotKeys, salted_join
from driftwatch.session import materialize

#: ``monotonically_increasing_id`` keeps the partition above this bit, the row's place in it below.
_PARTITION_BIT = 33


def add_place(df: DataFrame, order: Sequence[str], out_col: str) -> DataFrame:
    """``df`` with each row's place, from 0, in ascending ``order``, whose values must be unique.

    Ranges of the order are sorted in tasks of their own and shifted by the sizes of the ranges
    before them. The sorted rows are stored once: range bounds come from samples, so a second
    evaluation could cut elsewhere. ``df`` is read twice and should be stored as well.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ranged.withColumn("_id", F.monotonically_increasing_id()))
    numbered = stored.withColumn("_range", F.shiftright("_id", _PARTITION_BIT))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that sorted: the only window over a whole table here.
    sizes = numbered.groupBy("_range").agg(F.count("*").alias("_rows"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND((1 << _PARTITION_BIT) - 1)
    return numbered.join(F.broadcast(offsets), "_range").withColumn(out_col, place).drop("_id", "_range", "_before")


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[str], out_col: str, hot: HotKeys | None = None) -> DataFrame:
    """``df`` with each row's number, from 1, in its group; a group may be larger than a task."""
    placed = add_place(df, [*group, *order], "_place")
    first = placed.groupBy(*group).agg(F.min("_place").alias("_first"))
    joined = salted_join(placed, first, group, spread=["_place"], hot=hot)
    return joined.withColumn(out_col, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")
