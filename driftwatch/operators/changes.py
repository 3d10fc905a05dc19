"""Change sets between a current (observed) and a desired side of resolved searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.skew import NameSplits, number_by_name

ACCOUNT = ("account_id",)


def latest_by_name(searches: DataFrame, cols: Sequence[str], scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Per (scope, name) the row with the largest ``pos``: pos, ``cols`` and ``copies``.

    A partial aggregate: repeated names of a large account are combined map-side.
    """
    keep = F.max_by(F.struct("pos", *cols), F.col("pos"))
    return (
        searches.groupBy(*scope, "name")
        .agg(keep.alias("w"), F.count(F.lit(1)).alias("copies"))
        .select(*scope, "name", "w.*", "copies")
    )


def compare_searches(current: DataFrame, desired: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """One row for every name of two resolved sides, each unique per (scope, name) with
    columns ``rendered`` and ``template``.

    One full outer join on (scope, name): keeping ``name`` in the key spreads a large
    account over many tasks. ``op`` is create, update or delete, and null where both
    rendered texts are equal; a rename is a delete and a create. ``template`` is the
    current template for delete and the desired template otherwise.
    """
    keys = [*scope, "name"]
    cur = current.select(*keys, F.col("rendered").alias("old_query"), F.col("template").alias("cur_tpl"), F.lit(True).alias("_c"))
    des = desired.select(*keys, F.col("rendered").alias("new_query"), F.col("template").alias("des_tpl"), F.lit(True).alias("_d"))
    both = cur.join(des, keys, "full_outer")
    op = (
        F.when(F.col("_c").isNull(), F.lit("create"))
        .when(F.col("_d").isNull(), F.lit("delete"))
        .when(~F.col("old_query").eqNullSafe(F.col("new_query")), F.lit("update"))
    )
    template = F.when(F.col("_d").isNull(), F.col("cur_tpl")).otherwise(F.col("des_tpl"))
    return both.select(*keys, op.alias("op"), template.alias("template"), "old_query", "new_query")


def diff_searches(current: DataFrame, desired: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """The rows of :func:`compare_searches` that differ: the change set."""
    return compare_searches(current, desired, scope).filter(F.col("op").isNotNull())


def order_changes(changes: DataFrame, scope: Sequence[str] = ACCOUNT, splits: NameSplits | None = None) -> DataFrame:
    """Add ``seq``: per account, creates and updates together by name (byte order),
    then deletes by name. Skew-safe with ``splits`` (see :func:`number_by_name`)."""
    return number_by_name(changes, scope, F.col("op") == "delete", "name", "seq", splits)


def change_report(changes: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Three printed lines per change: marker and name, template, rendered text.

    An update shows only its new side; text is copied unchanged.
    """
    marker = F.when(F.col("op") == "create", "+").when(F.col("op") == "update", "~").otherwise("-")
    shown = F.when(F.col("op") == "delete", F.col("old_query")).otherwise(F.col("new_query"))
    lines = F.array(F.concat(marker, F.lit(" "), F.col("name")), F.col("template"), shown)
    return changes.select(*scope, "seq", F.posexplode(lines).alias("line_no", "line")).select(
        *scope, "seq", (F.col("line_no") + 1).cast("int").alias("line_no"), "line"
    )


def apply_changes(compared: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """The searches (scope, name, query) that hold once every change of
    :func:`compare_searches` is applied: deleted names drop out, all others have the new text."""
    return compared.filter(~F.col("op").eqNullSafe("delete")).select(*scope, "name", F.col("new_query").alias("query"))
