"""Tag variables, per-account variable maps and variable merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions import tag_var_name

ACCOUNT = ("account_id",)


def tag_var_names(tags: DataFrame) -> DataFrame:
    """Each tag row plus ``var_name`` derived from its display name."""
    return tags.withColumn("var_name", tag_var_name(F.col("name")))


def pull_vars(tags: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """One variable per account and derived name: the id of the largest-pos tag.

    Columns: scope..., var_name, var_value (the id as plain decimal text), tag_name,
    tag_pos. A partial aggregate, so a large account is combined map-side.
    """
    named = tag_var_names(tags)
    winner = F.max_by(F.struct("tag_id", "name", "pos"), F.col("pos"))
    return (
        named.groupBy(*scope, "var_name")
        .agg(winner.alias("w"))
        .select(
            *scope,
            "var_name",
            F.col("w.tag_id").cast("string").alias("var_value"),
            F.col("w.name").alias("tag_name"),
            F.col("w.pos").alias("tag_pos"),
        )
    )


def annotated_tags(tags: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Every tag with its var_name, the value that name finally gets and whether it wins.

    Groups are tags sharing one derived name, so the window partitions are small.
    """
    named = tag_var_names(tags)
    group = Window.partitionBy(*scope, "var_name")
    winner_pos = F.max("pos").over(group)
    winner_id = F.max_by("tag_id", "pos").over(group)
    return named.select(
        *scope,
        "pos",
        "tag_id",
        "name",
        "var_name",
        winner_id.cast("string").alias("var_value"),
        (F.col("pos") == winner_pos).alias("wins"),
        winner_id.alias("winner_tag_id"),
    )


def distinct_vars(local_vars: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """``local_vars`` reduced to one value per (scope, var_name); copies collapse."""
    return local_vars.groupBy(*scope, "var_name").agg(F.max("var_value").alias("var_value"))


def vars_map(variables: DataFrame, scope: Sequence[str] = ACCOUNT, name: str = "vars") -> DataFrame:
    """One row per account: ``map<var_name, var_value>``, in a single shuffle.

    Entries are sorted and repeated names (copies of one variable) keep their first
    entry, so no separate de-duplicating aggregation is needed.
    """
    entries = F.array_sort(F.collect_list(F.struct("var_name", "var_value")))
    unique = F.filter(
        entries,
        lambda e, i: F.when(i == 0, F.lit(True)).otherwise(e["var_name"] != F.element_at(entries, i)["var_name"]),
    )
    return variables.groupBy(*scope).agg(F.map_from_entries(unique).alias(name))


def merge_vars(local: DataFrame, pulled: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Union by key: pulled values win, local-only names survive."""
    keys = [*scope, "var_name"]
    pulled = pulled.select(*keys, "var_value")
    kept = local.select(*keys, "var_value").join(pulled.select(*keys), keys, "left_anti")
    return kept.unionByName(pulled)
