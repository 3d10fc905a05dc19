"""Turning literal remote queries into templates (the pull direction).

Per account, a sorted array of (needle, replacement) pairs is built once, attached to
each search with a skew-safe join and folded over the query with literal replace-all.
The order is the variables' ascending byte order of name, which keeps the sequential
semantics exact: a short id also rewrites the start of a longer one, and a value may
match inside words or placeholders made by earlier steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions import replace_each
from driftwatch.operators.skew import HotKeys, salted_join

ACCOUNT = ("account_id",)


def _pairs(needle: Column, repl: Column) -> Column:
    # Sorting the structs sorts by their first field, the variable name (byte order).
    entries = F.array_sort(F.collect_list(F.struct(F.col("var_name").alias("k"), needle.alias("needle"), repl.alias("repl"))))
    return F.transform(entries, lambda e: F.struct(e["needle"].alias("needle"), e["repl"].alias("repl")))


def tag_id_pairs(pulled_vars: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Per account: ``tag_id:<id>`` -> ``tag_id:{{ <var_name> }}`` in name order."""
    needle = F.concat(F.lit("tag_id:"), F.col("var_value"))
    repl = F.concat(F.lit("tag_id:{{ "), F.col("var_name"), F.lit(" }}"))
    return pulled_vars.groupBy(*scope).agg(_pairs(needle, repl).alias("tag_pairs"))


def value_pairs(local_vars: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Per account: each non-empty value -> ``{{ <var_name> }}`` in name order."""
    repl = F.concat(F.lit("{{ "), F.col("var_name"), F.lit(" }}"))
    return (
        local_vars.filter(F.length("var_value") > 0)
        .groupBy(*scope)
        .agg(_pairs(F.col("var_value"), repl).alias("value_pairs"))
    )


def templatize(
    searches: DataFrame,
    pairs: DataFrame,
    pair_cols: Sequence[str],
    scope: Sequence[str] = ACCOUNT,
    out_col: str = "query",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply the pair arrays ``pair_cols`` of ``pairs`` (one row per account), in that
    order, to each search's ``query``. Accounts without pairs keep their text."""
    joined = salted_join(searches, pairs, list(scope), "left", spread=["pos"], hot=hot)
    text = F.col("query")
    for c in pair_cols:
        text = replace_each(text, F.col(c))
    return joined.withColumn(out_col, text).drop(*pair_cols)
