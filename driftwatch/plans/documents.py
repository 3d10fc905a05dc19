"""Config documents (TOML) built as DataFrame expressions, one row per account.

Variables and searches become TOML lines with :func:`toml_string` (a basic string
parses back to exactly the stored text). Lines are concatenated in order with a
two-level aggregation: fixed-size chunks of ``pos`` are joined first, then the chunks
of each account, so a very large account is never sorted as one list of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions import toml_comment, toml_string

HEADER = "# saved search configuration\n"
CHUNK = 4096


def ordered_text(df: DataFrame, group: Sequence[str], order: Column, text: Column, out: str, chunk: int = CHUNK) -> DataFrame:
    """Concatenate ``text`` per ``group`` in ascending ``order`` (a bigint)."""
    group = list(group)

    def joined(order_col: Column, text_col: Column) -> Column:
        entries = F.array_sort(F.collect_list(F.struct(order_col.alias("o"), text_col.alias("t"))))
        return F.array_join(F.transform(entries, lambda e: e["t"]), "")

    parts = df.select(*group, order.alias("_o"), text.alias("_t")).withColumn("_chunk", F.floor(F.col("_o") / chunk))
    level1 = parts.groupBy(*group, "_chunk").agg(joined(F.col("_o"), F.col("_t")).alias("_t"))
    return level1.groupBy(*group).agg(joined(F.col("_chunk"), F.col("_t")).alias(out))


def var_lines(variables: DataFrame, scope: Sequence[str], comment: Column | None = None, order: Column | None = None) -> DataFrame:
    """``"name" = "value"`` lines per account, by name unless ``order`` is given."""
    line = F.concat(toml_string(F.col("var_name")), F.lit(" = "), toml_string(F.col("var_value")))
    if comment is not None:
        line = F.concat(line, F.lit(" "), toml_comment(comment))
    line = F.concat(line, F.lit("\n"))
    if order is None:
        entries = F.array_sort(F.collect_list(F.struct(F.col("var_name").alias("o"), line.alias("t"))))
    else:
        entries = F.array_sort(F.collect_list(F.struct(order.alias("o"), line.alias("t"))))
    return variables.groupBy(*scope).agg(F.array_join(F.transform(entries, lambda e: e["t"]), "").alias("var_text"))


def search_blocks(searches: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``[[searches]]`` blocks per account in ascending ``pos``."""
    block = F.concat(
        F.lit("\n[[searches]]\nname = "), toml_string(F.col("name")),
        F.lit("\nquery = "), toml_string(F.col("query")), F.lit("\n"),
    )
    return ordered_text(searches, scope, F.col("pos"), block, "search_text")


def assemble(keys: DataFrame, var_text: DataFrame, search_text: DataFrame, scope: Sequence[str], header: str = HEADER,
             vars_note: str = "") -> DataFrame:
    """One document per row of ``keys``. An account without searches gets
    ``searches = []`` so the document still holds both keys."""
    scope = list(scope)
    df = keys.join(var_text, scope, "left").join(search_text, scope, "left")
    body = F.concat(
        F.lit(header),
        F.when(F.col("search_text").isNull(), F.lit("searches = []\n")).otherwise(F.lit("")),
        F.lit("\n[vars]\n" + vars_note),
        F.coalesce(F.col("var_text"), F.lit("")),
        F.coalesce(F.col("search_text"), F.lit("")),
    )
    return df.select(*scope, body.alias("body"))


def state_documents(keys: DataFrame, variables: DataFrame, searches: DataFrame, scope: Sequence[str] = ("account_id",)) -> DataFrame:
    """Round-trippable config documents: variables by name, searches by pos."""
    return assemble(keys, var_lines(variables, scope), search_blocks(searches, scope), scope)


def starter_documents(keys: DataFrame, pulled_vars: DataFrame, searches: DataFrame) -> DataFrame:
    """Documents of freshly pulled configs: tag variables in tag order, each with its tag's
    name as a comment (``pulled_vars`` as :func:`driftwatch.operators.variables.pull_vars` gives them)."""
    scope = ["account_id"]
    var_text = var_lines(pulled_vars, scope, comment=F.col("tag_name"), order=F.col("tag_pos"))
    return assemble(keys, var_text, search_blocks(searches, scope), scope, vars_note="# generated from the service's tags\n")
