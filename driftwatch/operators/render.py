"""Validating and rendering search templates against per-account variables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions import render_template, template_problem
from driftwatch.operators.skew import HotKeys, salted_join
from driftwatch.operators.variables import vars_map

ACCOUNT = ("account_id",)


def attach_vars(
    searches: DataFrame, variables: DataFrame, scope: Sequence[str] = ACCOUNT, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``vars`` (the account's ``map<var_name, var_value>``) to every search row."""
    maps = vars_map(variables, scope)
    return salted_join(searches, maps, list(scope), "left", spread=["pos"], hot=hot)


def render_with(df: DataFrame, template_col: str = "query", escape: bool = True) -> DataFrame:
    """Given a ``vars`` column, add ``problem`` and ``rendered`` (null when invalid)."""
    template = F.col(template_col)
    problem = template_problem(template)
    return df.withColumn("problem", problem).withColumn(
        "rendered",
        F.when(F.col("problem").isNull(), render_template(template, F.col("vars"), escape)),
    )


def render_searches(
    searches: DataFrame,
    variables: DataFrame,
    escape: bool = True,
    scope: Sequence[str] = ACCOUNT,
) -> DataFrame:
    """Every search row with ``problem`` and ``rendered``; the ``vars`` map is dropped
    straight away so later shuffles do not carry it."""
    return render_with(attach_vars(searches, variables, scope), escape=escape).drop("vars")
