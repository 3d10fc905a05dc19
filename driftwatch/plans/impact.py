"""Which saved searches depend on a variable, directly or through other variables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions import placeholder_names
from driftwatch.operators.variables import distinct_vars
from driftwatch.session import materialize


def _used(text: Column) -> Column:
    return F.explode(F.array_distinct(placeholder_names(text)))


def variable_distances(variables: DataFrame) -> DataFrame:
    """``account_id``, ``var_name``, ``used`` and ``distance``: every variable that another one
    leads to through placeholders, and over how many steps at least.

    Each round doubles the distance that is covered, so a chain of a thousand variables takes
    ten rounds. Circles end it too, as nothing gets nearer on a second way round.
    """
    names = variables.select("account_id", F.col("var_name").alias("used"))
    steps = variables.select("account_id", "var_name", _used(F.col("var_value")).alias("used")).join(names, ["account_id", "used"], "left_semi")
    reached = materialize(steps.select("account_id", "var_name", "used", F.lit(1).alias("distance")))
    covered = 1
    while True:
        # A longer way passes a variable exactly as far away as all rounds before covered.
        ahead = reached.select("account_id", F.col("var_name").alias("_via"), F.col("used").alias("_used"), F.col("distance").alias("_more"))
        far = reached.filter(F.col("distance") == covered).withColumnRenamed("used", "_via").join(ahead, ["account_id", "_via"])
        if far.isEmpty():
            return reached
        longer = far.select("account_id", "var_name", F.col("_used").alias("used"), (F.col("distance") + F.col("_more")).alias("distance"))
        nearest = F.min("distance").alias("distance")
        reached = materialize(reached.unionByName(longer).groupBy("account_id", "var_name", "used").agg(nearest))
        covered *= 2


def var_impact(local_vars: DataFrame, local_searches: DataFrame) -> DataFrame:
    """Every saved variable and saved search that uses it: ``account_id``, ``var_name``, ``pos``,
    ``name`` and ``depth`` (1: the search itself names the variable).

    Changing a variable changes the rendered text of its depth 1 searches. Deeper ones change
    once nested placeholders are expanded. Unused variables have no rows.
    """
    variables = distinct_vars(local_vars)
    names = variables.select("account_id", "var_name")
    direct = local_searches.select("account_id", "pos", "name", _used(F.col("query")).alias("var_name")).join(names, ["account_id", "var_name"], "left_semi")
    distances = variable_distances(variables)
    indirect = direct.join(distances, ["account_id", "var_name"]).select(
        "account_id", F.col("used").alias("var_name"), "pos", "name", (F.col("distance") + 1).alias("depth"))
    uses = direct.withColumn("depth", F.lit(1)).unionByName(indirect)
    return uses.groupBy("account_id", "var_name", "pos", "name").agg(F.min("depth").cast("int").alias("depth"))
