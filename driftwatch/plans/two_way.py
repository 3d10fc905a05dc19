"""Settle drifted searches in both directions: push, pull or merge each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.word_merge import merge_texts

#: Outcomes that leave the search to a person.
CONFLICTS = ["service_deleted", "config_deleted", "both_created", "same_place"]


def settle(drift: DataFrame) -> DataFrame:
    """``drift`` (as :func:`driftwatch.plans.origin.drift_origin` gives it) with ``outcome`` and ``query``.

    A search changed on one side takes that side's text; a null text means that it goes. Edits
    on both sides are merged word by word. Where that can't be done, ``outcome`` names the
    conflict and ``query`` is null, as it is where no base is known.
    """
    both = F.col("origin") == "both"
    texts = [F.when(both, F.col(name)) for name in ("base_query", "old_query", "new_query")]
    merged = drift.withColumn("_merged", merge_texts(*texts))
    outcome = (
        F.when(~both, F.col("origin"))
        .when(F.col("old_query").isNull(), "service_deleted")
        .when(F.col("new_query").isNull(), "config_deleted")
        .when(F.col("base_query").isNull(), "both_created")
        .when(F.col("_merged").isNull(), "same_place")
        .otherwise("merged")
    )
    query = F.when(F.col("origin") == "config", F.col("new_query")).when(F.col("origin") == "service", F.col("old_query")).otherwise(F.col("_merged"))
    return merged.withColumns({"outcome": outcome, "query": query}).drop("_merged")


def conflicts(settled: DataFrame) -> DataFrame:
    """The searches that need a person, with the texts of both sides and of their base."""
    open_ = settled.filter(F.col("outcome").isin(*CONFLICTS))
    return open_.select("account_id", "name", "outcome", "base_query", "old_query", "new_query")
