"""Which side a drifted search comes from: an edit of the config, of the service, or both.

What the service held when the config was last saved is the common base of both sides. A side
that still has the base's text hasn't changed, so the other one has: a changed config is to be
pushed, a changed service to be synced, and with both changed someone has to merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.skew import salted_join
from driftwatch.plans.landed import Landed, refresh_state
from driftwatch.plans.reconcile import ACCOUNT, current_side, diff, invalid_templates, job_hot_keys
from driftwatch.sources import configs, snapshots
from driftwatch.sources.tables import State


def base_fetches(landed: Landed) -> DataFrame:
    """``account_id`` and ``fetch_id`` of the last valid saved-searches response that was not
    fetched after the account's latest upload was saved."""
    saved = configs.latest_uploads(landed.uploads).select("account_id", "saved_at")
    fetches = landed.fetches.filter(F.col("valid") & (F.col("endpoint") == snapshots.SAVED_SEARCHES))
    before = fetches.select("account_id", "fetch_id", "fetched_at").join(saved, "account_id").filter("fetched_at <= saved_at")
    return before.groupBy("account_id").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))


def drift_origin(state: State, landed: Landed) -> DataFrame:
    """Every change of the refreshed state with ``base_query`` and ``origin``.

    ``origin`` is config, service or both, and unknown for accounts without a base or with
    an invalid template in it.
    """
    hot = job_hot_keys(state)
    fresh = refresh_state(state, landed)
    base = base_fetches(landed)
    searches = snapshots.flatten_items(
        landed.fetches.join(base.select("fetch_id"), "fetch_id", "left_semi"), snapshots.SAVED_SEARCHES)
    invalid = invalid_templates(searches, "base").select("account_id").distinct()
    known = base.select("account_id").join(invalid, "account_id", "left_anti")
    then = current_side(fresh.replace(remote_searches=searches), known, True, ACCOUNT, hot).select(
        "account_id", "name", F.col("rendered").alias("base_query"))
    changes = diff(fresh, hot=hot).drift.join(then, ["account_id", "name"], "left")
    changes = salted_join(changes, known.withColumn("known", F.lit(True)), ["account_id"], "left", spread=["name"], hot=hot)
    origin = (
        F.when(F.col("known").isNull(), "unknown")
        .when(F.col("base_query").eqNullSafe(F.col("old_query")), "config")
        .when(F.col("base_query").eqNullSafe(F.col("new_query")), "service")
        .otherwise("both")
    )
    return changes.select("account_id", "name", "op", "old_query", "new_query", "base_query", origin.alias("origin"))
