"""Refreshing the state tables from landed raw data, and the end-to-end reconcile run.

Config uploads replace an account's desired state wholesale with its latest valid (or
removal) upload; service responses replace its observed state with its latest valid
fetch. Invalid uploads and fetches are quarantined and never empty an account.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.skew import HotKeys, salted_join
from driftwatch.operators.variables import merge_vars, pull_vars
from driftwatch.plans.reconcile import (
    DiffResult,
    configured_accounts,
    configured_vars,
    diff,
    job_hot_keys,
    pull_searches,
)
from driftwatch.session import materialize
from driftwatch.sources import configs, snapshots
from driftwatch.sources.tables import State
from driftwatch.sources.versioned import write_version


@dataclass(frozen=True)
class Landed:
    """Parsed landing tables: one row per distinct upload and per distinct fetch."""

    uploads: DataFrame
    fetches: DataFrame

    @staticmethod
    def parse(config_docs: DataFrame, api_snapshots: DataFrame) -> "Landed":
        """Parse once and store: every refresh step reads the parsed landings again."""
        return Landed(
            materialize(configs.parse_uploads(config_docs)),
            materialize(snapshots.classify_fetches(api_snapshots)),
        )


# ----------------------------------------------------------------- config uploads


def ingest_config_searches(uploads: DataFrame) -> DataFrame:
    latest = configs.latest_uploads(uploads).filter("has_body").select("doc_id")
    return configs.upload_searches(uploads.join(latest, "doc_id", "left_semi")).select(
        "account_id", "doc_id", "pos", "name", "query"
    )


def ingest_config_vars(uploads: DataFrame) -> DataFrame:
    latest = configs.latest_uploads(uploads).filter("has_body").select("doc_id")
    return configs.upload_vars(uploads.join(latest, "doc_id", "left_semi")).select(
        "account_id", "doc_id", "var_name", "var_value"
    )


def upsert_accounts(accounts: DataFrame, uploads: DataFrame) -> DataFrame:
    latest = configs.latest_uploads(uploads).select("account_id", F.col("has_body").alias("_new"))
    merged = accounts.join(latest, "account_id", "full_outer")
    return merged.select("account_id", F.coalesce("_new", "has_config").alias("has_config"))


def _replace_accounts(old: DataFrame, refreshed_accounts: DataFrame, new_rows: DataFrame, spread: list[str]) -> DataFrame:
    """Rows of ``old`` for accounts not refreshed, plus ``new_rows`` (same columns)."""
    kept = salted_join(old, refreshed_accounts, ["account_id"], "left_anti", spread=spread)
    return kept.unionByName(new_rows.select(*old.columns))


def upsert_local_searches(local_searches: DataFrame, uploads: DataFrame) -> DataFrame:
    refreshed = configs.latest_uploads(uploads).select("account_id")
    return _replace_accounts(local_searches, refreshed, ingest_config_searches(uploads), ["pos"])


def upsert_local_vars(local_vars: DataFrame, uploads: DataFrame) -> DataFrame:
    refreshed = configs.latest_uploads(uploads).select("account_id")
    return _replace_accounts(local_vars, refreshed, ingest_config_vars(uploads), ["var_name"])


# ----------------------------------------------------------------- service responses


def ingest_remote_searches(fetches: DataFrame) -> DataFrame:
    return snapshots.latest_items(fetches, snapshots.SAVED_SEARCHES).select(
        "account_id", "fetch_id", "pos", "name", "query"
    )


def ingest_remote_tags(fetches: DataFrame) -> DataFrame:
    return snapshots.latest_items(fetches, snapshots.TAGS).select(
        "account_id", "fetch_id", "pos", "tag_id", "name"
    )


def upsert_remote_searches(remote_searches: DataFrame, fetches: DataFrame) -> DataFrame:
    refreshed = snapshots.latest_valid_fetch(fetches, snapshots.SAVED_SEARCHES).select("account_id")
    return _replace_accounts(remote_searches, refreshed, ingest_remote_searches(fetches), ["pos"])


def upsert_feed_tags(feed_tags: DataFrame, fetches: DataFrame) -> DataFrame:
    refreshed = snapshots.latest_valid_fetch(fetches, snapshots.TAGS).select("account_id")
    return _replace_accounts(feed_tags, refreshed, ingest_remote_tags(fetches), ["pos"])


# ----------------------------------------------------------------- end to end


def refresh_state(state: State, landed: Landed) -> State:
    """The five state tables after merging the latest landed uploads and responses."""
    return State(
        accounts=upsert_accounts(state.accounts, landed.uploads),
        local_vars=upsert_local_vars(state.local_vars, landed.uploads),
        local_searches=upsert_local_searches(state.local_searches, landed.uploads),
        remote_searches=upsert_remote_searches(state.remote_searches, landed.fetches),
        feed_tags=upsert_feed_tags(state.feed_tags, landed.fetches),
    )


def drift_from_landed(state: State, landed: Landed, escape: bool = True) -> DiffResult:
    """The diff of the refreshed state. Heavy accounts are looked up in the base
    tables, which avoids running the refresh once more just to find them."""
    return diff(refresh_state(state, landed), escape=escape, hot=job_hot_keys(state))


def reconcile_errors(state: State, landed: Landed, result: DiffResult | None = None) -> DataFrame:
    """Every reason an account's refresh or drift check was held back.

    config: invalid uploads saved after the account's latest usable upload (all of them
    if there is none). fetch: invalid fetches after the latest valid fetch of the same
    endpoint (all if none). desired/current: invalid templates of the refreshed state.
    """
    uploads, fetches = landed.uploads, landed.fetches
    latest_up = configs.latest_uploads(uploads).select("account_id", F.col("saved_at").alias("_latest"))
    bad_up = configs.config_errors(uploads).join(latest_up, "account_id", "left")
    config_rows = bad_up.filter(F.col("_latest").isNull() | (F.col("saved_at") > F.col("_latest"))).select(
        "account_id", F.lit("config").alias("stage"), F.col("doc_id").alias("ref_id"), "message"
    )
    latest_fetch = fetches.filter("valid").groupBy("account_id", "endpoint").agg(
        F.max("fetched_at").alias("_latest")
    )
    bad_fetch = snapshots.snapshot_errors(fetches).join(latest_fetch, ["account_id", "endpoint"], "left")
    fetch_rows = bad_fetch.filter(F.col("_latest").isNull() | (F.col("fetched_at") > F.col("_latest"))).select(
        "account_id", F.lit("fetch").alias("stage"), F.col("fetch_id").alias("ref_id"), "message"
    )
    if result is None:
        result = drift_from_landed(state, landed)
    template_rows = result.errors.select("account_id", "stage", F.col("pos").alias("ref_id"), "message")
    return config_rows.unionByName(fetch_rows).unionByName(template_rows)


def run_reconcile(state: State, landed: Landed, out_root: str, run_id: str) -> dict[str, str]:
    """Write the refreshed state, quarantines, change set and errors as version ``run_id``.

    Every output is written to ``{out_root}/{table}/version={run_id}`` and committed; a
    rerun with the same ``run_id`` after a stop overwrites partial output with the same
    rows, so no duplicates appear.
    """
    refreshed = refresh_state(state, landed)
    result = diff(refreshed, hot=job_hot_keys(state))
    outputs = {
        "accounts": refreshed.accounts,
        "local_vars": refreshed.local_vars,
        "local_searches": refreshed.local_searches,
        "remote_searches": refreshed.remote_searches,
        "feed_tags": refreshed.feed_tags,
        "config_quarantine": configs.config_errors(landed.uploads),
        "fetch_quarantine": snapshots.snapshot_errors(landed.fetches),
        "changes": result.changes,
        "errors": reconcile_errors(state, landed, result),
    }
    return {name: write_version(df, f"{out_root}/{name}", run_id) for name, df in outputs.items()}


# ----------------------------------------------------------------- pull and sync of fresh landings


def fetched_accounts(landed: Landed) -> DataFrame:
    """Accounts with a valid response of both endpoints; all others can't be pulled."""
    searches, tags = (snapshots.latest_valid_fetch(landed.fetches, e).select("account_id") for e in snapshots.ENDPOINTS)
    return searches.join(tags, "account_id")


def missing_fetches(state: State, landed: Landed) -> DataFrame:
    """``account_id`` and ``endpoint`` of every response that withholds an account."""
    accounts = state.accounts.select("account_id").unionByName(landed.fetches.select("account_id")).distinct()
    wanted = accounts.select("account_id", F.explode(F.array(*map(F.lit, snapshots.ENDPOINTS))).alias("endpoint"))
    valid = landed.fetches.filter("valid").select("account_id", "endpoint").distinct()
    return wanted.join(valid, ["account_id", "endpoint"], "left_anti")


def fetched_state(state: State, landed: Landed, hot: HotKeys) -> State:
    """The refreshed saved state, with what the latest responses say of the fetched accounts."""
    fetched = fetched_accounts(landed)

    def of_fetched(rows: DataFrame) -> DataFrame:
        return salted_join(rows, fetched, ["account_id"], "left_semi", spread=["pos"], hot=hot).drop("fetch_id")

    return State(
        accounts=upsert_accounts(state.accounts, landed.uploads),
        local_vars=upsert_local_vars(state.local_vars, landed.uploads),
        local_searches=upsert_local_searches(state.local_searches, landed.uploads),
        remote_searches=of_fetched(ingest_remote_searches(landed.fetches)),
        feed_tags=of_fetched(ingest_remote_tags(landed.fetches)),
    )


def pull_from_landed(state: State, landed: Landed) -> DataFrame:
    """Each fetched account's starter config, one row per variable and per search."""
    hot = job_hot_keys(state)
    fresh = fetched_state(state, landed, hot)
    variables = pull_vars(fresh.feed_tags).select(
        "account_id", F.lit("var").alias("kind"), F.col("tag_pos").alias("pos"),
        F.col("var_name").alias("name"), F.col("var_value").alias("value"), "tag_name")
    searches = pull_searches(fresh, hot=hot).select(
        "account_id", F.lit("search").alias("kind"), "pos", "name",
        F.col("query").alias("value"), F.lit(None).cast("string").alias("tag_name"))
    return variables.unionByName(searches)


def sync_from_landed(state: State, landed: Landed) -> DataFrame:
    """The saved state after a sync, one row per variable and per search.

    Accounts without a valid response of both endpoints are withheld: they keep what they
    have saved (``synced`` is false), so a failed fetch never empties a config.
    """
    hot = job_hot_keys(state)
    fresh = fetched_state(state, landed, hot)
    fetched = fetched_accounts(landed).withColumn("_fetched", F.lit(True))
    synced = F.col("_fetched").isNotNull().alias("synced")
    # Tags are those of fetched accounts only, so merging leaves the others' variables alone.
    merged = merge_vars(configured_vars(fresh), pull_vars(fresh.feed_tags)).join(fetched, "account_id", "left")
    place = F.row_number().over(Window.partitionBy("account_id").orderBy("var_name")) - 1
    var_rows = merged.select(
        "account_id", F.lit("var").alias("kind"), place.cast("bigint").alias("pos"),
        F.col("var_name").alias("name"), F.col("var_value").alias("value"), synced)
    withheld = configured_accounts(fresh.accounts).join(fetched, "account_id", "left_anti")
    kept = salted_join(fresh.local_searches, withheld, ["account_id"], "left_semi", spread=["pos"], hot=hot)
    searches = pull_searches(fresh, hot=hot).withColumn("synced", F.lit(True)).unionByName(kept.withColumn("synced", F.lit(False)))
    return var_rows.unionByName(searches.select(
        "account_id", F.lit("search").alias("kind"), "pos", "name", F.col("query").alias("value"), "synced"))
