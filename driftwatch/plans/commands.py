"""The reconcile commands as runs that write their outputs.

Every output is a committed version named by ``run_id`` below ``out_root``
(:mod:`driftwatch.sources.versioned`): the previous version stays readable, and a rerun
of the same ``run_id`` after a stop overwrites its partial output with the same rows.
Run ids must ascend as text, for instance timestamps. Config documents are a table too: a
version has one row (``account_id``, ``body``) for each account that the run has to do with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.plans import documents
from driftwatch.plans.bootstrap import bootstrap
from driftwatch.plans.in_place import edit_uploads
from driftwatch.plans.landed import Landed, fetched_accounts, missing_fetches, pull_from_landed, sync_from_landed
from driftwatch.plans.origin import drift_origin
from driftwatch.plans.reconcile import configured_accounts, configured_searches, configured_vars, diff, sync
from driftwatch.plans.two_way import conflicts, settle
from driftwatch.sources import configs, snapshots
from driftwatch.sources.tables import State, empty_table
from driftwatch.sources.versioned import committed_versions, write_version


def run_diff(state: State, out_root: str, run_id: str, escape: bool = True) -> dict[str, str]:
    """Write the change set and the errors table (withheld accounts' invalid rows)."""
    result = diff(state, escape=escape)
    return {
        "changes": write_version(result.changes, f"{out_root}/changes", run_id),
        "errors": write_version(result.errors, f"{out_root}/errors", run_id),
    }


def save_documents(docs: DataFrame, out_root: str, run_id: str) -> str:
    """Write ``docs`` as the documents' version ``run_id``. Nothing else is read or written: all
    other accounts keep the document that :func:`read_documents` finds in an earlier version."""
    return write_version(docs.select("account_id", "body"), f"{out_root}/documents", run_id)


def read_documents(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest saved document of every account: ``account_id``, ``body`` and its ``version``."""
    table = f"{out_root}/documents"
    schema = "account_id bigint, body string, version string"
    paths = [f"{table}/version={version}" for version in committed_versions(spark, table)]
    if not paths:
        return empty_table(spark, schema)
    saved = spark.read.schema(schema).option("basePath", table).parquet(*paths)
    # Only ids and versions are grouped; bodies are read for the rows that count.
    return saved.join(saved.groupBy("account_id").agg(F.max("version").alias("version")), ["account_id", "version"]).select("account_id", "body", "version")


def run_sync(state: State, out_root: str, run_id: str) -> dict[str, str]:
    """Write the synced state as a new snapshot and one config document per account."""
    synced = sync(state)
    keys = synced.accounts.select("account_id")
    docs = documents.state_documents(keys, synced.local_vars, synced.local_searches)
    return {
        "accounts": write_version(synced.accounts, f"{out_root}/accounts", run_id),
        "local_vars": write_version(synced.local_vars, f"{out_root}/local_vars", run_id),
        "local_searches": write_version(synced.local_searches, f"{out_root}/local_searches", run_id),
        "documents": save_documents(docs, out_root, run_id),
    }


def run_sync_landed(state: State, landed: Landed, out_root: str, run_id: str) -> dict[str, str]:
    """Sync the accounts whose latest responses have landed and save their documents.

    Withheld accounts keep their previous documents; ``errors`` lists them with the endpoint
    that has no valid response.
    """
    paths = _write_faults(state, landed, out_root, run_id)
    paths["config"] = write_version(sync_from_landed(state, landed), f"{out_root}/config", run_id)
    variables, searches = _stored_config(state, paths["config"], "synced")
    keys = fetched_accounts(landed)
    paths["documents"] = save_documents(documents.state_documents(keys, variables, searches), out_root, run_id)
    return paths


def run_sync_in_place(state: State, landed: Landed, config_docs: DataFrame, out_root: str, run_id: str) -> dict[str, str]:
    """As :func:`run_sync_landed`, but the documents are the users' own texts with the entries
    that changed. Accounts that never uploaded one get a new document."""
    paths = _write_faults(state, landed, out_root, run_id)
    paths["config"] = write_version(sync_from_landed(state, landed), f"{out_root}/config", run_id)
    synced = state.accounts.sparkSession.read.parquet(paths["config"]).filter("synced")
    keys = fetched_accounts(landed)
    edited = edit_uploads(synced, keys, landed.uploads, config_docs)
    variables, searches = _stored_config(state, paths["config"], "synced")
    new = documents.state_documents(keys.join(edited, "account_id", "left_anti"), variables, searches)
    paths["documents"] = save_documents(edited.select("account_id", "body").unionByName(new), out_root, run_id)
    return paths


def run_two_way_sync(state: State, landed: Landed, out_root: str, run_id: str) -> dict[str, str]:
    """Write how every drifted search is settled, and the conflicts that need a person."""
    settled = write_version(settle(drift_origin(state, landed)), f"{out_root}/settled", run_id)
    open_ = conflicts(state.accounts.sparkSession.read.parquet(settled))
    return {"settled": settled, "conflicts": write_version(open_, f"{out_root}/conflicts", run_id)}


def run_bootstrap(state: State, out_root: str, run_id: str) -> dict[str, str]:
    """Save a first config for every account that renders back to what the service holds."""
    config = bootstrap(state)
    docs = documents.state_documents(config.accounts.select("account_id"), config.local_vars, config.local_searches)
    return {"documents": save_documents(docs, out_root, run_id)}


def run_pull_landed(state: State, landed: Landed, out_root: str, run_id: str) -> dict[str, str]:
    """Write a starter document for every account whose latest responses have landed, and list
    the others in ``errors``."""
    paths = _write_faults(state, landed, out_root, run_id)
    paths["config"] = write_version(pull_from_landed(state, landed), f"{out_root}/config", run_id)
    variables, searches = _stored_config(state, paths["config"], "true")
    docs = documents.starter_documents(fetched_accounts(landed), variables.withColumnRenamed("pos", "tag_pos"), searches)
    paths["documents"] = save_documents(docs, out_root, run_id)
    return paths


def _write_faults(state: State, landed: Landed, out_root: str, run_id: str) -> dict[str, str]:
    faults = {
        "errors": missing_fetches(state, landed),
        "config_quarantine": configs.config_errors(landed.uploads),
        "fetch_quarantine": snapshots.snapshot_errors(landed.fetches),
    }
    return {name: write_version(rows, f"{out_root}/{name}", run_id) for name, rows in faults.items()}


def _stored_config(state: State, path: str, condition: str) -> tuple[DataFrame, DataFrame]:
    """Variables and searches of a written config table."""
    rows = state.accounts.sparkSession.read.parquet(path).filter(condition)
    variables = rows.filter("kind = 'var'").withColumnsRenamed({"name": "var_name", "value": "var_value"})
    return variables, rows.filter("kind = 'search'").withColumn("query", F.col("value"))


def run_export(state: State, out_dir: str) -> str:
    """Write the saved state of every configured account as TOML documents to a new folder."""
    keys = configured_accounts(state.accounts)
    documents.state_documents(keys, configured_vars(state), configured_searches(state)).write.parquet(out_dir)
    return out_dir
