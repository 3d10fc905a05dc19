"""Sync into the config file that the user wrote, instead of writing a new one.

The synced state is that of :func:`driftwatch.plans.landed.sync_from_landed`. It is edited into
the text of each account's latest upload, so comments, layout and tables that mean nothing here
stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.plans.landed import Landed, fetched_accounts, sync_from_landed
from driftwatch.session import ship_with_tasks
from driftwatch.sources import configs
from driftwatch.sources.batches import small_slices
from driftwatch.sources.config_edit import edit_config
from driftwatch.sources.tables import State

ship_with_tasks(__name__)

EDITED = "account_id bigint, doc_id bigint, body string, changed boolean"


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches):
        bodies = []
        for row in batch.select(["body", "entries"]).to_pylist():
            entries = sorted(row["entries"] or [], key=lambda entry: entry["pos"])
            variables = {entry["name"]: entry["value"] for entry in entries if entry["kind"] == "var"}
            searches = [(entry["name"], entry["value"]) for entry in entries if entry["kind"] == "search"]
            bodies.append((edit_config(row["body"], variables, searches), row["body"]))
        columns = [pa.array([new for new, _ in bodies], pa.string()), pa.array([new != old for new, old in bodies], pa.bool_())]
        yield pa.RecordBatch.from_arrays([batch["account_id"], batch["doc_id"], *columns], ["account_id", "doc_id", "body", "changed"])


def edit_uploads(synced: DataFrame, accounts: DataFrame, uploads: DataFrame, config_docs: DataFrame) -> DataFrame:
    """The latest upload of each of ``accounts``, edited to hold exactly the ``synced`` entries
    (``account_id``, ``kind``, ``pos``, ``name``, ``value``).

    Accounts whose latest upload has no body, and those without one, have no row. An account
    without entries keeps its text but for the entries in it.
    """
    latest = configs.latest_uploads(uploads).filter("has_body").select("account_id", "doc_id").join(accounts, "account_id", "left_semi")
    bodies = configs.distinct_uploads(config_docs.join(latest.select("doc_id"), "doc_id", "left_semi")).select("doc_id", "body")
    # A document is one row, so what it is to hold has to be one as well.
    entries = synced.groupBy("account_id").agg(F.collect_list(F.struct("kind", "pos", "name", "value")).alias("entries"))
    rows = latest.join(bodies, "doc_id").join(entries, "account_id", "left")
    return rows.select("account_id", "doc_id", "body", "entries").mapInArrow(_edit, EDITED)


def sync_in_place(state: State, landed: Landed, config_docs: DataFrame) -> DataFrame:
    """Each fetched account's latest upload, edited to the state after a sync: ``account_id``,
    ``doc_id``, ``body`` and whether it ``changed``."""
    synced = sync_from_landed(state, landed).filter("synced")
    return edit_uploads(synced, fetched_accounts(landed), landed.uploads, config_docs)
