"""Runnable jobs: each function takes a session and the folder holding the tables
(``{root}/{table}.parquet``) and returns the job's result as a DataFrame.

Jobs whose purpose includes writing outputs (versioned state, documents, streams) also
have a ``run_*`` function in :mod:`driftwatch.plans` or :mod:`driftwatch.streaming`
that takes an output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.operators.changes import change_report
from driftwatch.operators.render import render_searches as _render
from driftwatch.operators.variables import annotated_tags as _annotated
from driftwatch.operators.variables import pull_vars as _pull_vars
from driftwatch.operators.variables import tag_var_names as _tag_var_names
from driftwatch.plans import audit, bootstrap, documents, fleet, history, impact, in_place, landed, origin, reconcile, suggest, timeline, two_way, validity
from driftwatch.plans.push_schedule import push_schedule as _push_schedule
from driftwatch.session import materialize
from driftwatch.sources import configs, snapshots
from driftwatch.sources.tables import read_state, read_table


def _parsed_uploads(spark: SparkSession, root: str) -> DataFrame:
    return configs.parse_uploads(read_table(spark, root, "config_docs"))


def _parsed_fetches(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.classify_fetches(read_table(spark, root, "api_snapshots"))


def _landed(spark: SparkSession, root: str) -> landed.Landed:
    return landed.Landed.parse(read_table(spark, root, "config_docs"), read_table(spark, root, "api_snapshots"))


# ----------------------------------------------------------------------- pull


def pull_vars(spark: SparkSession, root: str) -> DataFrame:
    return _pull_vars(read_table(spark, root, "feed_tags")).select("account_id", "var_name", "var_value", "tag_name")


def pull_searches(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.pull_searches(read_state(spark, root)).select("account_id", "pos", "name", "query")


def pull_documents(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root)
    pulled = reconcile.pull_searches(state)
    keys = pulled.select("account_id").unionByName(state.feed_tags.select("account_id")).distinct()
    return documents.starter_documents(keys, _pull_vars(state.feed_tags), pulled)


def pull_unrenderable(spark: SparkSession, root: str) -> DataFrame:
    return audit.pull_unrenderable(reconcile.pull_searches(read_state(spark, root), keep_remote=True))


def tag_var_names(spark: SparkSession, root: str) -> DataFrame:
    return _tag_var_names(read_table(spark, root, "feed_tags"))


def templatize_tag_ids(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.templatize_tag_ids(read_state(spark, root)).select("account_id", "pos", "name", "query")


def annotated_tags(spark: SparkSession, root: str) -> DataFrame:
    return _annotated(read_table(spark, root, "feed_tags")).drop("winner_tag_id")


def tag_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return audit.tag_name_collisions(read_table(spark, root, "feed_tags"))


# ----------------------------------------------------------------------- render and diff


def render_searches(spark: SparkSession, root: str) -> DataFrame:
    out = _render(read_table(spark, root, "local_searches"), read_table(spark, root, "local_vars"), escape=True)
    return out.filter(F.col("problem").isNull()).select("account_id", "pos", "name", "query", "rendered")


def render_searches_unescaped(spark: SparkSession, root: str) -> DataFrame:
    out = _render(read_table(spark, root, "local_searches"), read_table(spark, root, "local_vars"), escape=False)
    return out.filter(F.col("problem").isNull()).select("account_id", "pos", "name", "query", "rendered")


def latest_local_searches(spark: SparkSession, root: str) -> DataFrame:
    return audit.latest_local_searches(read_table(spark, root, "local_searches"))


def diff_changes(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.diff(read_state(spark, root)).changes


def diff_changes_unescaped(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.diff(read_state(spark, root), escape=False).changes


def diff_errors(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.diff(read_state(spark, root)).errors


def diff_report(spark: SparkSession, root: str) -> DataFrame:
    return change_report(reconcile.diff(read_state(spark, root)).changes)


def drift_summary(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root)
    return reconcile.diff_summary(reconcile.diff(state), state.accounts)


def escape_only_updates(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root)
    return audit.escape_only_updates(state, reconcile.diff(state))


def rename_candidates(spark: SparkSession, root: str) -> DataFrame:
    return audit.rename_candidates(reconcile.diff(read_state(spark, root)))


def fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root)
    return audit.fleet_summary(state, reconcile.diff(state))


def drift_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return fleet.drift_size_quantiles(reconcile.diff(read_state(spark, root)))


# ----------------------------------------------------------------------- sync and push


def sync_vars(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.sync(read_state(spark, root)).local_vars


def sync_documents(spark: SparkSession, root: str) -> DataFrame:
    synced = reconcile.sync(read_state(spark, root))
    return documents.state_documents(synced.accounts.select("account_id"), synced.local_vars, synced.local_searches)


def sync_losses(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.sync_losses(read_state(spark, root))


def sync_until_stable(spark: SparkSession, root: str) -> DataFrame:
    return fleet.sync_until_stable(read_state(spark, root))


def export_state_documents(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root)
    keys = reconcile.configured_accounts(state.accounts)
    return documents.state_documents(keys, reconcile.configured_vars(state), reconcile.configured_searches(state))


def push_result(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.push_result(reconcile.diff(read_state(spark, root)))


def push_requests(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root)
    return reconcile.push_requests(reconcile.diff(state), state.remote_searches, read_table(spark, root, "remote_search_ids"))


def push_schedule(spark: SparkSession, root: str) -> DataFrame:
    return _push_schedule(push_requests(spark, root))


def residual_drift_after_push(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root)
    return reconcile.residual_drift(state, reconcile.diff(state)).changes


# ----------------------------------------------------------------------- audits


def tag_id_prefix_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audit.tag_id_prefix_conflicts(read_table(spark, root, "feed_tags"))


def var_value_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return audit.var_value_overlaps(read_table(spark, root, "local_vars"))


def stale_tag_vars(spark: SparkSession, root: str) -> DataFrame:
    return audit.stale_tag_vars(read_state(spark, root))


def undefined_placeholders(spark: SparkSession, root: str) -> DataFrame:
    return audit.undefined_placeholders(read_state(spark, root))


def unused_vars(spark: SparkSession, root: str) -> DataFrame:
    return audit.unused_vars(read_state(spark, root))


def duplicate_search_names(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_search_names(read_state(spark, root))


def orphan_tag_references(spark: SparkSession, root: str) -> DataFrame:
    return audit.orphan_tag_references(read_state(spark, root))


def tag_reference_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.tag_reference_counts(read_state(spark, root))


def nested_var_expansion(spark: SparkSession, root: str) -> DataFrame:
    return fleet.nested_var_expansion(read_table(spark, root, "local_vars"))


def distinct_remote_queries_approx(spark: SparkSession, root: str) -> DataFrame:
    return fleet.distinct_remote_queries_approx(read_table(spark, root, "remote_searches"))


def popular_tag_names_approx(spark: SparkSession, root: str) -> DataFrame:
    return fleet.popular_tag_names_approx(read_table(spark, root, "feed_tags"))


# ----------------------------------------------------------------------- landed data


def ingest_config_searches(spark: SparkSession, root: str) -> DataFrame:
    return landed.ingest_config_searches(materialize(_parsed_uploads(spark, root)))


def ingest_config_vars(spark: SparkSession, root: str) -> DataFrame:
    return landed.ingest_config_vars(materialize(_parsed_uploads(spark, root)))


def ingest_config_errors(spark: SparkSession, root: str) -> DataFrame:
    return configs.config_errors(_parsed_uploads(spark, root))


def parse_config_docs(spark: SparkSession, root: str) -> DataFrame:
    uploads = materialize(_parsed_uploads(spark, root)).filter("valid")
    by_name = Window.partitionBy("doc_id").orderBy("var_name")
    var_rows = configs.upload_vars(uploads).select(
        "doc_id", "account_id", F.lit("var").alias("kind"), (F.row_number().over(by_name) - 1).cast("bigint").alias("pos"),
        F.col("var_name").alias("name"), F.col("var_value").alias("value"),
    )
    search_rows = configs.upload_searches(uploads).select(
        "doc_id", "account_id", F.lit("search").alias("kind"), "pos", "name", F.col("query").alias("value")
    )
    return var_rows.unionByName(search_rows)


def upsert_accounts(spark: SparkSession, root: str) -> DataFrame:
    return landed.upsert_accounts(read_table(spark, root, "accounts"), materialize(_parsed_uploads(spark, root)))


def upsert_local_searches(spark: SparkSession, root: str) -> DataFrame:
    return landed.upsert_local_searches(read_table(spark, root, "local_searches"), materialize(_parsed_uploads(spark, root)))


def upsert_local_vars(spark: SparkSession, root: str) -> DataFrame:
    return landed.upsert_local_vars(read_table(spark, root, "local_vars"), materialize(_parsed_uploads(spark, root)))


def ingest_remote_searches(spark: SparkSession, root: str) -> DataFrame:
    return landed.ingest_remote_searches(materialize(_parsed_fetches(spark, root)))


def ingest_remote_tags(spark: SparkSession, root: str) -> DataFrame:
    return landed.ingest_remote_tags(materialize(_parsed_fetches(spark, root)))


def ingest_snapshot_errors(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_errors(_parsed_fetches(spark, root))


def parse_search_payloads(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.flatten_items(_parsed_fetches(spark, root), snapshots.SAVED_SEARCHES)


def parse_tag_payloads(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.flatten_items(_parsed_fetches(spark, root), snapshots.TAGS)


def upsert_remote_searches(spark: SparkSession, root: str) -> DataFrame:
    return landed.upsert_remote_searches(read_table(spark, root, "remote_searches"), materialize(_parsed_fetches(spark, root)))


def upsert_feed_tags(spark: SparkSession, root: str) -> DataFrame:
    return landed.upsert_feed_tags(read_table(spark, root, "feed_tags"), materialize(_parsed_fetches(spark, root)))


def drift_from_landed(spark: SparkSession, root: str) -> DataFrame:
    return landed.drift_from_landed(read_state(spark, root), _landed(spark, root)).changes


def drift_origin(spark: SparkSession, root: str) -> DataFrame:
    return origin.drift_origin(read_state(spark, root), _landed(spark, root))


def reconcile_errors(spark: SparkSession, root: str) -> DataFrame:
    return landed.reconcile_errors(read_state(spark, root), _landed(spark, root))


def snapshot_freshness(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_freshness(read_table(spark, root, "accounts"), materialize(_parsed_fetches(spark, root)))


def remote_change_history(spark: SparkSession, root: str) -> DataFrame:
    return history.remote_change_history(materialize(_parsed_fetches(spark, root)))


def config_change_history(spark: SparkSession, root: str) -> DataFrame:
    return history.config_change_history(materialize(_parsed_uploads(spark, root)))


def tag_rename_history(spark: SparkSession, root: str) -> DataFrame:
    return history.tag_rename_history(materialize(_parsed_fetches(spark, root)))


def out_of_order_fetches(spark: SparkSession, root: str) -> DataFrame:
    return history.out_of_order_fetches(read_table(spark, root, "api_snapshots"))


def drift_timeline(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Daily drift for every day of ``year`` (UTC), from the landings saved or fetched
    before each day's end."""
    return timeline.drift_timeline(read_state(spark, root), _landed(spark, root), dt.date(year, 1, 1), dt.date(year, 12, 31))


def pull_from_landed(spark: SparkSession, root: str) -> DataFrame:
    return landed.pull_from_landed(read_state(spark, root), _landed(spark, root))


def sync_from_landed(spark: SparkSession, root: str) -> DataFrame:
    return landed.sync_from_landed(read_state(spark, root), _landed(spark, root))


def sync_in_place(spark: SparkSession, root: str) -> DataFrame:
    return in_place.sync_in_place(read_state(spark, root), _landed(spark, root), read_table(spark, root, "config_docs"))


def two_way_sync(spark: SparkSession, root: str) -> DataFrame:
    drift = origin.drift_origin(read_state(spark, root), _landed(spark, root))
    return two_way.settle(drift).select("account_id", "name", "outcome", "query")


def state_history(spark: SparkSession, root: str) -> DataFrame:
    return validity.state_history(_landed(spark, root))


def bootstrap_configs(spark: SparkSession, root: str) -> DataFrame:
    return bootstrap.config_rows(bootstrap.bootstrap(read_state(spark, root)))


def var_impact(spark: SparkSession, root: str) -> DataFrame:
    return impact.var_impact(read_table(spark, root, "local_vars"), read_table(spark, root, "local_searches"))


def suggested_vars(spark: SparkSession, root: str) -> DataFrame:
    return suggest.suggested_vars(reconcile.pull_searches(read_state(spark, root)))
