"""The reconcile commands as DataFrame jobs over many accounts: pull, diff, sync, push.

* pull  – turn the service's tags into tag-id variables and its literal searches into
  templates (tag ids first, then the account's local variable values).
* diff  – render both sides, each with its own variables, and classify every search
  name as create, update or delete. Accounts with any invalid template are withheld
  as a whole, so a bad row never turns into a false delete.
* sync  – replace local searches by the pulled ones and merge variables.
* push  – apply a change set to the observed state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions import render_template, replace_each, template_problem
from driftwatch.operators.changes import apply_changes, compare_searches, latest_by_name, order_changes
from driftwatch.operators.places import number_within
from driftwatch.operators.skew import HotKeys, hot_keys, name_splits, salted_join
from driftwatch.operators.templatize import tag_id_pairs, templatize, value_pairs
from driftwatch.operators.variables import distinct_vars, merge_vars, pull_vars, vars_map
from driftwatch.schemas import CHANGE_COLUMNS
from driftwatch.session import materialize
from driftwatch.sources.tables import State

ACCOUNT = ("account_id",)
#: Where the service keeps saved searches.
SEARCHES_PATH = "/v2/saved_searches"


def job_hot_keys(state: State, scope: Sequence[str] = ACCOUNT) -> HotKeys:
    """The heaviest accounts of a job's search tables, found once from narrow scans and
    shared by every skew-safe join of the job."""
    scope = list(scope)
    ids = state.local_searches.select(*scope).unionByName(state.remote_searches.select(*scope))
    return hot_keys(ids, scope)


def configured_accounts(accounts: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Accounts that have a saved config (possibly empty); one row each (the manifest
    holds one row per account)."""
    return accounts.filter(F.col("has_config")).select(*scope)


def configured_vars(state: State, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Local variables of configured accounts only: an absent config has none."""
    lv = distinct_vars(state.local_vars, scope)
    return lv.join(configured_accounts(state.accounts, scope), list(scope), "left_semi")


def configured_searches(state: State, scope: Sequence[str] = ACCOUNT, hot: HotKeys | None = None) -> DataFrame:
    """Local searches of configured accounts only."""
    configured = configured_accounts(state.accounts, scope)
    return salted_join(state.local_searches, configured, list(scope), "left_semi", spread=["pos"], hot=hot)


# --------------------------------------------------------------------------- pull


def pull_context(state: State, scope: Sequence[str] = ACCOUNT, local_vars: DataFrame | None = None) -> DataFrame:
    """One row per account: the tag-id pairs and (for configured accounts) value pairs."""
    tags = tag_id_pairs(pull_vars(state.feed_tags, scope), scope)
    lv = configured_vars(state, scope) if local_vars is None else local_vars
    return tags.join(value_pairs(lv, scope), list(scope), "full_outer")


def pull_searches(state: State, scope: Sequence[str] = ACCOUNT, keep_remote: bool = False,
                  local_vars: DataFrame | None = None, hot: HotKeys | None = None) -> DataFrame:
    """Every remote search turned into a template; duplicate names all stay.

    ``local_vars`` overrides the variables used for value templating (by default the
    configured accounts' saved variables). With ``keep_remote`` the literal text is
    kept as ``remote_query``.
    """
    remote = state.remote_searches.select(*scope, "pos", "name", "query")
    if keep_remote:
        remote = remote.withColumn("remote_query", F.col("query"))
    ctx = pull_context(state, scope, local_vars)
    return templatize(remote, ctx, ["tag_pairs", "value_pairs"], scope, hot=hot)


def templatize_tag_ids(state: State, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Remote searches with literal tag ids turned into tag-variable placeholders only."""
    ctx = tag_id_pairs(pull_vars(state.feed_tags, scope), scope)
    remote = state.remote_searches.select(*scope, "pos", "name", "query")
    return templatize(remote, ctx, ["tag_pairs"], scope)


# --------------------------------------------------------------------------- diff


@dataclass(frozen=True)
class DiffResult:
    """The comparison of both sides. Only ``changes`` numbers the rows, so jobs that don't
    need ``seq`` read ``drift``."""

    names: DataFrame        # scope, name, op (null: equal), template, old_query, new_query
    errors: DataFrame       # scope, stage, pos, name, message
    compared: DataFrame     # scope: configured accounts that are not withheld
    scope: tuple[str, ...]
    hot: HotKeys

    @property
    def drift(self) -> DataFrame:
        """The change set without ``seq``."""
        return self.names.filter(F.col("op").isNotNull())

    @cached_property
    def changes(self) -> DataFrame:
        """The change set: scope, seq, name, op, template, old_query, new_query."""
        drift, splits = self.drift, None
        if self.hot.rows:
            # Cutting heavy accounts into ranges reads the change set several times.
            drift = materialize(drift)
            splits = name_splits(drift.select(*self.hot.keys, "name"), self.hot)
        ordered = order_changes(drift, self.scope, splits)
        return ordered.select(*self.scope, *[c for c in CHANGE_COLUMNS if c != "account_id"])


def invalid_templates(searches: DataFrame, stage: str, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Searches that are no valid template: scope, stage, pos, name, message.

    Works on stored text of either side. Turning tag ids into placeholders never makes a
    text valid or invalid: it puts a whole placeholder behind ``tag_id:``, which no
    placeholder can contain.
    """
    return searches.filter(F.contains("query", F.lit("{{"))).select(
        *scope, F.lit(stage).alias("stage"), "pos", "name", template_problem(F.col("query")).alias("message")
    ).filter(F.col("message").isNotNull())


def desired_side(state: State, accounts: DataFrame, escape: bool, scope: Sequence[str], hot: HotKeys) -> DataFrame:
    """Local searches of ``accounts``, rendered with local variables; the last of each name."""
    ctx = accounts.join(vars_map(state.local_vars, scope), list(scope), "left")
    rows = salted_join(state.local_searches.select(*scope, "pos", "name", "query"), ctx, list(scope), "inner", spread=["pos"], hot=hot)
    return _resolved(rows, escape, scope)


def current_side(state: State, accounts: DataFrame, escape: bool, scope: Sequence[str], hot: HotKeys) -> DataFrame:
    """Remote searches of ``accounts`` after tag-id templating, rendered with the pulled tag
    variables; the last of each name."""
    pv = pull_vars(state.feed_tags, scope)
    ctx = accounts.join(tag_id_pairs(pv, scope), list(scope), "left").join(
        vars_map(pv.select(*scope, "var_name", "var_value"), scope), list(scope), "left")
    rows = salted_join(state.remote_searches.select(*scope, "pos", "name", "query"), ctx, list(scope), "inner", spread=["pos"], hot=hot)
    return _resolved(rows.withColumn("query", replace_each(F.col("query"), F.col("tag_pairs"))), escape, scope)


def _resolved(rows: DataFrame, escape: bool, scope: Sequence[str]) -> DataFrame:
    rendered = render_template(F.col("query"), F.col("vars"), escape)
    texts = rows.select(*scope, "pos", "name", rendered.alias("rendered"), F.col("query").alias("template"))
    return latest_by_name(texts, ["rendered", "template"], scope)


def diff(state: State, escape: bool = True, scope: Sequence[str] = ACCOUNT, hot: HotKeys | None = None) -> DiffResult:
    """The drift of every configured account: its remote searches against its local ones.

    Every stored row is validated first, shadowed ones too; an account with an invalid one
    is withheld before anything is rendered.
    """
    scope = list(scope)
    hot = job_hot_keys(state, scope) if hot is None else hot
    configured = configured_accounts(state.accounts, scope)
    invalid = invalid_templates(state.local_searches, "desired", scope).unionByName(
        invalid_templates(state.remote_searches, "current", scope))
    compared = configured.join(invalid.select(*scope).distinct(), scope, "left_anti")
    names = compare_searches(
        current_side(state, compared, escape, scope, hot), desired_side(state, compared, escape, scope, hot), scope)
    errors = salted_join(invalid, configured, scope, "left_semi", spread=["pos"], hot=hot)
    return DiffResult(names=names, errors=errors, compared=compared, scope=tuple(scope), hot=hot)


def diff_summary(result: DiffResult, accounts: DataFrame, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Per configured account: creates, updates, deletes and whether it was withheld."""
    scope = list(scope)
    counts = result.drift.groupBy(*scope).agg(
        F.count(F.when(F.col("op") == "create", 1)).alias("creates"),
        F.count(F.when(F.col("op") == "update", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
    )
    compared = result.compared.withColumn("_compared", F.lit(True))
    out = configured_accounts(accounts, scope).join(compared, scope, "left").join(counts, scope, "left")
    return out.select(
        *scope,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("creates", "updates", "deletes")],
        F.col("_compared").isNull().alias("withheld"),
    )


# --------------------------------------------------------------------------- sync


@dataclass(frozen=True)
class SyncResult:
    accounts: DataFrame     # scope, has_config (true for every synced account)
    local_vars: DataFrame   # scope, var_name, var_value
    local_searches: DataFrame  # scope, pos, name, query


def sync(state: State, scope: Sequence[str] = ACCOUNT) -> SyncResult:
    """Replace local searches by the pulled ones and merge variables, for every account.

    Queries are templatized with the *old* local variables; the merged (new) variables
    are saved. An absent config counts as empty.
    """
    scope = list(scope)
    hot = job_hot_keys(state, scope)
    keys = state.accounts.select(*scope).distinct()
    pulled = pull_vars(state.feed_tags, scope).select(*scope, "var_name", "var_value")
    merged = merge_vars(configured_vars(state, scope), pulled, scope).join(keys, scope, "left_semi")
    searches = salted_join(pull_searches(state, scope, hot=hot), keys, scope, "left_semi", spread=["pos"], hot=hot)
    accounts = keys.withColumn("has_config", F.lit(True))
    return SyncResult(accounts=accounts, local_vars=merged, local_searches=searches)


def sync_losses(state: State, scope: Sequence[str] = ACCOUNT) -> DataFrame:
    """Local searches (latest per name) that sync would drop or rewrite."""
    scope = list(scope)
    hot = job_hot_keys(state, scope)
    local = latest_by_name(configured_searches(state, scope, hot), ["query"], scope)
    pulled = latest_by_name(pull_searches(state, scope, hot=hot), ["query"], scope).select(
        *scope, "name", F.col("query").alias("synced_query")
    )
    joined = local.join(pulled, [*scope, "name"], "left")
    status = F.when(F.col("synced_query").isNull(), "dropped").when(
        F.col("synced_query") != F.col("query"), "changed"
    )
    return joined.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        *scope, "name", "status", F.col("query").alias("local_query"), "synced_query"
    )


# --------------------------------------------------------------------------- push


def push_result(result: DiffResult) -> DataFrame:
    """The observed searches of each compared account after applying its change set."""
    return apply_changes(result.names, result.scope)


def push_requests(result: DiffResult, remote_searches: DataFrame, search_ids: DataFrame) -> DataFrame:
    """The service calls that apply each change, in the order of ``seq`` and ``pos``.

    Create is a POST of the new search, update a PATCH of the search that counts for its
    name, delete a DELETE of every search of that name (else an earlier one would show up).
    The service addresses existing searches by ``search_id``; where that isn't known yet,
    ``ready`` is false, ``path`` null, and the call has to wait for the next fetch.
    ``call_no`` numbers each account's calls from 1.
    """
    scope = list(result.scope)
    keys = [*scope, "name"]
    last = F.max("pos").over(Window.partitionBy(*keys))
    places = remote_searches.select(*keys, "pos").withColumn("_last", F.col("pos") == last)
    ids = search_ids.groupBy(*scope, "pos").agg(F.max("search_id").alias("search_id"))
    known = places.join(ids, [*scope, "pos"], "left")
    calls = result.changes.join(known, keys, "left").filter((F.col("op") != "update") | F.col("_last"))
    method = F.when(F.col("op") == "create", "POST").when(F.col("op") == "update", "PATCH").otherwise("DELETE")
    body = F.when(F.col("op") != "delete", F.to_json(F.struct("name", F.col("new_query").alias("query"))))
    ready = (F.col("op") == "create") | F.col("search_id").isNotNull()
    path = F.when(F.col("op") == "create", F.lit(SEARCHES_PATH + ".json")).otherwise(F.concat(F.lit(SEARCHES_PATH + "/"), "search_id", F.lit(".json")))
    calls = calls.select(
        *scope, "seq", "pos", "op", method.alias("method"), "search_id", "name", body.alias("body"), ready.alias("ready"), path.alias("path"))
    # A create has no place on the service's side.
    ordered = materialize(calls.withColumn("_pos", F.coalesce("pos", F.lit(-1))))
    numbered = number_within(ordered, scope, ["seq", "_pos"], "call_no", result.hot).drop("_pos")
    return numbered.withColumn("call_no", F.col("call_no").cast("int"))


def residual_drift(state: State, result: DiffResult, escape: bool = True, scope: Sequence[str] = ACCOUNT) -> DiffResult:
    """Diff again after the change set is applied, for the accounts compared before.

    The pushed texts become the remote searches (tag ids in them are templatized again);
    everything else is unchanged. Remaining rows show desired texts that are not fixed
    points of render after templatize.
    """
    scope = list(scope)
    pushed = materialize(push_result(result).withColumn("pos", F.xxhash64("name")))
    compared = materialize(result.compared.withColumn("has_config", F.lit(True)))
    second = state.replace(remote_searches=pushed, accounts=compared)
    return diff(second, escape=escape, scope=scope)

