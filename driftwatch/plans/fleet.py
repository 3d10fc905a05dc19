"""Fleet-level statistics: sketches and quantiles cheap enough for very large tenants,
repeated sync to a fixed point, and nested variable expansion."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions import PLACEHOLDER, template_problem
from driftwatch.operators.templatize import tag_id_pairs, templatize, value_pairs
from driftwatch.operators.variables import distinct_vars, merge_vars, pull_vars, tag_var_names
from driftwatch.plans.reconcile import DiffResult, configured_accounts
from driftwatch.sources.tables import State
from driftwatch.session import ship_with_tasks

ship_with_tasks(__name__)

# HLL sketch size: 2^14 buckets give ~0.8% relative standard error; small sets stay in
# the sketch's exact list mode.
HLL_LG_K = 14


def distinct_remote_queries_approx(remote_searches: DataFrame) -> DataFrame:
    """Distinct query texts per account, by a sketch that is exact for small sets.

    Each task sends one compact sketch per account, never its rows, whatever their number.
    """
    # Sketches leave out empty texts, so hashes are counted instead.
    sketch = F.hll_sketch_agg(F.xxhash64("query"), HLL_LG_K)
    estimated = F.round(F.hll_sketch_estimate(sketch)).cast("bigint").alias("distinct_queries")
    return remote_searches.groupBy("account_id").agg(estimated)


QUANTILES = [0.5, 0.9, 0.99]


def drift_size_quantiles(result: DiffResult) -> DataFrame:
    """Quantiles of per-account change counts (zero included) over compared accounts."""
    counts = result.drift.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = result.compared.join(counts, "account_id", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    stats = sizes.agg(
        F.percentile_approx("n", QUANTILES, 10_000).alias("qs"),
        F.max("n").alias("top"),
    )
    rows = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES + [1.0]]).alias("quantile"),
                        F.concat(F.col("qs"), F.array(F.col("top"))).alias("changes"))
    return stats.select(F.explode(rows).alias("r")).select(
        F.col("r.quantile").cast("double").alias("quantile"), F.col("r.changes").cast("bigint").alias("changes")
    ).filter(F.col("changes").isNotNull())


TOP_TAG_NAMES = 50


def popular_tag_names_approx(feed_tags: DataFrame) -> DataFrame:
    """The most common tag variable names by number of accounts.

    Counting distinct (var_name, account) pairs first keeps the key wide; the final
    per-name count combines map-side, so a name used by most accounts is no hot spot.
    The counts are exact, which meets any approximation bound.
    """
    pairs = tag_var_names(feed_tags).select("var_name", "account_id").distinct()
    return (
        pairs.groupBy("var_name").agg(F.count(F.lit(1)).alias("accounts"))
        .orderBy(F.col("accounts").desc(), F.col("var_name"))
        .limit(TOP_TAG_NAMES)
    )


# ------------------------------------------------------------------ repeated sync


def _sync_step(state: State, variables: DataFrame, pulled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One sync from (variables, has_config true) with the remote tables fixed."""
    ctx = tag_id_pairs(pulled).join(value_pairs(variables), "account_id", "full_outer")
    searches = templatize(state.remote_searches.select("account_id", "pos", "name", "query"), ctx,
                          ["tag_pairs", "value_pairs"])
    return merge_vars(variables, pulled.select("account_id", "var_name", "var_value")), searches


def _differs(a: DataFrame, b: DataFrame, keys: list[str], values: list[str], flag: str) -> DataFrame:
    """Accounts where ``a`` and ``b`` differ as sets of rows keyed by ``keys``."""
    left = a.select(*keys, F.struct(*values).alias("_a"))
    right = b.select(*keys, F.struct(*values).alias("_b"))
    both = left.join(right, keys, "full_outer")
    return both.filter(~F.col("_a").eqNullSafe(F.col("_b"))).select("account_id").distinct().withColumn(flag, F.lit(True))


def sync_until_stable(state: State) -> DataFrame:
    """Apply sync repeatedly (remote tables fixed) and report per account the first run
    after which nothing changes. Variables settle after one run (pulled values win and
    local-only names survive), so searches settle after at most two; three runs are
    computed and compared, which makes the bound a checked result rather than assumed."""
    configured = configured_accounts(state.accounts)
    pulled = pull_vars(state.feed_tags)
    v0 = distinct_vars(state.local_vars).join(configured, "account_id", "left_semi")
    s0 = state.local_searches.join(configured, "account_id", "left_semi").select("account_id", "pos", "name", "query")
    v1, s1 = _sync_step(state, v0, pulled)
    v2, s2 = _sync_step(state, v1, pulled)
    v3, s3 = _sync_step(state, v2, pulled)
    vk, sk = ["account_id", "var_name"], ["account_id", "pos"]
    flags = [
        _differs(v0, v1, vk, ["var_value"], "v01"), _differs(s0, s1, sk, ["name", "query"], "s01"),
        _differs(v1, v2, vk, ["var_value"], "v12"), _differs(s1, s2, sk, ["name", "query"], "s12"),
        _differs(v2, v3, vk, ["var_value"], "v23"), _differs(s2, s3, sk, ["name", "query"], "s23"),
    ]
    out = state.accounts.select("account_id")
    for f in flags:
        out = out.join(f, "account_id", "left")
    d01 = F.coalesce("v01", F.lit(False)) | F.coalesce("s01", F.lit(False))
    d12 = F.coalesce("v12", F.lit(False)) | F.coalesce("s12", F.lit(False))
    d23 = F.coalesce("v23", F.lit(False)) | F.coalesce("s23", F.lit(False))
    fixpoint = F.when(~d01, 0).when(~d12, 1).when(~d23, 2).otherwise(3)
    return out.select("account_id", fixpoint.cast("int").alias("fixpoint_run"), d12.alias("second_run_changes"))


# ------------------------------------------------------------------ nested variables

_PLACEHOLDER_RE = re.compile(PLACEHOLDER)


def _expand_account(names: list, texts: list, validity: list) -> list[tuple]:
    """Expansion of one account's variables (a small graph: one config):
    ``(var_name, status, expanded, depth)`` per variable.

    A variable is expanded once all that it refers to are; what is left over refers to a
    cycle. Chains of any length work, as nothing calls itself."""
    values = dict(zip(names, texts))
    valid = dict(zip(names, validity))
    refs = {n: [m for m in _PLACEHOLDER_RE.findall(v) if m in values] if valid[n] else [] for n, v in values.items()}

    def reach_invalid(start: str) -> bool:
        seen, todo = set(), [start]
        while todo:
            n = todo.pop()
            if n in seen:
                continue
            seen.add(n)
            if not valid[n]:
                return True
            todo.extend(refs[n])
        return False

    users: dict[str, list[str]] = {n: [] for n in values}
    open_refs = {n: len(set(found)) for n, found in refs.items()}
    for n, found in refs.items():
        for m in set(found):
            users[m].append(n)
    done: dict[str, tuple[str, int]] = {}
    ready = [n for n, count in open_refs.items() if not count]
    while ready:
        n = ready.pop()
        text = _PLACEHOLDER_RE.sub(lambda mt: done[mt.group(1)][0] if mt.group(1) in done else "", values[n]) if valid[n] else ""
        done[n] = text, max((done[m][1] + 1 for m in refs[n]), default=0)
        for user in users[n]:
            open_refs[user] -= 1
            if not open_refs[user]:
                ready.append(user)
    rows = []
    for n in values:
        if reach_invalid(n):
            rows.append((n, "invalid", None, None))
        elif n in done:
            rows.append((n, "ok", *done[n]))
        else:
            rows.append((n, "cycle", None, None))
    return rows


# Accounts whose variable graphs one Python call walks: enough to spread the fixed cost
# of a call, few enough that a call's rows stay small.
ACCOUNTS_PER_CALL = 256


def _expand_accounts(pdf: pd.DataFrame) -> pd.DataFrame:
    """The accounts of one call, walked one after another over plain lists."""
    pdf = pdf.sort_values("account_id", kind="stable")
    accounts = pdf["account_id"].tolist()
    names, texts, validity = pdf["var_name"].tolist(), pdf["var_value"].tolist(), pdf["valid"].tolist()
    rows = []
    start = 0
    while start < len(accounts):
        end = start
        while end < len(accounts) and accounts[end] == accounts[start]:
            end += 1
        for row in _expand_account(names[start:end], texts[start:end], validity[start:end]):
            rows.append((accounts[start], *row))
        start = end
    out = pd.DataFrame(rows, columns=["account_id", "var_name", "status", "expanded", "depth"])
    out["depth"] = out["depth"].astype("Int32")
    return out


def nested_var_expansion(local_vars: DataFrame) -> DataFrame:
    """Fully expand variables that refer to other variables; report cycles and
    invalid templates. Validity is computed in the JVM; the per-account reference graph
    (one config's variables) is walked in ``applyInPandas``, about
    :data:`ACCOUNTS_PER_CALL` accounts per call (accounts are hashed into calls, so the
    number of calls follows the number of accounts)."""
    lv = distinct_vars(local_vars).withColumn("valid", template_problem(F.col("var_value")).isNull())
    accounts = lv.agg(F.approx_count_distinct("account_id").alias("n")).first()["n"]
    calls = max(1, -(-int(accounts) // ACCOUNTS_PER_CALL))
    schema = "account_id bigint, var_name string, status string, expanded string, depth int"
    return (
        lv.withColumn("_call", F.pmod(F.xxhash64("account_id"), F.lit(calls)))
        .groupBy("_call")
        .applyInPandas(_expand_accounts, schema)
    )
