"""Diagnostics over the state tables: naming collisions, stale or unused variables,
templating hazards and tag references. None of them emits all pairs of a group:
pair-shaped questions are answered through an equi-join on a derived key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions import placeholder_names, render_template, template_problem
from driftwatch.operators.changes import latest_by_name
from driftwatch.operators.render import attach_vars
from driftwatch.operators.variables import annotated_tags, distinct_vars, pull_vars
from driftwatch.plans.reconcile import DiffResult, configured_accounts
from driftwatch.sources.tables import State

ACCOUNT = ["account_id"]
# Tag ids have at most 20 decimal digits.
MAX_ID_DIGITS = 20
# Longest key used to find candidate substrings of variable values.
SUBSTRING_KEY = 4
# Characters of a value that candidates are compared on before the whole values are.
SUBSTRING_START = 16
# Places whose substrings are taken from one stretch of a long value.
STRETCH = 64


def latest_local_searches(local_searches: DataFrame) -> DataFrame:
    return latest_by_name(local_searches, ["query"]).select("account_id", "name", "pos", "query", "copies")


def duplicate_search_names(state: State) -> DataFrame:
    sides = state.local_searches.withColumn("side", F.lit("local")).unionByName(
        state.remote_searches.withColumn("side", F.lit("remote"))
    )
    per_name = sides.groupBy("account_id", "side", "name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("pos").alias("winning_pos"),
        F.count_distinct("query").alias("distinct_queries"),
    )
    return per_name.filter(F.col("copies") >= 2)


def tag_name_collisions(feed_tags: DataFrame) -> DataFrame:
    return annotated_tags(feed_tags).filter(~F.col("wins")).select(
        "account_id", "pos", "tag_id", "name", "var_name", "winner_tag_id"
    )


def stale_tag_vars(state: State) -> DataFrame:
    lv = distinct_vars(state.local_vars).join(configured_accounts(state.accounts), ACCOUNT, "left_semi")
    lv = lv.filter(F.col("var_name").endswith("_tag_id"))
    pv = pull_vars(state.feed_tags).select("account_id", "var_name", F.col("var_value").alias("current_value"))
    joined = lv.join(pv, ["account_id", "var_name"], "left")
    status = F.when(F.col("current_value").isNull(), "orphan").when(F.col("current_value") != F.col("var_value"), "stale")
    return joined.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "account_id", "var_name", "var_value", "current_value", "status"
    )


def undefined_placeholders(state: State) -> DataFrame:
    valid = state.local_searches.filter(template_problem(F.col("query")).isNull())
    used = valid.select(
        "account_id", "pos", "name", F.explode(F.array_distinct(placeholder_names(F.col("query")))).alias("var_name")
    )
    known = distinct_vars(state.local_vars).select("account_id", "var_name")
    return used.join(known, ["account_id", "var_name"], "left_anti").select("account_id", "pos", "name", "var_name")


def unused_vars(state: State) -> DataFrame:
    lv = distinct_vars(state.local_vars)
    from_searches = state.local_searches.select(
        "account_id", F.explode(placeholder_names(F.col("query"))).alias("var_name")
    )
    from_vars = lv.select(
        "account_id", F.col("var_name").alias("_src"), F.explode(placeholder_names(F.col("var_value"))).alias("var_name")
    ).filter(F.col("_src") != F.col("var_name")).drop("_src")
    referenced = from_searches.unionByName(from_vars).distinct()
    return lv.join(referenced, ["account_id", "var_name"], "left_anti").select("account_id", "var_name", "var_value")


def _pieces(text: Column, size: Column, length: Column, width: Column) -> Column:
    """Distinct substrings of ``text`` (``size`` characters) from each place that has ``length``
    characters left, each up to ``width`` of them. Taken from short stretches, as finding a
    character costs the characters before it."""
    stretches = F.transform(
        F.sequence(F.lit(1), size - length + 1, F.lit(STRETCH)), lambda i: F.substring(text, i, F.lit(STRETCH - 1) + width)
    )
    return F.array_distinct(F.flatten(F.transform(stretches, lambda part: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(STRETCH), F.length(part) - length + 1)), lambda i: F.substring(part, i, width)
    ))))


def _mark(key: Column) -> Column:
    """One of 64 bits, chosen by the key's hash."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(key), F.lit(64)))


def var_value_overlaps(local_vars: DataFrame) -> DataFrame:
    """Pairs (inner, outer) of one account where inner's value occurs in outer's.

    Candidates meet on a short key: the first ``k`` characters of the inner value
    (k = min(length, 4)) must be one of the outer value's substrings of length k. Outer
    values contribute their 4-character substrings, and shorter ones only in accounts
    that have a value so short. A substring brings the few characters from its start on,
    which rule out most candidates, but never the whole value, and most of those that are
    no key of the account are left out by a bit mask of its keys. So what is shuffled and
    sorted grows with the text, not with its square; ``contains`` then confirms each
    remaining candidate exactly.
    """
    lv = distinct_vars(local_vars).filter(F.length("var_value") > 0)
    n = F.length("var_value")
    inner = lv.select(
        "account_id",
        F.col("var_name").alias("inner_var"),
        F.col("var_value").alias("inner_value"),
        F.substring("var_value", 1, SUBSTRING_KEY).alias("key"),
    )
    keys = inner.groupBy("account_id").agg(F.bit_or(_mark(F.col("key"))).alias("_marks"), F.min(F.length("key")).alias("_shortest"))
    k = F.col("_k")
    starts = F.filter(
        _pieces(F.col("var_value"), n, k, F.when(k < SUBSTRING_KEY, k).otherwise(SUBSTRING_START)),
        lambda start: F.col("_marks").bitwiseAND(_mark(F.substring(start, 1, SUBSTRING_KEY))) != 0,
    )
    outer = (
        lv.join(keys, "account_id")
        .select("*", F.explode(F.sequence("_shortest", F.least(n, F.lit(SUBSTRING_KEY)))).alias("_k"))
        .select("account_id", F.col("var_name").alias("outer_var"), F.explode(starts).alias("start"))
        .withColumn("key", F.substring("start", 1, SUBSTRING_KEY))
    )
    candidates = inner.join(outer, ["account_id", "key"]).filter(
        (F.col("inner_var") != F.col("outer_var"))
        & F.col("start").startswith(F.substring("inner_value", 1, SUBSTRING_START))
    ).select("account_id", "inner_var", "inner_value", "outer_var").distinct()
    whole = lv.select("account_id", F.col("var_name").alias("outer_var"), F.col("var_value").alias("outer_value"))
    pairs = candidates.join(whole, ["account_id", "outer_var"]).filter(F.col("outer_value").contains(F.col("inner_value")))
    return pairs.select(
        "account_id", "inner_var", "outer_var", (F.col("inner_var") < F.col("outer_var")).alias("shadows")
    )


def tag_id_prefix_conflicts(feed_tags: DataFrame) -> DataFrame:
    """Pairs of pulled variables whose ids are proper digit prefixes of one another,
    found by joining each id's proper prefixes to the ids themselves."""
    pv = pull_vars(feed_tags).select("account_id", "var_name", "var_value")
    longs = pv.select(
        "account_id",
        F.col("var_name").alias("long_var"),
        F.col("var_value").alias("long_id"),
        F.explode(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length("var_value") - 1, F.lit(1))),
            lambda i: F.substring(F.col("var_value"), 1, i),
        )).alias("short_id"),
    ).filter(F.length("short_id") < F.length("long_id"))
    shorts = pv.select("account_id", F.col("var_name").alias("short_var"), F.col("var_value").alias("short_id"))
    pairs = shorts.join(longs.distinct(), ["account_id", "short_id"])
    return pairs.select(
        "account_id", "short_var", "short_id", "long_var", "long_id",
        (F.col("short_var") < F.col("long_var")).alias("corrupts"),
    )


TAG_REFERENCE = r"tag_id:([0-9]+)"


def _reference_runs(remote_searches: DataFrame) -> DataFrame:
    return remote_searches.select(
        "account_id", "pos", "name",
        F.explode(F.array_distinct(F.regexp_extract_all(F.col("query"), F.lit(TAG_REFERENCE), 1))).alias("run"),
    )


def _canonical_number(run) -> F.Column:
    # Numeric value of a digit run as plain decimal text (leading zeros dropped).
    stripped = F.regexp_replace(run, r"^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def orphan_tag_references(state: State) -> DataFrame:
    runs = _reference_runs(state.remote_searches).withColumn("_value", _canonical_number(F.col("run")))
    ids = state.feed_tags.select("account_id", F.col("tag_id").cast("string").alias("_value")).distinct()
    return runs.join(ids, ["account_id", "_value"], "left_anti").select(
        "account_id", "pos", "name", F.col("run").alias("ref_id")
    )


def tag_reference_counts(state: State) -> DataFrame:
    """Per tag: rows referencing exactly its id, and rows that only contain
    ``tag_id:<id>`` as the prefix of a longer reference."""
    runs = _reference_runs(state.remote_searches)
    exact = runs.select("account_id", "pos", _canonical_number(F.col("run")).alias("key"),
                        F.lit(True).alias("exact"), F.lit(False).alias("text"))
    prefixes = runs.select(
        "account_id", "pos",
        F.explode(F.transform(
            F.sequence(F.lit(1), F.least(F.length("run"), F.lit(MAX_ID_DIGITS))),
            lambda i: F.substring(F.col("run"), 1, i),
        )).alias("key"),
        F.lit(False).alias("exact"), F.lit(True).alias("text"),
    )
    per_row = exact.unionByName(prefixes).groupBy("account_id", "pos", "key").agg(
        F.max("exact").alias("exact"), F.max("text").alias("text")
    )
    per_key = per_row.groupBy("account_id", "key").agg(
        F.count(F.when(F.col("exact"), 1)).alias("searches"),
        F.count(F.when(F.col("text") & ~F.col("exact"), 1)).alias("prefix_only"),
    )
    tags = state.feed_tags.withColumn("key", F.col("tag_id").cast("string"))
    out = tags.join(per_key, ["account_id", "key"], "left")
    return out.select(
        "account_id", "pos", "tag_id", "name",
        F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches"),
        F.coalesce("prefix_only", F.lit(0)).cast("bigint").alias("prefix_only"),
    )


def escape_only_updates(state: State, result: DiffResult) -> DataFrame:
    """Updates that vanish when the desired template is rendered without escaping."""
    updates = result.drift.filter(F.col("op") == "update").withColumn("pos", F.xxhash64("name"))
    with_vars = attach_vars(updates, state.local_vars, hot=result.hot)
    unescaped = render_template(F.col("template"), F.col("vars"), escape=False)
    return with_vars.withColumn("unescaped_query", unescaped).filter(
        F.col("unescaped_query") == F.col("old_query")
    ).select("account_id", "name", "old_query", "new_query", "unescaped_query")


def rename_candidates(result: DiffResult) -> DataFrame:
    deletes = result.drift.filter(F.col("op") == "delete").select(
        "account_id", F.col("name").alias("old_name"), F.col("old_query").alias("query")
    )
    creates = result.drift.filter(F.col("op") == "create").select(
        "account_id", F.col("name").alias("new_name"), F.col("new_query").alias("query")
    )
    return deletes.join(creates, ["account_id", "query"]).select("account_id", "old_name", "new_name", "query")


def fleet_summary(state: State, result: DiffResult) -> DataFrame:
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("account_id").agg(F.count(F.lit(1)).alias(name))

    compared = result.compared.withColumn("compared", F.lit(True))
    changes = counts(result.drift, "changes")
    out = state.accounts
    for df in (
        counts(state.local_vars, "vars"),
        counts(state.local_searches, "local_searches"),
        counts(state.remote_searches, "remote_searches"),
        counts(state.feed_tags, "tags"),
        compared,
        changes,
    ):
        out = out.join(df, "account_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "account_id", "has_config",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("vars", "local_searches", "remote_searches", "tags")],
        (F.col("has_config") & F.col("compared").isNull()).alias("withheld"),
        F.when(F.col("has_config"), F.coalesce("changes", zero)).otherwise(zero).cast("bigint").alias("changes"),
    )


def pull_unrenderable(pulled: DataFrame) -> DataFrame:
    return pulled.filter(template_problem(F.col("query")).isNotNull()).select(
        "account_id", "pos", "name", "query", "remote_query"
    )
