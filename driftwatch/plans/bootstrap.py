"""First configs whose templates render back to exactly the searches found in the service.

Each query is read once from left to right and always takes the longest match, so no replacement
works on what another one has written. Where even that can't be rendered back, as with braces that
someone typed into a search, the whole text becomes a variable of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions import render_template, template_problem
from driftwatch.operators.skew import salted_join
from driftwatch.operators.variables import pull_vars, vars_map
from driftwatch.plans.reconcile import SyncResult, job_hot_keys, sync
from driftwatch.session import materialize
from driftwatch.sources.tables import State

TAG = "tag_id:"


def _quoted(text: Column) -> Column:
    """``text`` as a pattern that matches just that."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def longest_first(variables: DataFrame) -> DataFrame:
    """Per account a pattern of all that can be replaced (``matches``), and the placeholders for
    each match: ``replaced``, and ``before_digit``, as a tag id never ends before another digit.

    ``variables`` has ``is_tag``, true for tag ids. Of equally long matches a tag id comes first,
    then the first name.
    """
    placeholder = F.concat(F.lit("{{ "), F.col("var_name"), F.lit(" }}"))
    needle = F.when(F.col("is_tag"), F.concat(F.lit(TAG), F.col("var_value"))).otherwise(F.col("var_value"))
    pattern = F.concat(_quoted(needle), F.when(F.col("is_tag"), F.lit("(?![0-9])")).otherwise(F.lit("")))
    text = F.when(F.col("is_tag"), F.concat(F.lit(TAG), placeholder)).otherwise(placeholder)
    order = [(-F.length(needle)).alias("size"), (~F.col("is_tag")).alias("is_value"), F.col("var_name").alias("name")]
    ways = F.array_sort(F.collect_list(F.struct(*order, needle.alias("needle"), pattern.alias("pattern"), text.alias("text"))))

    def lookup(ways: Column) -> Column:
        # Of several ways to replace one text, the first is meant.
        first = F.filter(ways, lambda way, i: ~F.exists(F.slice(ways, F.lit(1), i), lambda earlier: earlier["needle"] == way["needle"]))
        return F.map_from_entries(F.transform(first, lambda way: F.struct(way["needle"], way["text"])))

    used = variables.filter(F.length("var_value") > 0).groupBy("account_id").agg(ways.alias("ways"))
    return used.select(
        "account_id",
        F.array_join(F.transform("ways", lambda way: way["pattern"]), "|").alias("matches"),
        lookup(F.col("ways")).alias("replaced"),
        lookup(F.filter("ways", lambda way: way["is_value"])).alias("before_digit"),
    )


def longest_match_template(query: Column, matches: Column, replaced: Column, before_digit: Column) -> Column:
    """``query`` with placeholders, given an account's row of :func:`longest_first`."""
    found, between = F.regexp_extract_all(query, matches, F.lit(0)), F.split(query, matches, -1)

    def placeholder(match: Column, i: Column) -> Column:
        rest = F.concat(F.get(between, i + 1), F.coalesce(F.get(found, i + 1), F.lit("")))
        return F.when(rest.rlike("^[0-9]"), F.try_element_at(before_digit, match)).otherwise(F.try_element_at(replaced, match))

    texts = F.concat(F.transform(found, placeholder), F.array(F.lit("")))
    template = F.array_join(F.zip_with(between, texts, lambda a, b: F.concat(a, b)), "")
    return F.when(matches.isNull(), query).otherwise(template)


def _literal_names(searches: DataFrame, variables: DataFrame) -> DataFrame:
    """``literal_<pos>`` for each search, with as many ``_`` behind it as make the name new."""
    tail = r"^literal_([0-9]+)(_*)$"
    taken = variables.filter(F.col("var_name").rlike(tail)).select(
        "account_id", F.regexp_extract("var_name", r"^(literal_[0-9]+)", 1).alias("_base"), F.length(F.regexp_extract("var_name", tail, 2)).alias("_tail"))
    taken = taken.groupBy("account_id", "_base").agg(F.collect_set("_tail").alias("_taken"))
    named = searches.withColumn("_base", F.concat(F.lit("literal_"), F.col("pos"))).join(taken, ["account_id", "_base"], "left")
    free = F.filter(F.sequence(F.lit(0), F.coalesce(F.size("_taken"), F.lit(0))), lambda n: ~F.coalesce(F.array_contains("_taken", n), F.lit(False)))
    return named.withColumn("var_name", F.concat("_base", F.repeat(F.lit("_"), F.array_min(free)))).drop("_base", "_taken")


def bootstrap(state: State) -> SyncResult:
    """A config for every account, whose templates render unescaped to the remote texts.

    Variables are those of a sync, and one ``literal_<pos>`` for each text that no template of
    them gives back.
    """
    hot = job_hot_keys(state)
    synced = sync(state)
    tags = pull_vars(state.feed_tags).select("account_id", "var_name", F.lit(True).alias("is_tag"))
    variables = synced.local_vars.join(tags, ["account_id", "var_name"], "left").withColumn("is_tag", F.col("is_tag").isNotNull())
    context = synced.accounts.select("account_id").join(longest_first(variables), "account_id", "left").join(
        vars_map(synced.local_vars), "account_id", "left")
    remote = state.remote_searches.select("account_id", "pos", "name", "query")
    rows = salted_join(remote, context, ["account_id"], "inner", spread=["pos"], hot=hot)
    rows = rows.withColumn("template", longest_match_template(*map(F.col, ("query", "matches", "replaced", "before_digit"))))
    exact = template_problem(F.col("template")).isNull() & (render_template(F.col("template"), F.col("vars"), escape=False) == F.col("query"))
    rows = materialize(rows.select("account_id", "pos", "name", "query", F.when(exact, F.col("template")).alias("template")))
    literal = _literal_names(rows.filter("template IS NULL"), synced.local_vars)
    whole = literal.withColumn("template", F.concat(F.lit("{{ "), F.col("var_name"), F.lit(" }}")))
    searches = rows.filter("template IS NOT NULL").unionByName(whole.drop("var_name"))
    return SyncResult(
        accounts=synced.accounts,
        local_vars=synced.local_vars.unionByName(literal.select("account_id", "var_name", F.col("query").alias("var_value"))),
        local_searches=searches.select("account_id", "pos", "name", F.col("template").alias("query")),
    )


def config_rows(config: SyncResult) -> DataFrame:
    """A config as one table: ``account_id``, ``kind``, ``pos``, ``name`` and ``value``."""
    place = F.row_number().over(Window.partitionBy("account_id").orderBy("var_name")) - 1
    variables = config.local_vars.select(
        "account_id", F.lit("var").alias("kind"), place.cast("bigint").alias("pos"), F.col("var_name").alias("name"), F.col("var_value").alias("value"))
    return variables.unionByName(config.local_searches.select("account_id", F.lit("search").alias("kind"), "pos", "name", F.col("query").alias("value")))
