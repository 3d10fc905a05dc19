"""Variable impact, state over time and first configs against direct computations."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from driftwatch import jobs, schemas
from driftwatch.plans.bootstrap import bootstrap, config_rows
from driftwatch.plans.impact import var_impact
from driftwatch.sources.tables import State
from tests.model import first_landings, load, problem, pull_vars, render

PLACEHOLDER = re.compile(r"\{\{[ \t\n\f\r]*([A-Za-z0-9_-]+)[ \t\n\f\r]*\}\}")


def _root(data):
    return os.path.join(os.environ["TEST_DATA_DIR"], data)


def plain_impact(variables, searches):
    """A walk from every search along the placeholders, nearest variables first."""
    values = defaultdict(dict)
    for row in variables:
        values[row["account_id"]][row["var_name"]] = row["var_value"]
    found = set()
    for row in searches:
        own, seen, depth = values[row["account_id"]], set(), 1
        names = set(PLACEHOLDER.findall(row["query"]))
        while names := {name for name in names if name in own} - seen:
            found |= {(row["account_id"], name, row["pos"], row["name"], depth) for name in names}
            seen |= names
            names, depth = {used for name in names for used in PLACEHOLDER.findall(own[name])}, depth + 1
    return found


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_impact_of_saved_variables(spark, data):
    rows = jobs.var_impact(spark, _root(data)).collect()
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == plain_impact(load(_root(data), "local_vars"), load(_root(data), "local_searches"))


def test_impact_over_long_chains_and_circles(spark):
    """Made-up variables: a chain of 21, a circle of three and one that names itself."""
    chain = [(1, f"c{i}", f"{{{{ c{i + 1} }}}} {{{{ missing }}}}") for i in range(20)] + [(1, "c20", "end")]
    circle = [(1, "x", "{{ y }}"), (1, "y", "{{z}}"), (1, "z", "{{ x }} {{ c18 }}"), (1, "own", "{{ own }}"), (2, "x", "other account")]
    variables = spark.createDataFrame(chain + circle, schemas.LOCAL_VARS)
    searches = spark.createDataFrame([(1, 0, "a", "{{ c0 }}"), (1, 1, "b", "{{ y }} {{ own }} {{#if"), (2, 0, "a", "{{ x }}{{ c1 }}")], schemas.SEARCHES)
    expected = plain_impact([row.asDict() for row in variables.collect()], [row.asDict() for row in searches.collect()])
    assert set(map(tuple, var_impact(variables, searches).collect())) == expected


def plain_template(query, tags, own):
    """Replace the longest match at each place, one character after the other."""
    ways = [(f"tag_id:{value}", True, name) for name, value in tags.items()] + [(value, False, name) for name, value in own.items() if value]
    ways.sort(key=lambda way: (-len(way[0]), not way[1], way[2].encode()))
    out, at = "", 0
    while at < len(query):
        for text, is_tag, name in ways:
            end = at + len(text)
            if query.startswith(text, at) and not (is_tag and query[end : end + 1] in set("0123456789") - {""}):
                out, at = out + ("tag_id:" if is_tag else "") + f"{{{{ {name} }}}}", end
                break
        else:
            out, at = out + query[at], at + 1
    return out


def check_configs(rows, accounts, synced, tags, remote):
    variables, searches = defaultdict(dict), {}
    for row in sorted(rows, key=lambda row: row["pos"]):
        if row["kind"] == "var":
            assert row["pos"] == len(variables[row["account_id"]])
            variables[row["account_id"]][row["name"]] = row["value"]
        else:
            searches[row["account_id"], row["pos"]] = row["name"], row["value"]
    remote = [row for row in remote if row["account_id"] in accounts]
    assert len(searches) == len(remote)
    for own in variables.values():
        assert list(own) == sorted(own, key=str.encode)
    for row in remote:
        account, query = row["account_id"], row["query"]
        name, template = searches[account, row["pos"]]
        known, pulled = synced.get(account, {}), {n: v[0] for n, v in tags.get(account, {}).items()}
        plain = plain_template(query, pulled, {n: v for n, v in known.items() if n not in pulled})
        if problem(plain) or render(plain, known, False) != query:
            literal = f"literal_{row['pos']}"
            while literal in known:
                literal += "_"
            plain = f"{{{{ {literal} }}}}"
            assert variables[account][literal] == query
        assert (name, template) == (row["name"], plain)
        assert not problem(template) and render(template, variables[account], False) == query
    return variables


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_first_configs_render_back(spark, data):
    root = _root(data)
    synced = defaultdict(dict)
    for row in jobs.sync_vars(spark, root).collect():
        synced[row.account_id][row.var_name] = row.var_value
    accounts = {row["account_id"] for row in load(root, "accounts")}
    rows = [row.asDict() for row in jobs.bootstrap_configs(spark, root).collect()]
    check_configs(rows, accounts, synced, pull_vars(load(root, "feed_tags")), load(root, "remote_searches"))


def test_first_config_of_awkward_texts(spark):
    """Made-up account whose searches hold pattern signs, ids within ids and typed braces."""
    make = lambda name, rows: spark.createDataFrame(rows, schemas.TABLES[name])
    own = {"a": r"x\Ey.*", "b": "tag_id:4", "c": "", "d": "aa", "e": "aaa", "f": "é🙂", "literal_5": "taken", "literal_5_": "too", "g": "aa"}
    queries = [r"x\Ey.* x.y", "tag_id:4 tag_id:42 tag_id:421 tag_id:5", "aaaaa aa", "", "é🙂🙂 aa", "typed {{ a }}", "{{#if", "\\{{ a }}", "{aa}", "{{aa"]
    state = State(
        accounts=make("accounts", [(1, True), (2, False)]), local_searches=make("local_searches", []),
        local_vars=make("local_vars", [(1, name, value) for name, value in own.items()]),
        remote_searches=make("remote_searches", [(1, i, f"n{i}", query) for i, query in enumerate(queries)] + [(3, 0, "none", "x")]),
        feed_tags=make("feed_tags", [(1, 0, Decimal(4), "four"), (1, 1, Decimal(42), "Forty two")]))
    tags = pull_vars([row.asDict() for row in state.feed_tags.collect()])
    synced = {1: own | {name: value[0] for name, value in tags[1].items()}}
    rows = [row.asDict() for row in config_rows(bootstrap(state)).collect()]
    found = check_configs(rows, {1, 2}, synced, tags, [row.asDict() for row in state.remote_searches.collect()])
    assert found[1]["literal_5__"] == "typed {{ a }}"
