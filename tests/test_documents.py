"""Documents parse back (with the standard TOML parser) to exactly the stored state."""

import os
import tomllib
from collections import defaultdict

import pytest

from driftwatch import jobs
from driftwatch.plans import documents
from tests.model import Model, load, pull_vars


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_export_state_documents_round_trip(spark, data):
    root = _root(data)
    accounts = {r["account_id"]: r["has_config"] for r in load(root, "accounts")}
    variables, searches = defaultdict(dict), defaultdict(list)
    for r in load(root, "local_vars"):
        variables[r["account_id"]][r["var_name"]] = r["var_value"]
    for r in sorted(load(root, "local_searches"), key=lambda r: r["pos"]):
        searches[r["account_id"]].append({"name": r["name"], "query": r["query"]})
    docs = {r.account_id: r.body for r in jobs.export_state_documents(spark, root).collect()}
    assert set(docs) == {a for a, h in accounts.items() if h}
    for a, body in docs.items():
        parsed = tomllib.loads(body)
        assert parsed["vars"] == variables.get(a, {})
        assert parsed["searches"] == searches.get(a, [])


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_sync_documents_round_trip(spark, data):
    root = _root(data)
    tables = {t: load(root, t) for t in ["accounts", "local_vars", "local_searches", "remote_searches", "feed_tags"]}
    model = Model(tables)
    pulled = defaultdict(list)
    for a, pos, name, query in sorted(model.pull_searches(), key=lambda r: (r[0], r[1])):
        pulled[a].append({"name": name, "query": query})
    merged = {r.account_id: {} for r in spark.createDataFrame(tables["accounts"]).collect()}
    for r in jobs.sync_vars(spark, root).collect():
        merged[r.account_id][r.var_name] = r.var_value
    docs = {r.account_id: r.body for r in jobs.sync_documents(spark, root).collect()}
    assert set(docs) == set(model.accounts)
    for a, body in docs.items():
        parsed = tomllib.loads(body)
        assert parsed["vars"] == merged[a]
        assert parsed["searches"] == pulled.get(a, [])


def test_sync_vars_rule(spark):
    root = _root("sf0.001")
    tables = {t: load(root, t) for t in ["accounts", "local_vars", "feed_tags"]}
    pv = pull_vars(tables["feed_tags"])
    has = {r["account_id"]: r["has_config"] for r in tables["accounts"]}
    expected = {a: {} for a in has}
    for r in tables["local_vars"]:
        if has.get(r["account_id"]):
            expected[r["account_id"]][r["var_name"]] = r["var_value"]
    for a, d in pv.items():
        if a in expected:
            for n, v in d.items():
                expected[a][n] = v[0]
    got = {a: {} for a in has}
    for r in jobs.sync_vars(spark, root).collect():
        got[r.account_id][r.var_name] = r.var_value
    assert got == expected


def test_pull_documents_parse_to_tag_vars_and_searches(spark):
    root = _root("odd")
    tables = {t: load(root, t) for t in ["accounts", "local_vars", "local_searches", "remote_searches", "feed_tags"]}
    model = Model(tables)
    pulled = defaultdict(list)
    for a, pos, name, query in sorted(model.pull_searches(), key=lambda r: (r[0], r[1])):
        pulled[a].append({"name": name, "query": query})
    docs = {r.account_id: r.body for r in jobs.pull_documents(spark, root).collect()}
    for a, body in docs.items():
        assert body.startswith("#")
        parsed = tomllib.loads(body)
        assert parsed["vars"] == {n: v[0] for n, v in model.pv.get(a, {}).items()}
        assert parsed["searches"] == pulled.get(a, [])


def test_strings_with_every_awkward_character_round_trip(spark):
    # Made-up values covering quotes, backslashes, controls, NBSP and non-ASCII text.
    awkward = ['a"b', "back\\slash", "new\nline", "tab\tx", "nul\x00x", "del\x7f", "nbsp x", "東北", "'single'", "\r\n", ""]
    vars_df = spark.createDataFrame([(1, f"v{i}", s) for i, s in enumerate(awkward)], "account_id bigint, var_name string, var_value string")
    searches = spark.createDataFrame([(1, i, s, s) for i, s in enumerate(awkward)], "account_id bigint, pos bigint, name string, query string")
    keys = spark.createDataFrame([(1,), (2,)], "account_id bigint")
    docs = {r.account_id: r.body for r in documents.state_documents(keys, vars_df, searches).collect()}
    parsed = tomllib.loads(docs[1])
    assert parsed["vars"] == {f"v{i}": s for i, s in enumerate(awkward)}
    assert parsed["searches"] == [{"name": s, "query": s} for s in awkward]
    assert tomllib.loads(docs[2]) == {"searches": [], "vars": {}}
