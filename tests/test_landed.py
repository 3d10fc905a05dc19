"""Landed JSON responses and TOML uploads against direct Python parsing."""

import datetime as dt
import json
import os
import tomllib
from decimal import Decimal

import pytest

from driftwatch import schemas
from driftwatch.plans import landed
from driftwatch.sources import configs, snapshots
from driftwatch.sources.tables import State
from driftwatch import jobs
from tests.model import first_landings, load

MAX_ID = 18446744073709551615


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _fetch_check(r):
    """(reason or None, items) by the stated rules, with the standard JSON parser."""
    if r["status"] != 200:
        return "status", None
    if r["body"] is None:
        return "syntax", None

    try:
        doc = json.loads(r["body"], parse_float=Decimal)
    except ValueError:
        return "syntax", None
    if not isinstance(doc, list):
        return "shape", None
    items = []
    for e in doc:
        if not isinstance(e, dict) or not isinstance(e.get("name"), str):
            return "shape", None
        if r["endpoint"] == "tags":
            i = e.get("id")
            if isinstance(i, bool) or not isinstance(i, int) or not 0 <= i <= MAX_ID:
                return "shape", None
            items.append((Decimal(i), e["name"]))
        else:
            if not isinstance(e.get("query"), str):
                return "shape", None
            items.append((e["name"], e["query"]))
    return None, items


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_snapshot_errors_and_latest_fetches(spark, data):
    root = _root(data)
    fetches = first_landings(load(root, "api_snapshots"), "fetch_id")
    checks = {f: _fetch_check(r) for f, r in fetches.items()}
    expected_errors = sorted((f, v[0]) for f, v in checks.items() if v[0])
    got_errors = sorted((r.fetch_id, r.reason) for r in jobs.ingest_snapshot_errors(spark, root).collect())
    assert got_errors == expected_errors

    for endpoint, job, cols in (
        ("saved_searches", jobs.ingest_remote_searches, ["account_id", "fetch_id", "pos", "name", "query"]),
        ("tags", jobs.ingest_remote_tags, ["account_id", "fetch_id", "pos", "tag_id", "name"]),
    ):
        latest = {}
        for f, r in fetches.items():
            if r["endpoint"] == endpoint and checks[f][0] is None:
                k = (r["fetched_at"], f)
                if r["account_id"] not in latest or k > latest[r["account_id"]][0]:
                    latest[r["account_id"]] = (k, f)
        expected = []
        for a, (_, f) in latest.items():
            for pos, item in enumerate(checks[f][1]):
                if endpoint == "tags":
                    expected.append((a, f, pos, item[0], item[1]))
                else:
                    expected.append((a, f, pos, item[0], item[1]))
        got = sorted(tuple(r[c] for c in cols) for r in job(spark, root).collect())
        assert got == sorted(expected), endpoint


def _upload_check(body):
    if body is None:
        return None, None
    text = body[1:] if body.startswith("﻿") else body
    try:
        doc = tomllib.loads(text)
    except tomllib.TOMLDecodeError:
        return "syntax", None
    v = doc.get("vars", {})
    s = doc.get("searches", [])
    ok = isinstance(v, dict) and all(isinstance(x, str) for x in v.values()) and isinstance(s, list) and all(
        isinstance(e, dict) and isinstance(e.get("name"), str) and isinstance(e.get("query"), str) for e in s
    )
    return (None, doc) if ok else ("type", None)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_config_errors_and_latest_uploads(spark, data):
    root = _root(data)
    uploads = first_landings(load(root, "config_docs"), "doc_id")
    checks = {d: _upload_check(r["body"]) for d, r in uploads.items()}
    expected_errors = sorted((d, v[0]) for d, v in checks.items() if v[0])
    assert sorted((r.doc_id, r.reason) for r in jobs.ingest_config_errors(spark, root).collect()) == expected_errors

    latest = {}
    for d, r in uploads.items():
        if checks[d][0] is None:
            k = (r["saved_at"], d)
            if r["account_id"] not in latest or k > latest[r["account_id"]][0]:
                latest[r["account_id"]] = (k, d)
    exp_searches, exp_vars = [], []
    for a, (_, d) in latest.items():
        doc = checks[d][1]
        if doc is None:
            continue
        for pos, e in enumerate(doc.get("searches", [])):
            exp_searches.append((a, d, pos, e["name"], e["query"]))
        for k, v in doc.get("vars", {}).items():
            exp_vars.append((a, d, k, v))
    got_s = sorted(tuple(r) for r in jobs.ingest_config_searches(spark, root).collect())
    got_v = sorted(tuple(r) for r in jobs.ingest_config_vars(spark, root).collect())
    assert got_s == sorted(exp_searches)
    assert got_v == sorted(exp_vars)

    accounts = {r["account_id"]: r["has_config"] for r in load(root, "accounts")}
    for a, (_, d) in latest.items():
        accounts[a] = uploads[d]["body"] is not None
    assert {r.account_id: r.has_config for r in jobs.upsert_accounts(spark, root).collect()} == accounts


@pytest.mark.parametrize(("endpoint", "body", "reason"), [
    ("saved_searches", "[]", None),
    ("saved_searches", ' [{"name":"a","query":"b"}]\n', None),
    ("saved_searches", "[] <html>sorry</html>", "syntax"),
    ("saved_searches", "[] []", "syntax"),
    ("saved_searches", '[],"x":1', "syntax"),
    ("saved_searches", '[{"name":"a"', "syntax"),
    ("saved_searches", "", "syntax"),
    ("saved_searches", '{"name":"a","query":"b"}', "shape"),
    ("saved_searches", '[{"name":"a","query":"b","note":{"k":1,"k":2}}]', None),
    ("tags", '[{"id":18446744073709551615,"name":"a"}]', None),
    ("tags", '[{"id":9223372036854775808.0,"name":"a"}]', "shape"),
    ("tags", '[{"id":"7","name":"a"}]', "shape"),
    ("tags", "[7]", "shape"),
])
def test_made_up_responses_are_judged_by_their_whole_body(spark, endpoint, body, reason):
    now = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(1, 1, endpoint, now, now, 200, body)], schemas.TABLES["api_snapshots"])
    assert snapshots.classify_fetches(rows).select("reason").first()[0] == reason


def test_uploads_that_break_the_parser_are_quarantined(spark):
    """Made-up uploads: a number of 5,000 digits and very deep nesting."""
    now = dt.datetime(2026, 1, 1)
    bodies = ["x = " + "9" * 5000, "x = " + "[" * 100_000, '[vars]\na = "b"\n']
    rows = spark.createDataFrame([(i, i, now, now, body) for i, body in enumerate(bodies)], schemas.TABLES["config_docs"])
    assert [row.reason for row in configs.parse_uploads(rows).orderBy("doc_id").collect()] == ["syntax", "syntax", None]


def test_only_fetched_accounts_are_synced_and_pulled(spark):
    """Made-up accounts: 1 has both responses, 2 lacks its tags and keeps what it has saved."""
    now = dt.datetime(2026, 1, 1)
    make = lambda name, rows: spark.createDataFrame(rows, schemas.TABLES[name])
    state = State(
        accounts=make("accounts", [(1, True), (2, True), (3, False)]),
        local_vars=make("local_vars", [(1, "own", "zz"), (2, "kept", "v")]),
        local_searches=make("local_searches", [(1, 0, "old", "q"), (2, 5, "mine", "{{ kept }}")]),
        remote_searches=make("remote_searches", []), feed_tags=make("feed_tags", []))
    found = '[{"name":"n","query":"tag_id:4 zz"}]'
    fetches = make("api_snapshots", [
        (1, 1, "saved_searches", now, now, 200, found), (2, 1, "tags", now, now, 200, '[{"id":4,"name":"Go"}]'),
        (3, 2, "saved_searches", now, now, 200, found), (4, 2, "tags", now, now, 500, None)])
    parsed = landed.Landed.parse(make("config_docs", []), fetches)
    assert sorted(map(tuple, landed.sync_from_landed(state, parsed).collect())) == [
        (1, "search", 0, "n", "tag_id:{{ go_tag_id }} {{ own }}", True), (1, "var", 0, "go_tag_id", "4", True),
        (1, "var", 1, "own", "zz", True), (2, "search", 5, "mine", "{{ kept }}", False), (2, "var", 0, "kept", "v", False)]
    assert sorted(map(tuple, landed.pull_from_landed(state, parsed).collect())) == [
        (1, "search", 0, "n", "tag_id:{{ go_tag_id }} {{ own }}", None), (1, "var", 0, "go_tag_id", "4", "Go")]
    missing = landed.missing_fetches(state, parsed).collect()
    assert sorted(map(tuple, missing)) == [(2, "tags"), (3, "saved_searches"), (3, "tags")]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_every_valid_tags_response_is_flattened(spark, data):
    root = _root(data)
    expected = []
    for fetch, r in first_landings(load(root, "api_snapshots"), "fetch_id").items():
        reason, items = _fetch_check(r)
        if r["endpoint"] == "tags" and reason is None:
            expected += [(fetch, r["account_id"], pos, tag_id, name) for pos, (tag_id, name) in enumerate(items)]
    rows = jobs.parse_tag_payloads(spark, root).collect()
    assert sorted((r.fetch_id, r.account_id, r.pos, r.tag_id, r.name) for r in rows) == sorted(expected)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_every_valid_upload_is_flattened(spark, data):
    root = _root(data)
    expected = []
    for doc_id, r in first_landings(load(root, "config_docs"), "doc_id").items():
        doc = _upload_check(r["body"])[1] or {}
        names = sorted(doc.get("vars", {}), key=lambda name: name.encode())
        expected += [(doc_id, r["account_id"], "var", pos, name, doc["vars"][name]) for pos, name in enumerate(names)]
        expected += [(doc_id, r["account_id"], "search", pos, e["name"], e["query"]) for pos, e in enumerate(doc.get("searches", []))]
    columns = ["doc_id", "account_id", "kind", "pos", "name", "value"]
    assert sorted(map(tuple, jobs.parse_config_docs(spark, root).select(columns).collect())) == sorted(expected)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_freshness_counts_failures_since_the_last_good_fetch(spark, data):
    root = _root(data)

    def micros(moment):
        return None if moment is None else (moment.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)

    history = {}
    for r in first_landings(load(root, "api_snapshots"), "fetch_id").values():
        history.setdefault((r["account_id"], r["endpoint"]), []).append((micros(r["fetched_at"]), _fetch_check(r)[0] is None))
    expected = []
    for account in load(root, "accounts"):
        for endpoint in ("saved_searches", "tags"):
            fetches = history.get((account["account_id"], endpoint), [])
            good = max((at for at, valid in fetches if valid), default=None)
            failures = sum(not valid and (good is None or at > good) for at, valid in fetches)
            expected.append((account["account_id"], endpoint, good, max((at for at, _ in fetches), default=None), failures))
    found = jobs.snapshot_freshness(spark, root).selectExpr(
        "account_id", "endpoint", "unix_micros(last_valid_at)", "unix_micros(last_fetch_at)", "failures_after")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_errors_since_the_last_good_landing_are_reported(spark, data):
    root = _root(data)
    fetches = first_landings(load(root, "api_snapshots"), "fetch_id")
    uploads = first_landings(load(root, "config_docs"), "doc_id")
    landings = [("fetch", i, r["account_id"], r["endpoint"], r["fetched_at"], _fetch_check(r)[0] is None) for i, r in fetches.items()]
    landings += [("config", i, r["account_id"], None, r["saved_at"], _upload_check(r["body"])[0] is None) for i, r in uploads.items()]
    last = {}
    for stage, _, account, endpoint, at, valid in landings:
        if valid:
            last[stage, account, endpoint] = max(at, last.get((stage, account, endpoint), at))
    expected = [
        (account, stage, i) for stage, i, account, endpoint, at, valid in landings
        if not valid and ((stage, account, endpoint) not in last or at > last[stage, account, endpoint])
    ]
    found = jobs.reconcile_errors(spark, root).where("stage in ('config', 'fetch')").collect()
    assert sorted((r.account_id, r.stage, r.ref_id) for r in found) == sorted(expected)
