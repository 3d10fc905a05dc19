"""The origin of each drifted search, against a direct computation and on made-up edits."""

import datetime as dt
import os
from collections import Counter

import pytest

from driftwatch import jobs, schemas
from driftwatch.plans.landed import Landed
from driftwatch.plans.origin import drift_origin
from driftwatch.sources.tables import State
from tests.model import Model, first_landings, load, problem, render, templatize


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_origin_matches_direct_computation(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    refreshed = {
        "accounts": jobs.upsert_accounts, "local_vars": jobs.upsert_local_vars, "local_searches": jobs.upsert_local_searches,
        "remote_searches": jobs.upsert_remote_searches, "feed_tags": jobs.upsert_feed_tags,
    }
    model = Model({name: _dicts(job(spark, root)) for name, job in refreshed.items()})
    changes, _ = model.diff()

    invalid = {r.doc_id for r in jobs.ingest_config_errors(spark, root).collect()}
    saved = {}
    for r in first_landings(load(root, "config_docs"), "doc_id").values():
        if r["doc_id"] not in invalid:
            saved[r["account_id"]] = max(saved.get(r["account_id"], (r["saved_at"], r["doc_id"])), (r["saved_at"], r["doc_id"]))
    bad = {r.fetch_id for r in jobs.ingest_snapshot_errors(spark, root).collect()}
    base = {}
    for r in first_landings(load(root, "api_snapshots"), "fetch_id").values():
        account, key = r["account_id"], (r["fetched_at"], r["fetch_id"])
        if r["endpoint"] == "saved_searches" and r["fetch_id"] not in bad and account in saved and key[0] <= saved[account][0]:
            base[account] = max(base.get(account, key), key)
    held = {fetch: {} for _, fetch in base.values()}
    broken = set()
    for r in sorted(_dicts(jobs.parse_search_payloads(spark, root)), key=lambda r: r["pos"]):
        if r["fetch_id"] in held:
            tags = model.tag_values(r["account_id"])
            text = templatize(r["query"], tags, None)
            held[r["fetch_id"]][r["name"]] = render(text, tags)
            if problem(text):
                broken.add(r["fetch_id"])
    expected = []
    for account, _, name, op, _, old, new in changes:
        fetch = base.get(account, (None, None))[1]
        text = None if fetch is None or fetch in broken else held[fetch].get(name)
        origin = ("unknown" if fetch is None or fetch in broken else "config" if text == old else "service" if text == new else "both")
        expected.append((account, name, op, old, new, text, origin))
    assert Counter(map(tuple, jobs.drift_origin(spark, root).collect())) == Counter(expected)


def test_origin_of_made_up_edits(spark):
    """Made-up account 1: the service held a, b, c and e when the config was saved."""
    day = lambda n: dt.datetime(2026, 1, n)
    make = lambda name, rows: spark.createDataFrame(rows, schemas.TABLES[name])
    entry = '\n[[searches]]\nname = "%s"\nquery = "%s"\n'
    config = "".join(entry % pair for pair in [("a", "edited"), ("b", "1"), ("c", "mine"), ("d", "new")])
    uploads = make("config_docs", [(1, 1, day(5), day(5), config), (2, 2, day(1), day(1), entry % ("a", "x"))])
    held = '[{"name":"a","query":"1"},{"name":"b","query":"1"},{"name":"c","query":"1"},{"name":"e","query":"1"}]'
    now = '[{"name":"a","query":"1"},{"name":"b","query":"2"},{"name":"c","query":"2"},{"name":"e","query":"1"}]'
    fetches = make("api_snapshots", [
        (1, 1, "saved_searches", day(5), day(5), 200, held), (2, 1, "saved_searches", day(6), day(6), 200, now),
        (3, 2, "saved_searches", day(2), day(2), 200, "[]")])
    tables = ["accounts", "local_vars", "local_searches", "remote_searches", "feed_tags"]
    found = drift_origin(State(*[make(name, []) for name in tables]), Landed.parse(uploads, fetches))
    assert {(r.account_id, r.name): (r.op, r.base_query, r.origin) for r in found.collect()} == {
        (1, "a"): ("update", "1", "config"), (1, "b"): ("update", "1", "service"), (1, "c"): ("update", "1", "both"),
        (1, "d"): ("create", None, "config"), (1, "e"): ("delete", "1", "config"), (2, "a"): ("create", None, "unknown")}
