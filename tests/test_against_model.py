"""The Spark jobs against the direct Python model, over whole small tables."""

import os

import pytest

from driftwatch import jobs
from tests.model import Model, load, pull_vars

TABLES = ["accounts", "local_vars", "local_searches", "remote_searches", "feed_tags"]
SETS = ["sf0.001", "odd"]


def _root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _model(name: str) -> Model:
    return Model({t: load(_root(name), t) for t in TABLES})


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("data", SETS)
def test_diff_changes_matches_model(spark, data):
    cols = ["account_id", "seq", "name", "op", "template", "old_query", "new_query"]
    expected, _ = _model(data).diff()
    assert _rows(jobs.diff_changes(spark, _root(data)), cols) == sorted(expected)


@pytest.mark.parametrize("data", SETS)
def test_diff_unescaped_matches_model(spark, data):
    cols = ["account_id", "seq", "name", "op", "template", "old_query", "new_query"]
    expected, _ = _model(data).diff(esc=False)
    assert _rows(jobs.diff_changes_unescaped(spark, _root(data)), cols) == sorted(expected)


@pytest.mark.parametrize("data", SETS)
def test_diff_errors_match_model(spark, data):
    _, expected = _model(data).diff()
    got = _rows(jobs.diff_errors(spark, _root(data)), ["account_id", "stage", "pos", "name"])
    assert got == sorted(expected)


@pytest.mark.parametrize("data", SETS)
def test_pull_searches_match_model(spark, data):
    expected = _model(data).pull_searches()
    assert _rows(jobs.pull_searches(spark, _root(data)), ["account_id", "pos", "name", "query"]) == sorted(expected)


@pytest.mark.parametrize("data", SETS)
def test_pull_vars_match_model(spark, data):
    pv = pull_vars(load(_root(data), "feed_tags"))
    expected = sorted((a, n, v[0], v[1]) for a, d in pv.items() for n, v in d.items())
    assert _rows(jobs.pull_vars(spark, _root(data)), ["account_id", "var_name", "var_value", "tag_name"]) == expected


@pytest.mark.parametrize("data", SETS)
def test_push_result_matches_model(spark, data):
    pushed = _model(data).push_result()
    expected = sorted((a, n, q) for a, d in pushed.items() for n, q in d.items())
    assert _rows(jobs.push_result(spark, _root(data)), ["account_id", "name", "query"]) == expected


@pytest.mark.parametrize("data", SETS)
def test_residual_drift_matches_model(spark, data):
    cols = ["account_id", "seq", "name", "op", "template", "old_query", "new_query"]
    expected = _model(data).residual()
    assert _rows(jobs.residual_drift_after_push(spark, _root(data)), cols) == sorted(expected)


@pytest.mark.parametrize("data", SETS)
def test_diff_with_forced_skew_handling_matches_model(spark, data):
    # A tiny threshold marks the largest accounts as hot, so the salted joins and the
    # split numbering run end to end on small tables.
    from driftwatch.operators.skew import hot_keys
    from driftwatch.plans.reconcile import diff
    from driftwatch.sources.tables import read_state

    state = read_state(spark, _root(data))
    ids = state.local_searches.select("account_id").unionByName(state.remote_searches.select("account_id"))
    hot = hot_keys(ids, ["account_id"], rows_per_task=20)
    assert hot.rows
    cols = ["account_id", "seq", "name", "op", "template", "old_query", "new_query"]
    expected, _ = _model(data).diff()
    assert _rows(diff(state, hot=hot).changes, cols) == sorted(expected)
