"""Runs that write outputs: versions, reruns and documents on disk."""

import datetime as dt
import os
import tomllib

from driftwatch import schemas
from driftwatch.plans import  reconcile
from driftwatch.sources.tables import State, read_table


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_push_requests_address_searches_by_id(spark):
    """Made-up account: a changes, b is new, both copies of c go and one of them has no id yet."""
    make = lambda name, rows: spark.createDataFrame(rows, schemas.TABLES[name])
    state = State(
        accounts=make("accounts", [(1, True)]), local_vars=make("local_vars", []), feed_tags=make("feed_tags", []),
        local_searches=make("local_searches", [(1, 0, "a", "new"), (1, 1, "b", 'say "b"')]),
        remote_searches=make("remote_searches", [(1, 0, "a", "x"), (1, 1, "a", "y"), (1, 2, "c", "1"), (1, 3, "c", "2")]))
    ids = make("remote_search_ids", [(1, 0, 70), (1, 1, 71), (1, 2, 72)])
    requests = reconcile.push_requests(reconcile.diff(state), state.remote_searches, ids)
    assert sorted(map(tuple, requests.collect()), key=lambda r: (r[1], r[2] or 0)) == [
        (1, 1, 1, "update", "PATCH", 71, "a", '{"name":"a","query":"new"}', True, "/v2/saved_searches/71.json", 1),
        (1, 2, None, "create", "POST", None, "b", '{"name":"b","query":"say \\"b\\""}', True, "/v2/saved_searches.json", 2),
        (1, 3, 2, "delete", "DELETE", 72, "c", None, True, "/v2/saved_searches/72.json", 3),
        (1, 3, 3, "delete", "DELETE", None, "c", None, False, None, 4)]
