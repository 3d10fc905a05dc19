"""Rounds of service calls against a direct computation."""

import os
from collections import defaultdict

import pytest

from driftwatch import jobs
from driftwatch.operators.places import number_within
from driftwatch.plans.push_schedule import push_schedule


def _root(data):
    return os.path.join(os.environ["TEST_DATA_DIR"], data)


def plain_rounds(calls, size):
    """Accounts take turns, smallest id first, until no calls are left."""
    waiting = defaultdict(list)
    for call in sorted(calls):
        waiting[call[0]].append(call)
    queue = []
    while waiting:
        for account in sorted(waiting):
            queue.append(waiting[account].pop(0))
            if not waiting[account]:
                del waiting[account]
    return [(i // size + 1, i % size + 1, *call) for i, call in enumerate(queue)]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_push_schedule_of_tables(spark, data):
    requests = jobs.push_requests(spark, _root(data)).collect()
    numbers = defaultdict(list)
    for row in sorted(requests, key=lambda row: (row.account_id, row.call_no)):
        numbers[row.account_id].append(row)
    for rows in numbers.values():
        assert [row.call_no for row in rows] == list(range(1, len(rows) + 1))
        assert [row.seq for row in rows] == sorted(row.seq for row in rows)
    calls = [(row.account_id, row.call_no, row.method, row.path, row.body) for row in requests if row.path]
    assert sorted(map(tuple, jobs.push_schedule(spark, _root(data)).collect())) == plain_rounds(calls, 1000)


def test_small_rounds_with_one_large_account(spark):
    """Made-up calls: one account has most of them, some wait for an id."""
    calls = [(a, n, "PATCH", None if (a + n) % 7 == 0 else f"/{a}/{n}", "{}") for a, count in [(5, 300), (2, 4), (9, 31), (1, 1)] for n in range(1, count + 1)]
    frame = spark.createDataFrame(calls, "account_id long, call_no int, method string, path string, body string").repartition(5)
    expected = plain_rounds([call for call in calls if call[3]], 10)
    assert sorted(map(tuple, push_schedule(frame, round_calls=10).collect())) == expected
    assert push_schedule(frame.filter("false")).count() == 0
    numbered = number_within(frame.drop("call_no"), ["account_id"], ["path"], "n").groupBy("account_id").agg({"n": "max"}).collect()
    assert dict(map(tuple, numbered)) == {5: 300, 2: 4, 9: 31, 1: 1}
