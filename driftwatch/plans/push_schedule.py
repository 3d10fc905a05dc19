"""Spread the service calls of all accounts over rounds below a rate limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.places import add_place, number_within
from driftwatch.operators.skew import HotKeys

#: Calls that the service takes in one round.
ROUND_CALLS = 1000


def push_schedule(requests: DataFrame, round_calls: int = ROUND_CALLS, hot: HotKeys | None = None) -> DataFrame:
    """When to send which call: ``round`` and ``slot`` (both from 1) of every call with a path.

    Accounts take turns: each one's first call comes before any second one, by account id, and so
    on. So an account's calls keep their order, and a large account delays others by one call for
    each of their own. Calls without a path wait for the next fetch and are left out.
    """
    calls = requests.filter(F.col("path").isNotNull()).select("account_id", "call_no", "method", "path", "body")
    turns = number_within(calls, ["account_id"], ["call_no"], "_turn", hot)
    queued = add_place(turns, ["_turn", "account_id"], "_place")
    return queued.select(
        (F.floor(F.col("_place") / round_calls) + 1).alias("round"),
        (F.col("_place") % round_calls + 1).cast("int").alias("slot"),
        "account_id", "call_no", "method", "path", "body",
    )
