"""Daily drift equals the end-to-end reconcile run on the landings known at each day's end."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from driftwatch import jobs
from driftwatch.plans import landed
from driftwatch.sources.tables import read_state, read_table


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_timeline_matches_daily_recomputation(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    timeline = {r.day: r for r in jobs.drift_timeline(spark, root).collect()}
    assert len(timeline) == 365
    state = read_state(spark, root)
    docs, snaps = read_table(spark, root, "config_docs"), read_table(spark, root, "api_snapshots")
    for day in (dt.date(2026, 1, 1), dt.date(2026, 4, 20), dt.date(2026, 9, 5), dt.date(2026, 12, 31)):
        cutoff = F.lit(day + dt.timedelta(days=1)).cast("timestamp")
        known = landed.Landed.parse(docs.filter(F.col("saved_at") < cutoff), snaps.filter(F.col("fetched_at") < cutoff))
        result = landed.drift_from_landed(state, known)
        compared = result.compared.count()
        by_op = {r.op: r["count"] for r in result.changes.groupBy("op").count().collect()}
        drifting = result.changes.select("account_id").distinct().count()
        row = timeline[day]
        assert (row.accounts_compared, row.accounts_drifting, row.creates, row.updates, row.deletes) == (
            compared, drifting, by_op.get("create", 0), by_op.get("update", 0), by_op.get("delete", 0)
        ), day


def test_days_are_those_of_utc_in_any_session(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = jobs.drift_timeline(spark, root).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert jobs.drift_timeline(spark, root).collect() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
