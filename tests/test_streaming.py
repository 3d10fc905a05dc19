"""Streaming jobs end in the same state as their batch counterparts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from driftwatch import jobs
from driftwatch.sources import snapshots
from driftwatch.sources.tables import read_table
from driftwatch.streaming import fetch_stream

ROOT_SETS = ["sf0.001", "odd"]


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("data", ROOT_SETS)
def test_stream_dedup_fetches(spark, data):
    root = _root(data)
    got = fetch_stream.stream_dedup_fetches(spark, root)
    expected = snapshots.first_landings(read_table(spark, root, "api_snapshots"))
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_stream_fetch_health_equals_batch_rule(spark):
    root = _root("odd")
    fetches = snapshots.classify_fetches(read_table(spark, root, "api_snapshots")).withColumn(
        "window_start", F.date_trunc("hour", "fetched_at"))
    counted = fetches.filter(F.col("landed_at") <= F.col("window_start") + F.expr("INTERVAL 25 HOURS"))
    expected = counted.groupBy("account_id", "endpoint", "window_start").agg(
        F.count(F.lit(1)).alias("fetches"), F.count(F.when(~F.col("valid"), 1)).alias("failed"))
    got = fetch_stream.stream_fetch_health(spark, root)
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_fetch_streams_over_restarts(spark, scratch_dir):
    """Responses land in three parts with a restart after each (ids that different fetches share
    would depend on the parts; these tables have none): no fetch counts or comes twice,
    and each run writes only what it adds."""
    landed = os.path.join(scratch_dir, "landed")
    health, first = os.path.join(scratch_dir, "health"), os.path.join(scratch_dir, "first")
    fetches = read_table(spark, _root("sf0.001"), "api_snapshots")
    early, late = fetches.select(F.percentile_approx(F.unix_seconds("landed_at"), [0.4, 0.7])).first()[0]
    second = F.unix_seconds("landed_at")
    for part in (second <= early, (second > early) & (second <= late), second > late):
        fetches.where(part).coalesce(1).write.mode("append").parquet(f"{landed}/api_snapshots.parquet")
        counts = fetch_stream.fetch_health(spark, landed, health)
        kept = fetch_stream.dedup_fetches(spark, landed, first)
    assert _rows(counts) == _rows(fetch_stream.stream_fetch_health(spark, _root("sf0.001")))
    assert _rows(kept.select(fetches.columns)) == _rows(snapshots.first_landings(fetches).select(fetches.columns))
    added = [spark.read.parquet(f"{health}/counts/version={batch:012d}").agg(F.sum("fetches")).first()[0] for batch in range(3)]
    assert all(added) and sum(added) == sum(row.fetches for row in counts.collect())
