"""Streams over landed service responses: de-duplicated landings and hourly health.

Both keep their state as versioned tables keyed by batch id (see
:mod:`driftwatch.streaming.landing`), so a restart from the streaming checkpoint
neither double counts nor emits a fetch twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.sources import snapshots
from driftwatch.sources.tables import empty_table
from driftwatch.sources.versioned import committed_versions, write_version
from driftwatch.streaming.landing import default_output_root, read_landing_stream

LATENESS = "INTERVAL 24 HOURS"
WINDOW = "INTERVAL 1 HOUR"


def _run(stream: DataFrame, handle, progress: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def dedup_fetches(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Append each fetch's first landing once to ``{out_root}/landings``; return all."""
    table = f"{out_root}/landings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        done = committed_versions(spark, table)
        if version in done:
            return
        first = snapshots.first_landings(batch)
        if done:
            emitted = spark.read.parquet(*[f"{table}/version={v}" for v in done]).select("fetch_id")
            first = first.join(emitted, "fetch_id", "left_anti")
        write_version(first, table, version)

    _run(read_landing_stream(spark, root, "api_snapshots"), handle, f"{out_root}/_progress")
    done = committed_versions(spark, table)
    return spark.read.parquet(*[f"{table}/version={v}" for v in done])


def fetch_health(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Hourly fetch counts per account and endpoint, counting each fetch once if its
    first landing is at most one day after its window ends. Fetch ids are remembered
    only while their window can still accept landings. Each batch writes the counts that
    it adds, which are summed up here, so its work doesn't grow with earlier batches."""
    counts_root, seen_root = f"{out_root}/counts", f"{out_root}/seen"
    keys = ["account_id", "endpoint", "window_start"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        done = committed_versions(spark, counts_root)
        if version in done:
            return
        fetches = snapshots.classify_fetches(batch).withColumn(
            "window_start", F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
        )
        on_time = fetches.filter(F.col("landed_at") <= F.col("window_start") + F.expr(WINDOW) + F.expr(LATENESS))
        if done:
            seen = spark.read.parquet(f"{seen_root}/version={done[-1]}")
            on_time = on_time.join(seen.select("fetch_id"), "fetch_id", "left_anti")
        else:
            seen = empty_table(spark, "fetch_id bigint, window_start timestamp")
        fresh = on_time.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("fetches"), F.count(F.when(~F.col("valid"), 1)).alias("failed")
        )
        horizon = batch.agg(F.max("landed_at").alias("h")).first().h
        kept = seen.unionByName(on_time.select("fetch_id", "window_start"))
        if horizon is not None:
            # Later landings arrive after ``horizon``: windows closed by then stay closed.
            kept = kept.filter(F.col("window_start") + F.expr(WINDOW) + F.expr(LATENESS) >= F.lit(horizon))
        write_version(kept, seen_root, version)
        write_version(fresh, counts_root, version)

    _run(read_landing_stream(spark, root, "api_snapshots"), handle, f"{out_root}/_progress")
    done = committed_versions(spark, counts_root)
    if not done:
        return empty_table(spark, "account_id bigint, endpoint string, window_start timestamp, fetches bigint, failed bigint")
    added = spark.read.parquet(*[f"{counts_root}/version={v}" for v in done])
    return added.groupBy(*keys).agg(F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed"))


def stream_dedup_fetches(spark: SparkSession, root: str) -> DataFrame:
    out = f"{default_output_root(spark, 'stream_dedup_fetches')}/run-{uuid.uuid4().hex}"
    return dedup_fetches(spark, root, out).select(
        "fetch_id", "account_id", "endpoint", "fetched_at", "landed_at", "status", "body"
    )


def stream_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    out = f"{default_output_root(spark, 'stream_fetch_health')}/run-{uuid.uuid4().hex}"
    return fetch_health(spark, root, out)
