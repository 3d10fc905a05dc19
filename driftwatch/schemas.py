"""Explicit schemas of the state tables and of the landed raw tables.

Schemas are never inferred: readers cast to these types so a drifted file fails loudly
instead of silently changing a join key's type.
"""

from pyspark.sql import types as T

# Unsigned 64-bit tag ids do not fit in a signed bigint.
TAG_ID = T.DecimalType(20, 0)

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("has_config", T.BooleanType()),
])

LOCAL_VARS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("var_value", T.StringType()),
])

SEARCHES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("query", T.StringType()),
])

FEED_TAGS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("tag_id", TAG_ID),
    T.StructField("name", T.StringType()),
])

REMOTE_SEARCH_IDS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("search_id", T.LongType()),
])

CONFIG_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

API_SNAPSHOTS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "accounts": ACCOUNTS,
    "local_vars": LOCAL_VARS,
    "local_searches": SEARCHES,
    "remote_searches": SEARCHES,
    "feed_tags": FEED_TAGS,
    "remote_search_ids": REMOTE_SEARCH_IDS,
    "config_docs": CONFIG_DOCS,
    "api_snapshots": API_SNAPSHOTS,
}

CHANGES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("template", T.StringType()),
    T.StructField("old_query", T.StringType()),
    T.StructField("new_query", T.StringType()),
])

CHANGE_COLUMNS = [f.name for f in CHANGES.fields]
