"""Landed service responses (raw JSON) -> validated, flattened rows.

Parsing stays in the JVM: every element is a VARIANT whose ``schema_of_variant``
tells the JSON type of every field, so a number where text is expected, a quoted or
fractional id, or an object instead of an array are all caught (``from_json`` would
coerce them silently). One row per distinct ``fetch_id``; repeated landings collapse to
the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAVED_SEARCHES = "saved_searches"
TAGS = "tags"
ENDPOINTS = (SAVED_SEARCHES, TAGS)

# Largest unsigned 64-bit id.
MAX_TAG_ID = 18446744073709551615


def landing_order(df: DataFrame):
    """Order of landings of one id: earliest first; landings at the same instant go by their
    short columns in the order of their names, then prefer one with a body, then the smallest
    body. So the choice never depends on file order, nor on whether bodies are read."""
    short = sorted(set(df.columns) - {"landed_at", "body"})
    body = [F.col("body").isNull(), F.col("body")] if "body" in df.columns else []
    return F.struct("landed_at", *short, *body)


def first_landings(snapshots: DataFrame) -> DataFrame:
    """One row per fetch_id: its first landing (:func:`landing_order`), all columns."""
    cols = [c for c in snapshots.columns if c != "fetch_id"]
    first = F.min_by(F.struct(*cols), landing_order(snapshots))
    return snapshots.groupBy("fetch_id").agg(first.alias("f")).select("fetch_id", "f.*")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(e: Column, field: str) -> Column:
    return F.coalesce(_json_type(F.try_variant_get(e, f"$.{field}", "variant")) == "STRING", F.lit(False))


def _is_tag_id(e: Column, written: Column) -> Column:
    """``written`` is the id as the response spells it: a value of 1.0 is no integer."""
    raw = F.try_variant_get(e, "$.id", "variant")
    kind = _json_type(raw)
    value = F.try_variant_get(raw, "$", "decimal(20,0)")
    # Integers that fit a signed 64-bit value parse as BIGINT; larger ones as DECIMAL(p,0).
    integral = ((kind == "BIGINT") | kind.isin("DECIMAL(19,0)", "DECIMAL(20,0)")) & written.rlike("^[0-9]+$")
    in_range = (value >= 0) & (value <= F.lit(str(MAX_TAG_ID)).cast("decimal(20,0)"))
    return F.coalesce(integral & value.isNotNull() & in_range, F.lit(False))


def _element_ok(endpoint: Column, e: Column, written_id: Column) -> Column:
    is_object = F.coalesce(_json_type(e).startswith("OBJECT"), F.lit(False))
    searches_ok = _is_string(e, "name") & _is_string(e, "query")
    tags_ok = _is_tag_id(e, written_id) & _is_string(e, "name")
    return is_object & F.when(endpoint == TAGS, tags_ok).otherwise(searches_ok)


def classify_fetches(snapshots: DataFrame) -> DataFrame:
    """Distinct fetches with ``valid``, ``reason`` (status, syntax, shape), ``message``
    and, for valid ones, ``items``: ``array<struct<name, query, tag_id>>``."""
    # A key that repeats in an ignored field is no fault of the fields that count.
    snapshots.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fetches = first_landings(snapshots)
    # The body is read as one field of an object with another field behind it: only a body
    # that is exactly one JSON value leaves both as they are. Elements parse one by one, so
    # a response may be larger than a single VARIANT can be.
    wrapped = F.concat(F.lit('{"items":'), F.col("body"), F.lit(',"end":"m"}'))
    read = F.from_json(wrapped, "items array<variant>, end string")
    whole = (read["end"] == "m") & (F.json_object_keys(wrapped) == F.array(F.lit("items"), F.lit("end")))
    written = F.when(F.col("endpoint") == TAGS, F.from_json(wrapped, "items array<struct<id:string>>")["items"])
    fetches = fetches.withColumns({"_arr": read["items"], "_parsed": F.coalesce(whole, F.lit(False)), "_ids": written})
    endpoint, ids = F.col("endpoint"), F.col("_ids")
    bad_index = F.array_position(
        F.transform(F.col("_arr"), lambda e, i: _element_ok(endpoint, e, F.get(ids, i)["id"])), F.lit(False)
    )
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("body").isNull() | ~F.col("_parsed"), F.lit("syntax"))
        .when(F.col("_arr").isNull() | (bad_index > 0), F.lit("shape"))
    )
    message = (
        F.when(F.col("status") != 200, F.format_string("HTTP status %d", F.col("status")))
        .when(F.col("body").isNull(), F.lit("response body is null"))
        .when(~F.col("_parsed"), F.lit("body is not complete JSON"))
        .when(F.col("_arr").isNull(), F.lit("body is not a JSON array"))
        .when(
            bad_index > 0,
            F.format_string("element %d has a missing, null or mistyped field", bad_index - 1),
        )
    )
    items = F.transform(
        F.col("_arr"),
        lambda e: F.struct(
            F.try_variant_get(e, "$.name", "string").alias("name"),
            F.try_variant_get(e, "$.query", "string").alias("query"),
            F.try_variant_get(e, "$.id", "decimal(20,0)").alias("tag_id"),
        ),
    )
    return (
        fetches.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("message", message)
        .withColumn("items", F.when(F.col("valid"), items))
        .drop("_arr", "_parsed", "_ids", "body")
    )


def snapshot_errors(fetches: DataFrame) -> DataFrame:
    """Quarantine rows of :func:`classify_fetches` output."""
    return fetches.filter(~F.col("valid")).select(
        "fetch_id", "account_id", "endpoint", "fetched_at", "status", "reason", "message"
    )


def flatten_items(fetches: DataFrame, endpoint: str) -> DataFrame:
    """One row per element of each valid fetch of ``endpoint``: 0-based ``pos``."""
    rows = fetches.filter(F.col("valid") & (F.col("endpoint") == endpoint)).select(
        "fetch_id", "account_id", "fetched_at", F.posexplode("items").alias("pos", "it")
    )
    if endpoint == TAGS:
        cols = [F.col("it.tag_id").alias("tag_id"), F.col("it.name").alias("name")]
    else:
        cols = [F.col("it.name").alias("name"), F.col("it.query").alias("query")]
    return rows.select("fetch_id", "account_id", "fetched_at", F.col("pos").cast("bigint").alias("pos"), *cols)


def latest_valid_fetch(fetches: DataFrame, endpoint: str) -> DataFrame:
    """Per account the valid fetch of ``endpoint`` with the largest (fetched_at, fetch_id):
    columns account_id, fetch_id, fetched_at. Landing order does not matter."""
    newest = F.max_by(F.struct("fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id"))
    return (
        fetches.filter(F.col("valid") & (F.col("endpoint") == endpoint))
        .groupBy("account_id")
        .agg(newest.alias("n"))
        .select("account_id", "n.fetch_id", "n.fetched_at")
    )


def latest_items(fetches: DataFrame, endpoint: str) -> DataFrame:
    """Rows of each account's latest valid fetch of ``endpoint``.

    The latest fetch is chosen on narrow (account, fetch_id) rows first and joined back
    on the unique ``fetch_id``, so large bodies never pass through a per-account group.
    """
    chosen = latest_valid_fetch(fetches, endpoint).select("fetch_id")
    return flatten_items(fetches.join(chosen, "fetch_id", "left_semi"), endpoint).drop("fetched_at")
