"""Landed config uploads (raw TOML) -> validated variable and search rows.

Spark has no TOML reader, so each document is decoded on executors with the standard
library's ``tomllib`` inside ``mapInArrow`` (Arrow batches, no per-row Python UDF).
Everything else – deduplication, latest-upload selection, flattening – is DataFrame work.
"""

from __future__ import annotations

import tomllib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from driftwatch.session import ship_with_tasks
from driftwatch.sources.batches import small_batches, small_slices
from driftwatch.sources.snapshots import landing_order

ship_with_tasks(__name__)

PARSED = T.StructType([
    T.StructField("has_body", T.BooleanType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("vars", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("searches", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("query", T.StringType())]))),
])

def decode_config(body: str | None) -> tuple[bool, str | None, str | None, list | None, list | None]:
    """(valid, reason, message, vars, searches) of one document; ``None`` body is a removal.

    A leading byte-order mark and CRLF line ends are accepted; duplicate keys and
    truncation are syntax errors. ``vars`` must be a table of strings and ``searches``
    an array of tables with string ``name`` and ``query``; other keys are ignored.
    """
    if body is None:
        return True, None, None, None, None
    text = body[1:] if body.startswith("﻿") else body
    try:
        doc = tomllib.loads(text)
    except (ValueError, RecursionError) as exc:  # numbers of very many digits, very deep nesting
        return False, "syntax", str(exc), None, None
    variables = doc.get("vars", {})
    if not isinstance(variables, dict):
        return False, "type", "'vars' is not a table", None, None
    for key, value in variables.items():
        if not isinstance(value, str):
            return False, "type", f"variable {key!r} is not a string", None, None
    searches = doc.get("searches", [])
    if not isinstance(searches, list):
        return False, "type", "'searches' is not an array", None, None
    for i, entry in enumerate(searches):
        if not isinstance(entry, dict):
            return False, "type", f"search {i} is not a table", None, None
        for field in ("name", "query"):
            if not isinstance(entry.get(field), str):
                return False, "type", f"search {i} has a missing or non-string {field!r}", None, None
    return (
        True,
        None,
        None,
        [{"name": k, "value": v} for k, v in variables.items()],
        [{"name": e["name"], "query": e["query"]} for e in searches],
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces ``body``, the last column, by the columns of :data:`PARSED`."""
    kinds = [field.type for field in to_arrow_schema(PARSED)]
    for batch in small_slices(batches):
        bodies = batch.column(batch.num_columns - 1).to_pylist()
        rows = [(body is not None, *decode_config(body)) for body in bodies]
        parsed = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        names = [*batch.schema.names[:-1], *PARSED.names]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *parsed], names)


def distinct_uploads(config_docs: DataFrame) -> DataFrame:
    """One row per doc_id (an upload landed twice is one upload): first landing kept."""
    cols = [c for c in config_docs.columns if c != "doc_id"]
    first = F.min_by(F.struct(*cols), landing_order(config_docs))
    return config_docs.groupBy("doc_id").agg(first.alias("d")).select("doc_id", "d.*")


def parse_uploads(config_docs: DataFrame) -> DataFrame:
    """Distinct uploads with has_body, valid, reason, message, vars and searches."""
    small_batches(config_docs.sparkSession)
    uploads = distinct_uploads(config_docs)
    kept = uploads.drop("body")
    return uploads.select(*kept.columns, "body").mapInArrow(_decode_batches, T.StructType([*kept.schema.fields, *PARSED.fields]))


def config_errors(uploads: DataFrame) -> DataFrame:
    return uploads.filter(~F.col("valid")).select("doc_id", "account_id", "saved_at", "reason", "message")


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Per account, among valid or removal uploads, the one with the largest
    (saved_at, doc_id): account_id, doc_id, saved_at, has_body."""
    newest = F.max_by(F.struct("doc_id", "saved_at", "has_body"), F.struct("saved_at", "doc_id"))
    return (
        uploads.filter("valid").groupBy("account_id").agg(newest.alias("n"))
        .select("account_id", "n.doc_id", "n.saved_at", "n.has_body")
    )


def upload_searches(uploads: DataFrame) -> DataFrame:
    """doc_id, account_id, pos (0-based index), name, query of each valid upload."""
    return uploads.filter("valid").select(
        "doc_id", "account_id", F.posexplode("searches").alias("pos", "s")
    ).select("doc_id", "account_id", F.col("pos").cast("bigint").alias("pos"), "s.name", "s.query")


def upload_vars(uploads: DataFrame) -> DataFrame:
    """doc_id, account_id, var_name, var_value of each valid upload."""
    return uploads.filter("valid").select(
        "doc_id", "account_id", F.explode("vars").alias("v")
    ).select("doc_id", "account_id", F.col("v.name").alias("var_name"), F.col("v.value").alias("var_value"))
