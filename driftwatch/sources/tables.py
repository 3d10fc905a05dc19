"""Typed readers for the state and landing tables (one Parquet dataset per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` and cast it to the table's declared schema.

    Only the declared columns are selected, so Parquet column pruning applies and any
    extra landed columns are ignored.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(f"{root}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """No rows of ``schema``. Unlike ``createDataFrame``, it starts no Python workers to read them."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


@dataclass(frozen=True)
class State:
    """Desired state (accounts, local_vars, local_searches) and observed state
    (remote_searches, feed_tags) of many accounts."""

    accounts: DataFrame
    local_vars: DataFrame
    local_searches: DataFrame
    remote_searches: DataFrame
    feed_tags: DataFrame

    def replace(self, **tables: DataFrame) -> "State":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(tables)
        return State(**values)


def read_state(spark: SparkSession, root: str) -> State:
    return State(
        accounts=read_table(spark, root, "accounts"),
        local_vars=read_table(spark, root, "local_vars"),
        local_searches=read_table(spark, root, "local_searches"),
        remote_searches=read_table(spark, root, "remote_searches"),
        feed_tags=read_table(spark, root, "feed_tags"),
    )
