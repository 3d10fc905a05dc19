"""Jobs against the DuckDB statements that state their results in SQL."""

import os
from decimal import Decimal

import duckdb
import pytest

from driftwatch import jobs
from driftwatch.oracles import sql_statements

TABLES = ["accounts", "local_vars", "local_searches", "remote_searches", "feed_tags", "config_docs", "api_snapshots"]
STATEMENTS = sql_statements()


def _norm(v):
    if isinstance(v, Decimal):
        return int(v)
    return v


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_sql(spark, name, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(STATEMENTS[name])
    cols = rel.columns
    expected = sorted(tuple(_norm(v) for v in r) for r in rel.fetchall())
    df = getattr(jobs, name)(spark, root)
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    assert got == expected
