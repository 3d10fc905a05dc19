"""Physical plan checks: the core jobs stay in the JVM and read only what they need."""

import os
import re

import pytest

from driftwatch import jobs

PYTHON_NODES = r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["diff_changes", "pull_searches", "sync_documents", "render_searches", "push_result"])
def test_core_jobs_have_no_python_evaluation(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(jobs, name)(spark, root))
    assert not re.search(PYTHON_NODES, plan)


def test_diff_pushes_filters_and_prunes_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.diff_changes(spark, root))
    assert "EqualTo(has_config,true)" in plan
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "body" not in schema


def test_config_parsing_is_the_python_step(spark):
    from driftwatch.sources import configs, snapshots
    from driftwatch.sources.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert re.search("MapInArrow", _plan(configs.parse_uploads(read_table(spark, root, "config_docs"))))
    assert not re.search(PYTHON_NODES, _plan(snapshots.classify_fetches(read_table(spark, root, "api_snapshots"))))
