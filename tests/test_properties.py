"""Laws of the templating and diff rules, on generated inputs checked in one batch."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftwatch.functions import render_template, replace_each, tag_var_name
from driftwatch.operators.changes import diff_searches
from tests.model import render, tag_var_name as model_tag_var_name, templatize

TEXT = st.text(alphabet=st.sampled_from(list("ab {}_:-tag_id0123456789é\t\"<&")), max_size=30)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, st.lists(st.integers(0, 500), min_size=1, max_size=4, unique=True)), min_size=1, max_size=40))
def test_tag_templating_round_trips_brace_free_text(spark, cases):
    rows = []
    for i, (text, ids) in enumerate(cases):
        text = text.replace("{", "").replace("}", "")
        query = text + " " + " ".join(f"tag_id:{t}" for t in ids)
        names = {f"t{t}_tag_id": str(t) for t in ids}
        rows.append((i, query, [(f"tag_id:{v}", f"tag_id:{{{{ {n} }}}}") for n, v in sorted(names.items())], names))
    df = spark.createDataFrame(
        [(i, q, p, m) for i, q, p, m in rows],
        "i int, q string, pairs array<struct<needle:string,repl:string>>, vars map<string,string>",
    )
    out = df.select("i", "q", render_template(replace_each(F.col("q"), F.col("pairs")), F.col("vars")).alias("back"))
    for r in out.collect():
        assert r.back == r.q


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, st.dictionaries(st.sampled_from(["a", "b", "c-d", "e_f"]), TEXT, max_size=3)), min_size=1, max_size=40))
def test_render_matches_model(spark, cases):
    df = spark.createDataFrame([(i, t, v) for i, (t, v) in enumerate(cases)], "i int, t string, vars map<string,string>")
    got = {r.i: (r.e, r.n) for r in df.select(
        "i", render_template(F.col("t"), F.col("vars")).alias("e"),
        render_template(F.col("t"), F.col("vars"), escape=False).alias("n")).collect()}
    for i, (t, v) in enumerate(cases):
        assert got[i] == (render(t, v), render(t, v, esc=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=60))
def test_tag_var_name_matches_model(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.v for r in df.select(tag_var_name(F.col("name")).alias("v")).collect()]
    assert got == [model_tag_var_name(n) for n in names]


@settings(max_examples=5, deadline=None)
@given(
    st.dictionaries(st.text(alphabet="abc", max_size=3), st.sampled_from(["x", "y", "z"]), max_size=8),
    st.dictionaries(st.text(alphabet="abc", max_size=3), st.sampled_from(["x", "y", "z"]), max_size=8),
)
def test_diff_laws(spark, current, desired):
    schema = "account_id bigint, name string, rendered string, template string"
    cur = spark.createDataFrame([(1, n, q, q) for n, q in current.items()], schema)
    des = spark.createDataFrame([(1, n, q, q) for n, q in desired.items()], schema)
    assert diff_searches(cur, cur).count() == 0
    forward = {(r.name, r.op) for r in diff_searches(cur, des).collect()}
    backward = {(r.name, r.op) for r in diff_searches(des, cur).collect()}
    swap = {"create": "delete", "delete": "create", "update": "update"}
    assert backward == {(n, swap[o]) for n, o in forward}
    expected = {(n, "create") for n in desired if n not in current} | {(n, "delete") for n in current if n not in desired} | {
        (n, "update") for n in desired if n in current and desired[n] != current[n]}
    assert forward == expected


def test_templatize_model_agrees_with_sequential_rule():
    # The model itself: a short id rewrites the start of a longer one.
    assert templatize("tag_id:42", {"a_tag_id": "4", "b_tag_id": "42"}, None) == "tag_id:{{ a_tag_id }}2"
