"""Column functions and small relational cases built in the test."""

from pyspark.sql import functions as F

from driftwatch.functions import render_template, replace_each, tag_var_name, template_problem
from driftwatch.operators.changes import diff_searches, order_changes
from driftwatch.operators.skew import hot_keys, name_splits, number_by_name, salted_join


def _one(spark, expr, **cols):
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} string" for k in cols))
    return df.select(expr.alias("v")).first().v


def test_tag_var_name_examples(spark):
    cases = {
        "R&D / Labs": "r_d___labs_tag_id",
        "_x_": "_x_tag_id",
        "2026": "2026_tag_id",
        "": "_tag_id",
        "Café": "caf_tag_id",
        "a--": "a__tag_id",
        "a\U0001F600b": "a_b_tag_id",
        "\u212ax": "_x_tag_id",  # the Kelvin sign is not an ASCII letter
        "Home Lab": "home_lab_tag_id",
        "Bücher": "b_cher_tag_id",
        "tab\there": "tab_here_tag_id",
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r.name: r.v for r in df.select("name", tag_var_name(F.col("name")).alias("v")).collect()}
    assert got == cases


def test_replacement_takes_every_occurrence_and_no_pattern(spark):
    pairs = F.array(F.struct(F.lit("a.c").alias("needle"), F.lit("{{ dot }}").alias("repl")))
    assert _one(spark, replace_each(F.col("q"), pairs), q="a.c abc a.ca.c") == "{{ dot }} abc {{ dot }}{{ dot }}"


def test_replacement_is_sequential_in_given_order(spark):
    # a = foo is applied before b = foo bar, so the longer value never matches.
    pairs = F.array(
        F.struct(F.lit("foo").alias("needle"), F.lit("{{ a }}").alias("repl")),
        F.struct(F.lit("foo bar").alias("needle"), F.lit("{{ b }}").alias("repl")),
    )
    assert _one(spark, replace_each(F.col("q"), pairs), q="foo bar") == "{{ a }} bar"
    # A later value can match inside an earlier placeholder.
    cascade = F.array(
        F.struct(F.lit("foo").alias("needle"), F.lit("{{ a }}").alias("repl")),
        F.struct(F.lit("a").alias("needle"), F.lit("{{ b }}").alias("repl")),
    )
    assert _one(spark, replace_each(F.col("q"), cascade), q="foo") == "{{ {{ b }} }}"


def test_tag_id_prefix_is_rewritten(spark):
    pairs = F.array(
        F.struct(F.lit("tag_id:4").alias("needle"), F.lit("tag_id:{{ a_tag_id }}").alias("repl")),
        F.struct(F.lit("tag_id:42").alias("needle"), F.lit("tag_id:{{ b_tag_id }}").alias("repl")),
    )
    assert _one(spark, replace_each(F.col("q"), pairs), q="tag_id:42") == "tag_id:{{ a_tag_id }}2"


def test_render_escapes_values_not_template(spark):
    vars_ = F.create_map(F.lit("v"), F.lit('a>"b"'))
    assert _one(spark, render_template(F.col("t"), vars_), t="x>{{ v }}") == "x>a&gt;&quot;b&quot;"
    assert _one(spark, render_template(F.col("t"), vars_, escape=False), t="x>{{ v }}") == 'x>a>"b"'


def test_render_is_single_pass_and_unknown_is_empty(spark):
    vars_ = F.create_map(F.lit("s"), F.lit("x {{ t }}"), F.lit("t"), F.lit("2"))
    assert _one(spark, render_template(F.col("t"), vars_), t="{{ s }}") == "x {{ t }}"
    none = F.lit(None).cast("map<string,string>")
    assert _one(spark, render_template(F.col("t"), none), t="a{{ no }}b") == "ab"
    assert _one(spark, render_template(F.col("t"), vars_), t="{{t}}|{{\tt  }}|{{ t }}") == "2|2|2"


def test_all_escapes(spark):
    vars_ = F.create_map(F.lit("v"), F.lit("&<>\"'`="))
    got = _one(spark, render_template(F.col("t"), vars_), t="{{ v }}")
    assert got == "&amp;&lt;&gt;&quot;&#x27;&#x60;&#x3D;"


def test_template_validity(spark):
    cases = {
        "{{ a }} b": None,
        "plain": None,
        "{{#if a}}x{{/if}}": "bad",
        "{{{ a }}}": "bad",
        "{{ oops": "bad",
        "{{! note }}": "bad",
        "{{ this }}": "bad",
        "{{ else }}": "bad",
        "\\{{ x }}": "bad",
        "{{ a-b_c }}": None,
        "{ {a} }": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (None if r.p is None else "bad") for r in df.select("t", template_problem(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_diff_numbers_changes_by_kind_and_name_for_each_account(spark):
    schema = "account_id bigint, name string, rendered string, template string"
    current = spark.createDataFrame([(7, "b", "old", "old"), (7, "a", "gone", "gone"), (7, "same", "x", "x"), (8, "z", "1", "1")], schema)
    desired = spark.createDataFrame([(7, "b", "new", "{{ n }}"), (7, "B", "more", "more"), (7, "same", "x", "{{ x }}")], schema)
    changes = order_changes(diff_searches(current, desired))
    got = sorted((r.account_id, r.seq, r.name, r.op, r.old_query, r.new_query) for r in changes.collect())
    assert got == [
        (7, 1, "B", "create", None, "more"), (7, 2, "b", "update", "old", "new"),
        (7, 3, "a", "delete", "gone", None), (8, 1, "z", "delete", "1", None),
    ]


def test_diff_of_equal_sides_is_empty(spark):
    side = spark.createDataFrame([(1, "a", "x", "x"), (2, "b", "y", "y")], "account_id bigint, name string, rendered string, template string")
    assert diff_searches(side, side).count() == 0


def test_salted_join_equals_plain_join(spark):
    # One account holds most rows; a tiny threshold forces it to be salted.
    rows = [(1, i) for i in range(300)] + [(2, i) for i in range(5)] + [(3, 0)]
    big = spark.createDataFrame(rows, "account_id bigint, pos bigint")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "account_id bigint, v string")
    hot = hot_keys(big, ["account_id"], rows_per_task=50)
    assert [r[0] for r in hot.rows] == [1]
    for how in ("inner", "left", "left_anti", "left_semi"):
        plain = sorted(map(tuple, big.join(small, "account_id", how).collect()))
        salted = sorted(map(tuple, salted_join(big, small, ["account_id"], how, spread=["pos"], hot=hot).collect()))
        assert plain == salted, how


def test_numbering_with_splits_equals_window(spark):
    names = [f"n{i:03d}" for i in range(200)]
    rows = [(1, n, i % 3 == 0) for i, n in enumerate(names)] + [(2, "x", False), (2, "a", True)]
    df = spark.createDataFrame(rows, "account_id bigint, name string, late boolean")
    hot = hot_keys(df, ["account_id"], rows_per_task=40)
    splits = name_splits(df, hot)
    assert splits.rows and len(splits.rows[0][1]) > 1
    plain = number_by_name(df, ["account_id"], F.col("late"), "name", "seq")
    split = number_by_name(df, ["account_id"], F.col("late"), "name", "seq", splits)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))


def test_names_with_one_beginning_are_cut_into_even_ranges(spark):
    rows = [(1, f"Firehose of many feeds {i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "account_id bigint, name string").withColumn("late", F.lit(False))
    splits = name_splits(df, hot_keys(df, ["account_id"], rows_per_task=100))
    bounds = splits.rows[0][1]
    sizes = [sum(low <= name < high for _, name in rows) for low, high in zip(["", *bounds], [*bounds, "~"])]
    assert len(sizes) == 20 and max(sizes) <= 2 * min(sizes)
