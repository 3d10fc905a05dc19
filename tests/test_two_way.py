"""Merged edits of both sides against all ways to match words, on made-up texts."""

import itertools
import os
import random

from driftwatch import jobs
from driftwatch.operators.word_merge import common_words, merge_words
from driftwatch.plans.two_way import conflicts, settle


def first_longest_match(base, side):
    """Of all longest common subsequences the first, by trying every choice of places."""
    for size in range(min(len(base), len(side)), -1, -1):
        found = [
            (rows, columns)
            for rows in itertools.combinations(range(len(base)), size)
            for columns in itertools.combinations(range(len(side)), size)
            if all(base[i] == side[j] for i, j in zip(rows, columns))
        ]
        if found:
            return dict(zip(*min(found)))


def test_words_match_as_early_as_they_can():
    chosen = random.Random(2)
    for _ in range(400):
        base, side = ([chosen.choice("abc") for _ in range(chosen.randint(0, 6))] for _ in range(2))
        assert common_words(base, side) == first_longest_match(base, side)


def test_merges():
    assert merge_words("a b c", "a x b c", "a b  c\td") == "a x b c d"
    assert merge_words("a b c", "a c", "a b c") == "a c"
    assert merge_words("a b c", "a y c", "a y c") == "a y c"
    assert merge_words("a b c", "a x c", "a y c") is None
    assert merge_words("a", "", "a") == ""
    chosen = random.Random(3)
    for _ in range(500):
        base, one, other = (" ".join(chosen.choices("abc", k=chosen.randint(0, 7))) for _ in range(3))
        assert merge_words(base, one, other) == merge_words(base, other, one)


def test_outcomes(spark):
    """Made-up drift: one row for every outcome."""
    rows = [
        ("a", "config", "1", "2", "1", "config", "2"), ("b", "service", None, "2", "2", "service", None),
        ("c", "unknown", "1", "2", None, "unknown", None), ("d", "both", None, "2", "1", "service_deleted", None),
        ("e", "both", "2", None, "1", "config_deleted", None), ("f", "both", "2", "1", None, "both_created", None),
        ("g", "both", "x 2", "1", "1 2", "same_place", None), ("h", "both", "1 2 x", "y 1 2", "1 2", "merged", "y 1 2 x"),
    ]
    drift = spark.createDataFrame(
        [(1, *row[:5]) for row in rows], "account_id long, name string, origin string, old_query string, new_query string, base_query string")
    settled = settle(drift)
    assert {(row.name, row.outcome, row.query) for row in settled.collect()} == {(row[0], *row[5:]) for row in rows}
    assert {row.name for row in conflicts(settled).collect()} == set("defg")


def test_every_drifted_search_is_settled(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    origins = {(row.account_id, row.name): row for row in jobs.drift_origin(spark, root).collect()}
    settled = jobs.two_way_sync(spark, root).collect()
    assert len(settled) == len(origins)
    for row in settled:
        drift = origins[row.account_id, row.name]
        if drift.origin != "both":
            assert (row.outcome, row.query) == (drift.origin, {"config": drift.new_query, "service": drift.old_query}.get(drift.origin))
