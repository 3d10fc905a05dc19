"""Suggested variables against a list of every passage of every template."""

import os
import random
import re
from collections import Counter

import pytest

from driftwatch import jobs, schemas
from driftwatch.plans.suggest import suggested_vars
from tests.model import PH, problem

WORD = re.compile(r"[^ \t\n\f\r]+")


def plain_suggestions(templates):
    counts = Counter()
    for account, query in templates:
        if problem(query) is not None:
            continue
        held = [m.span() for m in PH.finditer(query)]
        # A placeholder's inner white space parts no words.
        joined = "".join("x" if any(a <= i < b for a, b in held) else c for i, c in enumerate(query))
        words = [(m.start(), m.end(), any(a < m.end() and m.start() < b for a, b in held)) for m in WORD.finditer(joined)]
        passages = set()
        for i, (start, _, _) in enumerate(words):
            for _, end, filled in words[i:]:
                if filled:
                    break
                passages.add(query[start:end])
        counts.update((account, passage) for passage in passages)
    longer = set()
    for (account, passage), n in counts.items():
        words = list(WORD.finditer(passage))
        if len(words) > 1:
            for part in (passage[words[1].start():], passage[:words[-2].end()]):
                if counts[account, part] == n:
                    longer.add((account, part))
    found = {(a, p, n, n * (len(p) - 7) - len(p)) for (a, p), n in counts.items() if (a, p) not in longer}
    return {row for row in found if row[3] > 0}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_suggestions_for_pulled_searches(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    rows = jobs.suggested_vars(spark, root).collect()
    assert rows and len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == plain_suggestions((r["account_id"], r["query"]) for r in jobs.pull_searches(spark, root).collect())


def test_suggestions_for_random_templates(spark):
    """Made-up templates of few words, with odd white space, control characters and placeholders."""
    chance = random.Random(5)
    words = ["ab", "abc", "a", "longer-word", "longer-word\x01", "\x00", "ünï", "{{ v }}", "x{{v}}y{{ w }}", "{", "\x0b", "{{#if"]
    weights = [9, 9, 9, 9, 3, 2, 5, 3, 2, 2, 2, 0.2]
    rows = []
    for pos in range(600):
        size = chance.choice([0, 1, 3, 8, 20])
        text = "".join(w + chance.choice([" ", " ", " ", "  ", "\t", "\n "]) for w in chance.choices(words, weights, k=size))
        rows.append((pos % 7, pos, "name", text if chance.random() < 0.7 or not rows else rows[-1][3]))
    found = suggested_vars(spark.createDataFrame(rows, schemas.SEARCHES)).collect()
    assert found and len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_suggestions((r[0], r[3]) for r in rows)


def test_no_templates_give_no_suggestions(spark):
    assert suggested_vars(spark.createDataFrame([], schemas.SEARCHES)).collect() == []
