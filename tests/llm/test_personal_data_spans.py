"""Certain spans of personal data against Python's own matching. All texts are made up."""

import random
import re

from driftwatch.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return {(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if passes(kind, m.group())}


def test_certain_spans_equal_plain_matching(spark):
    chosen = random.Random(3)
    parts = ["a", "@", ".", "-", " ", "+", "1", "23", "4111 1111 1111 1111", "10.0.0.1", "(", ")", "x@y.de", "+49 30 1234567", "é", "🙂", "%", "(555) 123-4567"]
    texts = [None, "", "1.2.3.4.5.6.7.8", "a@b", "x@y.de@z.fr", "+1+2+3"] + ["".join(chosen.choices(parts, k=chosen.randint(1, 60))) for _ in range(1500)]
    rows = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    found = {}
    for row in rows:
        found.setdefault(row.id, []).append(row)
    for i, text in enumerate(texts):
        certain = [(row.kind, row.start, row.end) for row in found.get(i, []) if row.certain]
        assert len(certain) == len(set(certain)) and set(certain) == plain_spans(text), text
        for row in found.get(i, []):
            assert text[row.start : row.end] == row.value
            assert row.certain or not any(start < row.end and row.start < end for _, start, end in certain)


def test_very_many_matches_in_one_text(spark):
    text = " ".join(f"10.0.{i // 256}.{i % 256}" for i in range(30_000))
    rows = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("start", "end").collect()
    assert {tuple(row) for row in rows} == {m.span() for m in re.finditer(r"[0-9.]+", text)}
