"""Personal data in texts by weak supervision, with DataFrame functions only.

Patterns find spans: strict ones, whose checks (digits, ranges, checksum) make a span certain,
and loose ones for other spellings. Labelers then vote on every span: the form it has, lists
of known endings and prefixes, and the words before it. Expectation-maximisation estimates how
reliable each labeler is from how they agree. Its posteriors train the final classifier, a
logistic model of votes and shape, which decides on the spans that are not certain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Runs are possessive and start where no run is under way or the last match ended: the same
# matches as without, but in one pass over a run of any length.
_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[a-z0-9-]{1,63}(?: ?(?:[(\[]dot[)\]]|\.) ?[a-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![0-9+)(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: A part of an address of four parts is at most 255.
IP_RANGE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

# Gazetteers: common endings of host names, and first digits of card networks.
HOST_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "ch", "at", "it", "nl")
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
# Words that announce each kind shortly before it.
CONTEXT_WORDS = {
    "email": "e-?mail|mail|contact|write to|reach",
    "ip": "ip|host|server|address|client|from",
    "card": "card|visa|mastercard|amex|credit|debit|payment",
    "phone": "phone|tel|telephone|mobile|cell|call|fax|telefon|teléfono|téléphone",
}
CONTEXT_CHARS = 32

LABELERS = ("form", "gazetteer", "context")
SHAPES = ("long", "parted")
EM_ROUNDS = 50
#: Spans against which the labelers' assumed reliability (five votes a side) is weighed.
PRIOR_SPANS = 100
FIT_ROUNDS = 300
ACCEPT = 0.9


def matches(text: Column, pattern: str) -> Column:
    """All matches of a Java pattern, leftmost first and not overlapping, with their places.

    An array of ``start``, ``end`` (code points, end exclusive), ``value`` and ``before``,
    the characters ahead of the match. The text between matches gives the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"), found.alias("found"))

    def span(part: Column, end: Column) -> Column:
        start = end - F.length(part["found"])
        before = F.right(part["between"], F.lit(CONTEXT_CHARS))
        return F.struct(start.alias("start"), end.alias("end"), part["found"].alias("value"), before.alias("before"))

    def located(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.length(part["between"]) + F.coalesce(F.length(part["found"]), F.lit(0)))
        return F.filter(F.zip_with(parts, _running_sums(lengths), span), lambda one: one["value"].isNotNull())

    # A function's argument is worked out once; a plain expression would be each time it occurs.
    return F.get(F.transform(F.array(parts), located), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """Sums up to each place. Each step adds what stands twice as far before as the last one did,
    so no step copies a growing list."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int"))

    def step(sums: Column, power: Column) -> Column:
        distance = F.pow(F.lit(2), power).cast("int")
        return F.transform(sums, lambda x, i: x + F.when(i >= distance, F.get(sums, i - distance)).otherwise(0))

    return F.aggregate(steps, numbers.cast("array<int>"), step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0)))) % 10 == 0


def _certain(kind: Column, value: Column) -> Column:
    count = F.length(_digits(value))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(IP_RANGE))
        .when(kind == "card", F.when(count.between(12, 19), luhn(_digits(value))).otherwise(False))
        .otherwise(count.between(9, 15))
    )


def _named(spans: Column, kind: str, strict: bool) -> Column:
    return F.transform(spans, lambda span: F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), span.alias("span")))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per span that a pattern finds: ``id``, ``kind``, ``strict``, place, value, ``certain``."""
    text = F.col("text")
    # A text without the one character that a kind needs is not searched for it.
    needs = {"email": "@", "phone": "+"}
    found = []
    for strict, patterns in ((True, STRICT), (False, LOOSE)):
        for kind, pattern in patterns.items():
            spans = matches(text, pattern)
            named = _named(spans, kind, strict)
            found.append(F.when(F.contains(text, F.lit(needs[kind])), named) if strict and kind in needs else named)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    each = rows.select("id", F.explode(F.concat(*[F.coalesce(one, F.array().cast(_SPAN_LIST)) for one in found])).alias("c"))
    spans = each.select("id", "c.kind", "c.strict", "c.span.*")
    return spans.withColumn("certain", F.col("strict") & _certain(F.col("kind"), F.col("value")))


_SPAN_LIST = "array<struct<kind:string,strict:boolean,span:struct<start:int,end:int,value:string,before:string>>>"


def with_votes(spans: DataFrame) -> DataFrame:
    """Adds a column per labeler, 1 for personal data, 0 against and null for no opinion, and the shape."""
    kind, value = F.col("kind"), F.col("value")
    digits = _digits(value)
    ending = F.lower(F.regexp_extract(value, r"([A-Za-z]+)[^A-Za-z]*$", 1))
    prefix = reduce(lambda a, b: a | b, [F.startswith(digits, F.lit(p)) for p in CARD_PREFIXES])
    area = F.substring(F.when(F.col("strict"), F.right(digits, F.lit(10))).otherwise(digits), 1, 1)
    listed = F.when(kind == "email", ending.isin(*HOST_ENDINGS)).when(kind == "card", prefix).when(kind == "phone", ~area.isin("0", "1"))
    announced = reduce(lambda so_far, k: so_far.when(kind == k, F.col("before").rlike(rf"(?i)\b(?:{CONTEXT_WORDS[k]})\b")), KINDS[1:], F.when(kind == "email", F.col("before").rlike(rf"(?i)\b(?:{CONTEXT_WORDS['email']})\b")))
    # A loose pattern has no checks to pass; a strict one speaks against what fails them.
    form = F.when(F.col("strict"), F.col("certain").cast("int"))
    return spans.select(
        "*",
        form.alias("form"),
        listed.cast("int").alias("gazetteer"),
        announced.cast("int").alias("context"),
        (F.length(value) > 16).cast("int").alias("long"),
        value.rlike("[ ().-]").cast("int").alias("parted"),
    )


def estimate_labelers(patterns: Iterable[dict]) -> list[float]:
    """Posterior of each vote pattern, by expectation-maximisation over labelers that err alone.

    A pattern has the votes and ``n``, its number of spans. It starts from the share of votes
    for, and each labeler is thought a little better than chance before anything is seen. That
    weighs as much in any corpus: spans count by their share, as if there were ``PRIOR_SPANS``.
    """
    patterns = list(patterns)
    scale = PRIOR_SPANS / (sum(p["n"] for p in patterns) or 1)
    patterns = [{**p, "n": p["n"] * scale} for p in patterns]
    votes = [[p[name] for name in LABELERS] for p in patterns]
    posterior = [(1 + 2 * sum(v or 0 for v in row)) / (2 + 2 * sum(v is not None for v in row)) for row in votes]
    for _ in range(EM_ROUNDS):
        share = (sum(p["n"] * q for p, q in zip(patterns, posterior)) + 1) / (PRIOR_SPANS + 2)
        odds = [math.log(share / (1 - share))] * len(patterns)
        for i in range(len(LABELERS)):
            for_true = [4.0, 1.0]  # votes for and against a true span, then a false one
            for_false = [1.0, 4.0]
            for p, row, q in zip(patterns, votes, posterior):
                if row[i] is not None:
                    for_true[1 - row[i]] += p["n"] * q
                    for_false[1 - row[i]] += p["n"] * (1 - q)
            for j, row in enumerate(votes):
                if row[i] is not None:
                    odds[j] += math.log(for_true[1 - row[i]] / sum(for_true)) - math.log(for_false[1 - row[i]] / sum(for_false))
        posterior = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return posterior


def _inputs(pattern: dict) -> list[float]:
    voted = [x for name in LABELERS for x in (float(pattern[name] == 1), float(pattern[name] == 0))]
    return [1.0, *voted, *(float(pattern[name]) for name in SHAPES)]


def train_classifier(patterns: list[dict], posterior: list[float]) -> list[float]:
    """Weights of a logistic model of votes and shape, fitted to the posteriors."""
    rows = [_inputs(p) for p in patterns]
    total = sum(p["n"] for p in patterns) or 1
    weights = [0.0] * (1 + 2 * len(LABELERS) + len(SHAPES))
    for _ in range(FIT_ROUNDS):
        gradient = [-1e-3 * w for w in weights]
        for p, row, q in zip(patterns, rows, posterior):
            error = q - 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, row))))
            for i, x in enumerate(row):
                gradient[i] += error * x * p["n"] / total
        weights = [w + 2 * g for w, g in zip(weights, gradient)]
    return weights


def _probability(weights: dict[str, list[float]]) -> Column:
    """The classifier's probability for a span with votes; a kind without a model has none."""
    inputs = [F.lit(1.0), *(F.coalesce((F.col(name) == v).cast("double"), F.lit(0.0)) for name in LABELERS for v in (1, 0)), *(F.col(name).cast("double") for name in SHAPES)]
    result = F.lit(0.0)
    for kind, own in weights.items():
        score = reduce(lambda a, b: a + b, [F.lit(w) * x for w, x in zip(own, inputs)])
        result = F.when(F.col("kind") == kind, 1 / (1 + F.exp(-score))).otherwise(result)
    return result


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data: ``id``, ``kind``, ``start``, ``end``, ``value``, ``certain``.

    Places count code points and ends are exclusive. Certain spans always stay; others stay
    where the classifier accepts them and no certain span overlaps. Null and empty texts have
    none. Rows that repeat an id each give their spans.
    """
    spans = materialize(with_votes(candidates(docs, id_col, text_col)))
    # As many rows at most as there are kinds, votes and shapes to combine, for any corpus.
    counted = spans.groupBy("kind", *LABELERS, *SHAPES).agg(F.count("*").alias("n")).orderBy("kind", *LABELERS, *SHAPES).collect()
    weights = {}
    for kind in KINDS:
        patterns = [row.asDict() for row in counted if row.kind == kind]
        if patterns:
            weights[kind] = train_classifier(patterns, estimate_labelers(patterns))
    accepted = spans.where(F.col("certain") | (_probability(weights) >= ACCEPT))
    # Of the certain spans up to a span's start the furthest end tells, of the others the nearest start.
    so_far = Window.partitionBy("id").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    still_to_come = Window.partitionBy("id").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1)
    placed = accepted.select(
        "*",
        F.max(F.when(F.col("certain"), F.col("end"))).over(so_far).alias("_end"),
        F.min(F.when(F.col("certain"), F.col("start"))).over(still_to_come).alias("_start"),
    )
    free = F.coalesce(F.col("_end") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("_start") >= F.col("end"), F.lit(True))
    return placed.where(F.col("certain") | free).select("id", "kind", "start", "end", "value", "certain")
