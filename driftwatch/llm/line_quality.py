"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Features of the line and of its two neighbours speak for either,
and so do the labels of the lines around it. The forward-backward algorithm gives each line's
probability of being good; their mean, weighted by the lines' lengths, is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.flat_text import flat_slices, span_hashes

#: Labelled documents a model is fitted on at most, taken by the hash of their ids.
TRAINING_DOCS = 4000
#: Bytes of text that the training sample has at most.
TRAINING_BYTES = 64 << 20
#: Lines that training sees as one chain; longer documents give several.
CHAIN = 32
ROUNDS = 200
CALIBRATION_ROUNDS = 500


@dataclass(frozen=True)
class LineModel:
    """Weights of the features, of neighbouring labels, and of the document's score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    stay: float
    scale: tuple[float, float]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, lengths, and each text's lines.

    A text has one line more than line ends, so the empty text has one empty line.
    """
    count = len(offsets) - 1
    # Each text gets a line end of its own, so that lines are what stands between them.
    data = np.insert(data, offsets[1:], 0x0A)
    offsets = offsets + np.arange(count + 1)
    ends = np.flatnonzero(data == 0x0A)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    lengths = ends - starts
    per_text = np.searchsorted(ends, offsets)

    def share(hits: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hits)])
        return (total[ends] - total[starts]) / np.maximum(lengths, 1)

    upper = (data >= 0x41) & (data <= 0x5A)
    lower = ((data >= 0x61) & (data <= 0x7A)) | (data >= 0x80)
    digit = (data >= 0x30) & (data <= 0x39)
    blank = (data == 0x20) | (data == 0x09)
    stops = (data == 0x2E) | (data == 0x2C)
    symbol = ~(upper | lower | digit | blank | stops)
    # Symbols right after a letter or a symbol: words with junk stuck to them.
    stuck = symbol & np.append(False, (upper | lower | symbol)[:-1])
    _, first, which, copies = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True, return_counts=True)
    text_of = np.repeat(np.arange(count), np.diff(per_text))
    again = (copies[which] > 1) & (text_of[first[which]] == text_of) & (first[which] != np.arange(len(ends)))
    last = data[np.maximum(ends - 1, 0)]
    own = np.column_stack([
        np.log1p(lengths), share(upper), share(lower), share(digit), share(blank), share(symbol), share(stuck), share(stops),
        (lengths == 0), again, (last == 0x2E) & (lengths > 0), share(data == 0x7C) > 0.02, _repeated_words(data, starts, ends),
    ]).astype(np.float64)
    edge_first, edge_last = np.zeros(len(ends), bool), np.zeros(len(ends), bool)
    edge_first[per_text[:-1]] = True
    edge_last[per_text[1:] - 1] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[edge_first], after[edge_last] = own[edge_first], own[edge_last]
    return np.hstack([own, before, after]), lengths, per_text


def _repeated_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The share of each line's words that equal the word before."""
    inside = (data != 0x20) & (data != 0x0A)
    words = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    hashes = span_hashes(data, words, np.flatnonzero(inside & np.append(~inside[1:], True)) + 1)
    line_words = np.searchsorted(words, np.append(starts, len(data)))
    same = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    total = np.concatenate([[0], np.cumsum(same)])
    return (total[line_words[1:]] - total[line_words[:-1]]) / np.maximum(np.diff(line_words), 1)


def _chains(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in the order of their number of lines, longest first; their first lines and counts."""
    counts = np.diff(per_text)
    order = np.argsort(-counts, kind="stable")
    return order, per_text[:-1][order], counts[order]


def marginals(good: np.ndarray, stay: float, per_text: np.ndarray) -> np.ndarray:
    """Probability of each line being good, by forward-backward over all texts at once.

    ``good`` is what speaks for good over bad in each line, ``stay`` for equal neighbours; a
    chain's state is the log-odds of good, so it can't overflow.
    """
    _, starts, counts = _chains(per_text)
    longest = int(counts.max(initial=0))
    active = np.searchsorted(-counts, -np.arange(longest), side="left")

    def passed_on(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)

    forward, backward = np.zeros(len(good)), np.zeros(len(good))
    for step in range(1, longest):
        at = starts[: active[step]] + step
        forward[at] = passed_on(forward[at - 1] + good[at - 1])
        at = starts[: active[step]] + counts[: active[step]] - 1 - step
        backward[at] = passed_on(backward[at + 1] + good[at + 1])
    return 1 / (1 + np.exp(-np.clip(forward + good + backward, -500, 500)))


def _equal_pairs(good: np.ndarray, stay: float, per_text: np.ndarray) -> float:
    """How many neighbouring lines the model expects to have equal labels."""
    _, starts, counts = _chains(per_text)
    step = 1e-4
    up, down = (_log_partition(good, stay + s, starts, counts) for s in (step, -step))
    return (up - down) / (2 * step)


def _log_partition(good: np.ndarray, stay: float, starts: np.ndarray, counts: np.ndarray) -> float:
    total, state_good, state_bad = 0.0, good[starts].copy(), np.zeros(len(starts))
    for step in range(1, int(counts.max(initial=0)) + 1):
        ended = counts == step
        total += float(np.logaddexp(state_good[ended], state_bad[ended]).sum())
        go = counts > step
        g, b = state_good[go], state_bad[go]
        state_good[go] = np.logaddexp(g + stay, b) + good[starts[go] + step]
        state_bad[go] = np.logaddexp(g, b + stay)
    return total


def document_scores(probabilities: np.ndarray, lengths: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Mean of the lines' probabilities, weighted by length; an empty line weighs as one byte."""
    weights = np.maximum(lengths, 1)
    total = np.concatenate([[0], np.cumsum(probabilities * weights)])
    weight = np.concatenate([[0], np.cumsum(weights)])
    return (total[per_text[1:]] - total[per_text[:-1]]) / (weight[per_text[1:]] - weight[per_text[:-1]])


def fit_lines(texts: pa.Array, labels: np.ndarray) -> LineModel:
    """Fit by the conditional likelihood of the labels, which all lines of a document share."""
    parts = [line_features(data, offsets) for data, offsets in flat_slices(texts)]
    features = np.concatenate([part[0] for part in parts])
    lengths = np.concatenate([part[1] for part in parts])
    per_text = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[2]) for part in parts]))])
    mean, spread = features.mean(0), features.std(0) + 1e-6
    inputs = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    truth = np.repeat(labels.astype(float), np.diff(per_text))
    cuts = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(per_text[:-1], per_text[1:])] + [[len(features)]])
    # Every document counts alike, however many lines it has.
    weight = np.repeat(1 / np.diff(per_text), np.diff(per_text))
    weights, stay = np.zeros(inputs.shape[1]), 0.0
    moments = [np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)]
    neighbours = max(1, len(features) - len(cuts) + 1)
    for step in range(1, ROUNDS + 1):
        good = inputs @ weights
        error = truth - marginals(good, stay, cuts)
        unexpected = 1 - _equal_pairs(good, stay, cuts) / neighbours
        gradient = np.append(inputs.T @ (error * weight) / len(labels) - 1e-3 * weights, unexpected - 0.05 * stay)
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2]
        change = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, stay = weights + change[:-1], stay + change[-1]
    raw = _odds(document_scores(marginals(inputs @ weights, stay, per_text), lengths, per_text))
    slope, shift = 1.0, 0.0
    for _ in range(CALIBRATION_ROUNDS):
        error = labels - 1 / (1 + np.exp(-(slope * raw + shift)))
        slope, shift = slope + 0.05 * float((error * raw).mean()), shift + 0.5 * float(error.mean())
    return LineModel(mean, spread, weights, stay, (slope, shift))


def _odds(scores: np.ndarray) -> np.ndarray:
    scores = np.clip(scores, 1e-3, 1 - 1e-3)
    return np.log(scores / (1 - scores))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineModel | None:
    """Fit on at most ``TRAINING_DOCS`` documents that ``labels`` marks 1 (good) or 0 (bad).

    The sample ends before its texts exceed ``TRAINING_BYTES``; a longer text is never in it. Rows
    without an id or a label don't count; an id with both labels is bad. Without any labelled document there is no model.
    """
    marked = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = marked.groupBy("labelled_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_DOCS)
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text"))
    # The sample is bounded, so it is small enough to broadcast.
    sample = texts.join(F.broadcast(chosen), "labelled_id").withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    so_far = Window.orderBy(F.xxhash64("labelled_id"), "labelled_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    fitting = sample.where(F.col("size") <= TRAINING_BYTES).withColumn("held", F.sum("size").over(so_far)).where(F.col("held") <= TRAINING_BYTES)
    sample = fitting.select("labelled_id", "text", "label").toArrow().sort_by("labelled_id")
    if not len(sample):
        return None
    return fit_lines(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_quality(text: Column | str, model: LineModel | None) -> Column:
    """Probability of a whole text being good, from 0 to 1.

    Null counts as empty, which is one empty line. Without a model every text gets 0.5.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for data, offsets in flat_slices(texts):
                if model is None:
                    yield pa.array(np.full(len(offsets) - 1, 0.5))
                    continue
                features, lengths, per_text = line_features(data, offsets)
                good = ((features - model.mean) / model.spread) @ model.weights[:-1] + model.weights[-1]
                raw = _odds(document_scores(marginals(good, model.stay, per_text), lengths, per_text))
                yield pa.array(1 / (1 + np.exp(-(model.scale[0] * raw + model.scale[1]))))

    return score(text)
