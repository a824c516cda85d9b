"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is a bag of short byte sequences. Each has an embedding in a hashed table; the embeddings of
a span of text are averaged and a linear softmax turns the mean into a probability. Table and
softmax are trained together in numpy. Since a word is seen only through its parts, a misspelt or
inflected insult shares most of its vectors with the known ones.

A few insults in a long text would drown in its mean, so the model looks at every span of SPAN
bytes and a text scores as its worst span. In training each text likewise stands for its worst span
under the model of the moment, after a few rounds on whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import byte_grams, folded, inside, runs, text_bytes

BUCKETS = 1 << 17
GRAMS = (4, 5, 6)
SPAN = 48
WIDTH = 6
LONGEST_TRAINING_TEXT = 16_384
#: Holds back the embeddings of byte sequences that few texts have; without it they learn single texts by heart.
#: Of 1e-4 to 1e-2 the one that ranks best in threefold cross-validation among training texts.
DAMPING = 3e-4
#: First rounds of training, on whole texts.
WHOLE_ROUNDS = 6
#: Rounds of training between two searches for each text's worst span.
SEARCH_EVERY = 4
#: Texts of the other class for each toxic one, in the draw and, however many were found, in the scores' calibration.
OTHERS = 2


@dataclass
class ToxicityModel:
    """weights: what each byte sequence adds to a span's logit, its embedding already multiplied by
    the softmax layer. scale and bias turn the worst span's logit into the score."""

    weights: np.ndarray
    scale: float
    bias: float


def _codes(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The buckets of the byte sequences from each position on; BUCKETS where one leaves its text."""
    raw = folded(raw)
    return np.stack([np.where(inside(offsets, n) > 0, byte_grams(raw, n, BUCKETS), np.int32(BUCKETS)) for n in GRAMS])


def worst_spans(weights: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts at these offsets: the highest mean weight of a span, and where it begins."""
    sums = np.zeros(offsets[-1] + 1)
    np.cumsum(sum(weights[found] for found in codes), dtype=np.float64, out=sums[1:])
    starts, ends = offsets[:-1], offsets[1:]
    best, where = np.zeros(len(starts)), starts.copy()
    full = np.flatnonzero(ends - starts > SPAN)
    short = np.flatnonzero(ends - starts <= SPAN)
    best[short] = (sums[ends[short]] - sums[starts[short]]) / SPAN
    if len(full):
        spans = sums[SPAN:] - sums[:-SPAN]
        bounds = np.stack([starts[full], ends[full] - SPAN + 1], 1).ravel()
        spans = np.append(spans, -np.inf)
        best[full] = np.maximum.reduceat(spans, bounds)[::2] / SPAN
        for i in full:
            where[i] = starts[i] + spans[starts[i] : ends[i] - SPAN + 1].argmax()
    return best, where


def _worst_by_run(weights: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """worst_spans over many texts, a run of them at a time, so that the sums of one run are held alone."""
    best, where = np.zeros(len(offsets) - 1), offsets[:-1].copy()
    for a, b in runs(offsets):
        first = offsets[a]
        best[a:b], found = worst_spans(weights, codes[:, first : offsets[b]], offsets[a : b + 1] - first)
        where[a:b] = found + first
    return best, where


def _slopes(table: np.ndarray, softmax: np.ndarray, codes: np.ndarray, spans: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> list[np.ndarray]:
    """Slopes of the loss in the table and the softmax layer, over one span (start, end) of each text."""
    length = spans[:, 1] - spans[:, 0]
    at = np.arange(length.sum()) + np.repeat(spans[:, 1] - np.cumsum(length), length)
    bag, text = codes[:, at].ravel(), np.tile(np.repeat(np.arange(len(spans)), length), len(GRAMS))
    size = np.maximum(1, length * len(GRAMS))[:, None]
    mean = np.stack([np.bincount(text, table[bag, k], len(spans)) for k in range(WIDTH)], 1) / size
    chance = np.exp(mean @ softmax)
    error = (chance / chance.sum(1, keepdims=True) - np.eye(2)[toxic]) * share[:, None]
    back = error @ softmax.T / size
    return [np.stack([np.bincount(bag, back[text, k], BUCKETS + 1) for k in range(WIDTH)], 1), mean.T @ error]


def fit(texts: list[bytes], toxic: np.ndarray, rounds: int = 50, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax together; the classes weigh the same."""
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.05, (BUCKETS + 1, WIDTH)).astype(np.float32)
    softmax = random.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    codes = _codes(np.frombuffer(b"".join(texts), np.uint8), offsets)
    share = 1 / (2 * np.maximum(1, np.bincount(toxic, minlength=2)))[toxic]
    seen = [np.zeros_like(table), np.zeros_like(softmax)]
    whole = min(WHOLE_ROUNDS, rounds // 4)
    spans = np.stack([offsets[:-1], offsets[1:]], 1)
    for turn in range(rounds):
        table[BUCKETS] = 0
        if turn >= whole and (turn - whole) % SEARCH_EVERY == 0:
            _, spans[:, 0] = _worst_by_run(table @ (softmax[:, 1] - softmax[:, 0]), codes, offsets)
            spans[:, 1] = np.minimum(spans[:, 0] + SPAN, offsets[1:])
        slopes = [np.zeros_like(table), np.zeros_like(softmax)]
        for a, b in runs(offsets):
            for total, slope in zip(slopes, _slopes(table, softmax, codes, spans[a:b], toxic[a:b], share[a:b]), strict=True):
                total += slope
        for value, slope, squares, rate, damping in zip((table, softmax), slopes, seen, (2, 0.05), (DAMPING, 1e-8), strict=True):
            squares += slope * slope
            value -= rate * slope / (np.sqrt(squares) + damping)
    table[BUCKETS] = 0
    weights = table @ (softmax[:, 1] - softmax[:, 0])
    best, _ = _worst_by_run(weights, codes, offsets)
    return ToxicityModel(weights, *_calibrate(best, toxic))


def _calibrate(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and bias of the logistic curve through the training texts' worst spans.

    The classes are weighted as if there were OTHERS other texts for each toxic one, so that a score
    means the same whether few toxic texts were known or many.
    """
    share = np.where(toxic == 1, 1 / max(1, toxic.sum()), OTHERS / max(1, (toxic == 0).sum())) / (1 + OTHERS)
    spread = best.std() + 1e-9
    x, scale, bias = (best - best.mean()) / spread, 1.0, 0.0
    for _ in range(200):
        chance = 1 / (1 + np.exp(-(scale * x + bias)))
        error, curve = chance - toxic, chance * (1 - chance) + 1e-3
        slope = np.array([share @ (error * x) + 1e-3 * scale, share @ error])
        bend = np.array([[share @ (curve * x * x) + 1e-3, share @ (curve * x)], [share @ (curve * x), share @ curve]])
        scale, bias = np.array([scale, bias]) - np.linalg.solve(bend, slope)
    return scale / spread, bias - scale * best.mean() / spread


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Fit on about `per_class` toxic and OTHERS times as many other labelled documents, drawn at random.

    docs has doc_id and text, labels doc_id and toxic (0 or 1; null rows are left out). Texts are
    taken whole; those over LONGEST_TRAINING_TEXT bytes are left to the scoring, which bounds what
    the driver holds. With one class only, every text gets that class's share as its score.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    sizes = {row["toxic"]: row["n"] for row in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS + 1, np.float32), 0.0, 9.0 if 1 in sizes else -9.0)
    wanted = F.when(F.col("toxic") == 1, per_class / sizes[1]).otherwise(OTHERS * per_class / sizes[0])
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < wanted * (1 << 20))
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST_TRAINING_TEXT)
    rows = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    if len({row["toxic"] for row in rows}) < 2:
        return ToxicityModel(np.zeros(BUCKETS + 1, np.float32), 0.0, -9.0)
    return fit([row["text"].encode() for row in rows], np.array([row["toxic"] for row in rows]))


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """The toxicity of a text column, 0 to 1. Whole texts are read; a null text counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        best = np.zeros(len(texts))
        for start, end in runs(offsets):
            at = offsets[start : end + 1] - offsets[start]
            best[start:end], _ = worst_spans(model.weights, _codes(data[offsets[start] : offsets[end]], at), at)
        return pa.array(1 / (1 + np.exp(-np.clip(model.scale * best + model.bias, -50, 50))))

    return scored(text)
