"""Language identification in two steps: the language family first, the language within it second.

Both steps are linear support vector machines, one for each pair of classes, over counts of short
byte sequences. They are fitted on a bounded sample of labelled texts. A text of any length is then
read once: each byte sequence adds its weight to every machine's margin, so nothing but the sums
is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import byte_grams, folded, inside, runs, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 12
GRAMS = (1, 2, 3)

#: Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}


@dataclass
class Machine:
    """Separates class `left` (positive margin) from class `right`."""

    left: str
    right: str
    weights: np.ndarray
    bias: float


@dataclass
class LanguageModel:
    """families: machines between families. languages: machines between the languages of a family.
    members: the languages of each family."""

    families: list[Machine]
    languages: dict[str, list[Machine]]
    members: dict[str, list[str]]

    def machines(self) -> list[Machine]:
        return [*self.families, *(m for machines in self.languages.values() for m in machines)]


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Share of each byte-sequence bucket in each text."""
    data, offsets = text_bytes(texts)
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        raw = folded(data[start:end])
        for n in GRAMS:
            counts[i] += np.bincount(byte_grams(raw, n, BUCKETS)[: max(0, len(raw) - n + 1)], minlength=BUCKETS)
        counts[i] /= max(1, len(raw))
    return counts


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by dual coordinate descent.

    y holds 1 and -1. The bias is the weight of a constant feature.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    share = len(x) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    slack = 1 / (2 * cost * share)
    norms = (x * x).sum(1) + slack
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            step = y[i] * (x[i] @ weights) - 1 + slack[i] * alpha[i]
            new = max(0.0, alpha[i] - step / norms[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return weights[:-1], float(weights[-1])


def _machines(x: np.ndarray, classes: np.ndarray) -> list[Machine]:
    found = []
    for left, right in combinations(sorted(set(classes)), 2):
        rows = np.flatnonzero((classes == left) | (classes == right))
        found.append(Machine(left, right, *fit_machine(x[rows], np.where(classes[rows] == left, 1.0, -1.0))))
    return found


def fit_languages(labelled: DataFrame, per_language: int = 300, families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Fit on about `per_language` whole texts of each language, drawn at random by a hash.

    labelled has text and lang; rows without either are left out. The bound holds what reaches the
    driver: one row of BUCKETS numbers for each text drawn. Without labelled rows the model knows
    no language, and every text is undetermined.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], {}, {})
    share = F.coalesce(*(F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in sizes.items()))
    drawn = labelled.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) < share * (1 << 20))

    def counted(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for start, end in runs(offsets):
                counts = gram_counts(batch.column("text")[start:end])
                yield pa.RecordBatch.from_arrays([batch.column("lang")[start:end], pa.array([row.tobytes() for row in counts], pa.binary())], ["lang", "counts"])

    rows = sorted((row["lang"], bytes(row["counts"])) for row in drawn.mapInArrow(counted, "lang string, counts binary").collect())
    languages = np.array([lang for lang, _ in rows], object)
    x = np.frombuffer(b"".join(counts for _, counts in rows), np.float32).reshape(len(rows), BUCKETS)
    scale = 1 / np.sqrt(x.mean(0) + 1e-5)
    x = x * scale
    of = {lang: family for family, members in families.items() for lang in members}
    family = np.array([of.get(lang, lang) for lang in languages], object)
    members = {name: sorted(set(languages[family == name])) for name in sorted(set(family))}
    model = LanguageModel(_machines(x, family), {name: _machines(x[family == name], languages[family == name]) for name in members}, members)
    for machine in model.machines():
        machine.weights = (machine.weights * scale).astype(np.float32)
    return model


def _decide(classes: list[str], machines: list[Machine], margins: dict[int, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The class with the most pairs won, ties by margin, and how surely it won its closest pair."""
    sure = np.ones((n, len(classes)))
    won = np.zeros((n, len(classes)))
    for machine in machines:
        left = 1 / (1 + np.exp(-np.clip(4 * margins[id(machine)], -50, 50)))
        for name, chance in ((machine.left, left), (machine.right, 1 - left)):
            k = classes.index(name)
            sure[:, k] = np.minimum(sure[:, k], chance)
            won[:, k] += (chance >= 0.5) + chance / (2 * len(classes))
    best = won.argmax(1)
    return np.array(classes, object)[best], sure[np.arange(n), best]


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    machines, n = model.machines(), len(texts)
    if not model.members:
        return np.full(n, UNDETERMINED, object), np.zeros(n)
    data, offsets = text_bytes(texts)
    sums = np.zeros((n, len(machines)))
    table = np.stack([machine.weights for machine in machines]) if machines else np.zeros((0, BUCKETS))
    for start, end in runs(offsets):
        at = offsets[start : end + 1] - offsets[start]
        raw = folded(data[offsets[start] : offsets[end]])
        for gram in GRAMS:
            codes, kept = byte_grams(raw, gram, BUCKETS), inside(at, gram)
            for k in range(len(machines)):
                total = np.concatenate([[0.0], np.cumsum(table[k][codes] * kept, dtype=np.float64)])
                sums[start:end, k] += total[at[1:]] - total[at[:-1]]
    sums /= np.maximum(1, np.diff(offsets))[:, None]
    margins = {id(machine): sums[:, k] + machine.bias for k, machine in enumerate(machines)}
    family, score = _decide(list(model.members), model.families, margins, n)
    found = np.full(n, UNDETERMINED, object)
    for name, members in model.members.items():
        language, sure = _decide(members, model.languages[name], margins, n)
        here = family == name
        found[here] = language[here]
        score[here] *= sure[here]
    lettered = pc.match_substring_regex(texts.cast(pa.large_string()).fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
    found[~lettered], score[~lettered] = UNDETERMINED, 0
    return found, score


def language_of(model: LanguageModel, text: Column) -> Column:
    """The language of a text column, as a struct of lang_pred and score (0 to 1).

    A null text, or one without a letter, is `und` with score 0. Whole texts are read, of any length.
    """

    @F.arrow_udf("lang_pred string, score double")
    def found(texts: pa.Array) -> pa.Array:
        language, score = predict(model, texts)
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    return found(text)
