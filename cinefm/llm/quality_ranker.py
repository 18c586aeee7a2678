"""Text quality by pairwise ranking (Bradley-Terry).

Each pair holds a text labelled good and one labelled bad. The chance that the
good one wins is the logistic function of the difference of their scores, and a
score is a weighted sum of what the text looks like. Weights come from the
logistic loss on the feature differences. The cut between good and bad is the
score quantile that calls as many labelled texts bad as there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefm.llm.stored import stored
from cinefm.llm.words import SPACE_SEPARATED, find_words, hash_spans, text_blocks
from cinefm.session import ship_package

#: Labelled texts of each kind that the weights are learnt from at most, and pairs per text.
MAX_LABELLED, PAIRS = 10_000, 8

FEATURES = ("symbols", "upper_case", "digits", "separators", "beyond_ascii", "punctuation_runs", "short_words", "long_words",
            "next_word_equal", "repeated_words", "lines", "length")


def _byte_table(letters: str) -> np.ndarray:
    table = np.zeros(256, np.float64)
    table[list(letters.encode())] = 1
    return table


_SYMBOLS, _SEPARATORS = _byte_table("#*$%&<>@^~=+{}[]\\_"), _byte_table("|/")
_UPPER, _DIGITS = _byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_table("0123456789")
_MARKS, _LINE = _byte_table("!?.,;:-*#$%&"), _byte_table("\n")
_WIDE = np.concatenate([np.zeros(128), np.ones(128)])


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, each between 0 and 1; an empty or null text has zeros."""
    out = np.zeros((len(column), len(FEATURES)))
    for row, offsets, data in text_blocks(column):
        if not len(data):
            continue
        size = np.diff(offsets)
        per_text = lambda values, bounds: np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])
        starts, ends, bounds = find_words(data, offsets, SPACE_SEPARATED)
        words = np.diff(bounds)
        hashes, length = hash_spans(data, starts, ends), ends - starts
        text = np.repeat(np.arange(len(size)), words)
        same = np.zeros(len(hashes))
        same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        order = np.lexsort((hashes, text))
        again = np.zeros(len(hashes))
        again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
        runs = np.zeros(len(data))
        runs[1:] = _MARKS[data[1:]] * (data[1:] == data[:-1])
        n, w = np.maximum(size, 1), np.maximum(words, 1)
        shares = [per_text(t[data], offsets) / w for t in (_SYMBOLS, _UPPER, _DIGITS, _SEPARATORS, _WIDE)]
        shares += [per_text(runs, offsets) / w, per_text(length <= 2, bounds) / w, per_text(length >= 15, bounds) / w,
                   per_text(same, bounds) / w, per_text(again, bounds) / w / np.log2(w + 2) * 4, per_text(_LINE[data], offsets) / w * 4,
                   np.log10(n) / 7]
        out[row:row + len(size)] = np.minimum(np.stack(shares, 1), 1)
    return out


@dataclass(frozen=True)
class QualityRanker:
    """Weights per feature, the score that parts good from bad, and the scale of scores."""

    weights: tuple[float, ...]
    cut: float

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(text_features(column) @ np.array(self.weights) - self.cut, -30, 30)))


def _cut_after(scores: DataFrame, n: int) -> float:
    """The middle between the ``n`` smallest values of the column ``x`` and the next one, without sorting them all."""
    low, high = scores.agg(F.min("x"), F.max("x")).first()
    below = 0
    while low < high:  # narrow down to the one value that is the n-th
        bucket = F.floor((F.col("x") - low) / (high - low) * 4096)
        for part in sorted(scores.where(F.col("x").between(low, high)).groupBy(bucket.alias("b")).agg(
                F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()):
            if below + part["n"] >= n:
                break
            below += part["n"]
        low, high = part["low"], part["high"]
    behind = scores.agg(F.count_if(F.col("x") <= low), F.min(F.when(F.col("x") > low, F.col("x")))).first()
    return low if behind[0] > n or behind[1] is None else (low + behind[1]) / 2


def fit_ranker(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, penalty: float = 1e-3) -> QualityRanker:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    Learns the weights from the ``max_labelled`` texts of each kind whose ids
    hash lowest; only their features reach the driver. The cut comes from the
    scores of all labelled texts. Null labels are left out, and an id with
    several labels counts as its lowest. Without texts of both kinds every
    text scores one half.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    kinds = [known.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(kinds[0].unionByName(kinds[1]), "doc_id")
    rows = sample.select("doc_id", "quality", features("text").alias("x")).toPandas().sort_values("doc_id", ignore_index=True)
    x, good = np.array(rows["x"].tolist()).reshape(len(rows), len(FEATURES)), rows["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityRanker((0.0,) * len(FEATURES), 0.0)
    draw = np.random.default_rng(0)
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    n = PAIRS * max(len(best), len(worst))
    difference = x[draw.choice(best, n)] - x[draw.choice(worst, n)]
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method on the logistic loss
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - chance) / n - penalty * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / n + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(text_features(texts) @ weights, pa.float64())

    scores = stored(docs.select("doc_id", score("text").alias("x")).join(known.where("quality in (0, 1)"), "doc_id").select("quality", "x"), "label-scores")
    return QualityRanker(tuple(weights), _cut_after(scores, scores.where("quality != 1").count()))


def score_quality(docs: DataFrame, ranker: QualityRanker, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a score of 0.5).

    Columns of ``docs`` with these names are replaced. Every row gets a score;
    a null text scores like an empty one.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ranker.scores(texts), pa.float64())

    return docs.withColumn("score", score(text)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(key: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a row is kept out of a fit, by the checksum of its id."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
