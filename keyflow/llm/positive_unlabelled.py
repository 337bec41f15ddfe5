"""A quality classifier that learns from trusted good texts and unlabelled ones.

The unlabelled texts are a mixture of good and bad ones. With the share of good ones
(the class prior) the risk on bad texts follows from both samples:
R = p * R_good(1) + max(0, R_all(0) - p * R_good(0)). The maximum keeps the estimate
from falling below zero, where a model would only fit the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.arrays import flat_texts, slices

CLASSES = 32


def _byte_classes() -> np.ndarray:
    """Small letters each, then white space, digits, capitals, sentence marks, other
    ASCII, and the first and further bytes of characters beyond ASCII."""
    classes = np.full(256, 30, np.int32)
    classes[:128] = 29
    classes[0x80:0xC0] = 31
    classes[ord("a"):ord("z") + 1] = np.arange(26)
    classes[ord("A"):ord("Z") + 1] = 27
    classes[ord("0"):ord("9") + 1] = 28
    classes[[*range(9, 14), 32]] = 26
    classes[[ord(c) for c in ".,;:?'\"()-"]] = 28
    return classes


BYTE_CLASSES = _byte_classes()
PAIRS = CLASSES ** 2
FEATURES = PAIRS + 3


def features(column: pa.Array) -> np.ndarray:
    """Per text: roots of the shares of byte-class pairs, repeated word pairs and lines, and length."""
    data, bounds = flat_texts(column)
    n, sizes = len(column), np.diff(bounds)
    out = np.zeros((n, FEATURES))
    if len(data) > 1:
        classes = BYTE_CLASSES[data].astype(np.int64)
        owner = np.repeat(np.arange(n), sizes)
        inside = owner[1:] == owner[:-1]
        codes = (owner[1:] * PAIRS + classes[:-1] * CLASSES + classes[1:])[inside]
        counts = np.bincount(codes, minlength=n * PAIRS).reshape(n, PAIRS)
        out[:, :PAIRS] = np.sqrt(counts / np.maximum(sizes - 1, 1)[:, None])
    raw = data.tobytes()
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        words, lines = raw[a:b].split(), raw[a:b].splitlines()
        pairs = len(words) - 1
        out[i, PAIRS] = 1 - len(set(zip(words, words[1:]))) / pairs if pairs > 0 else 0
        out[i, PAIRS + 1] = 1 - len(set(lines)) / len(lines) if lines else 0
    out[:, PAIRS + 2] = np.log1p(sizes) / 10
    return out


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -50, 50)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 400, rate: float = 0.02,
        penalty: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk of a linear model with the logistic loss (Adam, full batches)."""
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(FEATURES), float(np.log(max(prior, 1e-3) / max(1 - prior, 1e-3))))
    middle, scale = mixed.mean(0), mixed.std(0) + 1e-2
    good, mixed = (good - middle) / scale, (mixed - middle) / scale
    theta, first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def slope(x: np.ndarray, g: np.ndarray) -> np.ndarray:
        return np.append(x.T @ g, g.sum()) / len(x)

    for step in range(1, steps + 1):
        at_good, at_mixed = (x @ theta[:-1] + theta[-1] for x in (good, mixed))
        p_good, p_mixed = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_mixed))
        bad_risk = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
        bad = slope(mixed, p_mixed) - prior * slope(good, p_good)
        # Where the estimated risk is negative, step back from the fit instead of following it.
        gradient = prior * slope(good, p_good - 1) + bad if bad_risk >= 0 else -bad
        gradient[:-1] += penalty * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = theta[:-1] / scale
    return QualityModel(weights, float(theta[-1] - middle @ weights))


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """The features of ``most`` of the documents ``ids`` at most, chosen by a hash of their ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = features(part["text"]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in rows], pa.binary())], ["features"])

    # Only ids meet in one task; ``most`` bounds what is broadcast to fetch their texts.
    ids = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    rows = chosen.mapInArrow(run, "features binary").toPandas()["features"]
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, FEATURES).astype(np.float64)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, sample: int = 4000) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) between 0 and 1; good is 1.

    ``labels`` (``doc_id``, ``quality``) serves where ``learn_from``, a condition on
    ``doc_id``, holds: its good documents are the trusted ones and its share of good
    labels estimates the prior. The model is fitted on ``sample`` trusted and ``sample``
    unlabelled documents at most. Returns ``doc_id`` and ``score``. A null text counts as
    empty; null labels are ignored; repeated rows each get a score; without trusted
    texts every score is the prior (one half without labels).
    """
    known = labels.where(learn_from & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    prior = known.agg(F.avg("quality")).first()[0]
    prior = 0.5 if prior is None else min(float(prior), 0.99)
    ids = docs.where(learn_from).select("doc_id")
    good = _sample(docs, ids.join(known.where("quality = 1"), "doc_id", "left_semi"), sample)
    model = fit(good, _sample(docs, ids, sample), prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(model.score(features(part["text"])))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
