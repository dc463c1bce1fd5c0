"""Text quality by positive-unlabelled learning.

Only trusted good texts carry a label; the rest of the corpus is a mixture.  The
class prior (the share of good texts in it) is estimated first.  A small network
then minimises the non-negative unbiased risk: the loss of positives, weighted by
the prior, plus what the unlabelled texts lose as negatives beyond the share
that hidden positives explain, and never less than nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import FIT_ROWS, fit_sample, held_out

HIDDEN, STEPS, RATE = 16, 1500, 0.01
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\n", b".,;:'\"-", b"!?", b"#$%&*+/<=>@\\^_`~", b"|()[]{}", bytes(range(128, 256))]
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _i, _bytes in enumerate(_CLASSES):
    _CLASS_OF[list(_bytes), _i] = 1


def text_features(text: str | None) -> list[float]:
    """Shares of kinds of characters, repetition of words and lines, word length and size."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    size = max(1, len(raw))
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF / size
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    count = max(1, len(words))
    distinct = len(set(words))
    return [*kinds, distinct / count, distinct / count ** 0.8, len(set(lines)) / max(1, len(lines)),
            min(size / count, 40) / 10, np.log1p(len(words)) / 5, len(lines) / count,
            len(zlib.compress(raw, 1)) / size if size > 50 else 0.6, float(not words)]


def _with_features(texts: DataFrame) -> np.ndarray:
    @F.pandas_udf("array<double>")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    rows = texts.select(read("text").alias("x")).toPandas()["x"]
    return np.stack(rows.to_list()) if len(rows) else np.empty((0, len(text_features(""))))


class _Network:
    """One hidden layer; scores are the probability of a good text."""

    def __init__(self, size: int, seed: int):
        rng = np.random.default_rng(seed)
        self.parts = [rng.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.parts
        return 1 / (1 + np.exp(-np.clip(np.maximum(x @ a + b, 0) @ c + d, -30, 30)))

    def slopes(self, x: np.ndarray, outer: np.ndarray) -> list[np.ndarray]:
        """Slopes of a loss whose slope along the output is ``outer``."""
        a, b, c, _ = self.parts
        hidden = np.maximum(x @ a + b, 0)
        inner = outer[:, None] * c * (hidden > 0)
        return [x.T @ inner, inner.sum(0), hidden.T @ outer, outer.sum(keepdims=True)]


def _train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> _Network:
    """Minimise the non-negative risk with the logistic loss, by Adam."""
    net, rng = _Network(positive.shape[1], seed), np.random.default_rng(seed)
    first, second = ([np.zeros_like(p) for p in net.parts] for _ in range(2))
    for step in range(1, STEPS + 1):
        p = positive[rng.integers(0, len(positive), 512)]
        u = unlabelled[rng.integers(0, len(unlabelled), 1024)]
        at_p, at_u = net(p), net(u)
        negative = -np.log1p(-np.minimum(at_u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(at_p, 1 - 1e-9)).mean()
        as_negative = [a - prior * b for a, b in zip(net.slopes(u, at_u / len(u)), net.slopes(p, at_p / len(p)))]
        if negative >= 0:
            slopes = [prior * a + b for a, b in zip(net.slopes(p, (at_p - 1) / len(p)), as_negative)]
        else:  # unlabelled texts are overfitted: step back
            slopes = [-s for s in as_negative]
        for i, s in enumerate(slopes):
            s = s + 1e-4 * net.parts[i]
            first[i] = 0.9 * first[i] + 0.1 * s
            second[i] = 0.999 * second[i] + 0.001 * s ** 2
            net.parts[i] = net.parts[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return net


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled: the smallest ratio of the two
    groups above any score of a classifier that tells them apart."""
    net = _train(positive, unlabelled, 0.5)
    p, u = np.sort(net(positive)), np.sort(net(unlabelled))
    cuts = np.quantile(p, np.linspace(0, 0.8, 33))
    above_p, above_u = (1 - np.searchsorted(x, cuts) / len(x) for x in (p, u))
    slack = 1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u))
    return float(np.clip(((above_u + slack) / above_p).min(), 0.05, 0.98))


def quality_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[pd.Series], pd.Series]:
    """A function from texts to the probability of good quality, learnt from good
    texts in ``labels`` (doc_id, quality) and unlabelled texts of the corpus.
    Without good examples every score is 0.5."""
    trusted = fit_sample(docs, labels.where("quality = 1"), "quality")
    # Unlabelled texts: a sample by hash, whatever their labels say.
    mixture = docs.join(F.broadcast(docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(FIT_ROWS)), "doc_id", "left_semi")
    positive, unlabelled = _with_features(trusted), _with_features(mixture)
    if not len(positive):
        return F.pandas_udf(lambda texts: pd.Series(0.5, index=texts.index), "double")
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    positive, unlabelled = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    net = _train(positive, unlabelled, class_prior(positive, unlabelled), seed=1)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(net(np.clip((np.array([text_features(t) for t in texts]) - mean) / scale, -8, 8)))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold``) of every text.

    A null text counts as empty; rows without a doc_id are scored too.
    """
    scored = docs.select("doc_id", quality_scorer(docs, labels)("text").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
