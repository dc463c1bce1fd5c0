"""Toxicity of texts, with disguised words restored first.

Writers hide insults as ``1d10t``, ``i d i o t`` or ``idiooot``.  A noisy channel
undoes that: every sign of a suspicious word stands for itself or for letters it
can replace, repeated letters and separators can be noise, and Viterbi decoding
finds the likeliest letters under a trigram character model of the whole corpus.
A logistic regression over words and word beginnings then scores the restored
text; beginnings catch insults with other endings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fit_sample, held_out

#: Letters that a sign can stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_SEPARATORS = "-_.*'~"
#: Costs (negative log probabilities) of a disguise and of a sign that is noise.
_DISGUISED, _NOISE = 1.0, 1.5
_SPACED = re.compile(r"(?<!\S)(?:[^\W_][ .*_-]){3,}[^\W_](?!\S)")
_TRIPLED = re.compile(r"(.)\1\1")
#: Word beginnings that count as features, besides whole words; features kept, and words remembered.
BEGINNINGS, FEATURES, _KEPT = (4, 5, 6), 4000, 300_000

# Letters up to U+024F have a class of their own in the character model; 0 is anything else.
_LETTERS = [chr(c) for c in range(97, 0x250) if chr(c).isalpha() and chr(c).lower() == chr(c)]
_CLASS = np.zeros(0x250, np.int64)
for _i, _c in enumerate(_LETTERS[:255], 1):
    _CLASS[ord(_c)] = _i
    if len(_c.upper()) == 1 and ord(_c.upper()) < 0x250:
        _CLASS[ord(_c.upper())] = _i


def letter_trigrams(docs: DataFrame) -> dict[int, int]:
    """Counts of letter trigrams over all texts; a trigram is three classes of 8 bits."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for at in range(0, len(batch), 500):
                points = np.frombuffer(" ".join(t or "" for t in batch["text"][at:at + 500]).encode("utf-32-le", "surrogatepass"), np.uint32)
                c = _CLASS[np.where(points < 0x250, points, 0)]
                grams, n = np.unique((c[:-2] << 16) | (c[1:-1] << 8) | c[2:], return_counts=True)
                total.update(dict(zip(grams.tolist(), n.tolist())))
        yield pd.DataFrame({"gram": list(total), "n": list(total.values())}, dtype="int64")

    return {r["gram"]: r["n"] for r in docs.select("text").mapInPandas(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).collect()}


class Restorer:
    """Turns a text into its words, in lower case and free of disguises."""

    def __init__(self, trigrams: dict[int, int]):
        self.trigrams, self.pairs, self.known = trigrams, Counter(), {}
        for gram, n in trigrams.items():
            self.pairs[gram >> 8] += n

    def _cost(self, a: int, b: int, c: int) -> float:
        return -math.log((self.trigrams.get((a << 16) | (b << 8) | c, 0) + 0.1) / (self.pairs.get((a << 8) | b, 0) + 20))

    def decode(self, signs: str) -> str:
        """The likeliest letters behind a disguised word."""
        paths = {(0, 0): (0.0, "")}
        for sign in signs:
            if sign.isalpha():
                options = [(sign, 0.0)]
            else:
                options = [(letter, _DISGUISED) for letter in DISGUISES.get(sign, "")]
                options += [("", _NOISE if sign in DISGUISES else 0.0)]
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for letter, extra in options + ([("", _NOISE)] if text and text[-1] == sign else []):
                    c = int(_CLASS[ord(letter)]) if letter and ord(letter) < 0x250 else 0
                    state = (b, c) if letter else (a, b)
                    total = cost + extra + (self._cost(a, b, c) if letter else 0)
                    if state not in ahead or total < ahead[state][0]:
                        ahead[state] = (total, text + letter)
            paths = ahead
        return min((cost + self._cost(a, b, 0), text) for (a, b), (cost, text) in paths.items())[1]

    def word(self, token: str) -> str:
        found = self.known.get(token)
        if found is None:
            core = token.lower().strip("\"'.,;:?!()[]{}<>%&*#|=_-~")
            if len(core) > 3 and core[-3:] == core[-1] * 3 and not core[-1].isalnum():
                core = core.rstrip(core[-1])
            letters = sum(c.isalpha() for c in core)
            # Long numbers and keys are not words.
            disguised = not core.isalpha() and all(c.isalpha() or c in DISGUISES or c in _SEPARATORS for c in core)
            if 2 < len(core) < 25 and 3 * letters >= len(core) and (disguised or _TRIPLED.search(core)):
                core = self.decode(core)
            if len(self.known) >= _KEPT:
                self.known.clear()
            self.known[token] = found = core
        return found

    def words(self, text: str | None) -> set[str]:
        text = text or ""
        found = set(map(self.word, set(text.split())))
        for run in _SPACED.findall(text):
            found.add(self.decode("".join(c for c in run.lower() if c.isalnum())))
        return found


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]


def _choose_features(sample: DataFrame, restorer: Restorer) -> list[str]:
    """The features that tell the two labels apart best in the sample, by the
    likelihood ratio.  Equal texts count once."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update({f for w in restorer.words(text) for f in word_features(w)})
        names = sorted(seen[0].keys() | seen[1].keys())
        for at in range(0, len(names), 100_000):
            rows = [(f, seen[0][f], seen[1][f]) for f in names[at:at + 100_000]]
            yield pd.DataFrame(rows, columns=["feature", "clean", "toxic"], dtype=object)

    once = sample.groupBy(F.xxhash64("text")).agg(F.min("doc_id").alias("doc_id"))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = F.lit(sizes.get(1, 0) / max(1, sum(sizes.values())))
    n, t, c = F.col("clean") + F.col("toxic"), F.col("toxic"), F.col("clean")
    part = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0)
    counts = (sample.join(once, "doc_id", "left_semi").select("text", "label").mapInPandas(count, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 2"))
    top = counts.where(t > n * share).orderBy(F.desc(part(t, n * share) + part(c, n * (1 - share))), "feature").limit(FEATURES)
    return [r["feature"] for r in top.select("feature").collect()]


def _fit(rows: list[np.ndarray], labels: np.ndarray, features: int) -> tuple[np.ndarray, float]:
    """Logistic regression with a penalty on the sum of weights, by proximal gradient steps."""
    column = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights, bias, step, penalty = np.zeros(features), 0.0, 2.0, 2e-4
    moment = np.full(features, 1e-8)
    for _ in range(400):
        margin = bias + np.bincount(row, weights[column], len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(column, error[row], features) / len(rows)
        moment += slope ** 2
        rate = step * 0.2 / np.sqrt(moment)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - rate * penalty)
        bias -= step * error.mean()
    return weights, bias


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[pd.Series], pd.Series]:
    """A function from texts to scores, learnt from the corpus and ``labels``
    (doc_id, toxic).  Without toxic examples every score is 0."""
    trigrams = letter_trigrams(docs)
    sample = fit_sample(docs, labels, "toxic")
    features = _choose_features(sample, Restorer(trigrams))
    place = {f: i for i, f in enumerate(features)}

    class Reader(Restorer):
        """Places of a text's features."""

        def __init__(self):
            super().__init__(trigrams)
            self.places: dict[str, tuple[int, ...]] = {}

        def __call__(self, text: str | None) -> np.ndarray:
            if len(self.places) >= _KEPT:
                self.places.clear()
            found: set[int] = set()
            for word in self.words(text):
                own = self.places.get(word)
                if own is None:
                    own = self.places[word] = tuple(place[f] for f in word_features(word) if f in place)
                if own:
                    found.update(own)
            return np.array(sorted(found), np.int64)

    @F.pandas_udf("array<long>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader()
        for texts in batches:
            yield pd.Series([reader(t) for t in texts], dtype=object)

    rows = sample.select("label", read("text").alias("places")).toPandas()
    if not features or not rows["label"].any():
        weights, bias = np.zeros(len(features)), -30.0
    else:
        weights, bias = _fit(list(rows["places"]), rows["label"].to_numpy(), len(features))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader()
        for texts in batches:
            yield pd.Series([1 / (1 + math.exp(-max(-30, min(30, bias + weights[reader(t)].sum())))) for t in texts], dtype="float64")

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every text.

    A null text counts as empty; rows without a doc_id are scored too.
    """
    scored = docs.select("doc_id", toxicity_scorer(docs, labels)("text").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
