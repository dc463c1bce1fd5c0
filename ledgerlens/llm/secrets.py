"""Secrets in texts: a wide pattern finds candidates, a random forest removes
the false positives.

The forest looks at a candidate's length, the kinds of characters and how they
follow each other, how much of it ordinary words cover, the path of its
document and the words beside it.  It learns from labelled findings: a
reviewed list, or, without one, findings whose form settles the matter.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ten signs or more with a digit among them, whatever a secret's name is given, or the password of a URL.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{10,}={0,2}")
ASSIGNED = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)(?:[_-][a-z0-9]+)*[\"']?\s*[:=]\s*[\"']?([^\s\"']{6,})")
IN_URL = re.compile(r"://[^\s/:@]*:([^\s/]+)@")
NAMES = re.compile(r"(?i)(password|passwd|pwd|secret|token|key|credential|auth)")
#: Beginnings that issuers give their keys.
ISSUED = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}$|gh[opsu]_[A-Za-z0-9]{36}$|sk_live_[A-Za-z0-9]{16,}$|xox[abps]-[A-Za-z0-9-]{10,}$|AIza[A-Za-z0-9_-]{35}$")
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|x{6}|dummy|sample|12345678")
TEST_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|docs?/")
#: Common words that cover part of a candidate, and labelled findings that the forest learns from, at most.
DICTIONARY, FIT_FINDINGS = 5000, 20_000
_FINDING = "start:long,length:long,value:string,rule:int,features:array<double>"


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def finding_features(value: str, before: str, after: str, path: str | None, dictionary: frozenset[str]) -> list[float]:
    """What the forest sees of a candidate."""
    kinds = [_kind(c) for c in value]
    steps = Counter(zip(kinds, kinds[1:]))
    pairs = max(1, len(value) - 1)
    low, covered, at = value.lower(), 0, 0
    while at < len(low):
        step = next((n for n in range(min(12, len(low) - at), 2, -1) if low[at:at + n] in dictionary), 0)
        covered, at = covered + step, at + max(1, step)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return [float(len(value)), entropy, *(steps[i, j] / pairs for i in range(4) for j in range(4)), covered / len(value),
            float(bool(TEST_PATH.search(path or ""))), float(bool(NAMES.search(before[-24:]))), float(before.rstrip(" \"'")[-1:] in ("=", ":")),
            float(before[-1:] in ("'", '"')), float(after[:1] in ("'", '"')), float(before[-1:] in ("@", ".", "/")),
            float(bool(PLACEHOLDER.search(value)))]


def _rule(value: str, before: str, named: bool = False) -> int:
    """1 and 0 where the form settles whether it is a secret, else -1; ``named``: it stands where only a secret does."""
    if PLACEHOLDER.search(value):
        return 0
    if named or ISSUED.match(value) or (NAMES.search(before[-24:]) and before.rstrip(" \"'")[-1:] in ("=", ":")):
        return 1
    return 0 if value.isdigit() or before[-1:] in ("@", "/") or not re.search(r"[0-9].*[0-9]", value) else -1


def common_words(docs: DataFrame, count: int = DICTIONARY) -> frozenset[str]:
    """The commonest lower-case words of three letters or more, by the texts that hold them."""
    @F.pandas_udf("array<string>")
    def plain(texts: pd.Series) -> pd.Series:
        # Per batch, so that few words leave a task.
        seen: Counter = Counter()
        for text in texts:
            seen.update({w for w in (text or "").split() if 2 < len(w) < 13})
        words = [w for w, n in seen.items() if 200 * n >= len(texts) and w.isalpha() and w.islower()]
        return pd.Series([words, *[[]] * (len(texts) - 1)], dtype=object) if len(texts) else pd.Series([], dtype=object)

    top = docs.select(F.explode(plain("text")).alias("w")).groupBy("w").count().orderBy(F.desc("count"), "w").limit(count)
    return frozenset(r["w"] for r in top.collect())


def find_candidates(docs: DataFrame, dictionary: frozenset[str], path: str | None = None) -> DataFrame:
    """One row per candidate: doc_id, start, length, value, rule and features."""
    @F.pandas_udf(f"array<struct<{_FINDING}>>")
    def find(texts: pd.Series, paths: pd.Series) -> pd.Series:
        out = []
        for text, where in zip(texts, paths):
            text = text or ""
            spans = {m.span() for m in CANDIDATE.finditer(text)} if re.search("[0-9]", text) else set()
            named = {m.span(1) for m in ASSIGNED.finditer(text)} if NAMES.search(text) else set()
            named |= {m.span(1) for m in IN_URL.finditer(text)} if "://" in text else set()
            spans |= named
            rows, end = [], -1
            for a, b in sorted(spans, key=lambda s: (s[0], -s[1])):
                if a < end:
                    continue
                end, value, before, after = b, text[a:b], text[max(0, a - 40):a], text[b:b + 20]
                rows.append({"start": a, "length": b - a, "value": value, "rule": _rule(value, before, (a, b) in named),
                             "features": finding_features(value, before, after, where, dictionary)})
            out.append(rows)
        return pd.Series(out, dtype=object)

    where = F.col(path).cast("string") if path else F.lit(None).cast("string")
    return docs.select("doc_id", F.explode(find("text", where)).alias("f")).select("doc_id", "f.*")


def find_secrets(docs: DataFrame, path: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Secrets and false positives among the candidates of every text.

    Takes doc_id, text and, by its name, a column with the document's path.
    ``labelled`` holds reviewed findings: features and rule (1: secret, 0: not).
    Returns doc_id, start, length, value, score and is_secret.  Where findings of
    one kind only are known, nothing can be learnt and the rules decide.  Null
    and empty texts have no candidates.
    """
    found = find_candidates(docs, common_words(docs), path)
    known = (found if labelled is None else labelled).where("rule >= 0")
    # One row for repeated findings; a bounded sample by hash.
    sample = (known.groupBy("features", "rule").count().orderBy(F.xxhash64("features")).limit(FIT_FINDINGS)
              .select(array_to_vector("features").alias("features"), F.col("rule").cast("double").alias("label"))).cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return found.select("doc_id", "start", "length", "value", F.greatest("rule", F.lit(0)).cast("double").alias("score"),
                                (F.col("rule") == 1).alias("is_secret"))
        forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=7).fit(sample)
    finally:
        sample.unpersist()
    scored = forest.transform(found.withColumn("features", array_to_vector("features")))
    score = F.get(vector_to_array("probability"), 1)
    return scored.select("doc_id", "start", "length", "value", score.alias("score"), (score >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, path: str | None = None, mark: str = "[secret]") -> DataFrame:
    """The documents, all columns kept, with ``mark`` in place of every secret.

    What is a secret depends on the text and its path alone, so the two, not the
    doc_id, tell which findings belong to a row: repeated rows and rows without a doc_id are
    covered like any other.  Null texts stay null.
    """
    # Neither part of the key holds the other's end: the digest has a fixed length.
    key = F.concat(F.sha2("text", 256), F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit(""))
    spans = (find_secrets(docs.select(key.alias("doc_id"), "text", *([path] if path else [])), path).where("is_secret")
             .groupBy(F.col("doc_id").alias("key")).agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans")))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))

    @F.pandas_udf("string")
    def cover(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            for span in reversed(own if own is not None and text is not None else []):
                text = text[:span["start"]] + mark + text[span["start"] + span["length"]:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return rows.join(spans, "key", "left").select(*[cover("row.text", "spans").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
