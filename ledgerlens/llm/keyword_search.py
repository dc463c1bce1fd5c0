"""Exact top-k BM25 search of many queries, with block-max pruning.

Documents are dealt into shards; each shard has an inverted index whose lists are
cut into blocks of neighbouring documents, and each block knows its largest
weight.  As in block-max WAND, the sum of those bounds over a query's terms
tells whether a block can still reach the query's k-th best score; blocks are
scored from the best bound down, and the rest are skipped.  Document frequencies
and the mean length are those of the whole corpus, so the shards' best
results merge into the exact answer.

Texts are split into words once, into a stored table of term counts.  Queries go
through in batches of bounded size, one after another, and an index holds the lists
of the terms that its batch asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.license_notices import split_words
from ledgerlens.llm.near_duplicates import _WordHashes as WordHashes
from ledgerlens.session import stored

K1, B = 1.2, 0.75
#: Documents in a shard on average, in a block, and indexed together.
SHARD_DOCS, BLOCK_DOCS, PART_DOCS = 16_384, 64, 1_024
#: Terms of all queries in a batch on average; queries scored at once, fewer if their lists in a shard are longer than this.
BATCH_TERMS, AT_ONCE, LISTS_AT_ONCE = 2_000_000, 64, 2_000_000
#: Blocks of each query that are scored before the first bound is known.
FIRST_BLOCKS = 8


def _terms(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct words, and how often each occurs."""
    words = split_words(text)
    return np.unique(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)).view(np.int64), return_counts=True)


def term_counts(docs: DataFrame) -> DataFrame:
    """Of every document: doc_id, ``terms`` (sorted 64-bit hashes of its distinct words), ``counts`` (32-bit) and ``words``."""
    @F.pandas_udf("terms binary, counts binary, words long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            found = (_terms(text, hashes) for text in texts)
            yield pd.DataFrame([(t.tobytes(), n.astype(np.int32).tobytes(), int(n.sum())) for t, n in found], columns=["terms", "counts", "words"])

    return docs.select("doc_id", counted("text").alias("c")).select("doc_id", "c.*")


def corpus_statistics(counted: DataFrame) -> tuple[DataFrame, int, float]:
    """Document frequency of every term (term, df), number of documents, mean length; takes the term counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            parts.append(np.unique(np.frombuffer(b"".join(batch["terms"]), np.int64), return_counts=True))
            if len(parts) == 8:
                parts = [_summed(parts)]
        if parts:
            yield pd.DataFrame(dict(zip(("term", "df"), _summed(parts))))

    frequencies = stored(counted.select("terms").mapInPandas(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")), "terms")
    rows, words = counted.agg(F.count(F.lit(1)), F.sum("words")).first()
    return frequencies, rows, (words or 0) / max(1, rows)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    terms, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return terms, np.bincount(place, np.concatenate([p[1] for p in parts]), len(terms)).astype(np.int64)


def query_terms(texts: DataFrame, frequencies: DataFrame, rows: int) -> DataFrame:
    """All distinct terms of whole texts that any document holds: query_id, term and idf."""
    @F.pandas_udf("array<long>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.Series([_terms(text, hashes)[0] for text in batch], dtype=object)

    asked = texts.select(F.col("doc_id").alias("query_id"), F.explode(terms("text")).alias("term"))
    idf = F.log(1 + (rows - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return asked.join(frequencies, "term").select("query_id", "term", idf.alias("idf"))


def _spread(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its stop, and the number of the span of each."""
    lengths = stops - starts
    span = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[span], span


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of each query; equal scores in order of document."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return tuple(x[rank < k] for x in (query, doc, score))


class ShardIndex:
    """Inverted lists of a shard, by term and then by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, weight: np.ndarray, terms: int, docs: int):
        self.docs, self.blocks = docs, docs // BLOCK_DOCS + 1
        key = term.astype(np.int64) * docs + doc
        order = np.argsort(key)
        self.weight, key = weight[order], key[order]
        del order
        self.doc = (key % docs).astype(np.int32)
        key //= docs
        self.lengths = np.bincount(key, minlength=terms)
        # A block entry is a stretch of one term's list.
        key *= self.blocks
        key += self.doc // BLOCK_DOCS
        first = np.flatnonzero(np.diff(key, prepend=-1))
        key = key[first]
        self.first = np.append(first, len(self.doc))
        self.block = key % self.blocks
        self.largest = np.maximum.reduceat(self.weight, first) if len(first) else np.empty(0)
        self.entries = np.searchsorted(key // self.blocks, np.arange(terms + 1))

    def search(self, query: np.ndarray, term: np.ndarray, idf: np.ndarray, queries: int, k: int) -> tuple[np.ndarray, ...]:
        """The k best documents of each query; a query is its rows (query, term, idf)."""
        entry, span = _spread(self.entries[term], self.entries[term + 1])
        place, factor = query[span] * self.blocks + self.block[entry], idf[span]
        bound = np.bincount(place, self.largest[entry] * factor, queries * self.blocks).reshape(queries, -1)
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        width = min(FIRST_BLOCKS, self.blocks)
        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, np.argpartition(-bound, width - 1, axis=1)[:, :width], True, axis=1)
        threshold = np.zeros(queries)
        for chosen in (first, ~first):
            # Rounding must not make a bound too small; a tie may still win by its document.
            wanted = chosen & (bound > 0) & (bound * (1 + 1e-9) >= threshold[:, None])
            use = wanted.ravel()[place]
            at, part = _spread(self.first[entry[use]], self.first[entry[use] + 1])
            score = np.bincount(query[span][use][part] * self.docs + self.doc[at], self.weight[at] * factor[use][part],
                                queries * self.docs).reshape(queries, -1)
            # Only what reaches the k-th score is put in order.
            least = np.partition(score, -k, axis=1)[:, -k] if self.docs > k else np.zeros(queries)
            near = np.nonzero((score > 0) & (score >= least[:, None]))
            found = _best(*(np.concatenate(x) for x in zip(found, (*near, score[near]))), k)
            full = np.bincount(found[0], minlength=queries) == k
            last = np.searchsorted(found[0], np.arange(queries), side="right") - 1
            threshold = np.where(full, found[2][last] if len(last) and len(found[2]) else 0, 0)
        return found


def shard_index(rows: pd.DataFrame, vocabulary: np.ndarray, mean_length: float) -> ShardIndex:
    """Index the term counts of a shard's documents for the terms of a sorted vocabulary, a part of the documents at a time."""
    length = 1 - B + B * rows["words"].to_numpy() / max(mean_length, 1)
    parts = []
    for low in range(0, len(rows), PART_DOCS):
        part = rows.iloc[low:low + PART_DOCS]
        terms, tf = np.frombuffer(b"".join(part["terms"]), np.int64), np.frombuffer(b"".join(part["counts"]), np.int32)
        doc = np.repeat(np.arange(low, low + len(part), dtype=np.int32), part["terms"].map(len) // 8)
        at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        asked = vocabulary[at] == terms
        at, doc, tf = at[asked].astype(np.int32), doc[asked], tf[asked]
        parts.append((at, doc, tf * (K1 + 1) / (tf + K1 * length[doc])))
    return ShardIndex(*map(np.concatenate, zip(*parts)), len(vocabulary), len(rows))


def _search_batch(counted: DataFrame, batch: pd.DataFrame, shards: int, mean_length: float, k: int) -> DataFrame:
    """The k best documents of every shard for each query of a batch, written as a table."""
    ids, query = np.unique(batch["query_id"].to_numpy(np.int64), return_inverse=True)
    vocabulary, first, term = np.unique(batch["term"].to_numpy(np.int64), return_index=True, return_inverse=True)
    shared = counted.sparkSession.sparkContext.broadcast(
        (ids, query.astype(np.int32), vocabulary, term.astype(np.int32), batch["idf"].to_numpy()[first]))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, query, vocabulary, term, idf = shared.value
        rows = rows.sort_values("doc_id", ignore_index=True)
        index = shard_index(rows, vocabulary, mean_length)
        doc_ids = rows["doc_id"].to_numpy()
        out = []
        listed = np.cumsum(np.bincount(query, index.lengths[term], len(ids)))
        low = 0
        while low < len(ids):
            full = np.searchsorted(listed, (listed[low - 1] if low else 0) + LISTS_AT_ONCE, side="right")
            high = min(len(ids), low + AT_ONCE, max(low + 1, int(full)))
            a, b = np.searchsorted(query, (low, high))
            q, d, s = index.search(query[a:b].astype(np.int64) - low, term[a:b], idf[term[a:b]], high - low, k)
            out.append(pd.DataFrame({"query_id": ids[q + low], "doc_id": doc_ids[d], "score": s}))
            low = high
        return pd.concat(out)

    dealt = counted.where("doc_id is not null").withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    found = stored(dealt.groupBy("shard").applyInPandas(search, "query_id long, doc_id long, score double"), "found")
    # The table needs the queries no more, so executors hold one batch at a time.
    shared.unpersist()
    return found


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for all terms of each query text.

    Both take doc_id and text; returns query_id, rank (from 1), doc_id and score.
    Equal scores rank by doc_id.  A query finds fewer than k documents if
    fewer share a term with it, and none if it is empty or null.
    """
    counted = stored(term_counts(docs), "term-counts")
    frequencies, rows, mean_length = corpus_statistics(counted)
    asked = stored(query_terms(queries.where("doc_id is not null"), frequencies, rows), "queries")
    batches = max(1, -(-asked.count() // BATCH_TERMS))
    shards = max(1, round(rows / SHARD_DOCS))
    found = []
    for number in range(batches):
        batch = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(batches)) == number).toArrow().to_pandas().sort_values(["query_id", "term"])
        if len(batch):
            found.append(_search_batch(counted, batch, shards, mean_length, k))
    if not found:
        return asked.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("doc_id"), F.lit(0.0).alias("score")).limit(0)
    # At most k rows of every shard meet here.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
