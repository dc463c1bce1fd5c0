"""Pack documents into training sequences next to documents they resemble.

Documents are put in order of a few tokens drawn from each, rare ones more
often, in the same way for all; those that share content draw the same tokens
and come to stand together.  Stretches of equal size of that order are the
shards, so that work and memory per shard stay the same at any corpus size and
a large group of copies fills several.  Each shard has an inverted index with
BM25 weights over token ids, rarity being that of the whole corpus.  A seed
document opens a window; its unused neighbours fill the window, best first, until
it is full or none are left.  The
last one is cut where the window ends and its rest stays available, so only
the last window of a shard is padded.  A document longer than a window fills
whole windows first and takes part with what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.token_ids import TextEncoder, byte_ranks, ids_checksum, special_tokens
from ledgerlens.operators.ordered import running_total
from ledgerlens.session import stored

#: Documents in a shard, and tokens drawn from each to put them in order.
SHARD_DOCS, DRAWN = 1000, 3
K1, B = 1.2, 0.75


def tokenized_documents(docs: DataFrame, tokenizer_json: str, end_id: int, window: int) -> DataFrame:
    """doc_id, a number for each row, doc_tokens, checksums of the whole windows
    that the document fills, and the ids that remain, as 32-bit integers."""
    ranks, special = byte_ranks(tokenizer_json), special_tokens(tokenizer_json)

    @F.pandas_udf("doc_tokens long, full array<long>, rest binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(ranks, special)
        for texts in batches:
            out = []
            for at in range(0, len(texts), 200):
                for ids in encoder([t or "" for t in texts[at:at + 200]]):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    whole = len(ids) // window
                    out.append((len(ids), [ids_checksum(ids[i * window:(i + 1) * window]) for i in range(whole)], ids[whole * window:].tobytes()))
            yield pd.DataFrame(out, columns=["doc_tokens", "full", "rest"])

    return (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), encode("text").alias("f"))
            .select("doc_id", "row", "f.*"))


def token_rarity(coded: DataFrame, size: int) -> np.ndarray:
    """Inverse document frequency of every token id below ``size``; 0 for one that a single document holds."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            for rest in batch["rest"]:
                df[np.unique(np.frombuffer(rest, "<u4"))] += 1
        held = np.flatnonzero(df)
        yield pd.DataFrame({"token": held, "df": df[held]})

    # One row per token id, so the vocabulary bounds what comes back.
    found = coded.select("rest").mapInPandas(count, "token long, df long").groupBy("token").agg(F.sum("df").alias("df")).toPandas()
    df, rows = np.zeros(size), coded.count()
    df[found["token"].to_numpy(np.int64)] = found["df"]
    return np.where(df > 1, np.log(1 + (rows - df + 0.5) / (df + 0.5)), 0)


def content_shards(coded: DataFrame, rarity: np.ndarray) -> DataFrame:
    """row and shard of every document, those with shared content together."""
    # The least of these draws falls on a token with a chance in proportion to its rarity.
    draws = np.random.default_rng(7).exponential(size=(DRAWN, len(rarity))) / np.maximum(rarity, 1e-9)

    @F.pandas_udf("array<int>")
    def drawn(rests: pd.Series) -> pd.Series:
        ids = (np.frombuffer(rest, "<u4") for rest in rests)
        return pd.Series([own[draws[:, own].argmin(axis=1)].astype(np.int32) if len(own) else np.zeros(DRAWN, np.int32) for own in ids], dtype=object)

    keyed = coded.select("row", "doc_id", drawn("rest").alias("drawn"))
    order = [F.col("drawn"), F.col("doc_id"), F.col("row")]
    return running_total(keyed, order).select("row", F.floor((F.col("pos") - 1) / SHARD_DOCS).alias("shard"))


class _Index:
    """BM25 weights of the token ids of a shard's documents, by token and by document."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray):
        self.count = len(documents)
        lengths = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(self.count), lengths)
        key, tf = np.unique(np.concatenate(documents).astype(np.int64) * self.count + owner, return_counts=True)
        token, self.owner = key // self.count, key % self.count
        self.tokens, starts, df = np.unique(token, return_index=True, return_counts=True)
        self.starts = np.append(starts, len(key))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        self.weight = np.repeat(rarity[self.tokens], df) * tf * (K1 + 1) / (tf + norm[self.owner])
        # The tokens of each document, as places in self.tokens.
        place = np.repeat(np.arange(len(self.tokens)), df)[np.argsort(self.owner, kind="stable")]
        self.held = np.split(place, np.cumsum(np.bincount(self.owner, minlength=self.count))[:-1])

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """All unused documents that share a token with the seed, best first."""
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in self.held[seed]]
        scores = np.bincount(np.concatenate([self.owner[s] for s in spans]),
                             np.concatenate([self.weight[s] for s in spans]), self.count)
        scores[used] = 0
        best = np.flatnonzero(scores > 0)
        return best[np.lexsort((best, -scores[best]))]


def pack_shard(rests: list[np.ndarray], window: int, rarity: np.ndarray) -> Iterator[list[tuple[int, int, int]]]:
    """Windows over a shard's documents, each a list of (document, start, stop)."""
    filled = [i for i, r in enumerate(rests) if len(r)]
    if not filled:
        return
    index = _Index([rests[i] for i in filled], rarity)
    sizes = np.array([len(rests[i]) for i in filled])
    start, used = np.zeros(len(filled), np.int64), np.zeros(len(filled), bool)
    queue = iter(np.lexsort((np.arange(len(filled)), -sizes)))
    seed = next(queue)
    while seed is not None:
        pieces, room = [], window
        while room and seed is not None:
            for i in [seed, *index.neighbours(seed, used)]:
                if used[i] or not room:
                    continue
                stop = min(sizes[i], start[i] + room)
                pieces.append((filled[i], int(start[i]), int(stop)))
                room -= int(stop - start[i])
                start[i], used[i] = stop, stop == sizes[i]
            # The next seed: this one's rest, or the longest unused document.
            while seed is not None and used[seed]:
                seed = next(queue, None)
        yield pieces


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of ``window`` ids.

    Takes doc_id and text (null: empty); returns one row per piece: doc_id, start
    (ids of the document before it), length, ids_crc32, doc_tokens, sequence_id
    and offset within the sequence.  A row that occurs twice is two documents, and
    a row without a doc_id is a document like any other.
    """
    coded = stored(tokenized_documents(docs, tokenizer_json, end_id, window), "tokens")
    ids = [*byte_ranks(tokenizer_json).values(), *special_tokens(tokenizer_json).values(), end_id]
    rarity = token_rarity(coded, max(ids) + 1)
    coded = coded.join(content_shards(coded, rarity), "row")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "row"], ignore_index=True)
        number, out = int(rows["shard"].iloc[0]) << 32, []
        ids, totals = rows["doc_id"].tolist(), rows["doc_tokens"].tolist()
        rests = [np.frombuffer(r, "<u4") for r in rows["rest"]]
        for doc_id, total, full in zip(ids, totals, rows["full"]):
            for i, checksum in enumerate(full):
                out.append((doc_id, i * window, window, checksum, total, number, 0))
                number += 1
        for pieces in pack_shard(rests, window, rarity):
            offset = 0
            for i, a, b in pieces:
                out.append((ids[i], totals[i] - len(rests[i]) + a, b - a, ids_checksum(rests[i][a:b]), totals[i], number, offset))
                offset += b - a
            number += 1
        return pd.DataFrame(out, columns=columns)

    return coded.groupBy("shard").applyInPandas(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
