"""Align the tokens that two tokenizers make of the same texts.

Both id lists are read as stretches of the text's bytes.  For each tokenizer a
dictionary leads from the byte offset where a token ends to the token's place;
offsets that stand in both, sorted, cut the two lists into groups.  Within a
group every pair of tokens whose bytes overlap is linked.

Neither tokenizer joins letters over a single space, so groups end there, and a
stretch of text between two such spaces is aligned once by each worker and then
remembered.

How telling a link is depends on how often its pair of ids is linked in all
texts.  Pairs are counted with Spark.  The most frequent ones, a table of
bounded size, go to all tasks; documents meet the rest in a join.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.token_ids import TextEncoder, byte_ranks
from ledgerlens.session import stored

#: Pairs in the table that every task gets.
FREQUENT_PAIRS = 1_000_000
#: Stretches whose alignment a worker remembers, and texts handled at once.
_KEPT, _BATCH = 300_000, 200
_CUT = re.compile(r"(?<=\S) (?=\S)")


def aligned_groups(a_ends: list[int], b_ends: list[int]) -> list[tuple[slice, slice]]:
    """Places of the tokens between one common end and the next, in both lists."""
    a_at, b_at = {end: i for i, end in enumerate(a_ends, 1)}, {end: i for i, end in enumerate(b_ends, 1)}
    groups, a, b = [], 0, 0
    for end in sorted(a_at.keys() & b_at.keys()):
        groups.append((slice(a, a_at[end]), slice(b, b_at[end])))
        a, b = a_at[end], b_at[end]
    return groups


def overlapping(a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, int]]:
    """Places of all overlapping tokens of one group, whose lists end together."""
    a = b = 0
    while a < len(a_ends) and b < len(b_ends):
        yield a, b
        a, b = a + (a_ends[a] <= b_ends[b]), b + (b_ends[b] <= a_ends[a])


class Aligner:
    """Alignments of texts, each with a space before it, by two tokenizers."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        self.encoder = TextEncoder(ranks)
        self.a_sizes = self.encoder.sizes.tolist()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_count = self.pieces.get_piece_size()
        names = map(self.pieces.id_to_piece, range(self.b_count))
        self.b_bytes = [bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def _align(self, stretch: str, a_ids: list[int], b_ids: list[int]) -> tuple[str, bytes, int] | None:
        """Groups as text, links as pairs of ids in one number each, and the number of
        tokens of the first tokenizer; None if the second one altered the text."""
        pieces = [self.b_bytes[i] for i in b_ids]
        if b"".join(pieces) != f" {stretch}".encode():
            return None
        a_ends = list(accumulate([self.a_sizes[i] for i in a_ids]))
        b_ends = list(accumulate(map(len, pieces)))
        groups, links = [], []
        for a, b in aligned_groups(a_ends, b_ends):
            own_a, own_b = a_ids[a], b_ids[b]
            groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
            links += [own_a[i] * self.b_count + own_b[j] for i, j in overlapping(a_ends[a], b_ends[b])]
        return ";".join(groups), array("Q", links).tobytes(), len(a_ids)

    def _learn(self, stretches: list[str]) -> None:
        simple = [s for s in stretches if s and " " not in s and not s[0].isspace() and not s[-1].isspace()]
        coded = dict(zip(simple, self.encoder.encode_apart(simple))) if simple else {}
        for stretch, b_ids in zip(stretches, self.pieces.encode(stretches, num_threads=1)):
            a_ids = memoryview(coded[stretch]).cast("I") if stretch in coded else self.encoder.encode_whole(f" {stretch}")
            self.known[stretch] = self._align(stretch, a_ids.tolist(), b_ids)

    def __call__(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray, int]]:
        """Groups as text, links and the number of tokens of the first tokenizer; nothing
        of an empty text or one that the second tokenizer altered."""
        if len(self.known) >= _KEPT:
            self.known.clear()
        cut = [_CUT.split(text) for text in texts]
        if new := list(set().union(*cut).difference(self.known)):
            self._learn(new)
        for text, stretches in zip(texts, cut):
            parts = [self.known[s] for s in stretches] if text else [None]
            if None in parts:
                yield "", np.zeros(0, "<u8"), 0
            else:
                groups, links, counts = zip(*parts)
                yield ";".join(groups), np.frombuffer(b"".join(links), "<u8"), sum(counts)


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Per document a row number, the counts and digest of its alignment, and its
    distinct linked pairs with how often each occurs, as packed integers."""
    ranks = byte_ranks(tokenizer_json)

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(ranks, piece_model)
        for texts in batches:
            texts, out = texts.tolist(), []
            for at in range(0, len(texts), _BATCH):
                for groups, links, n_a in aligner([t or "" for t in texts[at:at + _BATCH]]):
                    pairs, times = np.unique(links, return_counts=True)
                    n_groups = groups.count("|")
                    # A group of i and j tokens has i + j - 1 overlaps.
                    out.append((n_a, len(links) + n_groups - n_a, n_groups, len(links), hashlib.sha256(groups.encode()).hexdigest() if n_groups else "",
                                pairs.tobytes(), times.astype("<u4").tobytes()))
            yield pd.DataFrame(out, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), align("text").alias("f"))
            .select("doc_id", "row", "f.*"))


def pair_counts(aligned: DataFrame, b_count: int) -> DataFrame:
    """How often each pair is linked in all documents, and whether no pair with the
    same second id is linked more often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = np.zeros(0, "<u8"), np.zeros(0, np.int64)
        for batch in batches:
            pairs, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind) for c, kind in (("pairs", "<u8"), ("times", "<u4")))
            held, where = np.unique(np.concatenate([held, pairs]), return_inverse=True)
            totals = np.bincount(where, np.concatenate([totals, times]), len(held)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": held.astype(np.int64), "links": totals})

    counts = (aligned.select("pairs", "times").mapInArrow(count, "pair long, links long")
              .groupBy("pair").agg(F.sum("links").alias("links")))
    # A second id stands beside each first one once at most, so the vocabulary bounds its window.
    same_b = Window.partitionBy(F.col("pair") % b_count)
    return counts.withColumn("best", F.col("links") == F.max("links").over(same_b))


def align_tokenizers(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every text.

    ``tokenizer_json`` is a byte-level BPE file, ``piece_model`` a sentencepiece
    model that puts a space before a text; the first reads the text with that
    space.  Strings of special tokens are ordinary text.  Takes doc_id and text;
    returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most frequent of its second id, ties included), count_sum (how often
    the pairs of the links are linked in all texts, summed) and groups_sha256, the
    digest of the groups written as ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or that the second tokenizer alters, has no tokens:
    zeros and an empty digest.  A row that occurs twice counts twice; a null doc_id
    stays null; other columns are not read; an empty table gives no rows.
    """
    spark = docs.sparkSession
    aligned = stored(align_documents(docs, tokenizer_json, piece_model), "alignments")
    counts = stored(pair_counts(aligned, sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()), "pair-counts")
    frequent = counts.orderBy(F.desc("links"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([frequent.column(c).to_numpy() for c in ("pair", "links", "best")])

    def find(pairs: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs, their places in the table of frequent ones, and whether they stand there."""
        known, own = table.value[0], np.frombuffer(pairs, "<i8")
        at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
        return own, at, known[at] == own

    @F.pandas_udf("n_best long, count_sum long")
    def weigh(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        _, links, best = table.value
        out = []
        for own, often in zip(pairs, times):
            _, at, held = find(own)
            at, often = at[held], np.frombuffer(often, "<u4")[held].astype(np.int64)
            out.append((int(often[best[at]].sum()), int((often * links[at]).sum())))
        return pd.DataFrame(out, columns=["n_best", "count_sum"])

    weighed = aligned.withColumn("w", weigh("pairs", "times")).select("*", "w.*")
    if counts.count() > FREQUENT_PAIRS:
        @F.pandas_udf("array<struct<pair:long,times:long>>")
        def others(pairs: pd.Series, times: pd.Series) -> pd.Series:
            out = []
            for own, often in zip(pairs, times):
                own, _, held = find(own)
                out.append([{"pair": p, "times": t} for p, t in zip(own[~held].tolist(), np.frombuffer(often, "<u4")[~held].tolist())])
            return pd.Series(out, dtype=object)

        rare = (aligned.select("row", F.explode(others("pairs", "times")).alias("p")).select("row", "p.*").join(counts, "pair")
                .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                    F.sum(F.col("times") * F.col("links")).alias("more_sum")))
        weighed = (weighed.join(rare, "row", "left")
                   .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                   .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
