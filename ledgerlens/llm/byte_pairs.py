"""Byte-level byte-pair encoding and decoding with Spark higher-order functions.

A text is cut by the split pattern and every match is encoded on its own, so
equal words have equal ids.  Spark expressions fold the ranked merges over the
bytes of distinct words: first over the commonest of the corpus, a table of
bounded size that every task gets, then, in each partition, over the others
that it holds.  There a first pass lists the words that are new to the
partition, the expressions encode them, and a second pass in the same task
looks every word of every text up.  No text is shuffled.

Merges are looked up in a literal map from a pair of ids to the id of the
joined piece.  An id is the rank of its merge, so the smallest id wins.
"""

from __future__ import annotations

import base64
import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern that rank files of this kind are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words in the table that every task gets, and words and stretches of text that
#: a partition remembers before it starts afresh.  They set speed, not results.
COMMON_WORDS, KEPT = 250_000, 500_000
#: Texts handed on at once.
BATCH_ROWS = 500
_ID = 1 << 17  # ids are smaller


def read_ranks(rank_lines: list[str]) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: a base64 piece and its rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in rank_lines if line.strip())}


def _merge_tables(ranks: dict[bytes, int]) -> tuple[list[int], list[int]]:
    """Two hash tables; the merge of a pair of ids stands in one of two places."""
    entries = []
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                entries.append((left * _ID + right, rank))
    size = 2 * len(entries) + 3
    while True:
        tables, moduli = ([-1] * size, [-1] * (size + 2)), (size, size + 2)
        for key, rank in entries:
            item, side = key * _ID + rank, 0
            for _ in range(200):
                at = item // _ID % moduli[side]
                item, tables[side][at] = tables[side][at], item
                if item < 0:
                    break
                side = 1 - side
            else:
                break
        else:
            return tables
        size += 1009


def _literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), "array<bigint>")


def _let(value: Column, use) -> Column:
    """Work a value out once and use it several times in an expression."""
    return F.get(F.transform(F.array(value), use), 0)


def encode_word(word: Column, ranks: dict[bytes, int]) -> Column:
    """Ids of a word given as text with one character (0 to 255) per byte."""
    first, second = _merge_tables(ranks)
    table_1, table_2 = _literal(first), _literal(second)
    single = _literal([ranks[bytes([b])] for b in range(256)])

    def merge_rank(left: Column, right: Column) -> Column:
        def found(key: Column) -> Column:
            def entry(e: Column) -> Column:
                return F.when(F.shiftright(e, 17) == key, e.bitwiseAND(_ID - 1))
            return F.coalesce(_let(F.get(table_1, (key % len(first)).cast("int")), entry),
                              _let(F.get(table_2, (key % len(second)).cast("int")), entry))
        return _let(left * _ID + right, found)

    def merge(pieces: Column, _: Column) -> Column:
        def best(joined: Column) -> Column:
            def at_rank(rank: Column) -> Column:
                def at(i: Column) -> Column:
                    return F.concat(F.slice(pieces, 1, i - 1), F.array(rank), F.slice(pieces, i + 2, F.size(pieces)))
                # A closing null marks a word that has no merge left.
                return F.when(rank.isNull(), F.concat(pieces, F.array(F.lit(None).cast("bigint")))).otherwise(
                    _let(F.array_position(joined, rank).cast("int"), at))
            return _let(F.array_min(joined), at_rank)
        count = F.size(pieces)
        return F.when((count < 2) | F.get(pieces, count - 1).isNull(), pieces).otherwise(
            _let(F.zip_with(F.slice(pieces, 1, count - 1), F.slice(pieces, 2, count - 1), merge_rank), best))

    letters = F.transform(F.split(word, ""), lambda c: F.get(single, F.ascii(c)))
    folded = F.aggregate(F.sequence(F.lit(1), F.length(word)), letters, merge)
    return F.array_compact(folded).cast("array<int>")


class _Words(dict):
    """Words of a stretch of text, remembered.

    A stretch lies between single spaces and takes the one before it; no match
    of the pattern crosses such a space.
    """

    def __init__(self, pattern: str):
        super().__init__()
        self.find = regex.compile(pattern).findall

    def __missing__(self, stretch: str) -> list[str]:
        if not stretch or stretch[0].isspace() or stretch[-1].isspace():
            raise KeyError(stretch)
        if len(self) >= KEPT:
            self.clear()
        words = self[stretch] = self.find(" " + stretch)
        return words


def _cut(text: str | None) -> tuple[str, list[str]]:
    first, *rest = (text or "").split(" ")
    return first, rest


def _words(text: str | None, known: _Words) -> list[list[str]]:
    """The words of a text, stretch by stretch."""
    first, rest = _cut(text)
    try:
        if first and not first[-1].isspace():
            return [known.find(first), *map(known.__getitem__, rest)]
    except KeyError:
        pass
    return [known.find(text or "")]


def _as_bytes_text(word: str) -> str:
    return word.encode().decode("latin-1")


def common_words(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 count: int = COMMON_WORDS) -> dict[str, bytes]:
    """The ids, as 32-bit integers, of at most ``count`` of the commonest words."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = _Words(pattern), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                first, rest = _cut(text)
                seen.update(rest)
        words = Counter()
        for stretch, n in seen.items():
            if n > 1 and stretch and not stretch[0].isspace() and not stretch[-1].isspace():
                for word in known.find(" " + stretch):
                    words[word] += n
        yield pa.RecordBatch.from_arrays([pa.array(map(_as_bytes_text, words), pa.string()),
                                          pa.array(words.values(), pa.int64())], ["word", "n"])

    top = (docs.select("text").mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(count).select("word"))
    coded = top.repartition("word").select("word", encode_word(F.col("word"), ranks).alias("ids")).toArrow()
    ids = coded.column("ids").combine_chunks()
    values, offsets = ids.values.to_numpy().astype(np.int32), ids.offsets.to_numpy()
    return {word.encode("latin-1").decode(): values[a:b].tobytes()
            for word, a, b in zip(coded.column("word").to_pylist(), offsets, offsets[1:])}


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text: returns doc_id and ids (array<int>).

    Takes columns doc_id and text; a null or empty text has no ids.  ``ranks``
    must hold every single byte.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs, ranks, pattern))

    def new_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, listed = _Words(pattern), set()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                afresh, found = [], []
                for text in part.column(1).to_pylist():
                    afresh.append(len(listed) >= KEPT)
                    if afresh[-1]:
                        listed.clear()
                    own = {w for words in _words(text, known) for w in words if w not in common.value} - listed
                    listed |= own
                    found.append(list(map(_as_bytes_text, own)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(afresh), pa.array(found, pa.list_(pa.string()))],
                    ["doc_id", "text", "afresh", "words"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own, stretches = _Words(pattern), {}, {}

        def of_stretch(stretch: str) -> bytes:
            found = stretches.get(stretch)
            if found is None:
                found = b"".join([common.value.get(w) or own[w] for w in known[stretch]])
                if len(stretches) >= KEPT:
                    stretches.clear()
                stretches[stretch] = found
            return found

        def of_text(text: str | None) -> bytes:
            first, rest = _cut(text)
            whole = lambda t: b"".join([common.value.get(w) or own[w] for w in known.find(t)])
            if first and not first[-1].isspace() and "" not in rest:
                try:
                    return whole(first) + b"".join(map(of_stretch, rest))
                except KeyError:
                    pass
            return whole(text or "")

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                out = []
                codes = part.column(4).flatten()
                values, ends = codes.flatten().to_numpy().astype(np.int32), np.cumsum(codes.value_lengths().to_numpy())
                done = 0
                for text, afresh, words in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    if afresh:
                        own.clear()
                        stretches.clear()
                    for word in words:
                        own[word.encode("latin-1").decode()] = values[ends[done - 1] if done else 0:ends[done]].tobytes()
                        done += 1
                    out.append(of_text(text))
                offsets = np.cumsum([0, *map(len, out)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(out), np.int32)))],
                    ["doc_id", "ids"])

    listed = docs.select("doc_id", "text").mapInArrow(new_words, "doc_id long, text string, afresh boolean, words array<string>")
    coded = listed.withColumn("ids", F.transform("words", lambda w: encode_word(w, ranks)))
    return coded.mapInArrow(look_up, "doc_id long, ids array<int>")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of ids stands for, as binary."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(pieces, separators=(",", ":"))), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")
