"""Pack documents into as few training sequences as possible, by minimum bin slack.

A sequence opens with the longest piece that is left.  A subset-sum table over
the lengths still available, held as the bits of one integer, then tells the
fullest combination that fits beside it; the combination is taken out and the
next sequence opens.

Only lengths matter for that, and there are no more of them than ids in a
sequence.  So Spark counts the pieces of each length, the combinations are chosen on
these few counts, and one that stays the fullest while its lengths last
is taken as often as they allow.  The work of choosing therefore does
not grow with the corpus.  Pieces of one length are numbered in parallel,
within the parts that wrote them, and their number tells each its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.token_ids import TextEncoder, byte_ranks, ids_checksum, special_tokens
from ledgerlens.session import stored

#: Texts encoded at once.
_BATCH = 200


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, window: int) -> DataFrame:
    """Pieces of all documents: doc_id, piece, start, length, ids_crc32, and each
    piece's number among those of its length in the same part of the table."""
    ranks, special = byte_ranks(tokenizer_json), special_tokens(tokenizer_json)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = TextEncoder(ranks, special), TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in batches:
            doc_ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            out = []
            for at in range(0, len(texts), _BATCH):
                for doc_id, ids in zip(doc_ids[at:at + _BATCH], encoder([t or "" for t in texts[at:at + _BATCH]])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    # The first piece takes what whole windows leave over.
                    start, stop = 0, len(ids) % window or window
                    for piece in range(-(-len(ids) // window)):
                        length = stop - start
                        out.append((doc_id, piece, start, length, ids_checksum(ids[start:stop]), part, seen[length]))
                        seen[length] += 1
                        start, stop = stop, stop + window
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, number long")


def fullest_combination(counts: list[int], room: int) -> dict[int, int]:
    """Lengths, and how many pieces of each, that fill ``room`` as far as the
    available pieces can; long pieces first.  ``counts[n]`` pieces have length n."""
    sums, steps = 1, []
    for length in range(room, 0, -1):
        before = sums
        for _ in range(min(counts[length], room // length)):
            more = sums | (sums << length) & ((2 << room) - 1)
            if more == sums:
                break
            sums = more
        if sums != before:
            steps.append((length, before))
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def minimum_slack_bins(counts: list[int], window: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of lengths, and for how many sequences each is used, until no piece is left."""
    counts = list(counts)
    for longest in range(window, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            chosen = fullest_combination(counts, window - longest)
            counts[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times = min(counts[length] // used for length, used in chosen.items())
            for length, used in chosen.items():
                counts[length] -= times * used
            yield chosen, times


def _places(counts: list[int], window: int) -> dict[int, np.ndarray]:
    """For each length one column per combination that holds it: the first piece
    number, the first sequence, pieces per sequence and the offset of the first."""
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    taken, sequence = [0] * (window + 1), 0
    for chosen, times in minimum_slack_bins(counts, window):
        offset = 0
        for length, used in sorted(chosen.items(), reverse=True):
            found.setdefault(length, []).append((taken[length], sequence, used, offset))
            taken[length] += times * used
            offset += length * used
        sequence += times
    return {length: np.array(rows, np.int64).T for length, rows in found.items()}


def pack_tightly(docs: DataFrame, tokenizer_json: str, end_id: int = 0, window: int = 2048) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of at most ``window`` ids.

    Takes doc_id and text; returns one row per piece: doc_id, piece, start (ids of
    the document before it), length, ids_crc32, sequence_id and offset within the
    sequence.  Only documents longer than a sequence are cut.  A null text counts as
    empty and holds the closing id alone; a row that occurs twice is two documents;
    a null doc_id stays null; other columns are not read; an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_json, end_id, window), "pieces")
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = [0] * (window + 1)
    for row in pieces.groupBy("length").count().collect():  # one row per length, at most a window's
        counts[row["length"]] = row["count"]
    places = _places(counts, window)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(lengths)), np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            own = numbers.to_numpy()[rows]
            first, sequence, used, offset = places[length]
            at = np.searchsorted(first, own, side="right") - 1
            bins, slot = np.divmod(own - first[at], used[at])
            out[0][rows], out[1][rows] = sequence[at] + bins, offset[at] + slot * length
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    numbered = pieces.join(before, ["part", "length"])
    return (numbered.withColumn("at", place("length", F.col("before") + F.col("number")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
