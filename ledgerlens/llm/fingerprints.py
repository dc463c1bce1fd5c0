"""Document fingerprints by MinHash.

Shingles are runs of code points.  Every coordinate of a fingerprint is the
smallest value that one universal hash permutation gives to any shingle, so the
share of equal coordinates estimates the Jaccard similarity of two texts.  A
coordinate keeps its last byte; chance agreement of bytes is taken out of the
estimate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.carried_texts import compressed, restored
from ledgerlens.llm.near_duplicates import PEER_BLOCK, _block_links, shingle_set, verified_links
from ledgerlens.llm.near_duplicates import _STEP as STEP
from ledgerlens.llm.near_duplicates import _mix as mixed
from ledgerlens.llm.near_duplicates import _WordHashes as WordHashes
from ledgerlens.session import stored

PERMUTATIONS, SHINGLE = 96, 6
#: Coordinates in a band: 24 bands miss three pairs in a million at similarity 0.8.
BAND = 4
_SEED = np.random.default_rng(20_011)
_FACTOR = (_SEED.integers(0, 1 << 31, PERMUTATIONS, np.uint32) * 2 + 1)[:, None]
_SHIFT = _SEED.integers(0, 1 << 32, PERMUTATIONS, np.uint32)[:, None]
_CHUNK = 4096
#: Texts whose word shingles are worked out together.
TOGETHER = 64
#: Slots in which word shingles are counted; a full byte stands for any larger number.
SLOTS = 64
#: Size of the largest bitmap of document ids that is broadcast: 32 MB.
MOST_BITS = 1 << 28
_COUNTS = np.dtype([("n", "<i8"), ("slots", "u1", SLOTS)])


def shingle_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of every run of ``SHINGLE`` code points; a shorter text is one run."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    width = min(SHINGLE, len(points))
    if not width:
        return np.empty(0, np.uint32)
    out = np.zeros(len(points) - width + 1, np.uint32)
    for i in range(width):
        out = out * np.uint32(0x01000193) + points[i:i + len(out)]
    out = (out ^ (out >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    return out ^ (out >> np.uint32(13))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each permutation; the largest number if there are no shingles."""
    out = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(hashes), _CHUNK):
        values = hashes[None, at:at + _CHUNK] * _FACTOR
        values += _SHIFT
        np.minimum(out, values.min(axis=1), out=out)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated similarity (0 to 1) of two fingerprints."""
    share = np.count_nonzero(a == b) / len(a)
    return max(0.0, (share - 1 / 256) / (1 - 1 / 256))


def _last_bytes(signature: np.ndarray) -> np.ndarray:
    return (signature & np.uint32(0xFF)).astype(np.uint8)


def in_order(docs: DataFrame) -> DataFrame:
    """Deal documents, their texts compressed, into ranges of doc_id, each followed by the document that
    comes after it (the first one after the last), marked ``ahead``.

    Range bounds and the ranges' first ids are all that the driver sees.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    docs = compressed(docs)
    placed = docs.select("doc_id", "text", place.alias("range"))
    firsts = [tuple(r) for r in placed.where("doc_id is not null").groupBy("range").agg(F.min("doc_id")).orderBy("range").collect()]
    follower = {doc_id: firsts[i - 1][0] for i, (_, doc_id) in enumerate(firsts)}
    ahead = docs.where(F.col("doc_id").isin(list(follower))).select("doc_id", "text")
    to = F.create_map(*[F.lit(x) for pair in follower.items() for x in pair]) if follower else F.create_map().cast("map<long,int>")
    rows = placed.withColumn("ahead", F.lit(0)).unionByName(
        ahead.select("doc_id", "text", to[F.col("doc_id")].alias("range"), F.lit(1).alias("ahead")))
    return rows.repartition("range").sortWithinPartitions("range", "ahead", "doc_id")


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def kept_shingles(text: str) -> int:
    """How many shingles at the start of a text are also those of its edited text."""
    return max(0, len(text) - len(text) // 2 - SHINGLE + 1)


def later_shingles(text: str, first: int) -> np.ndarray:
    """Hashes of the shingles of a text from a given one on."""
    rest = text[first:]
    return shingle_hashes(rest) if len(rest) >= SHINGLE or not first else np.empty(0, np.uint32)


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, which ends like the
    next document begins.

    Takes doc_id and text (null: empty); returns doc_id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (hexadecimal), near_edited and near_next.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            out = []
            for at, ahead, doc_id, text in batch.itertuples(index=False, name=None):
                text = restored(text)
                hashes, kept = shingle_hashes(text), kept_shingles(text)
                start = minima(hashes[:kept])
                own = _last_bytes(np.minimum(start, minima(hashes[kept:])))
                if before and before[0] == at:
                    _, last_id, last_text, last, last_start = before
                    changed = edited(last_text, text)
                    other = _last_bytes(np.minimum(last_start, minima(later_shingles(changed, kept_shingles(last_text)))))
                    out.append((last_id, len(last_text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                                last.tobytes().hex(), other.tobytes().hex(), likeness(last, other), likeness(last, own)))
                before = None if ahead else (at, doc_id, text, own, start)
            yield pd.DataFrame(out, columns=columns, dtype=object)

    return in_order(docs).select("range", "ahead", "doc_id", "text").mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def shingle_sets(texts: Iterable[str | None], words: int, hashes: WordHashes) -> list[np.ndarray]:
    """Sorted hashes of the distinct word shingles of every text, worked out for all texts together."""
    cut = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in texts]
    lengths = np.array([len(tokens) for tokens in cut])
    word = np.fromiter(map(hashes.__getitem__, chain.from_iterable(cut)), np.uint64, int(lengths.sum()))
    rolled = word.copy()
    for i in range(1, words):
        rolled[:len(word) - i] = mixed(rolled[:len(word) - i] + STEP) ^ word[i:]
    rolled = mixed(rolled + np.uint64(words))
    # Shingles that run into the next text are left out; a text with fewer words is one shingle.
    return [np.unique(rolled[end - n:end - words + 1]) if n >= words else shingle_set(text, words, hashes)
            for text, n, end in zip(texts, lengths, np.cumsum(lengths))]


def word_counts(docs: DataFrame, words: int) -> DataFrame:
    """Of every text with words: doc_id, set_hash of its word shingles, and
    ``counts``, their number and how many fall into each of ``SLOTS`` slots."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            parts = (batch.iloc[at:at + TOGETHER] for at in range(0, len(batch), TOGETHER))
            for doc_id, s in chain.from_iterable(zip(p["doc_id"], shingle_sets(p["text"], words, hashes)) for p in parts):
                if len(s):
                    slots = np.minimum(np.bincount((s % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS), 255)
                    out.append((doc_id, xxhash.xxh3_128_digest(s.tobytes()), np.array((len(s), slots), _COUNTS).tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "set_hash", "counts"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(run, "doc_id long, set_hash binary, counts binary")


def only_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Leave out most documents whose doc_id isn't among the members, so that their texts need not be shuffled.

    A bitmap of hashed ids decides.  It has eight bits for each member, but no more than
    ``MOST_BITS``; beyond that more documents pass that a later join has to leave out.
    """
    size = max(1 << 15, min(MOST_BITS, 8 * members.count()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(size)) + 1
    part, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmap = members.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(bitmap), (F.col("part") == part) & (F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1), "left_semi")


def may_match(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these counts can be ``percent`` alike: they share no more than the smaller count of each slot."""
    slots = [np.where(x["slots"] == 255, np.iinfo(np.int32).max, x["slots"].astype(np.int64)) for x in (a, b)]
    both = np.minimum(np.minimum(*slots).sum(axis=-1), np.minimum(a["n"], b["n"]))
    return 100 * both >= percent * (a["n"] + b["n"] - both)


def _peers_in_blocks(members: DataFrame, contents: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Bring the seeking members of each hub together with all its members, a block of each at a time.

    Takes members (hub, doc_id, seeks) and contents (doc_id, content);
    ``compare`` gets a hub and two lists of (doc_id, content) in order of doc_id.
    """
    blocks = (members.groupBy("hub").agg(F.ceil(F.sum(F.col("seeks").cast("int")) / PEER_BLOCK).alias("seeking"),
                                         F.ceil(F.count(F.lit(1)) / PEER_BLOCK).alias("all"), F.count(F.lit(1)).alias("n"))
              .where("seeking > 0 and n > 1").drop("n"))
    placed = members.join(blocks, "hub")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    # A document goes to each pair of blocks once, also where it both seeks and is found.
    sought = placed.select("hub", every("seeking").alias("i"), own("all").alias("j"), "doc_id", "seeks", own("seeking").alias("own"))
    asking = placed.where("seeks").select("hub", own("seeking").alias("i"), every("all").alias("j"), "doc_id", own("all").alias("own"))
    rows = (sought.select("hub", "i", "j", "doc_id", (F.col("seeks") & (F.col("i") == F.col("own"))).alias("asks"), F.lit(True).alias("offered"))
            .unionByName(asking.where("j != own").select("hub", "i", "j", "doc_id", F.lit(True).alias("asks"), F.lit(False).alias("offered")))
            .join(contents, "doc_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in schema.split(", ")]
        key, sides = None, ([], [])
        for batch in batches:
            found = []
            for *now, asks, offered, doc_id, content in batch.itertuples(index=False, name=None):
                if now != key:
                    found += compare(key[0], *sides) if all(sides) else []
                    key, sides = now, ([], [])
                for side, member in zip(sides, (asks, offered)):
                    if member:
                        side.append((doc_id, content))
            yield pd.DataFrame(found, columns=columns)
        if all(sides):
            yield pd.DataFrame(compare(key[0], *sides), columns=columns)

    return (rows.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j", "doc_id")
            .select("hub", "i", "j", "asks", "offered", "doc_id", "content").mapInPandas(run, schema))


def peers_by_counts(members: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """The members that can match another one of their hub, judged by their counts."""
    def compare(hub: int, seeking: list[tuple], others: list[tuple]) -> list[tuple]:
        (a_ids, a), (b_ids, b) = ((np.array([r[0] for r in rows]), np.frombuffer(b"".join(r[1] for r in rows), _COUNTS)) for rows in (seeking, others))
        seen = np.zeros(len(b), bool)
        found = []
        for doc_id, own in zip(a_ids, a):
            near = (b_ids < doc_id) & may_match(own, b, percent)
            seen |= near
            found += [(hub, int(doc_id), True)] if near.any() else []
        return found + [(hub, int(i), False) for i in b_ids[seen]]

    found = _peers_in_blocks(members, counts.select("doc_id", F.col("counts").alias("content")), compare, "hub long, doc_id long, seeks boolean")
    return found.groupBy("hub", "doc_id").agg(F.max("seeks").alias("seeks"))


def peer_matches(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each seeking member the smallest similar one (a, b) of every block of its hub."""
    def compare(_: int, seeking: list[tuple], others: list[tuple]) -> list[tuple]:
        hashes = WordHashes()
        sets = {doc_id: shingle_set(restored(text), words, hashes) for doc_id, text in dict(chain(seeking, others)).items()}
        left, right = ([(doc_id, side, sets[doc_id]) for doc_id, _ in rows] for side, rows in enumerate((seeking, others)))
        return [(a, b) for a, b in _block_links(left, right, percent) if b < a]

    return _peers_in_blocks(members, compressed(docs).withColumnRenamed("text", "content"), compare, "a long, b long")


def similar_documents(prints: DataFrame, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Join fingerprints by their bands and verify the Jaccard similarity of the texts.

    Takes doc_id and fingerprint; returns (doc_id, similar_to), the smallest id
    with an equal band whose word shingles are ``percent`` like the document's.
    Texts without words are similar to nothing.

    Documents with equal fingerprints and shingles go through the join once.
    Those of a band are compared with its smallest id first, the hub; only where
    that fails are they compared with each other.
    """
    counts = stored(word_counts(docs, words), "word-counts")
    known = prints.select("doc_id", "fingerprint").join(counts.select("doc_id", "set_hash"), "doc_id")
    classes = stored(known.groupBy("fingerprint", "set_hash").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n")), "print-classes")
    width = 2 * BAND
    band = F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND - 1)),
                       lambda i: F.xxhash64(i, F.col("fingerprint").substr(i * width + 1, F.lit(width))))
    banded = classes.select(F.col("class_id").alias("doc_id"), F.explode(band).alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = stored(banded.join(hubs, "band").where("doc_id != hub").select("doc_id", "hub").distinct(), "print-pairs")

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(may_match(*(np.frombuffer(b"".join(x), _COUNTS) for x in (a, b)), percent))

    own, other = (counts.select(F.col("doc_id").alias(c), F.col("counts").alias(f"{c}_counts")) for c in "ab")
    pairs = stored(grouped.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).join(own, "a").join(other, "b")
                   .where(possible("a_counts", "b_counts")).select("a", "b"), "possible-pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    links = stored(verified_links(pairs, only_members(docs, paired), words, percent), "print-links")

    # All other members of a hub have larger ids than the hub itself.
    best = links.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("best"))
    members = grouped.join(best, "doc_id", "left").select("hub", "doc_id", (F.col("best").isNull() | (F.col("best") > F.col("hub"))).alias("seeks"))
    peers = stored(peers_by_counts(members, counts, percent), "print-peers")
    more = stored(peer_matches(peers, only_members(docs, peers), words, percent), "peer-links")
    found = links.unionByName(more).groupBy(F.col("a").alias("class_id")).agg(F.min("b").alias("similar_to"))

    copies = (known.join(classes.where("n > 1").select("fingerprint", "set_hash", "class_id"), ["fingerprint", "set_hash"])
              .where("doc_id != class_id").select("doc_id", "class_id"))
    return (found.select(F.col("class_id").alias("doc_id"), "similar_to")
            .unionByName(copies.join(found, "class_id", "left").select("doc_id", F.coalesce("similar_to", "class_id").alias("similar_to"))))
