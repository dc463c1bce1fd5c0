"""Near-duplicate documents by fast similarity sketching.

A document is the set of its distinct word shingles.  Its sketch is filled in
rounds: in each round every shingle is thrown into one bin with a random value,
and a bin keeps the value of the first round that reached it, the smallest of
that round.  The last rounds give each bin its own throw of every shingle, so
all bins fill, and the share of equal bins concentrates around the Jaccard
similarity for small and large sets alike.  Bands of bins propose candidates;
full shingle sets decide.

Work stays linear in a group of copies:

* documents with equal shingle sets form a class, and only its smallest id
  goes on;
* within a bucket (documents that agree in a band) each one is compared with a
  single hub first, the smallest id, not with every other one;
* what those links join is then one component.  Only where documents of a hub
  are still apart are they compared with each other, in blocks, and a block
  returns links between components, not pairs.  So no link that could join two
  components is left out among documents that share a band.

At similarity 0.8, 30 bands of 5 bins miss a pair seven times in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.carried_texts import compressed, restored
from ledgerlens.llm.components import connected_components
from ledgerlens.session import stored

BINS, BAND_ROWS = 150, 5
#: Members compared with one copy of a hub's text; a larger group is split.
HUB_BLOCK = 50
#: Documents on each side when the members of a hub are compared with each other.
PEER_BLOCK = 512
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Words whose hashes a worker remembers.
_WORDS_KEPT = 500_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words.

    A-Z is lower-cased and words are split at white space.  A shorter text is
    one shingle; a text without words, or null, has none.
    """
    # surrogatepass: a text may hold halves of a surrogate pair.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    k = min(words, len(tokens))
    out = h[:len(h) - k + 1].copy()
    for i in range(1, k):
        out = _mix(out + _STEP) ^ h[i:len(h) - k + 1 + i]
    # The length keeps a short text apart from a shingle of other words.
    return np.unique(_mix(out + np.uint64(k)))


def similarity_sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The sketch of a non-empty set, one value per bin."""
    sketch = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    first, n = 0, len(shingles)
    while first < bins and sketch.max() == np.iinfo(np.uint64).max:
        # Enough rounds at once to fill all bins most of the time; rounds that
        # come after that cannot lower a bin, since the round leads the value.
        rounds = np.arange(first, min(bins, first + max(1, 7 * bins // n)), dtype=np.uint64)[:, None]
        thrown = _mix(shingles[None, :] + (rounds + np.uint64(1)) * _STEP)
        place = ((thrown >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        value = (rounds << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(sketch, place.ravel().astype(np.int64), value.ravel())
        first += len(rounds)
    empty = np.flatnonzero(sketch == np.iinfo(np.uint64).max)
    own_round = (empty + bins).astype(np.uint64)[:, None]
    thrown = _mix(shingles[None, :] + (own_round + np.uint64(1)) * _STEP)
    sketch[empty] = ((own_round << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))).min(axis=1)
    return sketch


def band_keys(sketch: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` bins."""
    bands = sketch[:len(sketch) // rows * rows].reshape(-1, rows)
    key = np.arange(len(bands), dtype=np.uint64)
    for i in range(rows):
        key = _mix(key + _STEP) ^ bands[:, i]
    return _mix(key).view(np.int64)


def shingle_features(docs: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_hash (null for an empty set), bands."""
    @F.pandas_udf("n_shingles long, set_hash binary, bands array<long>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                s = shingle_set(text, words, hashes)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(similarity_sketch(s))) if len(s) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_hash", "bands"])

    return docs.select("doc_id", features("text").alias("f")).select("doc_id", "f.*")


def verified_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union.

    ``b`` is the hub: its text travels once per block of members, so a hub with
    many members is spread over many tasks.
    """
    spread = pairs.groupBy(F.col("b").alias("hub")).agg(F.ceil(F.count(F.lit(1)) / HUB_BLOCK).cast("long").alias("blocks"))
    members = (pairs.withColumnRenamed("b", "hub").join(spread, "hub")
               .select(F.col("a").alias("doc_id"), "hub", F.pmod(F.xxhash64("a"), F.col("blocks")).alias("block"), F.lit(1).alias("part")))
    hubs = spread.select(F.col("hub").alias("doc_id"), "hub",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("part"))
    rows = members.unionByName(hubs).join(compressed(docs), "doc_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, hub, own = _WordHashes(), None, None
        for batch in batches:
            found = []
            for doc_id, at, part, text in zip(batch["doc_id"], batch["hub"], batch["part"], batch["text"]):
                s = shingle_set(restored(text), words, hashes)
                if part == 0:
                    hub, own = at, s
                    continue
                both = len(np.intersect1d(s, own, assume_unique=True))
                if 100 * both >= percent * (len(s) + len(own) - both):
                    found.append((doc_id, hub))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # The hub's row comes first in its block.
    return (rows.repartition("hub", "block").sortWithinPartitions("hub", "block", "part")
            .select("doc_id", "hub", "part", "text").mapInPandas(run, "a long, b long"))


def _postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inverted lists of a block: distinct shingles, where each list starts, and the owners."""
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(shingles, kind="stable")
    distinct, starts = np.unique(shingles[order], return_index=True)
    return distinct, np.append(starts, len(shingles)), owner[order]


def _block_links(left: list[tuple], right: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links between two blocks of (doc_id, component, set), or within one block
    if both are the same list: for each document one link into every other
    component that holds a similar document."""
    ids, components = (np.array([r[i] for r in right]) for i in (0, 1))
    sizes = np.array([len(r[2]) for r in right])
    distinct, starts, owner = _postings([r[2] for r in right])
    found = []
    for doc_id, component, own in left:
        at = np.searchsorted(distinct, own)
        at = at[distinct[np.minimum(at, len(distinct) - 1)] == own]
        lengths = starts[at + 1] - starts[at]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        both = np.bincount(owner[np.repeat(starts[at], lengths) + inside], minlength=len(right))
        near = np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (components != component))
        found += [(doc_id, int(ids[near[i]])) for i in np.unique(components[near], return_index=True)[1]]
    return found


def peer_links(placed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of the same hub that are in different components.

    Takes (hub, doc_id, component).  A hub's documents are dealt into blocks and
    every two blocks meet in one task, so no task holds a whole group.
    """
    apart = (placed.groupBy("hub").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                       F.ceil(F.count(F.lit(1)) / PEER_BLOCK).alias("blocks"))
             .where("lo < hi").select("hub", "blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    rows = (placed.join(apart, "hub").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("doc_id", "component", "own", "hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .join(compressed(docs), "doc_id"))

    def links(key: tuple, block: list[tuple]) -> list[tuple[int, int]]:
        _, i, j = key
        left = [r[1:] for r in block if r[0] == i]
        right = left if i == j else [r[1:] for r in block if r[0] == j]
        return _block_links(left, right, percent) if left and right else []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, key, block = _WordHashes(), None, []
        for batch in batches:
            found = []
            for *now, own, doc_id, component, text in batch.itertuples(index=False, name=None):
                if now != key:
                    found += links(key, block) if block else []
                    key, block = now, []
                block.append((own, doc_id, component, shingle_set(restored(text), words, hashes)))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if block:
            yield pd.DataFrame(links(key, block), columns=["a", "b"], dtype="int64")

    return (rows.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
            .select("hub", "i", "j", "own", "doc_id", "component", "text").mapInPandas(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes columns doc_id (unique) and text; returns one row per document:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links,
    itself included) and kept (doc_id = component_id).  Texts that are null or
    have no words are linked with nothing.  Rows with a null doc_id keep a null
    component and are kept.
    """
    features = stored(shingle_features(docs, words), "shingles")
    filled = features.where(F.col("set_hash").isNotNull() & F.col("doc_id").isNotNull())
    classes = stored(filled.groupBy("set_hash").agg(F.min("doc_id").alias("class_id")), "classes")

    banded = (filled.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Documents that agree in a band have its hub in common.
    grouped = stored(banded.join(shared.select("band", "hub"), "band").select("hub", "doc_id").distinct(), "hubs")

    tried = grouped.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    links = stored(verified_links(tried, docs, words, percent), "links")
    joined = connected_components(links)
    placed = (grouped.join(joined, grouped["doc_id"] == joined["node"], "left")
              .select("hub", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    more = stored(peer_links(placed, docs, words, percent), "more-links")
    groups = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    labelled = (classes.join(groups, classes["class_id"] == groups["node"], "left")
                .select("set_hash", F.coalesce("component", "class_id").alias("component_id")))
    out = features.select("doc_id", "n_shingles", "set_hash").join(labelled, "set_hash", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
