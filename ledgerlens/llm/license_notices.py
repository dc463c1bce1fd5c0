"""Licence notices in texts by an exact set-similarity join.

A template is a short notice.  A text is cut into overlapping blocks, long
enough that a whole notice always lies within one.  The join finds every block
that contains at least ``threshold`` of a template's distinct words:

* words are put in one order for the whole corpus, rarest first;
* prefix filter: a block that lacks all of the template's first
  ``size - needed + 1`` words cannot reach the threshold;
* length filter: nor can one with fewer than ``needed`` template words at all;
* positional filter: nor can one whose first common word leaves too few words
  after it on either side.

Templates are a list that the caller gives, so every task gets them whole.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    label: str
    text: str
    #: Share of the distinct words that a block must contain.
    threshold: float
    #: Whether the words must also stand side by side; their places are then returned.
    phrase: bool = False


#: Phrases that name a licence outright.
PHRASES = [
    Template("mit", "under the mit license", 1.0, phrase=True),
    Template("apache-2", "apache license version 2", 1.0, phrase=True),
    Template("cc-by-nc", "cc by nc", 1.0, phrase=True),
]
#: Notices as authors usually write them.
NOTICES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", 0.85),
    Template("apache-2", "Licensed under the Apache License, Version 2.0", 0.9),
    Template("gpl-3", "licensed under the GNU General Public License, version 3", 0.85),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", 0.85),
    Template("cc-by-sa", "licensed under Creative Commons Attribution ShareAlike", 0.85),
    Template("mpl-2", "subject to the terms of the Mozilla Public License", 0.85),
    Template("all-rights-reserved", "all rights reserved", 1.0, phrase=True),
]

#: A-Z in lower case, other ASCII signs as spaces; bytes of other letters stay.
_LETTERS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class _Entry(NamedTuple):
    template: int
    ranks: list[int]
    needed: int


def word_order(docs: DataFrame, templates: list[Template]) -> dict[bytes, int]:
    """Rank of every template word by the number of texts that hold it, rarest first."""
    vocabulary = {w for t in templates for w in split_words(t.text)}

    @F.pandas_udf("array<binary>")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([list(vocabulary.intersection(split_words(t))) for t in texts], dtype=object)

    counts = docs.select(F.explode(held("text")).alias("word")).groupBy("word").count().collect()
    found = {bytes(r["word"]): r["count"] for r in counts}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (found.get(w, 0), w)))}


def license_blocks(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """Every block that contains a template.

    Takes doc_id and text; returns one row per document: doc_id, n_words and
    ``blocks``, an array of (template: its place in the list, start: the
    block's first word, containment, places: where a phrase stands, each in one
    block only).  A phrase that stands nowhere in the block is left out.
    A null text has no words.
    """
    order = word_order(docs, templates)
    phrases = [split_words(t.text) for t in templates]
    reach = max(map(len, phrases))
    index = defaultdict(list)
    for i, template in enumerate(templates):
        ranks = sorted({order[w] for w in phrases[i]})
        needed = math.ceil(template.threshold * len(ranks) - 1e-9)
        for at, rank in enumerate(ranks[:len(ranks) - needed + 1]):
            index[rank].append((at, _Entry(i, ranks, needed)))

    def matches(block: list[int]) -> Iterator[tuple[int, float]]:
        """Templates in a block, given as its sorted ranks."""
        seen = set()
        for here, rank in enumerate(block):
            for at, entry in index.get(rank, ()):
                if entry.template in seen:
                    continue
                seen.add(entry.template)  # the first common word decides
                if len(block) < entry.needed or 1 + min(len(block) - here, len(entry.ranks) - at) - 1 < entry.needed:
                    continue
                common = len(set(block).intersection(entry.ranks))
                if common >= entry.needed:
                    yield entry.template, common / len(entry.ranks)

    def scan(words: list[bytes]) -> list[tuple]:
        places = [(i, order[w]) for i, w in enumerate(words) if w in order]
        rows, counted = [], set()
        starts = sorted({b for i, rank in places if rank in index for b in (i // reach * reach, (i // reach - 1) * reach) if b >= 0})
        low = 0
        for start in starts:
            while places[low][0] < start:
                low += 1
            high = low
            while high < len(places) and places[high][0] < start + 2 * reach:
                high += 1
            for template, containment in matches(sorted({rank for _, rank in places[low:high]})):
                stands = []
                if templates[template].phrase:
                    phrase = phrases[template]
                    stands = [i for i, rank in places[low:high] if rank == order[phrase[0]] and words[i:i + len(phrase)] == phrase
                              and (template, i) not in counted]
                    if not stands:
                        continue
                    counted.update((template, i) for i in stands)
                rows.append((template, start, containment, stands))
        return rows

    @F.pandas_udf("n_words long, blocks array<struct<template:int,start:long,containment:double,places:array<long>>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = split_words(text)
            rows = scan(words) if not order.keys().isdisjoint(words) else []
            out.append((len(words), [dict(zip(("template", "start", "containment", "places"), r)) for r in rows]))
        return pd.DataFrame(out, columns=["n_words", "blocks"])

    return docs.select("doc_id", find("text").alias("f")).select("doc_id", "f.*")


def license_labels(docs: DataFrame) -> DataFrame:
    """Licences that each document names: doc_id, n_words, n_base (places of the
    outright phrases), first_word and last_word (their smallest and largest
    start), base_labels, labels (the notices' too) and score, the best
    containment among its blocks."""
    found = license_blocks(docs, PHRASES + NOTICES)
    label_of = F.array(*[F.lit(t.label) for t in PHRASES + NOTICES])
    base = F.filter("blocks", lambda b: b["template"] < len(PHRASES))
    places = F.flatten(F.transform(base, lambda b: b["places"]))
    joined = lambda blocks: F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: F.get(label_of, b["template"])))), ",")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0)).alias("score"))
