"""Texts in compressed form, for shuffles that carry whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compressed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with every text as compressed bytes (null stays null)."""
    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressor = zstandard.ZstdCompressor()
        for texts in batches:
            yield texts.map(lambda t: None if t is None else compressor.compress(t.encode("utf-8", "surrogatepass")))

    return docs.select("doc_id", pack("text").alias("text"))


def restored(packed: bytes | None) -> str:
    """The text again; null gives an empty one."""
    return "" if packed is None else zstandard.decompress(packed).decode("utf-8", "surrogatepass")
