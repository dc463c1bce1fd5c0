"""Prepare a corpus for training: reject toxic documents, drop repeated lines,
keep one of each group of near duplicates, cover secrets, and pack what is left.

Every stage takes (spark, docs, folder) and works on all that the one before it
kept; ``run`` writes each result as Parquet and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.recurring_lines import drop_recurring_lines
from ledgerlens.llm.secrets import redact_secrets
from ledgerlens.llm.toxicity import toxicity_scorer
from ledgerlens.session import stored
from ledgerlens.sources.tables import table_path


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars set to the text's length now."""
    return changed.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays under one half."""
    score = toxicity_scorer(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(score("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines of earlier ones; those of which nothing is left go."""
    # All columns travel in one, so none can clash with the counts.
    cleaned = drop_recurring_lines(docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row")))
    kept = cleaned.where("lines_dropped = 0 or trim(text) != ''").select("text", "row.*")
    return _measured(kept, docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest doc_id of each group of near duplicates, and all other documents."""
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cover_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return _measured(redact_secrets(docs, path="source" if "source" in docs.columns else None), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return pack_documents(docs, file.read())


STAGES = [
    ("toxicity", reject_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", cover_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
