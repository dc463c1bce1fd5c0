"""The text operators bound to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_pairs, fingerprints, keyword_search, license_notices, near_duplicates, packing,
                            quality, recurring_lines, secrets, slack_packing, token_alignment, toxicity, whitening)
from ledgerlens.session import stored
from ledgerlens.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their two-word shingles, as groups."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), words=2, percent=80)


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of ids of every text, and digests of the ids and of what they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path) as lines:
        ranks = byte_pairs.read_ranks(list(lines))
    coded = byte_pairs.encode(_documents(spark, folder), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the places of the outright phrases."""
    return license_notices.license_labels(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in sequences of 2,048 ids, beside documents it resembles."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return packing.pack_documents(_documents(spark, folder), file.read())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and the smallest
    document whose text proved to be much the same."""
    docs = _documents(spark, folder)
    prints = stored(fingerprints.fingerprint_neighbours(docs), "fingerprints")
    return prints.join(fingerprints.similar_documents(prints, docs), "doc_id", "left")


def recurring_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat an earlier document's."""
    return recurring_lines.drop_recurring_lines(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_scores(_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return quality.quality_scores(_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, and the findings that proved to be none."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "source")
    return secrets.find_secrets(docs, path="source")


def similar_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the whole text of every twentieth document."""
    docs = _documents(spark, folder)
    return keyword_search.search(docs, docs.where("doc_id % 20 = 0"))


def tightly_packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in as few sequences of at most 2,048 ids as possible."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return slack_packing.pack_tightly(_documents(spark, folder), file.read())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 leading components, each with unit variance."""
    white = whitening.whiten(spark.read.parquet(table_path(folder, "embeddings")))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json")) as file, open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as model:
        return token_alignment.align_tokenizers(_documents(spark, folder), file.read(), model.read())
