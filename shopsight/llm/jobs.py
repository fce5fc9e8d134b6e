"""Corpus jobs: each reads tables of a data folder (``<name>.parquet``) and returns a result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopsight.llm import (centroids, decontaminate, licenses, mixing, near_dedup, packing, page_text, pii, quality,
                           substring_dedup, token_files, vector_codes, warc)
from shopsight.session import job_dir
from shopsight.sources.tables import table_path

#: Id that ends every document in the token files.
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document and whether it is the one kept."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_pages(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether its quality suffices for training."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files and report each document's place in them.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json of $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = job_dir(spark, "tokens")
    manifest = token_files.write_tokens(_table(spark, data_dir, "documents"), tokenizer, folder, END_ID)
    return token_files.read_tokens(manifest, folder)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the web pages as WARC and list the captures read back, in history order."""
    folder = job_dir(spark, "warc")
    archives = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    history = warc.capture_history(warc.read_captures(archives, folder))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at", "archive", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, exactly or with few words changed."""
    return decontaminate.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    return substring_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return (mixing.mix_sources(_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return pii.personal_data(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for each embedding, and how far the coded vector is off."""
    return vector_codes.compression_report(_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document lies in training sequences of 2,048 tokens.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json of $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packing_report(_table(spark, data_dir, "documents"), tokenizer)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding, with the spread of its cluster and of all."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))
