"""From raw documents to token files: each stage takes what the one before it kept.

``run`` writes every stage's result as Parquet to the shared folder and reads it back, so a
stage never repeats earlier work and lost executors cost at most the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import decontaminate, mixing, near_dedup, quality, token_files
from shopsight.llm.jobs import END_ID
from shopsight.llm.storage import semi_filter, stored
from shopsight.session import job_dir
from shopsight.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the weighed quality rules accept."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_dedup.near_duplicates(docs)
    return semi_filter(docs, groups.where("not kept").select("doc_id"), "doc_id", anti=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.uncontaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut documents so that each source gives its share of the mix."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token files and list each document's place in them."""
    folder = job_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_tokens(token_files.write_tokens(docs, tokenizer, folder, END_ID), folder)


STAGES = [
    ("quality", drop_poor_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
