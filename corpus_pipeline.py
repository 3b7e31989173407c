"""Clean a document corpus stage by stage and tokenize what is left.

Each stage takes the session, the documents its predecessor kept and the
folder of the input tables, and returns the documents it keeps; the last one
returns their tokens.  Other columns of the documents go through unchanged,
whatever their names.  A null or empty text has no language, so the first stage
drops it; later stages would keep it.  No documents give no tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecraft.llm.benchmark_overlap import without_benchmark_items
from zonecraft.llm.byte_bpe import encoded_documents
from zonecraft.llm.language_id import fit_languages, language_of
from zonecraft.llm.near_duplicates import without_near_duplicates
from zonecraft.llm.repeated_passages import without_repeats
from zonecraft.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear."""
    found = language_of(F.col("text"), fit_languages(docs))
    return docs.where(found["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of texts that occur more than once; ``n_chars`` follows the new text."""
    return without_repeats(docs, counts=False).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked to decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encoded_documents(docs, ranks)
    return coded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result written once and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
