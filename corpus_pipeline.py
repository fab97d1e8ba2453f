"""The training corpus, from raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept. Between stages the documents are written as Parquet in the shared folder
and read again, so a lost executor never sends the work back past a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm import bpe, line_dedup, repetition, simhash, source_mixing
from cratedigger.llm.queries import WORD_BPE, tokenizer_file
from cratedigger.sources.storage import new_run_dir, read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return repetition.keep_unrepetitive(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds. A document
    that held nothing else has no text left and goes."""
    kept = line_dedup.dedup_lines(docs).where("cut_lines = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    changed = F.when(F.col("cut_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the decoded text."""
    return bpe.bpe_round_trip(docs, bpe.tokenizer_spec(tokenizer_file(WORD_BPE)), with_ids=True)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
