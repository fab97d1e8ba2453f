"""Jobs over the corpus tables: each reads ``<data_dir>/<table>.parquet`` whole,
applies one operator with its production settings, and returns its full result.

Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm import bpe, compression_langid, hamming_search, html_extraction, lattice_lm, line_dedup, repetition, simhash, source_mixing, token_files, url_filters, whitening
from cratedigger.llm.url_filters import Rule
from cratedigger.sources.storage import new_run_dir, read_table

#: Which parts of which sites the corpus takes: English of example.com, no Spanish or French of .net.
SITE_RULES = (
    Rule("com/", allow=True),
    Rule("example.com/en/"),
    Rule("www.example.com/en/", allow=True),
    Rule("net/es/"),
    Rule("net/fr/"),
)

WORD_BPE, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document: a checksum of its id, so it never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' addresses the corpus takes, and by which site rule."""
    return url_filters.filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is to a model of six sevenths of the corpus."""
    with open(tokenizer_file(PIECES), "rb") as file:
        model = file.read()
    return lattice_lm.score_documents(read_table(spark, data_dir, "documents"), fold(7) == 2, model)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as files of token ids and read them back: where each
    document lies, how many ids it has, and their checksum."""
    path = new_run_dir(spark, "token-files")
    spec = bpe.tokenizer_spec(tokenizer_file(WORD_BPE))
    token_files.write_token_files(read_table(spark, data_dir, "documents"), spec, path)
    return token_files.read_token_files(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the mix takes of each document, so that sources meet their targets."""
    mix = source_mixing.mix_sources(read_table(spark, data_dir, "documents"))
    first = ["doc_id", "size", "source_size", "target", "taken"]
    return mix.select(*first, *[c for c in mix.columns if c not in first])


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with what they counted."""
    counts = repetition.repetition_report(read_table(spark, data_dir, "documents")).withColumnRenamed("run_words_5", "n_repeat_words")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return counts.select(*first, *[c for c in counts.columns if c not in first])


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each text's token ids and of the text decoded from them."""
    return bpe.bpe_round_trip(read_table(spark, data_dir, "documents"), bpe.tokenizer_spec(tokenizer_file(WORD_BPE)))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return hamming_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = compression_langid.fit_dictionaries(docs.where(fold(4) != 2))
    found = compression_langid.identify_language(docs, dictionaries)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "certain")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other side matter."""
    return html_extraction.extract_text(read_table(spark, data_dir, "pages"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, each with variance one."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
