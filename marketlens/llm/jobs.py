"""One job per operator: ``job(spark, tables_dir)`` applies it to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    line_templates, mixing, near_duplicates, packing, pii, quality_cnn, quality_rules, repeated_passages, token_files,
    vector_duplicates, warc,
)
from marketlens.sources.storage import new_run_dir
from marketlens.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids written to addressable files and read back: place, count, checksum."""
    folder = new_run_dir(spark, "token_files")
    manifest = token_files.write_token_files(
        _table(spark, tables_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(manifest, folder)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), new_run_dir(spark, "source_mix"))


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = new_run_dir(spark, "web_archives")
    return warc.read_archives(warc.write_archives(_table(spark, tables_dir, "pages"), folder), folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces placed in training sequences of 2048 tokens."""
    return packing.pack_documents(
        _table(spark, tables_dir, "documents"), new_run_dir(spark, "packed_sequences"),
        _tokenizer("byte_bpe_50k.json"), end_id=0)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, as it is written and in disguise."""
    return pii.find_personal_data(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by the convolutional network, trained on the labelled ones."""
    return quality_cnn.classify(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, new_run_dir(spark, "line_templates"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.98 or more within its label, and its group."""
    return vector_duplicates.find_near_vectors(
        _table(spark, tables_dir, "embeddings"), new_run_dir(spark, "near_duplicate_vectors"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates, and the one of each class that is kept."""
    return near_duplicates.find_near_duplicates(
        _table(spark, tables_dir, "documents"), new_run_dir(spark, "near_duplicate_documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of 35 words or more that also occur elsewhere, and a hash of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeated_passages.drop_repeated_passages(docs, new_run_dir(spark, "repeated_passages"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
