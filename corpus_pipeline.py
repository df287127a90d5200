"""From raw documents to packed training sequences, stage by stage.

Good documents are kept, boilerplate lines are dropped, one document of each
group of near-duplicates stays, sources are mixed to their target weights, and
what is left is packed into sequences.  Each stage's result is a Parquet table
that the next one reads, so a stage can be inspected or run again alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import line_templates, mixing, near_duplicates, packing, quality_cnn
from marketlens.sources.storage import new_run_dir
from marketlens.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labels in ``sf_dir``."""
    return quality_cnn.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines whose template recurs across documents."""
    cleaned = line_templates.drop_recurring_lines(docs, new_run_dir(spark, "pipeline_lines"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    found = near_duplicates.find_near_duplicates(docs, new_run_dir(spark, "pipeline_near_duplicates"))
    return docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, new_run_dir(spark, "pipeline_mix")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, new_run_dir(spark, "pipeline_packing"), tokenizer, end_id=0)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage applied in turn to the documents in ``sf_dir``."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
