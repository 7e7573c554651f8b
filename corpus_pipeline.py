"""Prepare a document table for training: filter, deduplicate, decontaminate, mix, encode.

Every stage is a function ``(spark, docs, data_dir) -> DataFrame`` over what the
stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.llm import decontaminate, language_id, mixing, near_dedup, token_store
from demandlake.llm.scratch import new_folder, written, written_order

LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts, those without a letter or without one likely language."""
    model = language_id.fit(docs)
    found = language_id.predict(docs, model, lang_out="_predicted", score_out="_score")
    return found.where((F.col("_predicted") != language_id.UNDETERMINED) & (F.col("_score") > LEAST_SCORE)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class; rows without an id stay."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a question of the ``benchmark`` table."""
    return decontaminate.decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order documents along the curriculum, each as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids to a binary store; returns each document's place, length and checksum in it.

    The store keeps the training order, which is that of the files ``docs`` is read from.
    """
    folder = new_folder(spark, "tokens")
    token_store.write_store(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order=written_order())
    return token_store.read_store(spark, folder).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_texts),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
