"""Corpus jobs over a folder of Parquet tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontaminate, embedding_dedup, exact_dedup, language_id, line_templates, mixing, near_dedup, phrases, pii, token_store, url_filter, warc, whitening
from .scratch import new_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is the one to keep."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds.

    A document's fold is ``crc32(doc_id) mod 4``; fold 2 is held out, so accuracy
    on it is an honest estimate.
    """
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit(docs.where("not held_out"))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, in the order in which they are due."""
    mix = mixing.curriculum(_table(spark, data_dir, "documents"))
    return (mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", F.get("copies", 0)["position"].alias("position"))
            .orderBy("position", "doc_id"))


#: Sites and sections that are allowed or blocked whatever the trees say.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: rules, else trees trained on the URLs that the rules decide."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    decided = url_filter.judge(pages, URL_RULES).where("rule is not null")
    labelled = decided.join(pages.withColumnRenamed("page_id", "id"), "id").withColumn("blocked", F.col("verdict") == "block")
    return url_filter.judge(pages, URL_RULES, url_filter.fit(labelled)).withColumnRenamed("id", "page_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the binary store."""
    folder = new_folder(spark, "tokens")
    token_store.write_store(_table(spark, data_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_store.read_store(spark, folder).withColumnRenamed("key", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record type, size and digest of every page, read back from deduplicated WARC archives."""
    folder = new_folder(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return (warc.read_archives(spark, folder, payload=False)
            .select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.without_boilerplate(_table(spark, data_dir, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, by patterns and a tagger trained on passages they label."""
    docs = _table(spark, data_dir, "documents")
    return pii.find_personal_data(docs, pii.fit(pii.labelled_passages(docs))).withColumnRenamed("id", "doc_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with equal texts: the latest, by its id."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four whitened principal components of every embedding."""
    return (whitening.whiten(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
            .withColumn("deviation", F.col("deviation").cast("long")))
