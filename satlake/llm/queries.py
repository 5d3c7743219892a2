"""Named queries over a folder of corpus tables: documents, benchmark, labels and pages, each as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satlake.llm import (decontamination, importance_sampling, jaccard_join, license_scan, nearest_neighbours, quality_rules,
                         sentencepiece_scan, site_quality, substring_dedup, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_piece_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether the quality rules keep it."""
    judged = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document, with the text that they decode to."""
    model = default_piece_model()
    return sentencepiece_scan.decode_texts(
        sentencepiece_scan.encode_texts(_table(spark, data_dir, "documents"), model), model)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it are passages of benchmark items, and of which."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that an earlier one already has."""
    return substring_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near copies it belongs to, by shared runs of four words."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def site_weighted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is good, from its text and from where it comes."""
    return site_quality.classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the license it is, and those that its lines declare."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"), license_scan.known_licenses(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC and list the archives' records."""
    return warc.archive_and_read(_table(spark, data_dir, "pages"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much it reads like the benchmark, and its rank if it is among the tenth that is drawn."""
    return importance_sampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
