"""Corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet under the session's checkpoint folder and read back, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satlake.llm import decontamination, jaccard_join, quality_rules, queries, sentencepiece_scan, substring_dedup
from satlake.llm.text import stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return quality_rules.apply_quality_rules(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = substring_dedup.remove_repeated_passages(docs).where((F.size("removed") == 0) | F.col("text").rlike(r"[^\s]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("hit_items") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the remaining texts into token ids."""
    return sentencepiece_scan.encode_texts(docs, queries.default_piece_model())


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` of ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
