"""From raw documents to packed training sequences, in five stages.

Every stage gets what the one before kept and returns the same columns; the last returns
the places of all pieces in the training sequences. What a stage returns is written to the
shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import attention_quality, exact_dedup, jaccard_join, quality_rules, slack_packing
from tabforge.session import run_dir


def _without_rejected(docs: DataFrame, verdicts: DataFrame, kept) -> DataFrame:
    """Drop the documents of which ``verdicts`` keeps no row."""
    rejected = verdicts.groupBy("doc_id").agg(F.max(kept).alias("kept")).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without_rejected(docs, quality_rules.judge(spark, docs), F.col("kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from all labelled documents of the folder, scores low."""
    model = attention_quality.train(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    if model is None:
        return docs
    return _without_rejected(docs, attention_quality.score(docs, model), F.col("predicted") == 1)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each text."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, similarity 0.8)."""
    return _without_rejected(docs, jaccard_join.near_copies(spark, docs, size=5, percent=80), F.col("component_id") == F.col("doc_id"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in windows of 2048 tokens."""
    return slack_packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packing."""
    staged = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{staged}/{number}")
        docs = spark.read.parquet(f"{staged}/{number}")
    return docs
