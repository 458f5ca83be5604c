"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder with `documents.parquet`, `pages.parquet` and
`labels.parquet`, and works on every row and whole text. Vocabulary files are read from the
folder that the environment variable TOKENIZER_DIR names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabforge.llm import (attention_quality, bpe, exact_dedup, jaccard_join, language_id, license_scan, quality_rules,
                          segment_packing, slack_packing, token_counts, wrapper_extraction)

COPIES_SQL = r"""
WITH plain AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM plain WINDOW same AS (PARTITION BY text_sha256)"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2048 token ids, with segment ends and positions, for training."""
    return segment_packing.pack_sequences(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 4096 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line measures of each document and whether the quality rules keep it."""
    return quality_rules.judge(spark, _table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the first one with the same text."""
    return exact_dedup.mark_copies(spark, _table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, to sort out what may be used."""
    return license_scan.find_notices(_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the first one of its group of near copies."""
    return jaccard_join.near_copies(spark, _table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of each document's ids and of the text decoded from them."""
    return bpe.encode_texts(_table(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    return wrapper_extraction.extract_text(_table(spark, folder, "pages"))


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in windows of 2048 tokens."""
    return slack_packing.pack(spark, _table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return attention_quality.score(docs, attention_quality.train(docs, _table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from three quarters of them; the others measure how good it is."""
    docs, held_out = _table(spark, folder, "documents"), attention_quality.held_out()
    return language_id.identify(spark, docs, language_id.learn(docs.where(~held_out))) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
