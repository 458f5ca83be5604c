"""Streaming jobs over the stored tables: each table path is read as a
stream of Parquet files, processed to completion with a checkpoint in the
shared folder, and the published result returned.

A call that names its ``run`` goes on where the last call of that name stopped, so
each row counts once over all of them; a call without a name starts afresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.session import run_dir
from tabforge.streaming.jobs import (ingested_models, published_word_counts, run_listing_ingest,
                                     run_word_count)


def word_count_stream(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    out = run_dir(spark, "word_count_stream", run)
    run_word_count(spark, f"{base.rstrip('/')}/text_lines.parquet", f"{out}/checkpoint", f"{out}/published")
    return published_word_counts(spark, f"{out}/published")


def car_feed_stream_ingest(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    out = run_dir(spark, "car_feed_stream_ingest", run)
    run_listing_ingest(spark, f"{base.rstrip('/')}/car_feed_records.parquet", f"{out}/checkpoint",
                       f"{out}/car_data", f"{out}/rejects")
    return ingested_models(spark, f"{out}/car_data")
