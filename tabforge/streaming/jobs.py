"""Continuous versions of the word-count and listing-ingest jobs.

Both read a folder (or file) of Parquet rows as a file stream and keep their
progress in a checkpoint folder, so a restart resumes from the last committed
micro-batch. Output goes through ``foreachBatch`` into one sub-folder per batch
id, written with overwrite: a batch replayed after a failure replaces its own
earlier output instead of adding to it, which makes the sink exactly-once.

* Word counts keep running totals in Spark's state store (``update`` mode);
  the published view of a word is its row from the latest batch.
* Listing ingest keeps, per model, the first record by arrival; a batch only
  appends models that no earlier batch wrote, so a model once written is never
  replaced. Lines that no reader accepts are set aside per batch.
* The header of a CSV file may arrive in another batch than its other lines. All
  headers seen are kept beside the progress, and lines whose header is still to
  come wait there and join the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans.cars import first_per_model
from tabforge.plans.words import tokens
from tabforge.operators.relational import join_small
from tabforge.session import is_single_file, path_exists
from tabforge.sources.car_feed import LINE_COLUMNS, classify_lines


def _path_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _is_file(spark: SparkSession, path: str) -> bool:
    return is_single_file(spark, path)


def _stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    """A file stream over ``source``: a folder or glob of Parquet files, or a
    single file (streamed as its folder filtered to that file name)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_word_count(spark: SparkSession, source: str, checkpoint: str, published: str,
                   files_per_batch: int | None = None) -> None:
    """Process every file available now under ``source`` and stop. Counts of
    words changed by a batch go to ``published/batch=<id>``."""
    counts = tokens(_stream(spark, source, files_per_batch)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{published}/batch={batch_id}")

    q = (counts.writeStream.outputMode("update").foreachBatch(publish)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def published_word_counts(spark: SparkSession, published: str, min_count: int = 3) -> DataFrame:
    """Current count of each word (its latest published row), keeping words
    seen at least ``min_count`` times."""
    if not _path_exists(spark, published):
        return spark.createDataFrame([], "word string, count bigint")
    rows = spark.read.parquet(published)
    latest = rows.groupBy("word").agg(F.max_by("count", "batch").alias("count"))
    return latest.where(F.col("count") >= min_count).select("word", F.col("count").cast("long").alias("count"))


def run_listing_ingest(spark: SparkSession, source: str, checkpoint: str, table: str, rejects: str,
                       files_per_batch: int | None = None) -> None:
    """Process every feed line available now under ``source`` and stop.
    New models go to ``table/batch=<id>``, rejected lines to
    ``rejects/batch=<id>``, CSV lines without a header so far to
    ``<checkpoint>/waiting/batch=<id>``."""
    lines = _stream(spark, source, files_per_batch)
    headers, waiting = f"{checkpoint}/headers", f"{checkpoint}/waiting"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        is_header = (F.col("fmt") == "csv") & (F.col("line_no") == 1)
        batch = batch.select(LINE_COLUMNS)
        batch.where(is_header).distinct().write.mode("overwrite").parquet(f"{headers}/batch={batch_id}")
        known = spark.read.parquet(headers).where(F.col("batch") <= batch_id).select(LINE_COLUMNS).distinct()
        batch = batch.where(~is_header)
        if _path_exists(spark, f"{waiting}/batch={batch_id - 1}"):
            batch = batch.unionByName(spark.read.parquet(f"{waiting}/batch={batch_id - 1}"))
        classified = classify_lines(batch.unionByName(known)).persist()
        rejected = join_small(classified.where(F.col("status") == "reject"),
                              known.select("feed_file", F.lit(True).alias("has_header")), "feed_file")
        headless = (F.col("fmt").eqNullSafe("csv")) & F.col("has_header").isNull()
        rejected.where(headless).select(LINE_COLUMNS).write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}")
        rejected.where(~headless).select("feed_file", "line_no", "fmt", "record") \
            .write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        records = classified.where(F.col("status") == "record")
        first = first_per_model(records, ["landed_at", "source_rank", "feed_file", "line_no"])
        if _path_exists(spark, table):
            earlier = (spark.read.parquet(table).where(F.col("batch") < batch_id)
                            .select(F.col("car_model").alias("__seen")))
            first = first.join(earlier, first["car_model"].eqNullSafe(earlier["__seen"]), "left_anti")
        first.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        classified.unpersist()

    q = (lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True).start())
    q.awaitTermination()


def ingested_models(spark: SparkSession, table: str) -> DataFrame:
    """One row per model as first written."""
    if not _path_exists(spark, table):
        return spark.createDataFrame([], "car_model string, year_of_manufacture int, price double, fuel string")
    rows = spark.read.parquet(table)
    # Each model is written by exactly one batch; taking the earliest batch's
    # row only guards against a folder left by an interrupted batch that was
    # replayed under another id. A partial aggregate, safe for a hot model.
    first = F.min(F.struct("batch", "year_of_manufacture", "price", "fuel")).alias("m")
    return rows.groupBy("car_model").agg(first).select(
        "car_model", "m.year_of_manufacture", "m.price", "m.fuel")
