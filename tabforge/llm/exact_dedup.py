"""Exact deduplication by merging sorted runs of text digests in a tree.

Every partition first reduces its own documents to a run sorted by digest, with one entry
per distinct text. The partitions then swap parts of their runs in rounds. In each round
the members of a group divide the digests among them by one more digit, so that after the
last round every partition owns one range of digests. A text that fills a third of the
corpus costs each merge at most one entry per member of its group, never one per copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.session import run_dir

FAN_IN = 16

_ENTRY = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
_RUN = "digest binary, keep_id long, group_size long, part long"


def _merge(batches):
    """Merge entries sorted by digest: the smallest id and the total size of each digest.

    Entries are equal only where the whole digest is. Works on a stream; it holds one batch.
    """
    part, open_entry = TaskContext.get().partitionId(), None
    for batch in batches:
        table = pa.table([batch.column(c) for c in _ENTRY.names], schema=_ENTRY)
        if open_entry is not None:
            table = pa.concat_tables([open_entry, table])
        table = table.group_by("digest", use_threads=False).aggregate([("keep_id", "min"), ("group_size", "sum")])
        table = table.rename_columns(_ENTRY.names).cast(_ENTRY)
        yield from _entries(table.slice(0, len(table) - 1), part)
        open_entry = table.slice(len(table) - 1)
    if open_entry is not None:
        yield from _entries(open_entry, part)


def _entries(table: pa.Table, part: int):
    return table.append_column("part", pa.array(np.full(len(table), part), pa.int64())).to_batches()


def merge_runs(runs: DataFrame, partitions: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge (digest, keep_id, group_size) entries into one per digest, in rounds of ``fan_in`` partners.

    A partition's number is read as digits. Each round replaces one digit by a digit of the
    digest, so it exchanges entries only among the partitions that agree in all the others.
    """
    merged = runs.sortWithinPartitions("digest").mapInArrow(_merge, _RUN)
    rounds = 1
    while fan_in ** rounds < partitions:
        rounds += 1
    # The first digit takes what the full ones leave, so that about ``partitions`` are used.
    sizes = [-(-partitions // fan_in ** (rounds - 1)), *[fan_in] * (rounds - 1)]
    total = weight = int(np.prod(sizes))
    taken = 1
    for size in sizes:
        weight //= size
        own = F.expr(f"(part div {weight}) % {size}")
        digit = F.expr(f"(cast(conv(substring(hex(digest), 1, 15), 16, 10) AS long) div {taken}) % {size}")
        target = F.col("part") % total + (digit - own) * weight
        merged = (merged.withColumn("target", target.cast("int")).repartitionById(total, "target").drop("target")
                  .sortWithinPartitions("digest").mapInArrow(_merge, _RUN))
        taken *= size
    return merged.select("digest", "keep_id", "group_size")


def text_digest() -> Column:
    """SHA-256 of the text with each run of white space (space, \\t..\\r) as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def mark_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of white space (space, \\t..\\r)
    is replaced by one space; a null text counts as empty. The row with the smallest doc_id
    of a group stays. Rows that repeat a doc_id and its text count as copies of each other
    and are all marked alike. Other columns are ignored.
    """
    staged = run_dir(spark, "text-digests")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(text_digest()).alias("digest")) \
        .write.parquet(staged)
    digests = spark.read.parquet(staged)
    runs = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = merge_runs(runs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of ``docs`` (doc_id, text) for each text, that with the smallest doc_id, with all its columns."""
    marks = mark_copies(spark, docs)
    copies = marks.where("not kept").select(F.col("doc_id").alias("copy_id"), "text_sha256").distinct()
    rows = docs.join(copies, (docs["doc_id"] == F.col("copy_id")) & (text_digest() == F.col("text_sha256")), "left_anti")
    if marks.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return rows
    return rows.withColumn("_digest", text_digest()).dropDuplicates(["doc_id", "_digest"]).drop("_digest")
