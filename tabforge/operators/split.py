"""Reproducible splits and folds keyed on row identity.

A row's side depends only on a seed and its key columns (a 64-bit hash), never
on partitioning or row order, so reruns agree. Stratified variants need an
exact rank of each row inside its class; a window over a binary label would run
as two tasks, so ranks are built from hash-range buckets instead: a small table
of per-(class, bucket) counts gives each bucket its offset, and rows are ranked
only within their bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import unsigned_hash_fraction

ROWS_PER_BUCKET = 1_000_000


def random_split(df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int = 42,
                 column: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test'; a row is 'test' with probability
    ``test_fraction``, decided by a seeded hash of its key."""
    u = unsigned_hash_fraction(seed, *keys)
    return df.withColumn(column, F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def rank_within(df: DataFrame, strata: Sequence[str], keys: Sequence[str], seed: int = 42,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``__rank`` (1-based) and ``__n`` (class size): the position of each
    row within its stratum when ordered by a seeded hash of ``keys``."""
    strata, keys = list(strata), list(keys)
    h = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), 1)
    n_rows = df.count()
    bits = max(0, min(20, math.ceil(math.log2(max(1, n_rows / rows_per_bucket)))))
    tagged = df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), 63 - bits) if bits else F.lit(0))
    counts = tagged.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__c"))
    wo = Window.partitionBy(*strata).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    wn = Window.partitionBy(*strata)
    # At most 2^20 buckets per stratum: the offsets table stays small.
    offsets = (counts.withColumn("__off", F.coalesce(F.sum("__c").over(wo), F.lit(0)))
                     .withColumn("__n", F.sum("__c").over(wn)).drop("__c"))
    wr = Window.partitionBy(*strata, "__b").orderBy("__h", *keys)
    # A null label is a class of its own, so the join must match nulls.
    same = [f"__k{i}" for i in range(len(strata))]
    for own, other in zip(strata, same):
        offsets = offsets.withColumnRenamed(own, other)
    offsets = offsets.withColumnRenamed("__b", "__kb")
    on = tagged["__b"] == offsets["__kb"]
    for own, other in zip(strata, same):
        on = on & tagged[own].eqNullSafe(offsets[other])
    ranked = tagged.join(offsets, on).drop(*same, "__kb")
    return (ranked.withColumn("__rank", F.col("__off") + F.row_number().over(wr))
                  .drop("__h", "__b", "__off"))


def stratified_split(df: DataFrame, label: str, keys: Sequence[str], test_fraction: float = 0.1,
                     seed: int = 42, column: str = "split") -> DataFrame:
    """Exactly ``floor(test_fraction * n_c + 0.5)`` rows of each class ``c`` are
    'test': the first ones in seeded-hash order."""
    r = rank_within(df, [label], keys, seed)
    quota = F.floor(F.lit(test_fraction) * F.col("__n") + F.lit(0.5))
    return (r.withColumn(column, F.when(F.col("__rank") <= quota, F.lit("test")).otherwise(F.lit("train")))
             .drop("__rank", "__n"))


def stratified_folds(df: DataFrame, label: str, keys: Sequence[str], k: int = 5, seed: int = 42,
                     column: str = "fold") -> DataFrame:
    """Fold 0..k-1 for each row; within each class fold sizes differ by at most
    one (rank in seeded-hash order, modulo k)."""
    r = rank_within(df, [label], keys, seed)
    return r.withColumn(column, ((F.col("__rank") - 1) % k).cast("int")).drop("__rank", "__n")
