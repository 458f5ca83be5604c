"""Joins and row selection that stay safe under skew.

* ``sized_broadcast`` broadcasts a side only after counting it.
* ``keep_first`` picks the first row per key with a partial aggregate (``min``
  of a struct), so a key that holds a third of the table collapses map-side
  instead of landing in one window partition.
* ``full_join_small`` does a full outer join with a small dimension without
  shuffling the big side on a low-cardinality key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return ``(df, True)`` marked for broadcast when it has at most
    ``max_rows`` rows, else ``(df, False)`` for an ordinary shuffle join. The
    checked frame is cached so the count and the join share one computation."""
    cached = df.persist()
    n = cached.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(cached), True
    return cached, False


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a dimension that is broadcast if its size is within
    ``max_rows``; otherwise Spark plans a shuffle join (with AQE skew split)."""
    side, _ = sized_broadcast(small, max_rows)
    return big.join(side, on, how)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               payload: Sequence[str] | None = None) -> DataFrame:
    """First row per key by ascending ``order`` columns (nulls first, as Spark
    orders them); null keys form one group. Output: keys, then ``order`` and
    ``payload`` columns."""
    keys, order = list(keys), list(order)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("__first")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in order + payload])


def full_join_small(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                    max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Full outer equi-join keeping both key columns; null keys never match.

    A shuffled full join sends every row of a key to one task, which fails on a
    low-cardinality, skewed key. When ``small`` is within ``max_rows`` it is
    broadcast into a left join of ``big`` instead, and the dimension rows that no
    big row matched are appended (found by an anti-join against the distinct
    keys of ``big``, which a partial aggregate keeps small). A larger ``small`` is
    joined the same way by a shuffle: Spark can split a hot key of a left join over
    tasks, but not one of a full join.
    """
    side, _ = sized_broadcast(small, max_rows)
    cond = big[big_key] == side[small_key]
    matched = big.join(side, cond, "left")
    used = big.select(F.col(big_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    unmatched = side.join(used, side[small_key] == used["__k"], "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(*big.columns, *small.columns)


def first_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows by the given order columns (a top-k: each task
    keeps only its own best ``n`` before the final merge)."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, by: str, k: int, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ascending
    ``tie_breakers`` so the result is deterministic."""
    return df.orderBy(F.col(by).desc(), *tie_breakers).limit(k)


def value_periods(df: DataFrame, keys: Sequence[str], value: str, at: str) -> DataFrame:
    """Periods in which ``value`` stayed the same: ``keys``, ``value``, ``valid_from``, ``valid_to``.

    Neighbouring rows of a key with equal values form one period, from the time ``at`` of
    its first row to the start of the next period; the last one is open (null). A key has
    one row for each time. Rows that change nothing within a day go first, so a key with
    very many rows is left with few before they are put in one order.
    """
    keys = list(keys)

    def changes(rows: DataFrame, group: Sequence[str]) -> DataFrame:
        before = F.lag(value).over(Window.partitionBy(*group).orderBy(at))
        first = F.row_number().over(Window.partitionBy(*group).orderBy(at)) == 1
        return rows.withColumn("__new", first | ~F.col(value).eqNullSafe(before)).where("__new").drop("__new")

    day = df.select(*keys, value, at).withColumn("__day", F.to_date(at))
    starts = changes(changes(day, [*keys, "__day"]).drop("__day"), keys)
    return starts.select(*keys, value, F.col(at).alias("valid_from"), F.lead(at).over(Window.partitionBy(*keys).orderBy(at)).alias("valid_to"))
