"""Packing of token sequences with minimum slack.

Documents longer than a window give full windows and a rest. All that the choice of
windows needs is how many pieces there are of each length, a table as long as a window
however large the corpus. For each window a subset-sum over the remaining lengths, held
as bits of one integer, finds the multiset that comes closest to the capacity, and one
found multiset fills as many windows as its lengths last for. Pieces then find their
place by their rank among pieces of the same length, without moving any tokens.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.llm.bpe import encoder
from tabforge.session import run_dir


def closest_fill(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of ``left`` (length: how many) with the longest piece whose sum is closest to the capacity."""
    longest = max(left)
    room = capacity - longest
    full, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(left, reverse=True):
        most = min(left[length] - (length == longest), room // length)
        copies = 1
        while most > 0:
            copies = min(copies, most)
            steps.append((length, copies, reach))
            reach |= reach << (length * copies) & full
            most, copies = most - copies, copies * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter({longest: 1})
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return dict(chosen)


def plan_windows(lengths: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Windows for pieces given as length: how many, as (number of windows, length: copies in each)."""
    left, plan = {k: n for k, n in lengths.items() if n}, []
    while left:
        chosen = closest_fill(left, capacity)
        times = min(left[k] // n for k, n in chosen.items())
        plan.append((times, chosen))
        for k, n in chosen.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return plan


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, start, length, ids_crc32, doc_tokens, part, nth.

    Each document's ids are followed by ``end_id``. ``nth`` numbers the pieces of one
    length within one ``part`` of the input.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"]

    def cut(batches):
        encode, end = encoder(ranks_path), end_id.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start: start + 4 * capacity]
                    length = len(piece) // 4
                    rows.append((doc_id, start // 4, length, zlib.crc32(piece), len(ids) // 4, part, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def pack(spark: SparkSession, docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of its document before it), length,
    ids_crc32 (of the little-endian unsigned 32-bit ids), doc_tokens (with the end id),
    sequence_id and offset in that sequence. A null or empty text is its end id alone.
    Rows with the same doc_id are packed as separate documents; other columns are ignored.
    """
    staged = run_dir(spark, "packed-pieces")
    cut_documents(docs, ranks_path, capacity, end_id).write.parquet(staged)
    pieces = spark.read.parquet(staged)

    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    lengths = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_windows(lengths, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    names = [*columns, "sequence_id", "offset"]

    def place(batches):
        keys, first, copies, sequence, offset = places
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            window, copy = np.divmod(rank - first[at], copies[at])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence[at] + window),
                                              pa.array(offset[at] + copy * length)], names=names)

    ranked = pieces.join(before, ["length", "part"]).select(*columns, (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, ", ".join(f"{n} long" for n in names))


def _places(plan: list[tuple[int, dict[int, int]]]) -> tuple[np.ndarray, ...]:
    """The plan by length and rank: sort key, first rank, copies in a window, first sequence, offset."""
    used, rows, sequence = Counter(), [], 0
    for times, chosen in plan:
        offset = 0
        for length, copies in chosen.items():
            rows.append(((length << 48) + used[length], used[length], copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows))) if rows else (np.zeros(0, np.int64),) * 5
