"""Packed training sequences as binary rows, filled by best fit decreasing.

Each task encodes its documents, cuts those longer than a sequence without losing an id,
and places the pieces by falling length into the fullest sequence that still has room. A
segment tree over the room left finds that sequence in a dozen steps however many are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.bpe import encoder

BUFFERED_IDS = 1 << 24


class RoomTree:
    """Open sequences by room left; finds the least room that is enough."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._size)
        self._held: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self._size
        while node:
            self._open[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self._held[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, as (room, sequence)."""
        tree, node = self._open, length + self._size
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self._size
        self._count(room, -1)
        return room, self._held[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Group the indexes of ``lengths`` into sequences of at most ``capacity``."""
    tree, sequences = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, at = tree.take(lengths[i]) or (capacity, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
        if room > lengths[i]:
            tree.put(room - lengths[i], at)
    return sequences


def pack_sequences(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 50_256) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into rows of exactly ``capacity`` ids.

    Returns one row per sequence: sequence_id, doc_ids and doc_starts (the document of each
    segment and how many of its ids come before), segment_ends (cumulative segment lengths
    from 0), input_ids and position_ids (little-endian unsigned 16-bit integers; positions
    begin at 0 in each segment). Every document ends with ``end_id``, which also fills what
    is left behind the last segment. A null or empty text is its end id alone; rows with the
    same doc_id are separate documents; other columns are ignored. Ids and ``capacity`` must
    stay below 65,536. ``ranks_path`` must exist on every executor.
    """
    schema = ("sequence_id long, doc_ids array<long>, doc_starts array<long>, segment_ends array<int>, "
              "input_ids binary, position_ids binary")

    def packed(batches):
        encode, sequence = encoder(ranks_path), TaskContext.get().partitionId() << 33
        for pieces in _pieces(batches, encode, capacity, end_id):
            groups = best_fit_decreasing([len(ids) for _, _, ids in pieces], capacity)
            for k in range(0, len(groups), 512):
                rows = [_sequence([pieces[i] for i in group], capacity, end_id) for group in groups[k: k + 512]]
                columns = zip(*rows)
                types = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(sequence, sequence + len(rows)), pa.int64()), *map(pa.array, columns, types)],
                    names=["sequence_id", "doc_ids", "doc_starts", "segment_ends", "input_ids", "position_ids"])
                sequence += len(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(packed, schema)


def _pieces(batches, encode, capacity: int, end_id: int) -> Iterator[list[tuple]]:
    """(doc_id, start, ids) of every piece, in lists of a bounded number of ids."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(np.frombuffer(encode(text.as_py() or ""), "<u4"), end_id).astype("<u2")
            held += [(doc_id, start, ids[start: start + capacity]) for start in range(0, len(ids), capacity)]
            size += len(ids)
            if size >= BUFFERED_IDS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _sequence(pieces: list[tuple], capacity: int, end_id: int) -> tuple:
    ends = np.cumsum([0, *(len(ids) for _, _, ids in pieces)])
    rest = np.full(capacity - ends[-1], end_id, "<u2")
    starts = np.repeat(ends, np.diff([*ends, capacity]))
    return ([p[0] for p in pieces], [p[1] for p in pieces], ends.tolist(),
            np.concatenate([*(ids for _, _, ids in pieces), rest]).tobytes(),
            (np.arange(capacity) - starts).astype("<u2").tobytes())
