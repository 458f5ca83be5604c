"""Byte-level BPE encoding and decoding of whole corpora from a rank file.

`encode_texts` gives every text the ids that encoding it in one go would give. Texts
longer than a chunk are cut into overlapping chunks that are pre-tokenised in parallel
on all executors. Two neighbouring chunks are joined at the first pre-token boundary
that both of them see in their overlap: the split pattern never looks back, so from a
common boundary on both see the same pre-tokens. Only steps from a non-space to a space
count as boundaries: they are some wherever a chunk began, and what ends there is split
as in the whole text, while white space would be split otherwise at the end of a text.
"""

from __future__ import annotations

import array
import base64
import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 200_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_WORD_END = re.compile(r"\S(?=[ \t\n\r])")


@lru_cache(maxsize=4)
def encoding(ranks_path: str):
    """The encoding of a rank file (base64 token and rank on each line)."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class _SpacedWords(dict):
    """Packed ids of a word with the space before it, worked out once per word."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array.array("I", self._encode(" " + word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Ids of texts as packed little-endian unsigned 32-bit integers."""

    def __init__(self, ranks_path: str):
        self._encode = encoding(ranks_path).encode_ordinary
        self._words = _SpacedWords(self._encode)

    def __call__(self, text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            return array.array("I", self._encode(text)).tobytes()
        # A pre-token begins at every space that follows a non-space.
        first, *rest = text.split(" ")
        return array.array("I", self._encode(first)).tobytes() + b"".join(map(self._words.__getitem__, rest))


@lru_cache(maxsize=4)
def encoder(ranks_path: str) -> Encoder:
    return Encoder(ranks_path)


def _encoded_row(doc_id, ids: bytes, decode) -> tuple:
    raw = decode(array.array("I", ids))
    return doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(raw).hexdigest(), ids


_FIELDS = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
           ("decoded_sha256", pa.string()), ("ids", pa.binary())]


def _as_batch(rows: list[tuple], with_ids: bool, kind=pa.RecordBatch):
    fields = _FIELDS if with_ids else _FIELDS[:-1]
    columns = [pa.array([row[i] for row in rows], type_) for i, (_, type_) in enumerate(fields)]
    return kind.from_arrays(columns, names=[name for name, _ in fields])


def _cut(text: str, size: int):
    """Yield (chunk number, length of the overlap with the chunk before, own length, text).

    A chunk's text goes on behind its own part, up to a boundary that the next chunk
    sees too; the last chunk has nothing behind.
    """
    number = start = overlap = 0
    while start < len(text):
        end = start + size
        found = _WORD_END.search(text, end) if end < len(text) else None
        if not found:
            yield number, overlap, len(text) - start, text[start:]
            return
        reach = found.end() + 1
        yield number, overlap, size, text[start:reach]
        number, start, overlap = number + 1, end, reach - end


def encode_chunk(text: str, overlap: int, own: int, encode) -> tuple[bytes, list[int], list[int]]:
    """Ids of a chunk, with the pre-token boundaries in both overlaps and the ids before each."""
    ends = [m.end() for m in _WORD_END.finditer(text)]
    marks = [0, *(p for p in ends if p < overlap or p > own)] + ([len(text)] if own == len(text) else [])
    ids, before = array.array("I"), [0]
    for left, right in zip(marks, marks[1:]):
        ids.extend(encode(text[left:right]))
        before.append(len(ids))
    return ids.tobytes(), marks, before


def stitch(chunks: list[tuple[int, bytes, list[int], list[int]]]) -> bytes:
    """Join the chunks of one text, given as (own length, ids, marks, ids before each mark)."""
    parts, begin = [], 0
    for k, (own, ids, marks, before) in enumerate(chunks):
        if k + 1 == len(chunks):
            parts.append(ids[4 * begin:])
            break
        after = dict(zip(chunks[k + 1][2], chunks[k + 1][3]))
        meet = next(i for i, p in enumerate(marks) if p > own and p - own in after)
        parts.append(ids[4 * begin: 4 * before[meet]])
        begin = after[marks[meet] - own]
    return b"".join(parts)


def encode_texts(docs: DataFrame, ranks_path: str, chunk_chars: int = 16_384, keep_ids: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the decoded bytes), and with ``keep_ids`` the packed
    ids. A null text counts as empty and has no ids. Every row gives a row, also where a
    doc_id repeats; other columns are ignored. ``ranks_path`` must exist on every executor.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids

    def whole(batches):
        encode, decode = encoder(ranks_path), encoding(ranks_path).decode_bytes
        for batch in batches:
            for part in range(0, len(batch), 256):
                some = batch.slice(part, 256)
                yield _as_batch([_encoded_row(i, encode(t), decode) for i, t in
                                 zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist())], keep_ids)

    def chunks(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                row += 1
                found = list(_cut(text.as_py(), chunk_chars))
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([row] * len(found), pa.int64()), "doc_id": pa.array([doc_id] * len(found), pa.int64()),
                    **{name: pa.array([c[i] for c in found], type_) for i, (name, type_) in enumerate(
                        (("chunk", pa.int32()), ("overlap", pa.int32()), ("own", pa.int32()), ("text", pa.string())))}})

    def encoded(batches):
        encode = encoding(ranks_path).encode_ordinary
        for batch in batches:
            done = [encode_chunk(c["text"], c["overlap"], c["own"], encode) for c in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in ("row", "doc_id", "chunk", "own")]
                + [pa.array([d[i] for d in done], type_) for i, type_ in
                   enumerate((pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                names=["row", "doc_id", "chunk", "own", "ids", "marks", "before"])

    def stitched(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["chunk"])
        ids = stitch([(r["own"], r["ids"], r["marks"], r["before"]) for r in rows])
        return _as_batch([_encoded_row(rows[0]["doc_id"], ids, encoding(ranks_path).decode_bytes)], keep_ids, pa.Table)

    long_texts = (
        texts.where(F.length("text") > chunk_chars)
        .mapInArrow(chunks, "row long, doc_id long, chunk int, overlap int, own int, text string")
        .repartition("row", "chunk")
        .mapInArrow(encoded, "row long, doc_id long, chunk int, own int, ids binary, marks array<int>, before array<int>")
        .groupBy("row").applyInArrow(stitched, schema))
    return texts.where(F.length("text") <= chunk_chars).mapInArrow(whole, schema).unionByName(long_texts)
