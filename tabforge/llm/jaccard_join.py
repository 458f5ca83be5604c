"""Groups of near copies by an exact Jaccard join on word shingles.

Two sets that are similar enough must share tokens early in a common order of all tokens,
so each set is indexed under a prefix only. The order puts frequent tokens last. Rare
tokens are indexed alone. A prefix that runs into frequent tokens is extended by one, and
then two similar sets share two of those, so pairs of frequent tokens are indexed instead.

Only the groups are asked for, so documents of one group need not be compared with each
other. The documents under a key are first compared with one of them, and then, as far as
they are still in different groups, with all others. A parity sketch of each set gives a
lower bound on how much two sets differ; what is within the bound is verified on the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.texts import LOWER, Words, blocks, mix, text_bytes
from tabforge.session import run_dir

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85

# Tokens from this document frequency on come last in the order, at most so many of them.
FREQUENT = 4
MOST_FREQUENT = 1_000_000
COUNTED_TOGETHER = 1 << 21
# Sets up to this size index pairs of frequent tokens, larger ones each frequent token alone.
PAIRED_SIZE = 120
# A bucket with more tokens is cut into blocks.
BUCKET_TOKENS = 1 << 22
# Index keys leave a task in batches of about so many.
KEYS_TOGETHER = 1 << 20
# Up to so many rows are broadcast to pick their sets.
BROADCAST_ROWS = 1_000_000


def shingle_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text; a shorter text is one shingle."""
    data, at = text_bytes(batch.column("text"))
    words = Words(LOWER[data], at)
    found = [np.zeros(0, np.uint64)] * len(batch)
    hashes, first = words.sequences(size)
    ends = np.searchsorted(first, words.bounds)
    short = {k: words.sequences(k) for k in set(words.counts[(words.counts > 0) & (words.counts < size)].tolist())}
    for i, n in enumerate(words.counts.tolist()):
        if n >= size:
            found[i] = np.unique(hashes[ends[i]: ends[i + 1]])
        elif n:
            own, start = short[n]
            found[i] = mix(own[np.searchsorted(start, words.bounds[i])][None] + np.uint64(n))
    return found


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a sorted set: any set similar to it has one of them too."""
    n = len(tokens)
    need = n - -(-percent * n // 100) + 1  # one more than the tokens that a similar set may lack
    if -(-percent * (n + 1) // 100) > n and need == 1:
        return tokens[:0]  # no other set is similar enough
    rare = np.zeros(0, np.uint64)
    for seen in (2 * need + 8, n):
        part = tokens[:seen]
        known = np.zeros(len(part), bool)
        if len(frequent):
            known = frequent[np.minimum(np.searchsorted(frequent, part), len(frequent) - 1)] == part
        rare = part[~known][:need]
        if len(rare) == need:
            return rare
    common = part[known][: need - len(rare) + 1]
    keys = [rare]
    if n <= PAIRED_SIZE:
        a, b = np.array(list(combinations(range(len(common)), 2)), np.int64).reshape(-1, 2).T
        keys.append(mix(common[a] * np.uint64(3) + common[b]))
    if 100 * n >= percent * PAIRED_SIZE:
        keys.append(common[:-1] if len(common) > need - len(rare) else common)
    return np.concatenate(keys)


def frequent_tokens(spark: SparkSession, docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles of all texts, sorted; a bounded list.

    Shingles are counted in blocks of some millions. One that is found once in a block adds
    nothing there, so counts may be short by the number of blocks. The order of tokens only
    decides how fast the join is, not what it finds.
    """
    def counted(batches):
        held, total = [], 0
        for batch in blocks(batches):
            held += shingle_sets(batch, size)
            total += sum(map(len, held[-len(batch):]))
            if total >= COUNTED_TOGETHER:
                yield twice(held)
                held, total = [], 0
        if held:
            yield twice(held)

    def twice(sets):
        tokens = np.sort(np.concatenate(sets))
        edges = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, np.int64)
        counts = np.diff(np.append(edges, len(tokens)))
        return pa.RecordBatch.from_arrays([pa.array(tokens[edges][counts > 1].view(np.int64)), pa.array(counts[counts > 1])],
                                          names=["token", "n"])

    counts = docs.mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= FREQUENT)
    top = counts.orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).select("token").toArrow()
    return np.sort(top.column("token").to_numpy().astype(np.int64).view(np.uint64))


def _pack(tokens: np.ndarray) -> bytes:
    """The upper 40 bits of each token."""
    return (tokens >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(packed: bytes | pa.Buffer) -> np.ndarray:
    narrow = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :5] = narrow
    return wide.view("<u8").ravel()


def parity_sketch(tokens: np.ndarray) -> bytes:
    """One bit for each class of tokens: whether the set has an odd number of them.

    There is about one class for each token, and a power of two of them, so that the sketches
    of sets of similar size can be folded to the same classes.
    """
    bits = 1 << max(8, len(tokens).bit_length())
    odd = np.bincount((tokens >> np.uint64(24)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def index_documents(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, n, node (a hash of its set), and once per node and task (part) its packed set and sketch."""
    def indexed(batches):
        seen: set[int] = set()
        part = TaskContext.get().partitionId()
        for batch in blocks(batches):
            rows = []
            for tokens in shingle_sets(batch, size):
                if not len(tokens):
                    rows.append((0, None, None, None))
                    continue
                node = int(mix(np.bitwise_xor.reduce(mix(tokens))[None] + np.sum(tokens))[0].view(np.int64))
                if node in seen:
                    rows.append((len(tokens), node, None, None))
                else:
                    seen.add(node)
                    rows.append((len(tokens), node, _pack(tokens), parity_sketch(tokens)))
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([part] * len(batch)), *map(pa.array, zip(*rows), types)],
                                             names=["doc_id", "part", "n", "node", "tokens", "sketch"])

    return docs.mapInArrow(indexed, "doc_id long, part long, n long, node long, tokens binary, sketch binary")


def index_keys(sets: DataFrame, frequent, percent: int) -> DataFrame:
    """A row (key, node, n) for each index key of ``sets`` (node, tokens).

    The keys follow from the packed sets, so they need not be stored with them. ``frequent`` are tokens as packed.
    """
    def keyed(batches):
        held, total = [], 0

        def rows():
            keys, nodes, sizes = zip(*held)
            counts = [len(k) for k in keys]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), counts)),
                                               pa.array(np.repeat(np.array(sizes, np.int64), counts))], names=["key", "node", "n"])

        for batch in batches:
            for node, packed in zip(batch.column("node").to_pylist(), batch.column("tokens")):
                tokens = _unpack(packed.as_buffer())
                held.append((signatures(tokens, frequent.value, percent), node, len(tokens)))
                total += len(held[-1][0])
                if total >= KEYS_TOGETHER:
                    yield rows()
                    held, total = [], 0
        if held:
            yield rows()

    return sets.select("node", "tokens").mapInArrow(keyed, "key long, node long, n long")


def _shared(percent: int):
    """Of rows sorted by key and size, those whose key has another node of similar size. Holds one batch."""
    def shared(batches):
        last, open_run = None, False
        for batch in batches:
            key, n, node = (batch.column(c).to_numpy() for c in ("key", "n", "node"))
            if last is not None:
                key, n, node = (np.concatenate([[a], b]) for a, b in zip(last, (key, n, node)))
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
            key, n, node = key[new], n[new], node[new]
            # The next larger or smaller set is the closest in size.
            same = (key[1:] == key[:-1]) & (100 * n[:-1] >= percent * n[1:])
            keep = np.concatenate([[open_run], same]) | np.concatenate([same, [False]])
            last, open_run = (key[-1], n[-1], node[-1]), bool(keep[-1])
            keep[-1] = False
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (key, n, node)], names=["key", "n", "node"])
        if open_run:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in last], names=["key", "n", "node"])

    return shared


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one bucket after the other, from rows sorted by bucket. Holds a batch and one bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        bucket = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(batch)]
        for first, last in zip(cuts, cuts[1:]):
            part = batch.slice(first, last - first)
            if held and held[-1].column("bucket")[0].as_py() != bucket[first]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _fits(a, b, percent: int):
    """Whether sets of these sizes can be similar."""
    return 100 * np.minimum(a, b) >= percent * np.maximum(a, b)


def _with_first(percent: int):
    """Gathers the sets of a bucket around the first one in a common order of all sets, as far as sketches allow it.

    Buckets with the same near copies agree on their first set, so they propose the same groups.
    """
    def found(batches):
        for rows in _buckets(batches):
            node, n = (rows.column(c).to_numpy() for c in ("node", "n"))
            first = int(np.argmin(mix(node.view(np.uint64))))
            others = np.flatnonzero(_fits(n, n[first], percent) & (node != node[first]))
            sketches, most = rows.column("sketch").to_pylist(), (n + n[first]) * (100 - percent) // (100 + percent)
            near = [k for k in others.tolist() if _difference(sketches[first], sketches[k]) <= most[k]]
            near = np.array([first, *near] if near else [], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), node[first])), *(pa.array(rows.column(c).to_numpy()[near]) for c in (
                "node", "part", "n"))], names=["first", "node", "part", "n"])

    return found


def _difference(a: bytes, b: bytes) -> int:
    """A lower bound on the tokens that only one of two sets has, from their parity sketches."""
    x, y = (int.from_bytes(s, "little") for s in (a, b))
    width = 8 * min(len(a), len(b))
    while x >> width or y >> width:
        x, y = (x & ((1 << width) - 1)) ^ (x >> width), (y & ((1 << width) - 1)) ^ (y >> width)
    return (x ^ y).bit_count()


def _with_partner(percent: int):
    """Of each bucket, the sets whose sketches allow them to be similar to one of another component."""
    def kept(batches):
        for rows in _buckets(batches):
            rows = rows.sort_by("n")
            n, component = rows.column("n").to_numpy(), rows.column("component").to_numpy()
            sketches = rows.column("sketch").to_pylist()
            # Sets sorted by size come in blocks of equally long sketches, each twice as long as the one before.
            width = np.array([len(s) // 8 for s in sketches])
            ends = np.searchsorted(100 * n, 10_000 * n // percent, "right")
            keep = np.zeros(len(n), bool)
            for size in np.unique(width):
                low, high = np.searchsorted(width, [size, size + 1])
                top = np.searchsorted(width, 2 * size, "right")
                own = np.frombuffer(b"".join(sketches[low:high]), np.uint64).reshape(-1, size)
                longer = np.frombuffer(b"".join(sketches[high:top]), np.uint64).reshape(-1, 2, size)
                known = np.vstack([own, longer[:, 0] ^ longer[:, 1]])
                for i in range(low, high):
                    others = np.arange(i + 1, min(ends[i], top))
                    others = others[component[others] != component[i]]
                    differ = np.bitwise_count(known[others - low] ^ known[i - low]).sum(axis=1)
                    near = others[differ <= (n[others] + n[i]) * (100 - percent) // (100 + percent)]
                    keep[near] = True
                    keep[i] |= len(near) > 0
            yield from rows.select(["bucket", "node", "part", "component"]).filter(pa.array(keep)).combine_chunks().to_batches()

    return kept


def _links(percent: int):
    """Links between the components of a bucket, from the whole sets: as few as join all that are similar."""
    def linked(batches):
        for rows in _buckets(batches):
            rows = rows.take(pc.sort_indices(pc.binary_length(rows.column("tokens"))))
            node, component = rows.column("node").to_numpy(), np.unique(rows.column("component").to_numpy(), return_inverse=True)[1]
            sets = [_unpack(t) for t in rows.column("tokens").to_pylist()]
            n = np.array([len(s) for s in sets])
            begin = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            tokens, found = np.unique(np.concatenate(sets), return_inverse=True)[1], []
            distinct = int(tokens.max()) + 1
            ends = np.searchsorted(100 * n, 10_000 * n // percent, "right")
            for i, end in enumerate(ends.tolist()):
                if i + 1 == end or (component[i + 1: end] == component[i]).all():
                    continue
                own = np.zeros(distinct, np.int64)
                own[tokens[begin[i]: begin[i + 1]]] = 1
                both = np.add.reduceat(own[tokens[begin[i + 1]: begin[end]]], begin[i + 1: end] - begin[i + 1])
                for j in (np.flatnonzero(100 * both >= percent * (n[i + 1: end] + n[i] - both)) + i + 1).tolist():
                    if component[j] != component[i]:
                        found.append((node[i], node[j]))
                        component[component == component[j]] = component[i]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return linked


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Connected components of ``links`` (a, b): node and component (its smallest node)."""
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels.write.parquet(f"{folder}/0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{step}").select("node", "component")
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("next"))
        # Follow the new label one step further, which halves the way to the smallest node.
        ahead = labels.select(F.col("node").alias("next"), F.col("component").alias("ahead"))
        step += 1
        nearer.join(ahead, "next").select("node", F.col("component").alias("old"), F.least("next", "ahead").alias("component")) \
            .write.parquet(f"{folder}/{step}")
        moved = spark.read.parquet(f"{folder}/{step}")
        if moved.where("old <> component").isEmpty():
            return moved.select("node", "component")


def _small(rows: DataFrame) -> DataFrame:
    """Rows for a join, broadcast if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _unlike(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """One ``key`` for all that have the same nodes in ``rows`` (key, node), with the aggregate ``blocks``."""
    alike = [F.count("*"), F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64("node", F.lit(1)))]
    return rows.groupBy(key).agg(blocks.alias("blocks"), *(c.alias(f"alike_{i}") for i, c in enumerate(alike))) \
        .groupBy("alike_0", "alike_1", "alike_2").agg(F.min(F.struct(key, "blocks")).alias("kept")) \
        .select("kept.*")


def near_copies(spark: SparkSession, docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by links between similar texts.

    A text's set holds its distinct shingles of ``size`` words (A-Z in lower case); a text
    with fewer words is one shingle, and a null text or one without words has none and links
    with nothing. Two documents link when their sets share at least ``percent`` % of their
    union. Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead
    to. Rows that repeat a doc_id each give a row; other columns are ignored.
    """
    folder = run_dir(spark, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    index_documents(docs, size).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    frequent = spark.sparkContext.broadcast(np.unique(frequent_tokens(spark, docs, size) >> np.uint64(24)))
    index_keys(index.where("tokens is not null"), frequent, percent).repartition("key").sortWithinPartitions("key", "n", "node").mapInArrow(_shared(percent), "key long, n long, node long") \
        .write.parquet(f"{folder}/shared")
    sketches = index.where("sketch is not null").groupBy("node").agg(F.min(F.struct("part", "sketch")).alias("own")).select("node", "own.*")
    # Near copies share many keys.
    shared = spark.read.parquet(f"{folder}/shared")
    keys = _unlike(shared, "key", F.ceil(F.sum("n") / BUCKET_TOKENS))
    keys.write.parquet(f"{folder}/keys")
    shared.join(_small(spark.read.parquet(f"{folder}/keys")), "key").join(sketches, "node") \
        .select("key", "node", "part", "n", "sketch", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")) \
        .write.parquet(f"{folder}/sketched")

    groups = _group(spark, spark.read.parquet(f"{folder}/sketched"), index.where("tokens is not null").select("node", "part", "tokens"), percent, folder)
    named = index.select("doc_id", "n", "node").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    first = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return named.join(first, "component", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first_id", "doc_id").alias("component_id"))


def _group(spark: SparkSession, shared: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Components of the nodes in ``shared`` (key, node, part, n, sketch, blocks, block) under verified links."""
    def link(rows: DataFrame, turn: int) -> DataFrame:
        """Links from the whole sets of ``rows`` (bucket, node, part, component)."""
        sets.join(_small(rows), ["node", "part"]).select("bucket", "node", "component", "tokens").repartition("bucket").sortWithinPartitions("bucket") \
            .mapInArrow(_links(percent), "a long, b long").write.parquet(f"{folder}/links-{turn}")
        return spark.read.parquet(f"{folder}/links-{turn}")

    # Most near copies are similar to the first one of their bucket.
    shared.withColumn("bucket", F.xxhash64("key", "block")).select("bucket", "node", "part", "n", "sketch") \
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_with_first(percent), "first long, node long, part long, n long") \
        .distinct().write.parquet(f"{folder}/gathered")
    gathered = spark.read.parquet(f"{folder}/gathered")
    sizes = gathered.groupBy("first").agg(F.ceil(F.sum("n") / BUCKET_TOKENS).alias("blocks"))
    links = link(gathered.join(sizes, "first").select(F.xxhash64("first", F.pmod(F.xxhash64("node"), "blocks")).alias("bucket"),
                                                      "node", "part", F.col("node").alias("component")), 0)
    groups = components(spark, links, f"{folder}/groups-0")

    # What is still apart under a key is compared with all others there. A large bucket is cut into
    # blocks, and every two of its blocks meet in a bucket of their own.
    members = shared.join(_small(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    members.join(apart, "key", "left_semi").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"), "node", "part", "n", "component", "sketch") \
        .repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(_with_partner(percent), "bucket long, node long, part long, component long").write.parquet(f"{folder}/apart")
    rest = spark.read.parquet(f"{folder}/apart")
    more = link(rest.join(_unlike(rest, "bucket", F.max(F.lit(1))), "bucket", "left_semi"), 1)
    return groups if more.isEmpty() else components(spark, links.union(more), f"{folder}/groups-1")
