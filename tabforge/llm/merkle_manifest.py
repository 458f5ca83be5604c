"""A manifest of hashes that shows which documents of a later copy were changed.

Every document is a leaf of a hash tree. Each language has a tree over its documents in the
order of their ids, and a last tree over the roots of all languages gives the root of the
dataset. The manifest stores the nodes of every eighth level as rows linked to their
ancestor in the next stored level, with the siblings on the way there. To check a copy, a
recursive query climbs from each of its documents to the top, hashing it with the siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.relational import join_small
from tabforge.session import run_dir

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Levels from one stored level to the next.
STRIDE = 8

# Hashes one step up at a time: at most one of the two siblings is there.
_FOLD = """aggregate({siblings}, {start}, (h, s) -> unhex(sha2(concat(
    coalesce(lower(hex(s.before)), ''), lower(hex(h)), coalesce(lower(hex(s.after)), '')), 256)))"""
_PROOF = "aggregate({siblings}, X'', (p, s) -> concat(p, coalesce(s.before, s.after, X'')))"

_CLIMB = f"""
WITH RECURSIVE climb (doc_id, tree, leaf, parent, folded, proof) AS (
    SELECT doc_id, tree, leaf, parent, {_FOLD.format(siblings='siblings', start='received')}, {_PROOF.format(siblings='siblings')}
    FROM {{leaves}}
    UNION ALL
    SELECT c.doc_id, c.tree, c.leaf, n.parent, {_FOLD.format(siblings='n.siblings', start='c.folded')},
           concat(c.proof, {_PROOF.format(siblings='n.siblings')})
    FROM climb c JOIN {{nodes}} n ON c.parent = n.node)
SELECT doc_id, tree, leaf, folded, proof FROM climb WHERE parent IS NULL"""


def leaf_hash() -> Column:
    """SHA-256 of the fields of a document, each as its length in bytes, a colon and its text, or - for null."""
    texts = [F.col(name).cast("string") for name in FIELDS]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def _numbered(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Number the rows of each tree by doc_id, node and hash: adds place (from 0) and size (rows of the tree).

    The rows are sorted over all partitions; each partition then needs only its first number.
    """
    rows.orderBy("tree", "doc_id", "node", "hash").withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first")) \
        .select("tree", "part", "first", F.sum("n").over(tree).alias("size"), (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
    return join_small(rows, parts, ["tree", "part"]) \
        .select("tree", "doc_id", "node", "hash", (F.col("row") - F.col("first") + F.col("before")).alias("place"), "size")


def _levels() -> Column:
    """All levels above the hashes of a group of neighbours, from them to the top one."""
    upper = """transform(sequence(0, (size(level) - 1) div 2), i -> unhex(sha2(concat(
        lower(hex(get(level, 2 * i))), coalesce(lower(hex(get(level, 2 * i + 1))), '')), 256)))"""
    return F.expr(f"aggregate(if(height = 0, array(), sequence(1, height)), array(hashes), (levels, k) -> concat(levels, "
                  f"transform(slice(levels, -1, 1), level -> {upper})))")


def _grow(spark: SparkSession, rows: DataFrame, folder: str, top: bool = False) -> DataFrame:
    """Build all trees over numbered rows, store their nodes in ``folder`` and return the root of each tree."""
    step, roots = 0, None
    while True:
        # Up to 2^STRIDE neighbours become one node. A tree ends where one node is left.
        left = F.ceil(F.col("size") / 2 ** STRIDE).alias("left")
        groups = rows.groupBy("tree", F.expr(f"place div {2 ** STRIDE}").alias("place"), "size", left) \
            .agg(F.sort_array(F.collect_list(F.struct("place", "doc_id", "node", "hash"))).alias("members")) \
            .withColumn("height", F.expr(f"if(size = 1, 0, least({STRIDE}, length(bin(size - 1))))")) \
            .withColumn("hashes", F.col("members.hash")).withColumn("levels", _levels()) \
            .withColumn("parent", F.when(F.col("left") > 1, F.concat(F.lit(f"{step + 1}/"), "place", "tree")).when(F.lit(not top), F.col("tree")))
        groups.select("tree", "place", "left", "parent", "height", "members", "levels").write.parquet(f"{folder}/groups-{step}")
        groups = spark.read.parquet(f"{folder}/groups-{step}")
        siblings = F.expr("""transform(if(height = 0, array(), sequence(0, height - 1)), k -> named_struct(
            'before', if(shiftright(at, k) & 1 = 1, get(levels[k], shiftright(at, k) - 1), NULL),
            'after', if(shiftright(at, k) & 1 = 0, get(levels[k], shiftright(at, k) + 1), NULL)))""")
        groups.select("tree", "parent", "height", "levels", F.posexplode("members").alias("at", "member")) \
            .select("tree", "member.doc_id", "member.node", "member.hash", "parent", siblings.alias("siblings")) \
            .write.parquet(f"{folder}/nodes/step={step}")
        tops = groups.select("tree", F.lit(None).cast("long").alias("doc_id"), F.col("parent").alias("node"),
                             F.expr("levels[height][0]").alias("hash"), "place", F.col("left").alias("size"))
        done = tops.where("size = 1").select("tree", "hash")
        roots = done if roots is None else roots.union(done)
        rows, step = tops.where("size > 1"), step + 1
        if rows.isEmpty():
            return roots


def build(spark: SparkSession, docs: DataFrame, folder: str) -> None:
    """Store the manifest of ``docs`` (doc_id, source, lang, n_chars, text) in the new folder ``folder``.

    Null languages have a tree of their own. Rows that repeat a doc_id are leaves of their
    own, in the order of their hashes. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("string").alias("node"),
                leaf_hash().alias("hash")).write.parquet(f"{folder}/leaves")
    roots = _grow(spark, _numbered(spark, spark.read.parquet(f"{folder}/leaves"), f"{folder}/sorted"), f"{folder}/trees")
    roots.write.parquet(f"{folder}/roots")
    tops = spark.read.parquet(f"{folder}/roots") \
        .select(F.lit("").alias("tree"), F.lit(None).cast("long").alias("doc_id"), F.col("tree").alias("node"), "hash")
    _grow(spark, _numbered(spark, tops, f"{folder}/sorted-roots"), f"{folder}/top", top=True).write.parquet(f"{folder}/root")


def verify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Check ``docs``, a later copy of the documents, against the manifest in ``folder``.

    Returns for each document doc_id, the leaf, subroot (of its language) and root of the
    manifest, proof (the siblings from leaf to root, joined), folded_root (what the document
    leads to as it is now) and verified, all hashes in binary. A document that is missing now
    has no folded_root, and of a new one only the doc_id is known; neither is verified. Rows
    that repeat a doc_id are matched in the order of their hashes.
    """
    def with_copy(rows: DataFrame) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("hash")))

    was = with_copy(spark.read.parquet(f"{folder}/trees/nodes/step=0"))
    now = with_copy(docs.select(F.col("doc_id").cast("long").alias("doc_id"), leaf_hash().alias("hash")))
    leaves = was.join(now, was["doc_id"].eqNullSafe(now["doc_id"]) & (was["copy"] == now["copy"]), "full") \
        .select(F.coalesce(was["doc_id"], now["doc_id"]).alias("doc_id"), "tree", was["hash"].alias("leaf"), "parent", "siblings",
                now["hash"].alias("received"))
    nodes = spark.read.parquet(f"{folder}/trees/nodes").where("step > 0").drop("step") \
        .unionByName(spark.read.parquet(f"{folder}/top/nodes").drop("step"))

    # Spark ends a recursive query after a million rows unless told otherwise.
    limit, climbed = "spark.sql.cteRecursionRowLimit", run_dir(spark, "manifest-check")
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")
    try:
        spark.sql(_CLIMB, leaves=leaves, nodes=nodes).write.parquet(climbed)
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)

    root = spark.read.parquet(f"{folder}/root").first()
    roots = spark.read.parquet(f"{folder}/roots").withColumnRenamed("hash", "subroot")
    return join_small(spark.read.parquet(climbed), roots, ["tree"]).withColumn("root", F.lit(bytes(root["hash"]) if root else None).cast("binary")) \
        .select("doc_id", "leaf", "subroot", "root", "proof", F.col("folded").alias("folded_root"),
                F.coalesce(F.col("folded") == F.col("root"), F.lit(False)).alias("verified"))


def in_text(checked: DataFrame) -> DataFrame:
    """The rows of ``verify`` with hashes in lowercase hex, and the proof as the hash of its siblings."""
    def text(name: str) -> Column:
        return F.lower(F.hex(name))

    return checked.select("doc_id", *(text(c).alias(c) for c in ("leaf", "subroot", "root")), F.sha2(text("proof"), 256).alias("proof_sha256"),
                          text("folded_root").alias("folded_root"), "verified")
