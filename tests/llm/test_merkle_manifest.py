"""The manifest against a plain hash tree, on small documents made up for the tests."""

import hashlib
import random

import pytest

from tabforge.llm import merkle_manifest
from tabforge.session import run_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and each one's siblings from the bottom up."""
    proofs, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, span in enumerate(spans):
            if (i ^ 1) < len(nodes):
                for leaf in span:
                    proofs[leaf].append(nodes[i ^ 1])
        nodes = [digest(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)]
        spans = [sum(spans[i: i + 2], []) for i in range(0, len(spans), 2)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> dict:
    """For each row its leaf, subroot, root and proof."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees[lang] = plain_tree([plain_leaf(r) for r in groups[lang]])
    root, above = plain_tree([trees[lang][0] for lang in langs])
    return {row: (plain_leaf(row), trees[lang][0], root, digest(*own, *upper))
            for lang, upper in zip(langs, above) for row, own in zip(groups[lang], trees[lang][1])}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    langs = [None, "", "en", "en/1", "1/0=en", "ß", "fr"]
    made = [(i * 3 + 1, rng.choice([None, "a"]), rng.choices(langs, [1, 1, 90, 4, 1, 3, 9])[0], rng.choice([None, i]),
             rng.choice([None, "", "é text", "x" * 50]), "clash") for i in range(900)]
    rng.shuffle(made)
    return made + [(5000, "a", "only", 1, "t", None), (None, None, None, None, None, None), (1, "again", "en", 5, "t", None)]


def test_manifest_equals_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    folder = run_dir(spark, "manifest")
    merkle_manifest.build(spark, docs, folder)
    want = {}
    for row, found in plain_manifest(rows).items():
        want.setdefault(row[0], []).append((*found, found[2], True))
    got: dict = {}
    for r in merkle_manifest.verify(spark, docs, folder).collect():
        got.setdefault(r["doc_id"], []).append((*(bytes(r[c]).hex() for c in ("leaf", "subroot", "root")), digest(bytes(r["proof"]).hex()),
                                                bytes(r["folded_root"]).hex(), r["verified"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_changed_lost_and_new_documents_are_found(spark, rows):
    folder = run_dir(spark, "manifest")
    merkle_manifest.build(spark, spark.createDataFrame(rows, SCHEMA), folder)
    now = [(*r[:4], "changed", None) if r[0] == 4 else r for r in rows if r[0] != 7] + [(9000, "a", "en", 1, "new", None)]
    bad = {r["doc_id"]: r for r in merkle_manifest.verify(spark, spark.createDataFrame(now, SCHEMA), folder).where("not verified").collect()}
    assert sorted(bad) == [4, 7, 9000]
    assert bad[4]["folded_root"] is not None and bad[7]["folded_root"] is None and bad[9000]["leaf"] is None


def test_small_tables(spark, rows):
    for some in (rows[:1], []):
        docs, folder = spark.createDataFrame(some, SCHEMA), run_dir(spark, "manifest")
        merkle_manifest.build(spark, docs, folder)
        got = merkle_manifest.verify(spark, docs, folder).collect()
        assert [(r["verified"], r["leaf"] == r["root"]) for r in got] == [(True, True)] * len(some)
