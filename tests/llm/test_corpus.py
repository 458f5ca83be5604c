"""Corpus operators against plain-Python versions, on small texts made up for the tests."""

import array
import functools
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabforge.llm import (attention_quality, bpe, exact_dedup, jaccard_join, license_scan, quality_rules, queries, segment_packing,
                          slack_packing, token_counts, wrapper_extraction)
from tests.compare import rows_match

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "Two  words\t", "a   b \n c", "x" * 3000, "▁ odd\0 text", "é ① 漢字"]
    for _ in range(40):
        text = rng.choices(words, k=rng.randint(5, 400))
        texts.append(" ".join(text))
        text[len(text) // 2] = "changed"
        texts.append("\n".join([" ".join(text[:9]), " ".join(text[9:])]))
    return texts + texts[:15] + texts[-3:] * 4


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "made-up", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n string") \
        .repartition(5)


def test_encoding_in_chunks_equals_encoding_whole(docs):
    encode = bpe.encoding(RANKS).encode_ordinary
    got = {r["doc_id"]: r for r in bpe.encode_texts(docs, RANKS, chunk_chars=150).collect()}
    for i, text in enumerate(_texts()):
        ids = array.array("I", encode(text or "")).tobytes()
        assert got[i]["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_white_space_at_chunk_edges(spark, name):
    # Made-up texts with every kind of white space, alone and in pairs, around the places where chunks of 16 end.
    ranks, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(7)
    spaces = [" ", "\n", "\t", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", "\u2003", "\u2028", "\u3000", "\u200b"]
    texts = ["ab" * k + a + b + "c d'll 12" * 9 for k in range(5, 9) for a in spaces for b in ["", *spaces]]
    texts += ["".join(rng.choices([*spaces, " ", "\n", "x", "é", "7", "!"], k=120)) for _ in range(300)] + ["x" * 50, " " * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["ids_sha256"] for r in bpe.encode_texts(rows, ranks, chunk_chars=16).collect()}
    encode = bpe.encoding(ranks).encode_ordinary
    assert not [t for i, t in enumerate(texts) if got[i] != hashlib.sha256(array.array("I", encode(t)).tobytes()).hexdigest()]


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, PIECES).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(_texts())}


def test_packed_rows_give_back_all_ids(docs):
    encode = bpe.encoding(RANKS).encode_ordinary
    got = defaultdict(dict)
    for r in segment_packing.pack_sequences(docs, RANKS, capacity=128).collect():
        ids, positions = array.array("H", r["input_ids"]), array.array("H", r["position_ids"])
        assert len(ids) == len(positions) == 128
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], r["segment_ends"], r["segment_ends"][1:]):
            got[doc][start] = list(ids[a:b])
            assert list(positions[a:b]) == list(range(b - a))
    for i, text in enumerate(_texts()):
        assert [x for s in sorted(got[i]) for x in got[i][s]] == encode(text or "") + [50_256]


def test_best_fit_takes_the_fullest_sequence():
    assert best_sizes([6, 5, 4, 3, 2], 10) == [[6, 4], [5, 3, 2]]


def best_sizes(lengths, capacity):
    return [[lengths[i] for i in s] for s in segment_packing.best_fit_decreasing(lengths, capacity)]


def test_slack_packing_places_every_id_once(spark, docs):
    encode = bpe.encoding(RANKS).encode_ordinary
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in slack_packing.pack(spark, docs, RANKS, capacity=256).collect():
        pieces[r["doc_id"]].append(r)
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, text in enumerate(_texts()):
        ids, at = encode(text or "") + [1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(array.array("I", ids[at: at + r["length"]]).tobytes())
            at += r["length"]
        assert at == len(ids)
        total += at
    for parts in windows.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(windows) <= total / 256 * 1.05 + 1


def test_closest_fill_is_the_best_subset():
    rng = random.Random(1)
    for _ in range(50):
        items = [rng.randint(1, 40) for _ in range(9)]
        chosen = slack_packing.closest_fill(dict(Counter(items)), 60)
        rest = list(items)
        rest.remove(max(items))
        best = max(s for k in range(9) for c in itertools.combinations(rest, k) if (s := max(items) + sum(c)) <= 60)
        assert sum(k * n for k, n in chosen.items()) == best and not Counter(chosen) - Counter(items)


def test_quality_measures(spark, docs):
    got = {r["doc_id"]: r for r in quality_rules.judge(spark, docs).collect()}
    for i, text in enumerate(t or "" for t in _texts()):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
        covered = {k + s for k in range(len(words) - 7) if runs[tuple(words[k: k + 8])] > 1 for s in range(8)}
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert not (r["kept"] and r["base_failed"])


def test_a_source_of_junk_does_not_pass_as_usual(spark):
    # Made-up junk: most texts of one source hold 10 % symbols, in a language it shares and in one of its own.
    plain = " ".join(f"word{k}" for k in range(100, 130))
    rows = [(lang, source, plain + " " + "#" * (21 if source == "junk" and i % 5 else 0))
            for lang, source, n in (("en", "junk", 250), ("en", "good", 400), ("xx", "junk", 250)) for i in range(n)]
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
    kept = {r["doc_id"] for r in quality_rules.judge(spark, texts).where("kept").collect()}
    assert kept == {i for i, (_, _, text) in enumerate(rows) if "#" not in text}


@pytest.mark.parametrize("partitions", [3, 40])
def test_exact_copies(docs, partitions):
    from pyspark.sql import functions as F

    runs = docs.select(F.unhex(exact_dedup.text_digest()).alias("digest"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = defaultdict(list)
    for i, text in enumerate(_texts()):
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()].append(i)
    got = exact_dedup.merge_runs(runs, partitions, fan_in=4).collect()
    assert sorted((bytes(r["digest"]), r["keep_id"], r["group_size"]) for r in got) == \
        sorted((d, min(ids), len(ids)) for d, ids in groups.items())


def test_digests_are_dealt_evenly(spark):
    from pyspark.sql import functions as F

    runs = spark.range(20_000).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"), F.col("id").alias("keep_id"),
                                      F.lit(1).cast("long").alias("group_size"))
    merged = exact_dedup.merge_runs(runs, 64, fan_in=4)
    sizes = [r["count"] for r in merged.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 64 and max(sizes) < 1.5 * 20_000 / 64


def test_exact_copies_equal_sql(spark, sf0001):
    ok, why = rows_match(queries.exact_copies(spark, sf0001), sf0001, queries.COPIES_SQL)
    assert ok, why


def plain_groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of each text, from all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k: k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_copies_equal_all_pairs(spark, docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_copies(spark, docs).collect()}
    assert got == plain_groups(_texts())


@pytest.mark.parametrize("bucket_tokens", [1 << 22, 500])
def test_chains_of_near_copies(spark, monkeypatch, bucket_tokens):
    # Each text differs from the one before by a word, so the ends of a chain are unlike; all share a passage.
    monkeypatch.setattr(jaccard_join, "BUCKET_TOKENS", bucket_tokens)
    rng, texts = random.Random(6), []
    for chain in range(12):
        words = [f"c{chain}w{k}" for k in range(rng.randint(60, 300))]
        words[20:60] = [f"shared{k}" for k in range(40)]
        for step in range(25):
            for _ in range(1 + len(words) // 130):
                words[rng.randrange(len(words))] = f"new{chain}.{step}.{rng.random()}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_copies(spark, rows).collect()}
    assert got == plain_groups(texts)


def test_stored_index_holds_little_more_than_the_sets(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jaccard_join, "run_dir", lambda *_: str(tmp_path))
    rng = random.Random(5)
    texts = [" ".join(str(rng.random()) for _ in range(303)) for _ in range(400)]
    texts.append(texts[7] + " end")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_copies(spark, rows).collect()}
    assert got == {**{i: i for i in range(400)}, 400: 7}
    # A shingle takes five bytes.
    assert sum(f.stat().st_size for f in (tmp_path / "index").glob("*.parquet")) < 5.8 * 300 * len(texts)


def test_license_notices(spark):
    text = "Ab cd. Released under the MIT License. Released under the MIT License.\nx Licensed under CC BY-NC 4.0."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "no notice of a license here")], "doc_id long, text string")
    assert [(r["doc_id"], r["license"]) for r in license_scan.find_notices(rows).collect()] == \
        [(1, "MIT"), (1, "MIT"), (1, "CC-BY-NC-4.0")]


@pytest.mark.parametrize("text, found", [
    ("Released under the GPL License.", []), ("Released under the MIT License.", ["MIT"]),
    ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]), ("Licensed under CC BY 3.0.", []), ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"])])
def test_the_deciding_words_of_a_notice_must_match(text, found):
    finder = license_scan.NoticeFinder(license_scan.NOTICES, license_scan.MIN_COVERAGE)
    assert [name for name, *_ in finder(f"Some text. {text} More text.")] == found


def test_licence_texts_are_told_apart():
    known = license_scan.known_templates()
    finder = license_scan.NoticeFinder(known, license_scan.MIN_COVERAGE)
    texts = {name: t for name, templates in known.items() for t in templates if len(t.split()) >= license_scan.WHOLE_TEXT}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "CC0-1.0", "Unlicense"} <= texts.keys()
    for name, text in texts.items():
        found = finder(f"Some words before it. {text} And the text goes on after it.")
        assert [n for n, *_ in found] == [name] and found[0][1] > 0.95, (name, found)
    affero = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL")
    assert "GPL-3.0" not in [n for n, *_ in finder(affero)]
    assert [n for n, *_ in finder("Copyright A. All rights reserved.")] == ["All-rights-reserved"]


def test_apache_texts_with_and_without_the_appendix():
    known = license_scan.known_templates()
    finder = license_scan.NoticeFinder(known, license_scan.MIN_COVERAGE)
    text = max(known["Apache-2.0"], key=len)
    filled = text.replace("[yyyy]", "2024").replace("[name of copyright owner]", "A. Author")
    for form in (text, filled, text[:text.index("APPENDIX")]):
        found = finder(f"Before it. {form} After it.")
        assert found[0][0] == "Apache-2.0" and found[0][3] - found[0][2] > 8000
    assert [n for n, *_ in finder("// SPDX-License-Identifier: Apache-2.0\nx")] == ["Apache-2.0"]
    assert [n for n, *_ in finder("# SPDX-License-Identifier: GPL-2.0-or-later")] == ["GPL-2.0"]


def test_constant_page_parts_are_template(spark):
    page = "<div class=x>Same on all</div><div class=y><h2>T{0}</h2>One &amp; <i>t</i>wo {0}<ul><li><a href=q>link {0}</a></ul></div>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(12)] + [(50, None, None), (51, "", "<p>a < b<p>c")]
    got = {r["page_id"]: r["text"] for r in
           wrapper_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3\nOne & two 3" and got[50] == "" and got[51] == "a < b\nc"


def page_texts(pages: list[str]) -> list[str]:
    """Main texts of the pages of one host."""
    trees = [wrapper_extraction.page_tree(wrapper_extraction.read_page(p)) for p in pages]
    template = set(wrapper_extraction.template_slots(functools.reduce(wrapper_extraction.merge, trees)))
    return [wrapper_extraction.main_text(p, template) for p in pages]


def test_copies_of_a_page_keep_their_text():
    copied = "<div class=x>Same on all</div><div class=y><h2>Title</h2>Only here</div><div class=z>Rare</div>"
    assert page_texts([copied] * 12) == ["Same on all\nTitle\nOnly here\nRare"] * 12
    others = [f"<div class=x>Same on all</div><div class=y><h2>T{i}</h2>Text {i}</div>" for i in range(12)]
    assert page_texts([copied] * 12 + others)[::12] == ["Title\nOnly here\nRare", "T0\nText 0"]


def test_deep_pages_forms_and_titles():
    deep = "<div>" * 3000 + "Text {}"
    assert page_texts([deep.format(k) for k in range(3)]) == ["Text 0", "Text 1", "Text 2"]
    form = "<body><form action=x><div>Site</div><p>Long text {}<button>Go</button></form>"
    assert page_texts([form.format(k) for k in range(3)])[1] == "Long text 1"
    assert page_texts(["<p>Text of the page<form>Your name</form>"]) == ["Text of the page"]
    titled = "<header><h1>Site</h1></header><div><h1>Title {0}</h1><p>By X</div><article>Text {0}</article>"
    assert page_texts([titled.format(k) for k in range(3)])[2] == "Title 2\nText 2"


def test_fixed_headings_of_articles_stay():
    assert page_texts([f"<article><h2>Abstract</h2><p>Text {i}</article>" for i in range(12)])[3] == "Abstract\nText 3"


@pytest.mark.parametrize("around", ['body class="has-sidebar"', 'main class="no-sidebar"', 'div style="overflow:hidden"',
                                    'div aria-hidden="false"', 'div data-id="menu"', 'div class="menu"'])
def test_elements_around_an_article_do_not_hide_it(around):
    assert page_texts([f"<{around}><div class='big ad'>Buy</div><article><p>Text</article>"]) == ["Text"]
    assert page_texts([f"<{around}><article><p>Text</article>"]) == ["Text"]


def test_teasers_in_a_sidebar_are_not_the_article():
    aside = "<aside><article>Teaser</article></aside>"
    assert page_texts([f"{aside}<article>Text</article>", f"{aside}<div>Some longer text</div>"]) == ["Text", "Some longer text"]
    assert page_texts(["<div hidden>No</div><div aria-hidden=true>No</div><div id=menu>No</div><p>Yes"]) == ["Yes"]


def test_link_lists_of_articles_stay():
    links = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
    assert page_texts([f"{links}<article>Text{links}</article>", f"{links}<p>Text"]) == ["Text\nOne\nTwo", "Text"]


def test_two_pages_make_a_template():
    page = "<div class=x>Same on all</div><div class=y>Text {}</div>"
    assert page_texts([page.format(1), page.format(2), page.format(2)]) == ["Text 1", "Text 2", "Text 2"]
    versions = [f"<div class=x>{'A long text. ' * 20}</div><div class=y>{n} views</div>" for n in (7, 8)]
    assert all("A long text." in text for text in page_texts(versions))


def test_classifier_is_right_on_held_out_documents(spark, sf001):
    scores = queries.quality_scores(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = [r["predicted"] == r["quality"] for r in scores.collect()]
    assert np.mean(right) > 0.9


def test_without_labels_scores_are_even(spark, docs):
    assert {r["score"] for r in attention_quality.score(docs, None).collect()} == {0.5}
