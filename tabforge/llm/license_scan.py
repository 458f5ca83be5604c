"""Licence notices and whole licence texts, found by patience alignment with templates.

Text and template are anchored on words that both hold exactly once. The longest
increasing run of anchors keeps the order of both sides, and the gaps between anchors are
aligned the same way. Coverage is the share of the template's words that found a partner.
The words that tell licences apart must all be among them, with no strange word in between.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices by licence identifier, in the wording that works commonly carry; words in brackets tell the licence.
NOTICES = {
    "All-rights-reserved": ["[All] [rights] [reserved]."],
    "AGPL-3.0": ["This work is licensed under the GNU [Affero] General Public License, version [3]."],
    "Apache-2.0": ["Licensed under the [Apache] License, Version [2.0]."],
    "BSD-2-Clause": ["Released under the [2-Clause] [BSD] License."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met",
                     "Released under the [3-Clause] [BSD] License."],
    "GPL-2.0": ["This work is licensed under the [GNU] [General] Public License, version [2]."],
    "GPL-3.0": ["This work is licensed under the [GNU] [General] Public License, version [3]."],
    "ISC": ["Released under the [ISC] License."],
    "LGPL-2.1": ["This work is licensed under the GNU [Lesser] General Public License, version [2.1]."],
    "LGPL-3.0": ["This work is licensed under the GNU [Lesser] General Public License, version [3]."],
    "MIT": ["Released under the [MIT] License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]."],
} | {
    f"CC-{code}-4.0": [f"This work is licensed under a Creative Commons [{name}] [4.0] International License.",
                       f"Licensed under [CC] [{code}] [4.0]."]
    for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                       ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}
MIN_COVERAGE = 0.8
WHOLE_TEXT = 60  # words from which on a template is a licence's text, sought by its phrases
PHRASE = 4

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _norm(word: str) -> str:
    return word.lower().strip(".,;:()[]\"'")


def known_templates() -> dict[str, list[str]]:
    """The notices above, identifier lines and the licence texts of the folder ``licenses``, by licence identifier."""
    texts = {path.stem: [path.read_text("utf-8")] for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    known = {name: NOTICES.get(name, []) + texts.get(name, []) for name in NOTICES | texts}
    for name in known.keys() - {"All-rights-reserved"}:
        forms = [name, f"{name}-only", f"{name}-or-later"] if "GPL" in name else [name]
        known[name] = known[name] + [f"[SPDX-License-Identifier:] [{form}]" for form in forms]
    return known


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched (text, template) positions in rising order of both."""
    found: list[tuple[int, int]] = []
    open_ranges = [(0, len(text), 0, len(template))]
    while open_ranges:
        a, b, c, d = open_ranges.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1 and here.get(w) == 1}
        anchors = _increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        for i, j in anchors:
            found.append((i, j))
            open_ranges.append((a, i, c, j))
            a, c = i + 1, j + 1
        if anchors:
            open_ranges.append((a, b, c, d))
    return sorted(found)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` whose second members increase."""
    tails, last, back = [], [], [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        tails[at:at + 1], last[at:at + 1] = [j], [k]
        back[k] = last[at - 1] if at else -1
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]


def _phrases(words: list[str]) -> zip:
    return zip(*(words[k:] for k in range(PHRASE)))


class NoticeFinder:
    """Finds notices and licence texts; each place where template words gather is aligned by itself."""

    def __init__(self, notices: dict[str, list[str]], min_coverage: float):
        self._least = min_coverage
        self._templates = [(name, [_norm(w) for w in _WORD.findall(t)]) for name, texts in notices.items() for t in texts]
        self._telling = [{i for i, w in enumerate(_WORD.findall(t)) if w.startswith("[")} for texts in notices.values() for t in texts]
        self._phrases: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(self._templates):
            if len(words) >= WHOLE_TEXT:
                for j, phrase in enumerate(_phrases(words)):
                    self._phrases.setdefault(phrase, []).append((k, j))
                # Brackets in a licence's text stand for what its users fill in.
                self._telling[k] = set()
                if words[0] == "gnu":  # these share most of their text, so the title up to the version tells them apart
                    self._telling[k] = set(range(next(j for j, w in enumerate(words) if w[0].isdigit()) + 1))
        uses = Counter(w for _, words in self._templates for w in set(words))
        # The word of each notice that few notices share; of words as rare the longest.
        self._keys: dict[str, list[int]] = {}
        for k, (_, words) in enumerate(self._templates):
            if len(words) >= WHOLE_TEXT:
                continue
            may_miss = int((1 - min_coverage) * len(words) + 1e-9)
            for word in sorted(set(words), key=lambda w: (-len(w), uses[w], w))[: may_miss + 1]:
                self._keys.setdefault(word, []).append(k)
        sought = [*self._keys, *(("license", "licence", "copyright", "warrant") if self._phrases else ())]
        self._sought = [w for w in set(sought) if not any(part != w and part in w for part in sought)]

    def __call__(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first character, end) of every notice; of overlapping ones the one that explains most words."""
        lower = text.lower()
        if not any(word in lower for word in self._sought):
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [_norm(text[a:b]) for a, b in spans]
        near: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            for k in self._keys.get(word, ()):
                near.setdefault(k, []).append(i)
        found = self._whole_texts(words) if self._phrases else []
        for k, places in near.items():
            name, template = self._templates[k]
            done = 0
            for place in places:
                if place < done:
                    continue
                # Where the notice would lie around this word, with room for a few strange words.
                at = template.index(words[place])
                start, end = max(done, place - at - 4), place - at + len(template) + 4
                pairs = align(words[start:end], template)
                coverage = len({j for _, j in pairs}) / len(template)
                if coverage >= self._least and self._told(k, pairs):
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    found.append((-len(pairs), -coverage, first, last + 1, name))
                    done = last + 1
        taken: list[tuple[int, int]] = []
        kept = []
        for _, coverage, first, end, name in sorted(found):
            if all(end <= a or first >= b for a, b in taken):
                taken.append((first, end))
                kept.append((name, -coverage, spans[first][0], spans[end - 1][1]))
        return sorted(kept, key=lambda n: n[2])

    def _whole_texts(self, words: list[str]) -> list[tuple[int, float, int, int, str]]:
        found, tried, done = [], set(), Counter()
        for i, phrase in enumerate(_phrases(words)):
            for k, j in self._phrases.get(phrase, ()):
                name, template = self._templates[k]
                slack = len(template) // 5 + 4
                # Phrases about as far into the text as into the template belong to one place.
                if i < done[k] or (k, (i - j) // slack) in tried:
                    continue
                tried.add((k, (i - j) // slack))
                start, end = max(done[k], i - j - slack), min(len(words), i - j + len(template) + slack)
                if end - start < self._least * len(template):
                    continue
                pairs = align(words[start:end], template)
                # Words that match by chance before and after the text are no part of it.
                runs = [n for n in range(len(pairs) - 2) if all(pairs[n + 2][side] - pairs[n][side] == 2 for side in (0, 1))]
                pairs = pairs[runs[0]:runs[-1] + 3] if runs else []
                coverage = len(pairs) / len(template)
                if coverage >= self._least and self._told(k, pairs):
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    found.append((-len(pairs), -coverage, first, last + 1, name))
                    done[k] = last + 1
        return found

    def _told(self, k: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether the words that tell the licence are all aligned, with only aligned words between them."""
        places = [n for n, (_, j) in enumerate(pairs) if j in self._telling[k]]
        return len(places) == len(self._telling[k]) and \
            (not places or pairs[places[-1]][0] - pairs[places[0]][0] == places[-1] - places[0])


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Notices and licence texts in every whole text of ``docs`` (doc_id, text); by default all known ones.

    Returns one row per notice: doc_id, license, coverage (share of the notice's words
    found in order), first_char and end_char. Letter case and punctuation at word ends do
    not count, nor do brackets around the words of a notice that must not differ. Null and empty texts have none; a repeated notice gives a row each time;
    rows with the same doc_id are scanned separately; other columns are ignored.
    """
    notices = known_templates() if notices is None else notices

    def scanned(batches):
        finder = NoticeFinder(notices, min_coverage)
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for notice in finder(text.as_py() or "")]
            if rows:
                types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)],
                                                 names=["doc_id", "license", "coverage", "first_char", "end_char"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(scanned, "doc_id long, license string, coverage double, first_char long, end_char long")
