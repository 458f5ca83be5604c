"""Language identification with one Bloom filter for all languages.

Every language has a Bloom filter of its usual letter triples. The filters share their hash
functions and lie side by side, one bit for each language in every slot, so that one lookup
returns all languages that have a triple. A text is counted against all languages at once;
what a filter accepts by chance alone is taken off before the counts are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.texts import blocks, mix, per_text

# At most about so many documents of each language are learnt from, chosen by a hash.
SAMPLE_DOCUMENTS = 4000
# A triple belongs to a language when at least this share of its documents have it.
USUAL_SHARE = 0.02
PROBES = 3
SLOTS_PER_TRIPLE = 12
UNKNOWN = "und"

_SALTS = np.arange(1, PROBES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def letter_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every three neighbouring letters or word edges of each text, and where each text's triples begin.

    Letters are in lower case with their marks; all between two words is one edge. A triple
    is held exactly, as three code points of 21 bits.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), r"[^\p{L}\p{M}]+", " ")
    plain = pc.utf8_trim(plain, " ")
    at = np.concatenate([[0], np.cumsum(pc.utf8_length(plain).to_numpy() + 2)]).astype(np.int64)
    letters = np.frombuffer("".join(f" {text} " for text in plain.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    triples = letters[:-2] << np.uint64(42) | letters[1:-1] << np.uint64(21) | letters[2:]
    inside = np.ones(len(letters), bool)
    inside[np.concatenate([at[1:] - 1, at[1:] - 2])] = False  # these would reach into the next text
    begin = np.concatenate([[0], np.cumsum(inside)])[at]
    return triples[inside[:-2]], begin


class LanguageFilters:
    """Bloom filters of the triples of several languages, bit by bit side by side."""

    def __init__(self, triples: dict[str, np.ndarray]):
        self.languages = sorted(triples)
        largest = max(map(len, triples.values()))
        self._bits = max(6, (SLOTS_PER_TRIPLE * largest).bit_length())
        self._slots = np.zeros((-(-len(triples) // 64), 1 << self._bits), np.uint64)
        by_chance = []
        for k, language in enumerate(self.languages):
            row, bit = self._slots[k // 64], np.uint64(1 << k % 64)
            for slots in self._probes(triples[language]):
                row[slots] |= bit
            by_chance.append(np.mean((row & bit) > 0) ** PROBES)
        self.by_chance = np.array(by_chance)

    def _probes(self, triples: np.ndarray):
        for salt in _SALTS:
            yield (mix(triples + salt) >> np.uint64(64 - self._bits)).astype(np.int64)

    def lookup(self, triples: np.ndarray) -> np.ndarray:
        """For each triple, the languages that have it, as bits of one or more 64-bit rows."""
        found = np.full((len(self._slots), len(triples)), ~np.uint64(0))
        for slots in self._probes(triples):
            found &= self._slots[:, slots]
        return found

    def shares(self, triples: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's triples that the language has."""
        found, total = self.lookup(triples), np.maximum(np.diff(begin), 1)
        hits = np.stack([per_text(found[k // 64] >> np.uint64(k % 64) & np.uint64(1), begin) for k in range(len(self.languages))], axis=1)
        return np.clip((hits / total[:, None] - self.by_chance) / (1 - self.by_chance), 0, 1)


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageFilters | None:
    """Learn the usual triples of every language from ``docs`` (doc_id, text, lang).

    About ``sample`` documents of each language are read, chosen by a hash of their ids.
    Rows without a text or a language are left out. Returns None when none are left.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = known.groupBy("lang").count()
    chosen = known.join(F.broadcast(sizes), "lang").where(F.expr(f"pmod(xxhash64(doc_id), count) < {int(sample)}"))

    def counted(batches):
        for batch in blocks(batches):
            triples, begin = letter_triples(batch.column("text"))
            own: dict[str, list[np.ndarray]] = {}
            for language, a, b in zip(batch.column("lang").to_pylist(), begin, begin[1:]):
                own.setdefault(language, []).append(np.unique(triples[a:b]))
            for language, sets in own.items():
                values, counts = np.unique(np.concatenate(sets), return_counts=True)
                names = pa.array([language] * len(values), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(values.view(np.int64)), pa.array(counts)], names=["lang", "triple", "n"])

    read = chosen.groupBy("lang").agg(F.count("*").alias("documents"))
    usual = chosen.select("lang", "text").mapInArrow(counted, "lang string, triple long, n long") \
        .groupBy("lang", "triple").agg(F.sum("n").alias("n")).join(F.broadcast(read), "lang") \
        .where(F.col("n") >= USUAL_SHARE * F.col("documents")).select("lang", "triple").toArrow()
    languages, triples = usual.column("lang").to_pylist(), usual.column("triple").to_numpy().astype(np.int64).view(np.uint64)
    groups: dict[str, list[int]] = {}
    for row, language in enumerate(languages):
        groups.setdefault(language, []).append(row)
    return LanguageFilters({language: triples[rows] for language, rows in groups.items()}) if groups else None


def identify(spark: SparkSession, docs: DataFrame, filters: LanguageFilters | None) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    ``score`` is the share of the text's letter triples that are usual in the language. A
    null text, or one without a letter, is 'und' with score 0, and so is every text when no
    language is known. Of equally good languages the first by name is taken. Rows that
    repeat a doc_id each give a row; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(filters)

    def identified(batches):
        known = shared.value
        for batch in blocks(batches):
            texts = batch.column("text")
            names, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if known:
                shares = known.shares(*letter_triples(texts))
                has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best = np.argmax(shares, axis=1)
                names = np.where(has_letter, np.array(known.languages, object)[best], UNKNOWN)
                score = np.where(has_letter, shares[np.arange(len(batch)), best], 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(identified, "doc_id long, lang_pred string, score double")
