"""Quality rules whose thresholds follow the corpus.

Each document gets a few word and line measures. Their distribution is kept in quantile
sketches per language and source, which merge into sketches per language and for the
whole corpus. A document fails when a measure lies far above what is usual for its own
group; groups too small to tell use the next wider one. A source can be stricter than the
documents around it but not laxer, or one that writes mostly junk would pass as usual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.texts import CODE_POINT, SPACE, Words, blocks, per_text, repeated, text_bytes
from tabforge.operators.relational import join_small
from tabforge.session import run_dir

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Share of the text that each measure may lie above the usual before it can fail a document.
LEAST_MARGIN = {"symbol_share": 0.02, "dup_line_share": 0.40}
SPREADS = 6.0
MIN_GROUP = 200

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _measure(batch: pa.RecordBatch) -> list[np.ndarray]:
    data, at = text_bytes(batch.column("text"))
    words = Words(data, at)
    word_chars = per_text(CODE_POINT[data] & ~SPACE[data], at)

    feeds = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([at[:-1], feeds + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = ends - ((data[ends - 1] == 10) if len(ends) else 0)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(at, starts, "right") - 1
    lines = np.bincount(text, minlength=len(batch))
    keys = np.unique(np.stack([text.astype(np.uint64), words.hashes(starts, ends)]), axis=1)
    dup_lines = lines - np.bincount(keys[0].astype(np.int64), minlength=len(batch))

    windows, first = words.sequences(REPEAT_WINDOW)
    owner = words.text_of()[first].astype(np.uint64)
    twice = first[repeated(windows ^ (owner * np.uint64(0xD6E8FEB86659FD93)))]
    cover = np.zeros(len(words.starts) + REPEAT_WINDOW + 1, np.int32)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WINDOW, -1)
    repeat_words = per_text(np.cumsum(cover)[: len(words.starts)] > 0, words.bounds)
    return [words.counts, word_chars, per_text(_SYMBOL[data], at), dup_lines, repeat_words, lines]


def measure(docs: DataFrame) -> DataFrame:
    """Word and line measures of every row of ``docs`` (doc_id, text, lang, source)."""
    def measured(batches):
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(m, pa.int64()) for m in _measure(batch))],
                names=["doc_id", "lang", "source", *_MEASURES])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))) \
        .mapInArrow(measured, "doc_id long, lang string, source string, " + ", ".join(f"{m} long" for m in _MEASURES))


def _shares() -> dict:
    """The rates that adaptive thresholds apply to; null where a text has no words."""
    return {"symbol_share": F.try_divide(F.col("n_symbols"), F.col("word_chars")),
            "dup_line_share": F.try_divide(F.col("n_dup_lines"), F.col("n_lines"))}


def thresholds(measures: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents and highest usual shares per (lang, source), per lang and overall, each from merged sketches."""
    shares = _shares()
    fine = measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(rate.cast("double")).alias(name) for name, rate in shares.items()))

    def limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
        if keys != ["lang", "source"]:
            sketches = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(s).alias(s) for s in shares))
        chosen = [*keys, F.col("n").alias(f"n_{len(keys)}")]
        for s in shares:
            low, mid = (F.kll_sketch_get_quantile_double(s, F.lit(q)) for q in (0.1, 0.5))
            # The lower half of a group is clean even where almost half of its documents are not.
            limit = F.when(F.kll_sketch_get_n_double(s) >= MIN_GROUP, mid + F.greatest(SPREADS * (mid - low), F.lit(LEAST_MARGIN[s])))
            chosen.append(limit.alias(f"{s}_{len(keys)}"))
        return sketches.select(*chosen)

    return limits(fine, ["lang", "source"]), limits(fine, ["lang"]), limits(fine, [])


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines,
    n_repeat_words (words in 8-word windows found twice or more), base_failed (under 20
    words, or over 30 % repeated words) and kept. A null or empty text has no words and
    fails; a null language or source is a group of its own. Rows with the same doc_id are
    judged separately.
    """
    staged = run_dir(spark, "text-measures")
    measure(docs).write.parquet(staged)
    measures = spark.read.parquet(staged)
    by_source, by_lang, overall = thresholds(measures)
    # Documents stay where they are while there are few groups: one source may have written a third of them.
    judged = join_small(join_small(measures, by_source, ["lang", "source"]), by_lang, ["lang"]) \
        .join(F.broadcast(overall), how="left")
    failed = F.lit(False)
    for name, rate in _shares().items():
        own, lang, corpus = (F.col(f"{name}_{keys}") for keys in (2, 1, 0))
        # A source with over half of a language's documents sets what is usual there too.
        bound = F.when(2 * F.col("n_2") > F.col("n_1"), corpus).otherwise(lang)
        limit = F.coalesce(F.when(own.isNotNull(), F.least(own, bound)), lang, corpus, F.lit(LEAST_MARGIN[name]))
        failed = failed | F.coalesce(rate > limit, F.lit(False))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.select("doc_id", *_MEASURES[:-1], base_failed.alias("base_failed"), (~(base_failed | failed)).alias("kept"))
