"""Runs of words that repeat with a fixed period, found with a dictionary of basic factors.

A basic factor is a stretch of 2^k words. The dictionary names the factors of each length:
equal factors of one text get the same name, and the names of one length come from pairs of
names of half that length. Where a factor recurs so soon that both places lie within twice
its length, the steps from place to place form an arithmetic progression, and its step is
the period of a run. The progression ends where the run does, so it also gives its extent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.texts import SPACE, Words, blocks, text_bytes

# A run has at least so many words, and its period fits into it so many times.
MIN_WORDS = 6
MIN_REPEATS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_names(words: Words) -> np.ndarray:
    """A number for each word, equal exactly where the words are."""
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    letters = words.data[~SPACE[words.data]]
    column = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def find_periods(names: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of texts given as word numbers, text k from ``bounds[k]`` to ``bounds[k + 1]``.

    Returns rows (first word, length, period), sorted by first word, then period.
    """
    counts, total = np.diff(bounds), len(names)
    left = np.repeat(bounds[1:], counts) - np.arange(total)
    places, keys = np.arange(total), np.repeat(np.arange(len(counts)), counts) * (int(names.max(initial=0)) + 1) + names
    size, found = 1, [np.zeros((0, 3), np.int64)]
    while len(places):
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        same = keys[1:] == keys[:-1]
        found.append(_progressions(places[:-1][same], np.diff(places)[same], size))

        # A factor that occurs once can't be part of one that recurs.
        again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        name = np.full(total, -1)
        name[places] = np.where(again, np.cumsum(np.concatenate([[True], ~same])), -1)
        places = places[again]
        places = np.sort(places[left[places] >= 2 * size])
        places = places[name[places + size] >= 0]
        keys, size = name[places] * (total + 1) + name[places + size], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(places: np.ndarray, steps: np.ndarray, size: int) -> np.ndarray:
    """Runs proposed by the recurrences of factors of ``size`` words: each place and the step to the next one.

    Every run shows at all lengths from its period up. It is taken at the first of them.
    """
    near = (steps <= size) & (2 * steps > size)
    order = np.argsort(places[near])
    places, steps = places[near][order], steps[near][order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(places) > 1) | (np.diff(steps) != 0)])) if len(places) else places
    last = np.concatenate([first[1:], [len(places)]])[: len(first)] - 1
    period = steps[first]
    length = places[last] - places[first] + period + size
    runs = np.stack([places[first], length, period], axis=1)
    return runs[length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]


def _collapse(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text with single spaces and only the first period of each run."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = words.text_of()[kept]
    before = np.flatnonzero(text[1:] == text[:-1]) if len(text) else kept

    flow = np.zeros(len(words.data) + 1, np.int8)
    flow[words.starts[kept]] += 1
    np.add.at(flow, words.ends[kept], -1)
    taken = np.cumsum(flow[:-1], dtype=np.int8) > 0
    data = words.data.copy()
    gaps = words.ends[kept[before]]  # the white space after each kept word that another one follows
    taken[gaps], data[gaps] = True, 32
    ends = np.concatenate([[0], np.cumsum(taken)])[words.at]
    return pa.Array.from_buffers(pa.large_string(), len(words.counts), [None, pa.py_buffer(ends), pa.py_buffer(data[taken])])


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every whole text of ``docs`` (doc_id, text): doc_id, n_words, runs, collapsed.

    A run is a stretch of words in which words one period apart are the same. It is as long
    as it can be, at least 6 words and 4 times its smallest period. ``runs`` holds (start,
    length, period) in words from 0, by start, then period. ``collapsed`` is the text without
    the repeats: of each run only the first period stays, and words are joined by one space.
    A null or empty text has no runs and collapses to an empty one. Rows that repeat a doc_id
    each give a row; other columns are ignored.
    """
    def found(batches):
        for batch in blocks(batches):
            words = Words(*text_bytes(batch.column("text")))
            runs = find_periods(word_names(words), words.bounds)
            at = np.searchsorted(runs[:, 0], words.bounds)
            collapsed = _collapse(words, runs)
            owner = np.repeat(np.arange(len(batch)), np.diff(at))
            columns = (runs[:, 0] - words.bounds[owner], runs[:, 1], runs[:, 2])
            spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans),
                 collapsed.cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        found, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarise(runs: DataFrame) -> DataFrame:
    """Per row of ``find_runs``: number of runs, the longest one, and checksums to compare corpora by.

    Returns doc_id, n_runs, start, length, period and exponent_milli (length / period in
    thousandths) of the longest run (of equally long ones the first, then that with the
    smallest period), runs_sha256 of all runs as ``start,length,period`` lines and
    collapsed_sha256. Without runs the four columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("earlier"), (-r["period"]).alias("finer"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", (-F.col("longest.earlier")).alias("start"), F.col("longest.length").alias("length"),
                (-F.col("longest.finer")).alias("period"), F.expr("1000 * longest.length div -longest.finer").alias("exponent_milli"),
                "runs_sha256", "collapsed_sha256")
