"""Document quality by attention over passages, learnt from document labels alone.

A document is a bag of passages. Each passage is encoded from its characters and
repetition; gated attention weighs the passages, and the weighted sum gives the score.
Labels exist only for whole documents, so the weights also show which passages decided.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.texts import Words, blocks, per_text, repeated, text_bytes

PASSAGE_WORDS = 64
SAMPLE_DOCUMENTS = 6000
SAMPLE_MAX_CHARS = 200_000
HIDDEN = 24
EPOCHS = 12

# Character classes: each ASCII punctuation mark and white space by itself, the rest in four groups.
_CLASS = np.zeros(256, np.int64)
_MARKS = [b for b in range(128) if not chr(b).isalnum() and (b > 32 or b in (9, 10, 32))]
_CLASS[_MARKS] = np.arange(len(_MARKS)) + 4
_CLASS[48:58], _CLASS[65:91], _CLASS[128:] = 1, 2, 3
CLASSES = len(_MARKS) + 4
FEATURES = CLASSES + 4


def passage_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and how many passages each text has (one at least)."""
    data, at = text_bytes(batch.column("text"))
    words = Words(data, at)
    counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(counts)])
    text, place = words.text_of(), np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], words.counts)
    of_word = first[text] + place // PASSAGE_WORDS

    # A passage reaches to the first word of the next one.
    step = np.zeros(len(data) + 1, np.int64)
    step[words.starts[(place % PASSAGE_WORDS == 0) & (place > 0)] + 1] = 1
    begun = np.cumsum(step)
    own_bytes = np.diff(at)
    of_byte = np.repeat(first[:-1] - begun[at[:-1]], own_bytes) + begun[1:]

    n = int(first[-1])
    chars = np.bincount(of_byte * CLASSES + _CLASS[data], minlength=n * CLASSES).reshape(n, CLASSES).astype(np.float32)
    size = np.bincount(of_word, minlength=n).astype(np.float32)
    own = words.hashes()
    again = np.bincount(of_word, repeated(own ^ (of_word.astype(np.uint64) << np.uint64(20))), minlength=n)
    runs, at_word = words.sequences(3)
    copied = np.bincount(of_word[at_word], repeated(runs ^ (text[at_word].astype(np.uint64) << np.uint64(20))), minlength=n)
    total = np.maximum(chars.sum(axis=1), 1)
    words_at_least = np.maximum(size, 1)
    extra = np.stack([np.log1p(size), total / words_at_least / 10, again / words_at_least, copied / words_at_least], axis=1)
    return np.hstack([np.sqrt(chars / total[:, None]), extra]).astype(np.float32), counts


class AttentionModel:
    """Passage encoder, gated attention and output layer, with their gradients."""

    def __init__(self, features: int = FEATURES, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"W": (features, hidden), "b": (hidden,), "V": (hidden, hidden), "U": (hidden, hidden),
                  "a": (hidden,), "o": (hidden,), "c": (1,)}
        self.p = {k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in "bc" else np.zeros(s)).astype(np.float32)
                  for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(features, np.float32), np.ones(features, np.float32)

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict:
        p, at = self.p, np.concatenate([[0], np.cumsum(counts)[:-1]])
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (t * g) @ p["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, at), counts))
        w = e / np.repeat(np.add.reduceat(e, at), counts)
        z = np.add.reduceat(w[:, None] * h, at)
        score = 1 / (1 + np.exp(-np.clip(z @ p["o"] + p["c"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "w": w, "z": z, "score": score, "at": at}

    def gradients(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray) -> dict:
        """Gradients of the mean log loss."""
        p, f = self.p, self.forward(x, counts)
        d = ((f["score"] - y) / len(y)).astype(np.float32)
        dz = np.repeat(d[:, None] * p["o"], counts, axis=0)
        pull = (dz * f["h"]).sum(axis=1)
        de = f["w"] * (pull - np.repeat(np.add.reduceat(f["w"] * pull, f["at"]), counts))
        dt = de[:, None] * p["a"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["a"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (dz * f["w"][:, None] + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": f["x"].T @ dh, "b": dh.sum(axis=0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
                "a": (de[:, None] * f["t"] * f["g"]).sum(axis=0), "o": f["z"].T @ d, "c": d.sum(keepdims=True)}

    def fit(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> "AttentionModel":
        """Fit by Adam on batches of documents."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.02
        at, rng = np.concatenate([[0], np.cumsum(counts)]), np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.p.items()}, 0
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
                rows = np.concatenate([np.arange(at[i], at[i + 1]) for i in chosen])
                step += 1
                for k, grad in self.gradients(x[rows], counts[chosen], y[chosen]).items():
                    grad = grad + 1e-4 * self.p[k]
                    first[k] = 0.9 * first[k] + 0.1 * grad
                    second[k] = 0.99 * second[k] + 0.01 * grad ** 2
                    self.p[k] -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def held_out() -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel | None:
    """Fit on at most ``sample`` labelled documents (doc_id, text; doc_id, quality), chosen by a hash.

    Held-out documents, null labels and texts over 200,000 characters are not learnt from.
    Returns None when no label can be used.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id") \
        .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= SAMPLE_MAX_CHARS)

    def encoded(batches):
        for batch in blocks(batches):
            x, counts = passage_features(batch)
            at = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), pa.array([x[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                names=["quality", "passages"])

    rows = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(encoded, "quality int, passages binary").toArrow()
    if not len(rows):
        return None
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows.column("passages").to_pylist()]
    y = rows.column("quality").to_numpy().astype(np.float32)
    return AttentionModel().fit(np.concatenate(bags), np.array([len(b) for b in bags]), y)


def score(docs: DataFrame, model: AttentionModel | None, threshold: float = 0.7) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): doc_id, held_out, score, predicted.

    A null or empty text is one empty passage and gets a score too. Without a model every
    score is 0.5. Rows with the same doc_id are scored separately; other columns are ignored.
    """
    def scored(batches):
        for batch in blocks(batches):
            found = model.forward(*passage_features(batch))["score"] if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.astype(np.float64))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(scored, "doc_id long, score double") \
        .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
