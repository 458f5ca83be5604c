"""Token counts under a sentencepiece BPE model, mostly without running the merges.

The model marks spaces with ``▁``. No piece of such a vocabulary holds a space mark
behind another character, or a line feed beside one, so merges never reach over the
start of a space run or a line feed, and a text's count is the sum over its pre-tokens.
Before any text is read, every piece of the vocabulary is encoded on its own; those that
come back as themselves count as one token wherever they stand as a whole pre-token.
Only the other pre-tokens go through the merges.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
CACHED_WORDS = 300_000

_PRE_TOKEN = re.compile(" *[^ ]+| +")


class _Counts(dict):
    """Tokens of a pre-token; starts with the proven single tokens, learns a bounded number more."""

    def __init__(self, single: set[str], count):
        super().__init__(dict.fromkeys(single, 1))
        self._count, self._room = count, len(single) + CACHED_WORDS

    def __missing__(self, word: str) -> int:
        n = self._count(word)
        if len(self) < self._room:
            self[word] = n
        return n


class TokenCounter:
    """Counts the tokens of texts as the model's library would."""

    def __init__(self, model_path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        model = self._model
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        # The prefix mark that the library puts before a text merges with nothing but what follows it.
        self.splits = not any(re.search(f"[^{MARK}]{MARK}", p) or ("\n" in p and len(p) > 1) for p in pieces) \
            and model.encode("a b\n c", out_type=str)[0] == MARK + "a"
        spaced = [p for p in pieces if p[0] == MARK and p.strip(MARK) and MARK not in p[1:]]
        bare = [p for p in pieces if MARK not in p and p != "\n"]
        alone = model.encode([p[1:] for p in spaced], out_type=str)
        self._spaced = _Counts({p[1:] for p, got in zip(spaced, alone) if got == [p]},
                               lambda word: len(model.encode(word)) if word else len(model.encode(" ")) - 1)
        # A line feed before a piece keeps the prefix mark away from it.
        self._line_feed = len(model.encode("\n"))
        after = model.encode(["\n" + p for p in bare], out_type=str)
        self._bare = _Counts({p for p, got in zip(bare, after) if len(got) == self._line_feed + 1 and got[-1] == p},
                             lambda word: len(model.encode("\n" + word)) - self._line_feed if word else 0)

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        if not self.splits or MARK in text or "\0" in text:
            return len(self._model.encode(text))
        total = 0
        for k, line in enumerate(text.split("\n")):
            if k:
                total += self._line_feed - 1  # the count of a line feed alone holds the prefix mark
            else:
                line = " " + line
            if "  " in line or line[-1:] == " ":
                total += sum(self._run(token) for token in _PRE_TOKEN.findall(line))
            else:
                first, *rest = line.split(" ")
                total += self._bare[first] + sum(map(self._spaced.__getitem__, rest))
        return total

    def _run(self, token: str) -> int:
        """Tokens of a pre-token that may begin with several spaces."""
        if token[0] != " ":
            return self._bare[token]
        if token[1:2] not in ("", " "):
            return self._spaced[token[1:]]
        return len(self._model.encode(token[1:])) if token != " " else len(self._model.encode("\n ")) - self._line_feed


@lru_cache(maxsize=2)
def counter(model_path: str) -> TokenCounter:
    return TokenCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    A null text counts as empty; an empty text has no tokens. Begin, end and other added
    tokens are not counted, and nothing is cut off. Rows with the same doc_id each give
    a row; other columns are ignored. ``model_path`` must exist on every executor.
    """
    def counted(batches):
        count = counter(model_path)
        for batch in batches:
            sizes = pa.array([count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(batch.column("text")).cast(pa.int64()), sizes,
                 pc.greater(sizes, limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
