"""Token counts of whole texts without materialising their ids.

A piece of the vocabulary never runs across the start of a word (a space
behind something else), so a text's token count is the sum of the counts of
its pre-tokens.  Each distinct pre-token is encoded once and its piece count
joined to the pre-token frequencies of every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame

from vigilo.llm.words import slices

#: Bytes of text whose pre-token frequencies are held at once.
SLICE_BYTES = 4 << 20
#: Distinct pre-tokens whose counts a task remembers; beyond it, it starts afresh.
REMEMBERED = 300_000

_IRREGULAR = re.compile("^ |  | $")
_RUNS = re.compile(" +[^ ]*|[^ ]+")


@lru_cache(maxsize=2)
def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def pretokens(text: str) -> list[str]:
    """The text cut before every word start, each part without the space that the model itself puts in front."""
    if not text:
        return []
    text = text.replace("▁", " ")  # the model's own sign for a space
    if not _IRREGULAR.search(text):
        return text.split(" ")
    return [part[1:] for part in _RUNS.findall(" " + text)]


class PieceCounts(dict):
    """Pieces per distinct pre-token."""

    def __init__(self, model_path: str):
        super().__init__({"": 1})  # a space that nothing follows
        self.model = _model(model_path)

    def learn(self, parts: set[str]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
            self[""] = 1
        new = [p for p in parts if p not in self]
        for at in range(0, len(new), 20_000):
            some = new[at:at + 20_000]
            self.update(zip(some, map(len, self.model.encode(some, num_threads=1))))


def count_tokens(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, as the SentencePiece model at ``model_path`` splits it.

    A null or empty text has 0 bytes and tokens; equal rows and keys are counted each for itself.  The model's file
    must be readable on every executor.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounts(model_path)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                frequencies = [Counter(pretokens(t)) for t in texts]
                pieces.learn(set().union(*frequencies))
                tokens = [sum(map(mul, map(pieces.__getitem__, f), f.values())) for f in frequencies]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64())],
                    names=[key, "n_bytes", "n_tokens"])

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
