"""Packing tokenised documents into sequences of a fixed length with little padding.

Full blocks of a long document are sequences of their own.  What is left of
the documents is packed by Karmarkar-Karp multiway differencing: every piece
starts as a partition with one filled window, and the two most uneven
partitions merge, the fuller windows of one with the emptier ones of the
other, until one partition is left.  Its windows are nearly equal; where one
exceeds the capacity, the pieces are packed again into more windows.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vigilo.llm.words import slices

#: Documents whose remainders are packed together.
GROUP = 384
#: Bytes of text tokenised at once.
SLICE_BYTES = 2 << 20


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _plain(path: str) -> tuple[tiktoken.Encoding, list[str]]:
    """A faster encoder for text without special strings, from the byte-level vocabulary of the same file, and those strings."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file; the others follow from 256 on
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    special = [x["content"] for x in found["added_tokens"]]
    ranks = {bytes(byte[c] for c in piece): k for piece, k in found["model"]["vocab"].items() if piece not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), special


def token_ids(text: str, path: str) -> bytes:
    """The ids of a text under the tokenizer file at ``path``, as little-endian 32-bit integers."""
    plain, special = _plain(path)
    if any(s in text for s in special):
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    return plain.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece after multiway differencing into ``windows`` windows."""
    if windows == 1 or len(sizes) == 0:
        return np.zeros(len(sizes), np.int64)
    heap, merges = [], []
    for i, size in enumerate(sizes.tolist()):
        loads = np.zeros(windows, np.int64)
        loads[-1] = size
        heap.append((-size, i, loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        joined = left + right[::-1]
        order = np.argsort(joined, kind="stable")
        joined = joined[order]
        joined -= joined[0]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(joined[-1]), len(sizes) + len(merges) - 1, joined))
    labels = {heap[0][1]: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        slots = np.empty(windows, np.int64)
        slots[order] = labels.pop(len(sizes) + k)
        labels[a], labels[b] = slots, slots[::-1]
    return np.array([labels[i][-1] for i in range(len(sizes))])


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece: as few nearly equal windows as hold all pieces within ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = difference(sizes, windows)
        fullest = int(np.bincount(found, sizes, windows).max()) if len(sizes) else 0
        if fullest <= capacity:
            return found
        windows += max(1, (fullest - capacity) * windows // (8 * capacity))


def _fill(remainders: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Index, start, length, window and offset of every piece of some remainders, given by their lengths."""
    unit = max(1, capacity // 4)
    loose = [(i, at, min(unit, n - at)) for i, n in enumerate(remainders) for at in range(0, n, unit)]
    found, last, filled = pack(np.array([x[2] for x in loose], np.int64), capacity), None, 0
    for k in np.lexsort((np.arange(len(loose)), found)).tolist():
        if found[k] != last:
            last, filled = found[k], 0
        i, start, length = loose[k]
        yield i, start, length, int(last), filled
        filled += length


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text",
                   group: int = GROUP) -> DataFrame:
    """One row per piece of a document: where it starts and lies, and a checksum of its ids.

    A document is the ids of its text (null: none) under the ``tokenizers`` file at ``tokenizer_path``, then
    ``end_id``.  Full sequences leave at once; what is left of ``group`` documents of a partition is packed together,
    so a task holds one slice of texts and ``group`` remainders.  An empty table gives no pieces.  ``sequence_id`` is
    unique, not gapless.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []  # key, start, ids and the document's length
        pieces: list[tuple] = []
        sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        end = np.array([end_id], "<u4").tobytes()

        def fill() -> None:
            nonlocal sequence
            windows = 0
            for i, at, length, window, offset in _fill([len(ids) // 4 for _, _, ids, _ in waiting], capacity):
                name, start, ids, n = waiting[i]
                pieces.append((name, start + at, length, zlib.crc32(ids[4 * at:4 * (at + length)]), n, sequence + window, offset))
                windows = max(windows, window + 1)
            sequence += windows
            waiting.clear()

        def ready() -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * len(names)
            pieces.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        for batch in batches:
            key_type = batch.schema.field("key").type
            for rows in slices(batch, "text", SLICE_BYTES):
                for name, value in zip(rows.column("key").to_pylist(), rows.column("text").to_pylist()):
                    ids = token_ids(value or "", tokenizer_path) + end
                    n = len(ids) // 4
                    whole = n - n % capacity
                    for start in range(0, whole, capacity):
                        pieces.append((name, start, capacity, zlib.crc32(ids[4 * start:4 * (start + capacity)]), n, sequence, 0))
                        sequence += 1
                    if whole < n:
                        waiting.append((name, whole, ids[4 * whole:], n))
                    if len(waiting) >= group:
                        fill()
                yield ready()
        if waiting:
            fill()
            yield ready()

    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, " + ", ".join(f"`{n}` long" for n in names[1:]))
