"""Passages that repeat across documents, by a sparse suffix array.

Of all suffixes of a text (word by word) only those are kept that start at a
minimiser: the position with the least hash of the next ``KEY`` words within
every window of neighbouring positions.  Equal passages keep equal suffixes,
whatever surrounds them.  Sorting brings suffixes with the same beginning
together.  Of these, every passage of ``LEAST`` words around the beginning is
looked up among those of all earlier ones, so a match is found whatever other
texts share a part of it.  The first occurrence, by key and position, is the
one that is not a repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.words import buffers, mix, ngrams, row_of, slices, word_hashes

#: Words of the shortest repeat, of a suffix's key, and positions in a window: a repeat has a kept suffix within its first ``WINDOW`` positions.
LEAST, KEY = 50, 25
WINDOW = LEAST - KEY + 1
_SIDE = WINDOW - 1
#: Words that the 16-bit code of each word beside the key covers: another word inside a passage changes so many codes.
_SPREAD = 3
_SLICE_BYTES = 6 << 20
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_ROW = "suffix long, doc long, start long, end long, first long, before binary, after binary"
_NAMES = [part.split()[0] for part in _ROW.split(", ")]


class Suffixes:
    """Kept suffixes as columns: hash of the key, document, position, and the words before (nearest first) and after the key.

    Words beyond the text's ends are marked so that they match nothing.
    """

    def __init__(self, suffix, doc, at, before, after):
        self.suffix, self.doc, self.at, self.before, self.after = suffix, doc, at, before, after

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(self.suffix[rows], self.doc[rows], self.at[rows], self.before[rows], self.after[rows])

    def joined(self, *others: Suffixes) -> Suffixes:
        return Suffixes(*(np.concatenate([getattr(s, c) for s in (self, *others)]) for c in ("suffix", "doc", "at", "before", "after")))

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rows sorted by suffix, document and position: which repeat an earlier one, start, end and earlier document of the match, and which have a passage that no earlier one has."""
        n = len(self.suffix)
        same = self.suffix[1:] == self.suffix[:-1]
        several = np.flatnonzero(np.r_[False, same] | np.r_[same, False]) if n else np.zeros(0, int)
        repeated, fresh, spans = np.zeros(n, bool), np.ones(n, bool), np.zeros((n, 3), np.int64)
        if not len(several):
            return repeated, spans, fresh
        doc, at = self.doc[several], self.at[several]
        before, after = _beginnings(self.before[several]), _beginnings(self.after[several])
        key = mix(self.suffix[several].view(np.uint64))
        least, most, first = np.full(len(at), _SIDE + 1), np.full(len(at), -1), np.full(len(at), np.iinfo(np.int64).max)
        new = np.zeros(len(at), bool)
        for left in range(_SIDE + 1):  # the passage that starts so many words before the key
            right = _SIDE - left
            there = np.ones(len(at), bool)
            if left:
                there &= self.before[several, left - 1] != 0
            if right:
                there &= self.after[several, right - 1] != 0
            rows = np.flatnonzero(there)
            _, firsts, group = np.unique(mix(key[rows] + before[left][rows] * np.uint64(3) + after[right][rows] * np.uint64(5)), return_index=True, return_inverse=True)
            earlier = firsts[group]
            again = earlier != np.arange(len(rows))
            new[rows[~again]] = True
            rows, earlier = rows[again], rows[earlier[again]]
            least[rows], most[rows] = np.minimum(least[rows], left), left
            first[rows] = np.minimum(first[rows], doc[earlier])
        found = most >= 0
        repeated[several], fresh[several] = found, new
        spans[several[found]] = np.stack([at - most, at - least + LEAST, first], axis=1)[found]
        return repeated, spans, fresh


def _beginnings(side: np.ndarray) -> list[np.ndarray]:
    """The hash of the first 0, 1, 2 ... words of each row."""
    found = [np.zeros(len(side), np.uint64)]
    for column in side.T:
        found.append(mix(found[-1] * np.uint64(7) + column.astype(np.uint64)))
    return found


def suffixes(texts: pa.Array, docs: np.ndarray) -> Suffixes:
    """The kept suffixes of a batch of texts."""
    words, bounds = word_hashes(*buffers(texts))
    rows, keys = row_of(bounds), ngrams(words, KEY)
    none = np.uint64(2**64 - 1)
    inside = rows[:len(keys)] == rows[KEY - 1:] if len(keys) else np.zeros(0, bool)
    place = np.arange(len(keys), dtype=np.uint64)
    least = np.where(inside, (keys >> np.uint64(28) << np.uint64(28)) | (place & np.uint64((1 << 28) - 1)), none)
    size = 1
    while 2 * size <= WINDOW and len(least) > size:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < WINDOW and len(least) > WINDOW - size:
        least = np.minimum(least[:size - WINDOW], least[WINDOW - size:])
    at = np.unique(least[least != none] & np.uint64((1 << 28) - 1)).astype(np.int64)
    at = at[np.diff(bounds)[rows[at]] >= LEAST]
    codes = np.maximum(ngrams(words, _SPREAD) >> np.uint64(48), 1).astype("<u2")
    start, end = bounds[rows[at]], bounds[rows[at] + 1]
    sides = []
    for places, shift in ((at[:, None] - 1 - np.arange(_SIDE), 0), (at[:, None] + KEY + np.arange(_SIDE), _SPREAD - 1)):  # the other words of a code lie towards the key
        there = (places >= start[:, None]) & (places < end[:, None])
        sides.append(np.where(there, codes[np.clip(places - shift, 0, max(0, len(codes) - 1))], 0).astype("<u2") if len(codes) else np.zeros((0, _SIDE), "<u2"))
    return Suffixes(keys[at].view(np.int64), docs[rows[at]], at - start, *sides)


def _merged(doc: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans of each document as one, with the least earlier document."""
    order = np.lexsort((spans[:, 0], doc))
    doc, spans = doc[order], spans[order]
    if not len(doc):
        return doc, spans
    group = np.cumsum(np.r_[True, doc[1:] != doc[:-1]]) - 1
    shift = group * (int(spans[:, 1].max()) + 2)
    reach = np.maximum.accumulate(spans[:, 1] + shift)
    new = np.flatnonzero(np.r_[True, spans[1:, 0] + shift[1:] > reach[:-1]])
    return doc[new], np.stack([spans[new, 0], np.maximum.reduceat(spans[:, 1], new), np.minimum.reduceat(spans[:, 2], new)], axis=1)


def _batch(found: Suffixes | None, doc: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    n, m = len(doc), 0 if found is None else len(found.suffix)
    both = lambda a, b: pa.concat_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()) if b is not None else pa.nulls(m, pa.int64())])
    side = lambda s: pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array([bytes(r) for r in s.view(f"V{2 * _SIDE}").ravel()] if m else [], pa.binary())])
    rest = found or Suffixes(*[np.zeros(0, np.int64)] * 3, *[np.zeros((0, _SIDE), "<u2")] * 2)
    return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(rest.suffix, pa.int64())]), both(doc, rest.doc), both(spans[:, 0], rest.at),
                                       both(spans[:, 1], None), both(spans[:, 2], None), side(rest.before), side(rest.after)], names=_NAMES)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that repeat within a slice of documents, and the suffixes that are still to be compared with other slices.

    A suffix stays behind when others of the slice have all passages around it.
    """
    for batch in batches:
        for rows in slices(batch, "text", _SLICE_BYTES):
            found = suffixes(rows.column("text"), rows.column("doc").to_numpy(zero_copy_only=False))
            found = found.take(np.lexsort((found.at, found.doc, found.suffix)))
            repeated, spans, fresh = found.repeats()
            yield _batch(found.take(np.flatnonzero(fresh)), *_merged(found.doc[repeated], spans[repeated]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares sorted suffixes with all earlier ones of the same key, across the batches that they come in; passes spans on."""
    def compared() -> pa.RecordBatch:
        nonlocal last, waiting
        old, found = len(last.suffix), last.joined(*waiting)
        repeated, spans, fresh = found.repeats()
        repeated[:old] = False
        last, waiting = found.take(np.flatnonzero(fresh & (found.suffix == found.suffix[-1]))), []
        return _batch(None, *_merged(found.doc[repeated], spans[repeated]))

    last = Suffixes(*[np.zeros(0, np.int64)] * 3, *[np.zeros((0, _SIDE), "<u2")] * 2)
    waiting: list[Suffixes] = []
    for batch in batches:
        whole = batch.column("suffix").is_valid()
        ready, rows = batch.filter(pa.array(~np.asarray(whole))), batch.filter(whole)
        yield ready
        if not rows.num_rows:
            continue
        sides = [np.frombuffer(b"".join(rows.column(c).to_pylist()), "<u2").reshape(-1, _SIDE) for c in ("before", "after")]
        waiting.append(Suffixes(*(rows.column(c).to_numpy() for c in ("suffix", "doc", "start")), *sides))
        if sum(len(w.suffix) for w in waiting) >= len(last.suffix):  # a key of many rows isn't gone through again for each batch
            yield compared()
    if waiting:
        yield compared()


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``start_word``, ``end_word`` and ``first_key`` of every passage of ``LEAST`` words or more that an earlier document, or the same one earlier, has too.

    ``key`` is an integer; rows with a null key and texts of fewer words have no repeats.  Rows that share a key are
    told apart by position only.
    """
    source = docs.select(docs[key].cast("long").alias("doc"), docs[text].alias("text")).where("doc is not null and text is not null")
    compared = (source.mapInArrow(_scan, _ROW).repartition(F.coalesce("suffix", "doc")).sortWithinPartitions("suffix", "doc", "start")
                .mapInArrow(_compare, _ROW))
    order = Window.partitionBy("doc").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (compared.select("doc", "start", "end", "first").withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
               .withColumn("island", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (islands.groupBy("doc", "island").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("first").alias("first_key"))
            .select(F.col("doc").alias(key), "start_word", "end_word", "first_key"))


def without_words(text: str, spans: list) -> str:
    """The text without the words of each ``(start_word, end_word)`` and the white space behind them."""
    places = [m.start() for m in _WORDS.finditer(text)] + [len(text)]
    at, kept = 0, []
    for start, end in sorted(map(tuple, spans)):
        kept.append(text[at:places[start]])
        at = places[end]
    return ("".join(kept) + text[at:]).strip()


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns, without the passages that ``find_repeats`` finds; documents that keep no word go, null and empty texts stay."""
    spans = find_repeats(docs, key, text).groupBy(key).agg(F.collect_list(F.array("start_word", "end_word")).alias("_spans"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([without_words(t, f) if f else None for t, f in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    joined = docs.join(spans.withColumnRenamed(key, "_key"), docs[key].cast("long") == F.col("_key"), "left")
    shorter = F.coalesce(cut(F.when(F.col("_spans").isNotNull(), F.col(text)), F.col("_spans")), F.col(text))
    rest = joined.withColumn(text, shorter).where(F.col("_spans").isNull() | (F.col(text) != ""))
    return rest.select(*docs.columns)
