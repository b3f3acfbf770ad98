"""Finding test items in training texts by rare seeds and local alignment.

Three-word seeds of the test items are looked up in every text.  Of each
item's seeds only the rarer ones, by their frequency in the whole corpus,
start an alignment: Smith-Waterman over words scores the passage around them,
so copies with changed, added or missing words are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.words import buffers, ngrams, slices, word_hashes

#: Words in a seed; share of an item's seeds, the rarest, that start an alignment.
SEED, RARE = 3, 2 / 3
#: Least alignment score per word of the item: a match counts 1, a changed, added or missing word -0.5.
LEAST = 0.5
#: Least alignment score in words; items of fewer words are never found (``too_short`` lists them), for common phrases are no sign of a copy.
LEAST_WORDS = 8
#: Bytes of test items looked for in one pass over the texts; more items take further passes.
BLOCK_BYTES = 32 << 20
_SLICE_BYTES = 4 << 20


class Seeds:
    """Test items as word hashes, with their seeds sorted by hash."""

    def __init__(self, names: list, texts: list[str]):
        words, bounds = word_hashes(*buffers(pa.array(texts, pa.string())))
        self.names, self.items = names, [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        found = [ngrams(w, min(SEED, len(w))) if len(w) else w for w in self.items]
        item = np.repeat(np.arange(len(found)), [len(f) for f in found])
        offset = np.concatenate([np.arange(len(f)) for f in found]) if found else item
        seed = np.concatenate(found) if found else np.zeros(0, np.uint64)
        self._sort(seed, item, offset)

    def _sort(self, seed: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        order = np.argsort(seed, kind="stable")
        self.seed, self.item, self.offset = seed[order], item[order], offset[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seed & np.uint64((1 << 20) - 1)] = True

    def keep_rare(self, frequency: dict[int, int]) -> None:
        """Drops the more frequent seeds of every item."""
        often = np.array([frequency.get(s, 0) for s in self.seed.view(np.int64).tolist()], np.int64)
        order = np.lexsort((self.offset, often, self.item))
        sizes = np.bincount(self.item, minlength=len(self.items))
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = order[place < np.ceil(sizes * RARE)[self.item[order]]]
        self._sort(self.seed[kept], self.item[kept], self.offset[kept])

    def hits(self, words: np.ndarray) -> np.ndarray:
        """The positions at which a seed starts."""
        found = []
        short = {len(w) for w in self.items if 0 < len(w) < SEED}
        for n in sorted({SEED} | short):
            grams = ngrams(words, n)
            some = np.flatnonzero(self.maybe[grams & np.uint64((1 << 20) - 1)])
            at = np.minimum(np.searchsorted(self.seed, grams[some]), max(0, len(self.seed) - 1))
            found.append(some[self.seed[at] == grams[some]] if len(self.seed) else some[:0])
        return np.unique(np.concatenate(found))

    def leaks(self, words: np.ndarray, hits: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
        """Item, score, first word and end of the best alignment of every item that the text holds."""
        starts: dict[int, list[int]] = {}
        grams = {n: ngrams(words, n) for n in {SEED} | {len(w) for w in self.items if 0 < len(w) < SEED}} if len(hits) else {}
        for n, own in grams.items():
            for p in hits[hits < len(own)].tolist():
                k = int(np.searchsorted(self.seed, own[p]))
                while k < len(self.seed) and self.seed[k] == own[p]:
                    if min(SEED, len(self.items[self.item[k]])) == n:
                        starts.setdefault(int(self.item[k]), []).append(p - int(self.offset[k]))
                    k += 1
        found = []
        for item, at in starts.items():
            n, at = len(self.items[item]), np.unique(at)
            best = (0.0, 0, 0)
            for part in np.split(at, np.flatnonzero(np.diff(at) > n) + 1):
                low = max(0, int(part[0]) - n // 4 - 2)
                score, start, end = align(self.items[item], words[low:int(part[-1]) + n + n // 4 + 2])
                best = max(best, (score / n, low + start, low + end))
            if best[0] >= least and best[0] * n >= LEAST_WORDS:
                found.append((item, *best))
        return found


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment's score and the stretch of ``text`` that it covers (Smith-Waterman, gaps cost as much as changes)."""
    cost, places = 0.5, np.arange(len(text) + 1)
    scores, starts = np.zeros(len(text) + 1), places.copy()
    best = (0.0, 0, 0)
    for word in item:
        diagonal = np.r_[0.0, scores[:-1] + np.where(text == word, 1.0, -cost)]
        above = scores - cost
        fresh = np.maximum(diagonal, above)
        begun = np.where(diagonal >= above, np.r_[0, starts[:-1]], starts)
        begun = np.where(fresh > 0, begun, places)
        level = np.maximum(fresh, 0) + cost * places  # a gap in the item: the best score further left, less its distance
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, places, 0))
        scores, starts = top - cost * places, begun[source]
        k = int(scores.argmax())
        if scores[k] > best[0]:
            best = (float(scores[k]), int(starts[k]), k)
    return best


def _blocks(items: DataFrame) -> Iterator[Seeds]:
    """The test items in blocks of bounded size."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).select("item", "text").collect()
        yield Seeds([r["item"] for r in rows], [r["text"] for r in rows])


def _rare(docs: DataFrame, seeds: Seeds) -> Seeds:
    """The seeds without the more frequent ones, by the number of times that each occurs in ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", _SLICE_BYTES):
                words, _ = word_hashes(*buffers(rows.column("text")))
                grams = ngrams(words, SEED)
                hits = seeds.hits(words)
                found, n = np.unique(grams[hits[hits < len(grams)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["seed", "n"])

    counts = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    seeds.keep_rare({r["seed"]: r["n"] for r in counts.collect()})  # at most the block's seeds
    return seeds


def _items(items: DataFrame, item: str, text: str) -> DataFrame:
    return items.select(items[item].alias("item"), items[text].alias("text")).where(F.trim("text") != "").distinct()


def too_short(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct items, as ``item`` and ``text``, that have words but too few to be looked for."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return _items(items, item, text).where((words > 0) & (words < LEAST_WORDS)).withColumnsRenamed({"item": item, "text": text})


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", least: float = LEAST) -> DataFrame:
    """``key``, ``item``, ``score`` (1: a full copy), ``start_word`` and ``end_word`` for every document that holds a test item.

    Null and empty texts hold and match nothing; an item given twice counts once.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    tests = _items(items, item, text)
    kinds = f"key {source.schema['key'].dataType.simpleString()}, item {tests.schema['item'].dataType.simpleString()}, score double, start_word long, end_word long"
    result = docs.sparkSession.createDataFrame([], kinds)
    for block in _blocks(tests):
        seeds = _rare(source, block)

        def scan(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch, "text", _SLICE_BYTES):
                    found = [(i, *leak) for i, leaks in _leaks(rows.column("text"), seeds, least) for leak in leaks]
                    columns = list(zip(*found)) or [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("key").take(pa.array(columns[0], pa.int64())), pa.array([seeds.names[i] for i in columns[1]], item_type),
                         pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                        names=["key", "item", "score", "start_word", "end_word"])

        item_type = pa.array(seeds.names).type
        result = result.unionByName(source.mapInArrow(scan, kinds))
    return result.withColumnsRenamed({"key": key, "item": item})


def _leaks(texts: pa.Array, seeds: Seeds, least: float) -> Iterator[tuple[int, list]]:
    """The leaks of every row that has any."""
    words, bounds = word_hashes(*buffers(texts))
    hits = seeds.hits(words)
    for i in np.unique(np.searchsorted(bounds, hits, "right") - 1).tolist():
        a, b = int(bounds[i]), int(bounds[i + 1])
        if found := seeds.leaks(words[a:b], hits[np.searchsorted(hits, a):np.searchsorted(hits, b)] - a, least):
            yield i, found


def drop_contaminated(docs: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", least: float = LEAST) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no test item; null and empty texts stay."""
    for block in _blocks(_items(items, item, text)):
        seeds = _rare(docs.select(docs[text].alias("text")), block)

        def scan(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch, text, _SLICE_BYTES):
                    clean = np.ones(rows.num_rows, bool)
                    clean[[i for i, _ in _leaks(rows.column(text), seeds, least)]] = False
                    yield rows.filter(pa.array(clean))

        docs = docs.mapInArrow(scan, docs.schema)
    return docs
