"""Toxicity by class-conditional Kneser-Ney language models.

Two bigram models, one of toxic and one of ordinary texts, back off to word
counts of the whole corpus that they share.  A text's score compares the two
log-likelihoods per word.  Every word whose document frequencies differ
between the classes beyond chance has counts of its own, however rare it is;
the others are one common word to both models, so they say nothing about a
text beyond its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.words import LETTERS, buffers, row_of, slices, word_hashes

#: About so many labelled rows (chosen by a hash of their key) teach the models.
TRAINING_ROWS = 20_000
#: Least log-likelihood ratio (G squared) of a word's document frequencies: about three toxic texts where a tenth is toxic.
SIGNIFICANT = 10.0
_DISCOUNT = 0.75
_SLICE_BYTES = 4 << 20
_SCORED_BYTES = 1 << 20


@dataclass
class ToxicityModel:
    """log P(toxic) - log P(ordinary) of a word after another; word 0 is the common one.

    ``words`` are hashes, ascending.  ``pairs`` are the codes of the pairs seen in a labelled text, ascending, with their
    ``ratios``; any other pair has ``before`` of its first word and ``after`` of its second.
    """

    words: np.ndarray
    pairs: np.ndarray
    ratios: np.ndarray
    before: np.ndarray
    after: np.ndarray
    threshold: float = 0.0
    width: float = 1.0

    def of(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        codes = before * len(self.after) + word
        out = np.full(len(codes), self._single(np.zeros(1, np.int64))[0])
        told = np.flatnonzero(codes)
        out[told] = self._single(codes[told])
        return out

    def _single(self, codes: np.ndarray) -> np.ndarray:
        size = len(self.after)
        other = self.before[codes // size] + self.after[codes % size]
        if not len(self.pairs):
            return other
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where(self.pairs[at] == codes, self.ratios[at], other)


def _ids(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """1 + the place of each word in the vocabulary, 0 for other words."""
    if not len(vocabulary):
        return np.zeros(len(words), np.int64)
    maybe = np.zeros(1 << 16, bool)
    maybe[vocabulary & np.uint64(0xFFFF)] = True
    out = np.zeros(len(words), np.int64)
    some = np.flatnonzero(maybe[words & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(vocabulary, words[some]), len(vocabulary) - 1)
    out[some] = np.where(vocabulary[at] == words[some], at + 1, 0)
    return out


def _pairs(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, previous word and word of every word; the common word stands before a text."""
    words, bounds = word_hashes(*buffers(texts), letters=LETTERS)
    ids = _ids(words, vocabulary)
    before = np.zeros(len(ids), np.int64)
    before[1:] = ids[:-1]
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    return row_of(bounds), before, ids


def _document_frequencies(labelled: DataFrame) -> DataFrame:
    """Texts with each word, by class, counted first within a slice of rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", _SLICE_BYTES):
                words, bounds = word_hashes(*buffers(rows.column("text")), letters=LETTERS)
                toxic = np.array(rows.column("toxic").to_pylist(), bool)
                parts: tuple[list, list] = ([], [])
                for i in range(len(toxic)):
                    parts[int(toxic[i])].append(np.unique(words[bounds[i]:bounds[i + 1]]))
                both = [np.unique(np.concatenate(p), return_counts=True) if p else (np.zeros(0, np.uint64), np.zeros(0, int)) for p in parts]
                for k, (found, n) in enumerate(both):
                    zero = np.zeros(len(n), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n if k else zero), pa.array(zero if k else n)],
                                                     names=["word", "toxic", "ordinary"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "word long, toxic long, ordinary long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _telling_words(labelled: DataFrame, toxic: int, ordinary: int) -> np.ndarray:
    """All words whose document frequencies differ significantly between the classes."""
    share = toxic / (toxic + ordinary)
    a, b = F.col("toxic"), F.col("ordinary")
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((a + b) * F.lit(p)))).otherwise(0.0)
    ratio = 2 * (part(a, share) + part(b, 1 - share))
    found = _document_frequencies(labelled).where(ratio >= SIGNIFICANT).select("word").toArrow()  # bounded by the labelled rows
    return np.sort(found["word"].to_numpy().view(np.uint64))


def _summed(rows: DataFrame, words: np.ndarray, code: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the texts' pairs, made from class, previous word and word, and how often each occurs; a task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for some in slices(batch, "text", _SLICE_BYTES):
                row, before, word = _pairs(some.column("text"), words)
                found, times = np.unique(code(some.column("toxic").to_numpy()[row], before, word), return_counts=True)
                codes, place = np.unique(np.concatenate([codes, found]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, times]), len(codes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["code", "n"])

    found = rows.select("text", "toxic").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return found["code"].to_numpy(), found["n"].to_numpy()


def _kneser_ney(before: np.ndarray, word: np.ndarray, n: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """P(word | previous word) of the given pairs in one class, what each previous word leaves to others, and the word counts that it goes to.

    Those back off from the class's own continuation counts to the ``shared`` ones.
    """
    size, seen = len(shared), n > 0
    follows = np.bincount(word[seen], minlength=size)
    own = np.maximum(follows - _DISCOUNT, 0) + _DISCOUNT * max(1, (follows > 0).sum()) * shared
    own /= own.sum()
    total, kinds = np.bincount(before, n, size), np.bincount(before[seen], minlength=size)
    spare = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    return np.maximum(n - _DISCOUNT, 0) / np.maximum(total[before], 1) + spare[before] * own[word], spare, own


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
          training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Models of the rows that ``labels`` marks 1 (toxic) or 0, and word counts of all ``docs``.

    Of a larger ``labels``, about ``training_rows`` rows are used, chosen by a hash of their key; rows with a null
    key or mark are passed over, and a key marked both ways counts as toxic.  Without rows of both classes nothing
    is ever found toxic.
    """
    marks = (labels.select(labels[key].alias("key"), labels[toxic].alias("toxic")).where("key is not null and toxic is not null")
             .groupBy("key").agg(F.max("toxic").cast("int").alias("toxic")))
    rows = marks.count()
    if rows > training_rows:
        marks = marks.where(F.pmod(F.xxhash64(F.col("key"), F.lit("sample")), F.lit(1_000_000)) < int(1e6 * training_rows / rows))
    classes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0), np.zeros(1), np.zeros(1), 1.0)
    if not classes.get(0) or not classes.get(1):
        return nothing
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    labelled = texts.join(F.broadcast(marks), "key")  # training_rows rows at most
    distinct = labelled.groupBy(F.xxhash64("text")).agg(F.min("key").alias("key"), F.max("toxic").alias("toxic")).select("key", "toxic")
    labelled = texts.join(F.broadcast(distinct), "key")  # a copy teaches nothing new
    classes = {r["toxic"]: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return nothing
    words = _telling_words(labelled, classes[1], classes[0])
    if not len(words):
        return nothing
    size = len(words) + 1
    codes, times = _summed(labelled, words, lambda toxic, before, word: (toxic.astype(np.int64) * size + before) * size + word)
    pairs, place = np.unique(codes % (size * size), return_inverse=True)
    counts = [np.bincount(place[k], times[k], len(pairs)) for k in (codes < size * size, codes >= size * size)]
    everywhere, occurrences = _summed(texts.withColumn("toxic", F.lit(0)), words, lambda toxic, before, word: word)
    shared = np.full(size, 0.5)
    shared[everywhere] += occurrences
    (a, a_spare, a_own), (b, b_spare, b_own) = (_kneser_ney(pairs // size, pairs % size, n, shared / shared.sum()) for n in counts)
    return _calibrated(ToxicityModel(words, pairs, np.log(b) - np.log(a), np.log(b_spare) - np.log(a_spare), np.log(b_own) - np.log(a_own)), labelled)


def _calibrated(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Puts the threshold where it parts the two classes of the training rows with the fewest errors."""
    rows = np.array([(r["ratio"], r["toxic"]) for r in _ratios(labelled, model, ["toxic"]).select("ratio", "toxic").collect()])
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    values, marks = rows[:, 0], rows[:, 1]
    errors = np.r_[0, np.cumsum(marks)] + np.r_[np.cumsum((1 - marks)[::-1])[::-1], 0]
    errors[1:-1][values[1:] == values[:-1]] = len(marks) + 1
    cut = int(errors.argmin())
    low, high = values[max(0, cut - 1)], values[min(len(values) - 1, cut)]
    return replace(model, threshold=float(low + high) / 2, width=max(1e-4, float(high - low), float(values.std()) / 10))


def _mean_ratios(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The mean log-likelihood ratio per word; a text without words is as one of neutral words."""
    row, before, word = _pairs(texts, model.words)
    n = np.bincount(row, minlength=len(texts))
    neutral = model.of(np.zeros(1, np.int64), np.zeros(1, np.int64))[0]
    return np.where(n > 0, np.bincount(row, model.of(before, word), len(texts)) / np.maximum(n, 1), neutral)


def _ratios(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """``ratio``, the mean log-likelihood ratio per word of every text, with the columns ``keep``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", _SCORED_BYTES):
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(_mean_ratios(rows.column("text"), model))], names=[*keep, "ratio"])

    source = docs.select(*keep, "text")
    kinds = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInArrow(score, f"{kinds}, ratio double")


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row; null and empty texts are as a text of neutral words."""
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), (F.col("ratio") - model.threshold) / model.width * 4)))
    return _ratios(source, model, ["key"]).select(F.col("key").alias(key), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def keep_ordinary(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that ``score`` doesn't predict to be toxic; null and empty texts stay."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text, _SCORED_BYTES):
                yield rows.filter(pa.array(_mean_ratios(rows.column(text), model) < model.threshold))

    return docs.mapInArrow(scan, docs.schema)
