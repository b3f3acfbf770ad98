"""Collocations: phrases whose words stand together far more often than apart.

Every word starts one window of up to three words.  The windows' counts form
one stream in prefix order (by the first two words, then by the third), from
which a single pass reads the counts of all phrases without a hash table: a
phrase's count is the sum of the windows that begin with it.  The frequent
phrases are then kept in prefix order and in suffix order, and merge joins
run through both streams in lockstep for the counts of a phrase's first
part, of its rest, and of the longer phrases around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.storage import stored
from vigilo.llm.words import buffers, slices

#: Bytes of text whose windows are counted at once (a longer stretch without punctuation is counted whole).
STEP_BYTES = 8 << 20
#: Counts of single words that a task adds up before it passes them on.
HELD_WORDS = 1_000_000
#: Groups in which the best phrases of a language are first chosen, so that no task ranks a whole language.
RANKED_APART = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK, _END = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = _END


def _steps(kinds: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts bytes into steps that end behind punctuation or a text."""
    ends = np.union1d(np.flatnonzero(kinds == _END) + 1, bounds[1:])
    at = 0
    while at < len(kinds):
        last = int(np.searchsorted(ends, at + STEP_BYTES, "right")) - 1
        end = int(ends[last]) if last >= 0 and ends[last] > at else int(ends[last + 1])
        yield at, end
        at = end


def _windows(raw: np.ndarray, kinds: np.ndarray, starts_of_texts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, how often each occurs, and the distinct windows of two or three words (0: no third word) with their counts."""
    inside = kinds == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts_of_texts] = inside[starts_of_texts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    letters = _LOWER[raw[inside]]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    words, ids = coded.dictionary.cast(pa.string()), coded.indices.to_numpy().astype(np.int64)
    piece = np.cumsum(kinds == _END)[starts] + np.searchsorted(starts_of_texts, starts, "right")
    second, third = np.zeros_like(ids), np.zeros_like(ids)
    second[:-1] = np.where(piece[1:] == piece[:-1], ids[1:] + 1, 0)
    third[:-2] = np.where(piece[2:] == piece[:-2], ids[2:] + 1, 0)
    some, size = second > 0, len(words) + 1
    if size < 2_000_000:  # its cube fits 63 bits
        codes, n = np.unique((ids[some] * size + second[some]) * size + third[some], return_counts=True)
        found = np.stack([codes // (size * size), codes // size % size, codes % size], axis=1)
    else:
        found, n = np.unique(np.stack([ids[some], second[some], third[some]], axis=1), axis=0, return_counts=True)
    return words, np.bincount(ids, minlength=len(words)), found, n


def _window_counts(docs: DataFrame) -> DataFrame:
    """``head`` (one or two words, a line break, the language), ``tail`` (a third word or empty) and ``n``, summed within each step.

    Rows with one word count all its occurrences, summed up over many steps; the row without a word counts all words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single: list[pa.Table] = []
        for batch in batches:
            if sum(map(len, single)) > HELD_WORDS:
                single = [summed(single)]
                if len(single[0]) > HELD_WORDS // 2:
                    yield from single.pop().to_batches()
            for rows in slices(batch, "text", STEP_BYTES):
                for lang in pc.unique(rows.column("lang")).to_pylist():
                    raw, bounds = buffers(rows.filter(pc.equal(rows.column("lang"), lang)).column("text"))
                    kinds, mark = _KIND[raw], f"\n{lang}"
                    for at, end in _steps(kinds, bounds):
                        inner = np.unique(bounds[(bounds >= at) & (bounds < end)]) - at
                        words, n, found, m = _windows(raw[at:end], kinds[at:end], inner)
                        if not len(words):
                            continue
                        marked = pc.binary_join_element_wise(words, mark, "")
                        thirds = pa.concat_arrays([pa.array([""]), words])
                        pairs = pc.binary_join_element_wise(words.take(pa.array(found[:, 0])), marked.take(pa.array(found[:, 1] - 1)), " ")
                        yield pa.RecordBatch.from_arrays([pairs, thirds.take(pa.array(found[:, 2])), pa.array(m)], names=["head", "tail", "n"])
                        single.append(pa.table({"head": pa.concat_arrays([marked, pa.array([mark])]), "n": np.append(n, n.sum())}))
        if single:
            yield from summed(single).to_batches()

    def summed(single: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(t.select(["head", "n"]) for t in single).group_by("head", use_threads=False).aggregate([("n", "sum")])
        return pa.table({"head": found["head"], "tail": pa.repeat("", len(found)), "n": found["n_sum"]})

    return docs.mapInArrow(count, "head string, tail string, n long")


def _differs(column: pa.Array) -> np.ndarray:
    """Where a sorted column starts a new value."""
    return np.concatenate([[True], pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)])


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every phrase of one to three words that occurs ``least`` times or more.

    The phrase without words counts all words of the language.  Null texts are empty; a null language is ``und``.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads the stream in prefix order; of an unfinished head it carries two rows: what is summed up, and the last tail."""
        carried = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if carried:
                batch = pa.Table.from_batches([carried, batch]).combine_chunks().to_batches()[0]
            head, tail, n = batch.column("head"), batch.column("tail"), batch.column("n").to_numpy()
            new_head = _differs(head)
            runs = np.flatnonzero(new_head | _differs(tail))
            heads = np.flatnonzero(new_head)
            sums, totals = np.add.reduceat(n, runs), np.add.reduceat(n, heads)
            last = [head[-1].as_py(), tail[-1].as_py(), int(sums[-1])]
            carried = pa.RecordBatch.from_arrays([pa.array([last[0]] * 2), pa.array(["", last[1]]), pa.array([int(totals[-1]) - last[2], last[2]])],
                                                 names=["head", "tail", "n"])
            yield frequent(head, tail, runs[:-1], sums[:-1], heads[:-1], totals[:-1])
        if carried:
            n = carried.column("n").to_numpy()
            yield frequent(carried.column("head"), carried.column("tail"), np.array([1]), n[1:], np.array([0]), np.array([n.sum()]))

    def frequent(head: pa.Array, tail: pa.Array, runs: np.ndarray, sums: np.ndarray, heads: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        runs, sums = runs[sums >= least], sums[sums >= least]
        longer = pc.not_equal(tail.take(pa.array(runs)), "").to_numpy(zero_copy_only=False).astype(bool)
        heads, totals = heads[totals >= least], totals[totals >= least]
        rows = np.concatenate([runs[longer], heads])
        ends = pa.concat_arrays([tail.take(pa.array(runs[longer])), pa.array([""] * len(heads), pa.string())])
        return pa.RecordBatch.from_arrays([head.take(pa.array(rows)), ends, pa.array(np.concatenate([sums[longer], totals]))], names=["head", "tail", "n"])

    texts = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), docs[text].alias("text"))
    stream = _window_counts(texts).repartition("head").sortWithinPartitions("head", "tail")
    words = F.substring_index("head", "\n", 1)
    phrase = F.when(F.col("tail") == "", words).otherwise(F.concat(words, F.lit(" "), "tail"))
    return (stream.mapInArrow(add_up, "head string, tail string, n long")
            .select(F.expr("substring(head, locate('\n', head) + 1)").alias("lang"), phrase.alias("phrase"), "n")
            .select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("words"), "n"))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, most: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two or three words of each language, with their rank.

    A phrase of ``a`` occurrences, at least ``least``, is cut after each word into parts with ``l`` and ``r``
    occurrences; its score is the least ``floor(1000000 * a * a / (l * r))``.  A phrase goes if a longer one that holds
    it has ``covered_percent`` of its occurrences.  Ties rank by ``a``, then by the bytes of the phrase.  Equal texts
    all count; texts without words add nothing, and an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, least, text, lang), "phrase-counts")
    split = F.split("phrase", " ")
    phrases = counts.where("words >= 2").withColumnRenamed("n", "a")
    in_prefix_order = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    in_suffix_order = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", _part(split, 1, F.col("k"))).withColumn("rest", _part(split, F.col("k") + 1, F.col("words") - F.col("k")))
            .join(in_prefix_order, ["lang", "first"]).join(in_suffix_order, ["lang", "rest"]))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.expr("cast(1000000 * wide_a * wide_a as decimal(38,0)) div cast(wide_l * wide_r as decimal(38,0))")
    scored = (cuts.withColumns({f"wide_{c}": wide(c) for c in "alr"}).groupBy("lang", "phrase", "words", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    longer = phrases.where("words = 3").withColumn("start", F.explode(F.array(F.lit(1), F.lit(2))))
    around = longer.groupBy("lang", _part(split, F.col("start"), 2).alias("phrase")).agg(F.max("a").alias("longest"))
    kept = scored.join(around.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < covered_percent * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = (kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("apart", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "apart").orderBy(*order))).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most))
    totals = counts.where("words = 0").select("lang", "n")  # one row for each language
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
