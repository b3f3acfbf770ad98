"""MinHash fingerprints of documents and the near duplicates they reveal.

Each fingerprint holds, for every one of several universal hash permutations,
the least value over a text's five-word shingles.  The share of equal values
in two fingerprints estimates the Jaccard similarity of their shingle sets.
Near duplicates are found by joining documents on bands of equal values and
verifying the Jaccard similarity of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vigilo.llm.storage import stored
from vigilo.llm.words import buffers, mix, shingle_runs, shingles, slices, word_hashes

#: Words in a shingle, permutations in a fingerprint, values in a band.
WORDS, PERMUTATIONS, BAND = 5, 128, 4
_SLICE_BYTES = 1 << 19


def _permutations(n: int) -> list[tuple[np.uint32, np.uint32]]:
    """``x -> a * x + b`` modulo 2^32 with odd ``a``, which permutes the 32-bit numbers."""
    random = np.random.default_rng(7)
    return list(zip(random.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 2**32, n, dtype=np.uint32)))


def _signatures(texts: pa.Array, permutations: list, words: int) -> pa.Array:
    grams, bounds = shingle_runs(*word_hashes(*buffers(texts)), words)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(texts), len(permutations)), 0xFFFF, "<u2")
    if len(full):
        starts, work = bounds[full], np.empty_like(values)
        for k, (a, b) in enumerate(permutations):
            np.multiply(values, a, out=work)
            np.add(work, b, out=work)
            out[full, k] = (mix(np.minimum.reduceat(work, starts).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
    width = 2 * len(permutations)
    raw = out.tobytes()
    return pa.array([raw[i:i + width] for i in range(0, len(raw), width)], pa.binary())


def fingerprint(docs: DataFrame, texts: dict[str, str], words: int = WORDS, permutations: int = PERMUTATIONS) -> DataFrame:
    """``docs`` with each text column in ``texts`` replaced by its fingerprint (binary), named by the value.

    Equal texts have equal fingerprints.  Texts without words, null ones too, share one that is like no other; a
    text of fewer than ``words`` words is one shingle.
    """
    kept = [c for c in docs.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _permutations(permutations)
        for batch in batches:
            for rows in slices(batch, next(iter(texts)), _SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *(_signatures(rows.column(c), hashes, words) for c in texts)],
                                                 names=[*kept, *texts.values()])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*kept, *texts).mapInArrow(run, ", ".join([*kinds, *(f"`{c}` binary" for c in texts.values())]))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    there = (a.notna() & b.notna()).to_numpy()
    out = np.zeros(len(a))
    if there.any():
        left, right = (np.frombuffer(b"".join(x[there]), "<u2").reshape(int(there.sum()), -1) for x in (a, b))
        out[there] = (left == right).mean(axis=1)
    return pd.Series(out)


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two fingerprints (0 where one is null)."""
    return _likeness(a, b)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8, words: int = WORDS) -> DataFrame:
    """``key``, ``first`` and ``similarity``: documents whose shingle sets are at least ``least`` similar to those of an earlier one.

    Documents with an equal band meet in one bucket.  All are compared with the bucket's smallest key, those still without
    a match with the next two, then the next four and so on, so a bucket of near copies gives about one pair per document
    and no document is left out before it has met all earlier ones.  ``first`` is one or more of the earlier documents, not
    all.  Rows with null keys and texts without words have no duplicates.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text")).where(F.col("key").isNotNull())
    signed = fingerprint(source, {"text": "signature"}).where(F.col("signature") != F.lit(b"\xff" * 2 * PERMUTATIONS))
    bands = signed.select("key", F.explode(F.array(*(
        F.struct(F.lit(i).alias("band"), F.substring("signature", 2 * i + 1, 2 * BAND).alias("values")) for i in range(0, PERMUTATIONS, BAND)))).alias("b"))
    order = Window.partitionBy("b").orderBy("key")
    placed = bands.distinct().withColumns({"place": F.row_number().over(order), "n": F.count(F.lit(1)).over(Window.partitionBy("b"))})
    members = stored(placed.where("n > 1").drop("n"), "buckets")
    sets = stored(shingle_sets(source, words), "shingle-sets")
    common = F.size(F.array_intersect("shingles", "others"))
    similarity = common / (F.size("shingles") + F.size("others") - common)
    found, waiting, place = None, members, 1
    while found is None or not waiting.isEmpty():
        firsts = members.where(F.col("place").between(place, 2 * place - 1)).select("b", F.col("key").alias("first"))
        pairs = waiting.join(firsts, "b").where("key > first").select("key", "first").distinct()
        both = pairs.join(sets, "key").join(sets.select(F.col("key").alias("first"), F.col("shingles").alias("others")), "first")
        new = stored(both.select("key", "first", similarity.alias("similarity")).where(F.col("similarity") >= least), "near-duplicates")
        found = new if found is None else found.unionByName(new)
        place *= 2
        waiting = stored(waiting.where(F.col("place") > place).join(new.select("key").distinct(), "key", "left_anti"), "waiting")
    return found.withColumnRenamed("key", key)


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``key`` and its distinct ``shingles`` (hashes) for rows of ``key`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", _SLICE_BYTES):
                found, bounds = shingles(*word_hashes(*buffers(rows.column("text"))), words)
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))],
                                                 names=["key", "shingles"])

    return docs.select("key", "text").mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, shingles array<long>")
