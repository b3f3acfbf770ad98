"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters
by rank.  A document's own most frequent n-grams are compared with each
profile: every n-gram costs the distance between its two ranks, or the
greatest distance where the profile lacks it.  The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.words import slices

UNKNOWN = "und"
#: N-grams in a profile.
RANKS = 400
#: About so many labelled rows (chosen by a hash of their key) teach the profiles.
TRAINING_ROWS = 20_000
_SLICE_BYTES = 2 << 20


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def grams(texts: list[str]) -> list[np.ndarray]:
    """The sorted codes of all n-grams of each text: 1 to 3 lower-case letters, with a word's edge as a letter of its own."""
    lowered = [t.lower() for t in texts]
    ends = np.cumsum([len(t) + 2 for t in lowered])
    points = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "replace"), np.uint32)
    letters = np.where(_is_letter()[points], points, 0).astype(np.int64)
    found = []
    for end, text in zip(ends, lowered):
        c = letters[end - len(text) - 2:end]
        inner = c[1:-1] > 0
        two = (c[:-1] << 21) | c[1:]
        three = (two[:-1] << 21) | c[2:]
        found.append(np.sort(np.concatenate([c[c > 0], two[two > 0] | (1 << 42 if len(two) else 0), three[inner] | (1 << 63) - (1 << 62)])))
    return found


def _ranked(codes: np.ndarray, most: int) -> np.ndarray:
    """The most frequent codes, the most frequent first; ties by code."""
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, int)
    counts = np.diff(np.r_[starts, len(codes)])
    return codes[starts[np.argsort(-counts, kind="stable")[:most]]]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", ranks: int = RANKS,
                   training_rows: int = TRAINING_ROWS) -> dict[str, list[int]]:
    """The ``ranks`` most frequent n-grams of each language in the rows whose ``lang`` is not null.

    Of a larger table, about ``training_rows`` rows are used, chosen by a hash of ``key``.
    """
    labelled = docs.select(docs[key].alias("key"), docs[text].alias("text"), docs[lang].alias("lang")).where("lang is not null and text is not null")
    rows = labelled.count()
    if rows > training_rows:
        labelled = labelled.where(F.pmod(F.xxhash64(F.col("key"), F.lit("sample")), F.lit(1_000_000)) < int(1e6 * training_rows / rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", _SLICE_BYTES):
                langs, found = np.array(rows.column("lang").to_pylist(), object), grams(rows.column("text").to_pylist())
                for name in sorted(set(langs)):
                    codes, counts = np.unique(np.concatenate([g for g, x in zip(found, langs) if x == name]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "code", "n"])

    totals = labelled.select("lang", "text").mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ranks)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():  # ranks x languages rows at most
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], key: str = "doc_id", text: str = "text", ranks: int = RANKS) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (1: ranks as in the profile, 0: nothing in common) of every row.

    A null text, a text without letters and any text when there are no profiles are ``und`` with score 0; between
    equally near profiles the first name wins.
    """
    names = sorted(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.unique(np.array([c for n in names for c in profiles[n]] or [0], np.int64))
        table = np.full((max(1, len(names)), len(codes) + 1), -1)
        for i, name in enumerate(names):
            table[i, np.searchsorted(codes, profiles[name])] = np.arange(len(profiles[name]))
        for batch in batches:
            for rows in slices(batch, "text", _SLICE_BYTES):
                found, scores = [], []
                for own in grams([t or "" for t in rows.column("text").to_pylist()]):
                    top = _ranked(own, ranks)
                    if not len(top) or not names:
                        found.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    at = np.searchsorted(codes, top)
                    at[codes[np.minimum(at, len(codes) - 1)] != top] = len(codes)
                    theirs = table[:, at]
                    distance = np.where(theirs < 0, ranks, np.abs(theirs - np.arange(len(top)))).sum(axis=1)
                    found.append(names[int(distance.argmin())])
                    scores.append(1 - float(distance.min()) / (ranks * len(top)))
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[key, "lang_pred", "score"])

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return source.mapInArrow(predict, f"`{key}` {source.schema['key'].dataType.simpleString()}, lang_pred string, score double")
