"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Each positive asks for the best negatives within a window of scores, and the
windows of one anchor overlap.  The windows' upper limits cut the scores into
disjoint slots.  Tasks keep the best few rows of each slot only, and a
window's answer is merged from its own slot and those below.  All rows meet
all anchors in tiles: a block of anchors and a part of the rows, which stream
past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.storage import stored

#: Anchors that a task holds at once, rows that stream past them, and the least number of parts that the rows are dealt to.
ANCHORS, ROWS, LEAST_PARTS = 16_384, 1 << 20, 48
#: Scores computed in one step.
_STEP = 1 << 21
_LEAST = np.iinfo(np.int64).min


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; results beyond 64 bits end at their limit."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0) * width
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else object
    found = a.astype(kind) @ b.astype(kind).T
    return (np.clip(found, _LEAST, -(_LEAST + 1)) if kind is object else found).astype(np.int64)


def _first(group: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """The places of the first ``k`` rows of each group: higher scores first, then smaller keys."""
    order = np.lexsort((key, -score, group))
    starts = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1]]) if len(order) else order
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)])) < k]


def _best(rows: DataFrame, anchors: DataFrame, tiles: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """``anchor``, ``slot``, ``key`` and ``score`` of the best ``k`` rows of each slot of every anchor.

    ``limits`` of an anchor are the upper limits of its slots, descending; rows above the first belong to none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, best = None, [], None
        for batch in batches:
            place = np.array([batch.column("block").to_numpy(), batch.column("part").to_numpy()])
            cuts = np.flatnonzero(np.any(place[:, 1:] != place[:, :-1], axis=0)) + 1
            for at, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
                if at == end:
                    continue
                if tile != tuple(place[:, at]):
                    if best:
                        yield results(held, best)
                    tile, held, best = tuple(place[:, at]), [], None
                some = batch.slice(at, end - at)
                split = int(np.count_nonzero(some.column("limits").is_valid().to_numpy(zero_copy_only=False)))  # anchors come first
                if split:
                    held.append(some.slice(0, split))
                if split < some.num_rows and held:
                    if best is None:
                        joined = pa.Table.from_batches(held).combine_chunks()
                        column = lambda name: joined.column(name).combine_chunks()
                        limits = column("limits")
                        slots = np.full((len(limits), max(1, int(limits.value_lengths().to_numpy().max()))), _LEAST)
                        slots[np.arange(slots.shape[1]) < limits.value_lengths().to_numpy()[:, None]] = limits.flatten().to_numpy()
                        held = [column("key").to_numpy(), column("label").to_numpy(), _matrix(column("vector")), slots]
                        best = [np.zeros(0, np.int64)] * 3
                    best = compared(held, best, some.slice(split))
        if best:
            yield results(held, best)

    def compared(held: list, best: list, some: pa.RecordBatch) -> list:
        keys, labels, vectors, slots = held
        own, marks, matrix = some.column("key").to_numpy(), some.column("label").to_numpy(), _matrix(some.column("vector"))
        step = max(1, _STEP // len(keys))
        for at in range(0, len(own), step):
            score = _products(vectors, matrix[at:at + step])
            fits = (labels[:, None] == marks[at:at + step]) == same_label
            fits &= keys[:, None] != own[at:at + step]
            found = [best]
            for slot in range(slots.shape[1]):
                below = slots[:, slot + 1] if slot + 1 < slots.shape[1] else np.full(len(keys), _LEAST)
                here = np.where(fits & (score <= slots[:, slot, None]) & (score > below[:, None]), score, _LEAST)
                least = np.partition(here, -k, axis=1)[:, -k] if here.shape[1] > k else np.full(len(keys), _LEAST)
                a, b = np.nonzero((here >= least[:, None]) & (here > _LEAST))  # with all that tie for the last place
                found.append([a * slots.shape[1] + slot, here[a, b], own[at + b]])
            joined = [np.concatenate(c) for c in zip(*found)]
            first = _first(*joined, k)
            best = [c[first] for c in joined]
        return best

    def results(held: list, best: list) -> pa.RecordBatch:
        group, score, key = best
        width = held[3].shape[1]
        return pa.RecordBatch.from_arrays([pa.array(held[0][group // width]), pa.array(group % width), pa.array(key), pa.array(score)],
                                          names=["anchor", "slot", "key", "score"])

    blocks, parts = tiles
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, salt: F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(n)).cast("int")
    tiled = (anchors.withColumn("block", dealt(blocks, "block")).withColumn("part", every(parts))
             .unionByName(rows.withColumn("limits", F.lit(None).cast("array<long>")).withColumn("part", dealt(parts, "part")).withColumn("block", every(blocks))))
    found = (tiled.repartition("block", "part").sortWithinPartitions("block", "part", F.col("limits").isNull())
             .mapInArrow(scan, "anchor long, slot long, key long, score long"))
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percents: tuple[int, int] = (30, 90),
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    Scores are inner products of the vectors' ``floor(scale * x)``; a negative's score lies within ``percents`` of the
    positive's.  Ties go to the smaller key.  Rows with a null key, label or vector, or a component that is null or not
    finite, take no part.  Of rows that share a key one counts: that of the smallest label and vector.  Shorter vectors
    are filled up with zeros.  Anchors without positives, and positives without negatives, give no rows.
    """
    # made once: both searches and retries read the same rows
    rows = (items.select(items[key].cast("long").alias("key"), items[label].cast("long").alias("label"), items[vector].alias("vector"), is_anchor.alias("is_anchor"))
            .where("key is not null and label is not null and vector is not null")
            .where(F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))
            .groupBy("key").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("key", "row.*"))
    rows = stored(rows, "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    tiles = max(1, -(-anchors.count() // ANCHORS)), max(LEAST_PARTS, -(-rows.count() // ROWS))
    everything = F.array(F.lit(2**63 - 1))  # one slot that holds all scores
    alike = stored(_best(rows, anchors.withColumn("limits", everything), tiles, positives, True)
                   .select("anchor", F.col("key").alias("positive"), F.col("score").alias("positive_score")), "positives")
    low, high = percents
    upper = F.floor((high * F.col("positive_score").cast("decimal(20,0)")) / 100).cast("long")
    limits = alike.groupBy("anchor").agg(F.sort_array(F.collect_set(upper), asc=False).alias("limits"))  # ``positives`` values at most
    asking = anchors.join(limits, anchors["key"] == limits["anchor"]).drop("anchor")
    others = _best(rows, asking, tiles, negatives, False).select("anchor", F.col("key").alias("negative"), F.col("score").alias("negative_score"))
    scores = F.col("negative_score").cast("decimal(20,0)") * 100
    merged = alike.join(others, "anchor").where(scores.between(low * F.col("positive_score").cast("decimal(20,0)"), high * F.col("positive_score").cast("decimal(20,0)")))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative")
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
                    "positive_score", "negative_score"))
