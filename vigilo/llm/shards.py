"""Weighted rendezvous hashing: which shard a record belongs to.

Every record scores every shard with a hash of its key and the shard's
number, and goes to the shard with the best score.  A new shard can only win
records for itself, so growing from ``n`` to ``n + 1`` shards moves about one
record in ``n + 1`` and never moves one between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in so many blocks at once.
BLOCKS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) with the greatest ``weight / -ln(u)``, ``u`` uniform by key and shard.

    Shards with a larger weight get proportionally more records; ties go to the higher shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(2**53)
        draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], blocks: int = BLOCKS) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's gapless number from 0 within its shard; columns that have these names are replaced.

    Records with a null key are placed by all their values.  Slots follow a fixed hash of the key, so a recomputed
    task numbers its rows as before: rows are counted per shard and block, the counts (``shards * blocks`` rows at
    most) become offsets, and each block numbers its own rows.  Equal rows are interchangeable.
    """
    others = [F.col(f"`{c}`") for c in records.columns]
    stable = F.coalesce(F.col(f"`{key}`").cast("string"), F.concat(F.lit("null:"), F.xxhash64(*others).cast("string")))
    placed = (records.withColumn("shard", shard_of(stable, weights))
              .withColumn("_order", F.xxhash64(stable, F.lit("slot")))
              .withColumn("_block", F.pmod(F.xxhash64("_order", *others), F.lit(blocks)).cast("int")))
    counts = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_block").orderBy("_order", *others)
    return (placed.withColumn("_row", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", "_block"])
            .withColumn("slot", F.col("_offset") + F.col("_row"))
            .drop("_block", "_order", "_row", "_offset"))
