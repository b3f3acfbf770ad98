"""Counting units: one per match, or one per file item of the match's file.

File items are first reduced to one row per file (with conditional item
aggregates), so the join to matches is one row per file instead of a
fan-out over items: aggregate before join.  Matches that count per match
never enter the join, so their NULL ``file_id`` cannot pile up in one
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = ["file_summary", "expand_units", "ITEM_BYTES", "ITEMS", "ITEMS_REMOVED"]

ITEMS = "n_items"
ITEM_BYTES = "item_bytes"
ITEMS_REMOVED = "n_items_removed"


def file_summary(file_items: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``file_id`` over its distinct items (rows equal in ``item_id`` are copies).

    Always has ``n_items``, ``item_bytes`` and ``n_items_removed``; ``extra``
    adds conditional item aggregates (evaluated on distinct items).
    """
    items = (file_items.where(F.col("file_id").isNotNull())
             .groupBy("file_id", "item_id")
             .agg(F.max("file_bytes").alias("file_bytes"), F.max("removed_at").alias("removed_at")))
    aggs = [F.count(F.lit(1)).alias(ITEMS), F.sum("file_bytes").alias(ITEM_BYTES),
            F.count_if(F.col("removed_at").isNotNull()).alias(ITEMS_REMOVED)]
    aggs += [c.alias(k) for k, c in (extra or {}).items()]
    return items.groupBy("file_id").agg(*aggs)


def expand_units(matches: DataFrame, files: DataFrame, itemized: Column) -> DataFrame:
    """Adds ``units`` and ``per_item`` to each match, in one pass over the matches.

    Matches where ``itemized`` holds count once per item of their file
    (``units = n_items``, item aggregates attached); file-backed ones without
    items, or without a file, give no row.  Others count once, with NULL item
    aggregates.  The join key is ``(0, file_id)`` for itemized matches and
    ``(1, match_id)`` for the rest: the latter never meets a file, yet keys
    stay distinct, so the per-match rows spread evenly over the shuffle
    instead of piling up under one NULL key.
    """
    flag = F.coalesce(itemized, F.lit(False)) & F.col("file_id").isNotNull()
    keyed = (matches.withColumn("_per_item", flag)
             .withColumn("_jk_kind", F.when(flag, F.lit(0)).otherwise(F.lit(1)))
             .withColumn("_jk_id", F.when(flag, F.col("file_id")).otherwise(F.col("match_id"))))
    item_cols = [c for c in files.columns if c != "file_id"]
    right = files.select(F.lit(0).alias("_jk_kind"), F.col("file_id").alias("_jk_id"), *item_cols)
    joined = keyed.join(right, ["_jk_kind", "_jk_id"], "left")
    has_items = F.col(ITEMS).isNotNull()
    dropped = F.coalesce(itemized, F.lit(False)) & ~(F.col("_per_item") & has_items)
    return (joined.where(~dropped)
            .withColumn("units", F.when(F.col("_per_item"), F.col(ITEMS)).otherwise(F.lit(1)).cast("bigint"))
            .withColumnRenamed("_per_item", "per_item")
            .drop("_jk_kind", "_jk_id"))
