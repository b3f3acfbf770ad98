"""Top-N reports with ``Other`` and ``Total`` rows.

Inputs are already aggregated to one row per segment and label.  The top
rows come from ``row_number() <= n`` per segment, which Spark plans as a
window group limit: every map task keeps at most ``n`` rows per segment
before the shuffle, so a segment with millions of labels never lands whole
in one task.  Totals are ordinary partial/final aggregates.  Summary rows
carry a ``row_kind`` column instead of pretending to be labels, so a real
title called "Total" cannot collide with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

__all__ = ["top_n", "top_n_other_total", "top_n_distinct", "all_with_other_total", "segment_frame"]


def segment_frame(spark: SparkSession, segment_cols: list[str], values: list[tuple]) -> DataFrame:
    """A small frame listing the segments that must appear even when empty."""
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in segment_cols))


def top_n(df: DataFrame, segment: list[str], order: list[Column], n: int, rankable: Column | None = None,
          position: str = "position") -> DataFrame:
    """The first ``n`` rows of each segment under ``order`` with their 1-based position."""
    src = df if rankable is None else df.where(rankable)
    w = Window.partitionBy(*segment).orderBy(*order)
    return src.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def top_n_other_total(df: DataFrame, segment: list[str], order: list[Column], measures: list[str], n: int,
                      label_cols: list[str], rankable: Column | None = None,
                      segments: DataFrame | None = None) -> DataFrame:
    """Top ``n`` per segment plus ``other`` (total minus top, present even when 0) and ``total``.

    ``Total`` counts every row, including ones that may not rank (such as
    'unknown').  ``label_cols`` are kept on top rows and NULL elsewhere.
    ``segments`` lists segments that get ``other``/``total`` rows even with
    no data.
    """
    top = top_n(df, segment, order, n, rankable)
    totals = df.groupBy(*segment).agg(*[F.sum(m).alias(m) for m in measures])
    if segments is not None:
        totals = segments.join(totals, segment, "left")
    top_sums = top.groupBy(*segment).agg(*[F.sum(m).alias(f"_top_{m}") for m in measures])
    joined = totals.join(top_sums, segment, "left")
    zero = {m: F.lit(0).cast(df.schema[m].dataType) for m in measures}
    total_rows = joined.select(*segment, F.lit("total").alias("row_kind"), F.lit(None).cast("int").alias("position"),
                               *[F.lit(None).alias(c) for c in label_cols],
                               *[F.coalesce(F.col(m), zero[m]).alias(m) for m in measures])
    other_rows = joined.select(*segment, F.lit("other").alias("row_kind"), F.lit(None).cast("int").alias("position"),
                               *[F.lit(None).alias(c) for c in label_cols],
                               *[(F.coalesce(F.col(m), zero[m]) - F.coalesce(F.col(f"_top_{m}"), zero[m])).alias(m)
                                 for m in measures])
    top_rows = top.select(*segment, F.lit("top").alias("row_kind"), F.col("position").cast("int").alias("position"),
                          *label_cols, *measures)
    types = {c: df.schema[c].dataType for c in label_cols}

    def fix(frame):
        return frame.select(*segment, "row_kind", "position",
                            *[F.col(c).cast(types[c]).alias(c) for c in label_cols], *measures)

    return reduce(DataFrame.unionByName, [fix(top_rows), fix(other_rows), fix(total_rows)])


def top_n_distinct(detail: DataFrame, segment: list[str], label: str, entity: str, n: int,
                   extra: dict[str, Column] | None = None, order_label_asc: bool = True) -> DataFrame:
    """Top ``n`` labels by distinct ``entity``; ``other`` and ``total`` are recounted from detail.

    Distinct counts do not add up, so ``other`` is the distinct count over
    the detail rows of labels outside the top and ``total`` over all rows.
    ``extra`` holds additive aggregates (such as plain counts) computed the
    same way for every row kind.
    """
    extra = extra or {}
    per_label = detail.groupBy(*segment, label).agg(F.count_distinct(entity).alias("_distinct"),
                                                    *[e.alias(k) for k, e in extra.items()])
    top = top_n(per_label, segment, [F.col("_distinct").desc(), F.col(label).asc() if order_label_asc else F.col(label).desc()], n)
    # The top list holds at most n labels per segment: a proven bound, safe to broadcast.
    top_keys = F.broadcast(top.select(*segment, label))
    outside = detail.join(top_keys, [*segment, label], "left_anti")
    agg_cols = [F.count_distinct(entity).alias("_distinct"), *[e.alias(k) for k, e in extra.items()]]
    other = outside.groupBy(*segment).agg(*agg_cols)
    total = detail.groupBy(*segment).agg(*agg_cols)
    seg = total.select(*segment)
    other = seg.join(other, segment, "left").fillna(0, ["_distinct", *extra.keys()])

    def out_cols(kind, frame, pos, lab):
        return frame.select(*segment, F.lit(kind).alias("row_kind"), pos.cast("int").alias("position"),
                            lab.alias(label), "_distinct", *extra.keys())

    return reduce(DataFrame.unionByName, [
        out_cols("top", top, F.col("position"), F.col(label)),
        out_cols("other", other, F.lit(None), F.lit(None).cast(detail.schema[label].dataType)),
        out_cols("total", total, F.lit(None), F.lit(None).cast(detail.schema[label].dataType)),
    ])


def all_with_other_total(df: DataFrame, segment: list[str], label: str, order: list[Column], measures: list[str],
                         n: int, segments: DataFrame | None = None) -> DataFrame:
    """Every label row, plus ``other`` (labels outside the top ``n``; NULL sums when none) and ``total``.

    ``other`` is ``total`` minus the top ``n``, so only the group-limited top
    rows are ranked; no segment is ever sorted whole.
    """
    top = top_n(df, segment, order, n)
    top_sums = top.groupBy(*segment).agg(*[F.sum(m).alias(f"_top_{m}") for m in measures])
    total = df.groupBy(*segment).agg(F.count(F.lit(1)).alias("_labels"), *[F.sum(m).alias(m) for m in measures])
    if segments is not None:
        total = segments.join(total, segment, "left")
    joined = total.join(top_sums, segment, "left")
    has_other = F.coalesce(F.col("_labels"), F.lit(0)) > n
    other = joined.select(*segment, *[F.when(has_other, F.col(m) - F.col(f"_top_{m}")).alias(m) for m in measures])
    null_label = F.lit(None).cast(df.schema[label].dataType).alias(label)
    return reduce(DataFrame.unionByName, [
        df.select(*segment, F.lit("title").alias("row_kind"), F.col(label), *measures),
        other.select(*segment, F.lit("other").alias("row_kind"), null_label, *measures),
        joined.select(*segment, F.lit("total").alias("row_kind"), null_label, *measures),
    ])
