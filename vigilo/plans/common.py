"""Building blocks shared by the report plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions.columns import norm
from vigilo.sources.tables import Tables

HOSTING = ["ugc", "cyberlocker", "hybrid"]
P2P = "p2p"
INFRINGING = 2
SECOND_CLASS = [23, 63]
MIB = 1048576.0


def infringing(c: str = "classification") -> Column:
    return F.col(c) == INFRINGING


def noticed(c: str = "notice_count") -> Column:
    return F.col(c) > 0


def removed(c: str = "removed_at") -> Column:
    return F.col(c).isNotNull()


def count_when(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_when(cond: Column, value: Column) -> Column:
    """Sum of ``value`` where ``cond`` holds; 0 (not NULL) when nothing matches."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")


def rank_snapshot(t: Tables, first_day: str, last_day: str) -> DataFrame:
    """``(site_id, rank, top_country)`` on the latest snapshot day in ``[first_day, last_day]``.

    The snapshot day is one date for all sites.  Rank 0 or NULL is missing,
    top country 'unknown' is missing; several rows give the least rank.
    """
    ranks = t.read("site_ranks")
    snap = (ranks.where((F.col("day") >= F.lit(first_day).cast("date")) & (F.col("day") <= F.lit(last_day).cast("date")))
            .agg(F.max("day").alias("snap_day")))
    # One row: a proven size bound.
    on_day = ranks.join(F.broadcast(snap), F.col("day") == F.col("snap_day"))
    return (on_day.groupBy("site_id")
            .agg(F.min(F.when(F.col("rank") != 0, F.col("rank"))).alias("rank"),
                 F.min(F.when(F.col("top_country") != "unknown", F.col("top_country"))).alias("top_country")))


def estimate_value() -> Column:
    """A document's estimate: the sum of its non-null values, exact in decimal(38,8)."""
    return F.aggregate(
        F.coalesce(F.col("values"), F.array().cast("array<double>")),
        F.lit(0).cast("decimal(38,8)"),
        lambda acc, x: (acc + F.coalesce(x.cast("decimal(38,8)"), F.lit(0).cast("decimal(38,8)"))).cast("decimal(38,8)"),
    )


def estimate_documents(t: Tables, kinds=("estimate", "estimate_v1")) -> DataFrame:
    """Estimate documents of the given kinds, repeats once, with ``kind`` normalised and ``value``."""
    docs = t.read("estimate_docs").where(norm("kind").isin(list(kinds)))
    docs = docs.dropDuplicates(["doc_id"])
    return docs.withColumn("kind", norm("kind")).withColumn("value", estimate_value())


def cms_documents(t: Tables) -> DataFrame:
    docs = t.read("estimate_docs").where(norm("kind") == "cms").dropDuplicates(["doc_id"])
    return docs.select("doc_id", "day", "site_id", "title", "channel",
                       F.col("cms.claims").alias("claims"), F.col("cms.claim_views").alias("claim_views"))


def name_raw_title(t: Tables, df: DataFrame, col: str = "title") -> DataFrame:
    """``title_name`` for rows that carry only raw title text: alias canonical, else trimmed raw; lower-cased."""
    a = t.aliases()
    out = df.withColumn("_alias_key", norm(col)).join(a, F.col("_alias_key") == F.col("alias_key"), "left")
    return (out.withColumn("title_name", F.lower(F.coalesce(F.col("canonical"), F.trim(F.col(col)))))
            .drop("_alias_key", "alias_key", "canonical"))


def catalogue_title(t: Tables, df: DataFrame, out: str = "title_name") -> DataFrame:
    """Lower-cased catalogue title of ``title_id`` (NULL for unknown ids)."""
    titles = t.titles().select("title_id", F.lower(F.col("title")).alias(out))
    return df.join(titles, "title_id", "left")
