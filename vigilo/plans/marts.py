"""Published tables that dashboards read, and reports on the whole history of a title or tenant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.columns import business_day
from vigilo.functions.periods import business_month, trailing_year
from vigilo.operators.ranking import segment_frame, top_n_other_total
from vigilo.plans import daily, rankings
from vigilo.plans.common import infringing, sum_when
from vigilo.sources.io import publish_with_snapshot, replace_periods, write_table
from vigilo.sources.tables import Tables, current_matches


def reappearance_after_removal(t: Tables) -> DataFrame:
    """Per site: removed infringing copies, how many a new copy of the title followed, and the mean hours until it.

    The next copy is looked for within the removal's day first, then on later days by each day's first copy, so
    a title that floods one site is ordered a day at a time and never in one task.
    """
    copies = t.current_matches().where(infringing()).select("site_id", "title_id", "created_at", "removed_at")
    events = F.array(F.struct(F.col("created_at").alias("at"), F.col("created_at").alias("appeared")),
                     F.when(F.col("removed_at") >= F.col("created_at"),
                            F.struct(F.col("removed_at").alias("at"), F.lit(None).cast("timestamp_ntz").alias("appeared"))))
    e = (copies.select("site_id", "title_id", F.explode(events).alias("e")).where(F.col("e").isNotNull())
         .select("site_id", "title_id", "e.at", "e.appeared", F.to_date("e.at").alias("day")))
    # Latest first; removals precede copies that appear at the same moment, which don't follow them.
    later = Window.partitionBy("site_id", "title_id", "day").orderBy(F.col("at").desc(), F.col("appeared").asc_nulls_first())
    removals = (e.withColumn("same_day", F.min("appeared").over(later.rowsBetween(Window.unboundedPreceding, 0)))
                .where(F.col("appeared").isNull()))
    days = e.groupBy("site_id", "title_id", "day").agg(F.min("appeared").alias("first_copy"))
    later_days = Window.partitionBy("site_id", "title_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("site_id", "title_id", "day", F.min("first_copy").over(later_days).alias("later_day"))
    ended = removals.join(days, ["site_id", "title_id", "day"]).withColumn("next_at", F.coalesce("same_day", "later_day"))
    gap = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("next_at"))
    return (ended.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("removals"), F.count("next_at").alias("followed"),
                 F.count_distinct(F.when(F.col("next_at").isNotNull(), F.col("title_id"))).alias("titles"),
                 (F.avg(gap) / F.lit(3_600_000_000.0)).alias("mean_hours")))


def _noticed_clips(t: Tables) -> DataFrame:
    return t.hosted(t.current_matches().where(F.col("first_notice_at").isNotNull())).where(F.col("channel") == "ugc")


def archive_views(t: Tables, path: str, before: str) -> DataFrame:
    """Writes the opening balances: each tenant's views of ugc matches first noticed before the day ``before``."""
    old = _noticed_clips(t).where(F.col("first_notice_at") < F.lit(before).cast("timestamp_ntz"))
    write_table(old.groupBy("tenant_id").agg(F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("opening")), path, "overwrite")
    return t.spark.read.parquet(path)


def lifetime_views(t: Tables, balances: DataFrame, first_month: str, months: int = 12) -> DataFrame:
    """All-time views per tenant at the end of each of ``months`` months, on top of the archived ``balances``."""
    first = F.lit(first_month + "-01").cast("date")
    month = F.trunc("first_notice_at", "month")
    gained = (_noticed_clips(t).where((F.col("first_notice_at") >= first) & (F.col("first_notice_at") < F.add_months(first, months)))
              .groupBy("tenant_id", month.alias("month")).agg(F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views")))
    spine = (balances.select("tenant_id", "opening").unionByName(gained.select("tenant_id", F.lit(0).cast("bigint").alias("opening")))
             .groupBy("tenant_id").agg(F.sum("opening").alias("opening"))
             .withColumn("month", F.explode(F.sequence(first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH")))))
    so_far = Window.partitionBy("tenant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(gained, ["tenant_id", "month"], "left").withColumn("views", F.coalesce("views", F.lit(0)).cast("bigint"))
            .select("tenant_id", "month", "opening", "views", (F.col("opening") + F.sum("views").over(so_far)).alias("all_time_views")))


TITLE_FACT_KEYS = ["day", "site_id", "title"]
TITLE_FACT_MEASURES = ["units", "infringing_units", "removed_units"]


def title_fact(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Units, infringing units and removed units per created business day, site and title name."""
    u = daily.daily_units(t, t.named(t.hosted().where(F.col("channel").isin(daily.HOSTING))))
    return (u.groupBy(business_day("created_at", offset_hours).alias("day"), "site_id", F.col("title_name").alias("title"))
            .agg(F.sum("units").alias("units"), sum_when(infringing(), F.col("units")).alias("infringing_units"),
                 sum_when(daily.removal_counts(u), F.col("units")).alias("removed_units")))


def publish_title_fact(t: Tables, path: str) -> DataFrame:
    """Writes the whole title fact, one folder per day."""
    write_table(title_fact(t).hint("rebalance", "day"), path, "overwrite", ["day"])
    return t.spark.read.parquet(path)


def restate_title_fact(t: Tables, path: str, work: str, arrived_since: str, offset_hours: int = 8) -> DataFrame:
    """Brings the published title fact up to date with match rows loaded from ``arrived_since`` on; returns what changed.

    A new row can move its match between days, so the days of every version of the matches that arrived are
    restated, however old, and no others.  The change report and the new days are written under ``work`` before the
    fact is touched; a rerun finds the fact current and reports nothing.
    """
    spark, source = t.spark, t.read("matches")
    day = business_day("created_at", offset_hours)
    arrived = source.where(F.col("loaded_at") >= F.lit(arrived_since).cast("timestamp_ntz")).select("match_id").distinct()
    touched = source.join(arrived, "match_id", "left_semi").select(day.alias("day")).distinct()
    days = sorted(r["day"] for r in touched.collect())  # at most one row per calendar day
    current = current_matches(source).where(day.isin(days))
    title_fact(t.using(current), offset_hours).write.parquet(f"{work}/restated")
    restated = spark.read.parquet(f"{work}/restated")
    columns = TITLE_FACT_KEYS + TITLE_FACT_MEASURES
    sides = []
    for frame, now in ((spark.read.parquet(path).where(F.col("day").isin(days)), False), (restated, True)):
        sides.append(frame.select(*TITLE_FACT_KEYS, *[(F.col(m) if new == now else F.lit(0).cast("bigint")).alias(name)
                                                      for m in TITLE_FACT_MEASURES for name, new in ((f"old_{m}", False), (m, True))]))
    names = [name for m in TITLE_FACT_MEASURES for name in (f"old_{m}", m)]
    both = sides[0].unionByName(sides[1]).groupBy(*TITLE_FACT_KEYS).agg(*[F.sum(c).alias(c) for c in names])
    changed = reduce(lambda a, b: a | b, [F.col(f"old_{m}") != F.col(m) for m in TITLE_FACT_MEASURES])
    both.where(changed).write.parquet(f"{work}/changes")
    replace_periods(restated.select(*columns), path, "day", days)
    return spark.read.parquet(f"{work}/changes")


CHANNELS = ["ugc", "cyberlocker", "hybrid", "linking", "search", "p2p"]


def all_channel_sites(t: Tables, month: str, tenant: int = 1, n: int = 10) -> DataFrame:
    """Top sites of all six channels for a month and its trailing year, with Other and Total.

    Sites without a host country get the newest known top country of their visitors; removals never exceed
    what was found.
    """
    names = t.sites().select("site_id", F.col("name").alias("site"))
    parts = []
    for label, period in (("month", business_month(month)), ("year", trailing_year(month))):
        hosting = rankings.site_ranking(t, period, month + "-01", month + "-28", tenant, n)
        linking = rankings.linking_site_summary(t, period).select(F.lit("linking").alias("channel"), "site_id", "site",
                                                                  F.col("links").alias("infringing"), "removed")
        search = (rankings.search_engine_summary(t, period).join(names, "site_id")
                  .select(F.lit("search").alias("channel"), "site_id", "site", F.col("distinct").alias("infringing"),
                          F.col("removals").alias("removed")))
        others = top_n_other_total(linking.unionByName(search), ["channel"],
                                   [F.col("infringing").desc(), F.col("site").asc(), F.col("site_id").asc()],
                                   ["infringing", "removed"], n, ["site_id", "site"],
                                   segments=segment_frame(t.spark, ["channel"], [("linking",), ("search",)]))
        torrents = rankings.torrent_host_ranking(t, period, n).select(
            F.lit("p2p").alias("channel"), "row_kind", "position", F.lit(None).cast("bigint").alias("site_id"),
            F.col("host").alias("site"), F.col("hashes").alias("infringing"), "removed")
        # Other and Total stay even when a period has no torrent at all.
        kinds = segment_frame(t.spark, ["row_kind"], [("other",), ("total",)])
        missing = (kinds.join(torrents.select("row_kind"), "row_kind", "left_anti")
                   .select(F.lit("p2p").alias("channel"), "row_kind", F.lit(None).cast("int").alias("position"),
                           F.lit(None).cast("bigint").alias("site_id"), F.lit(None).cast("string").alias("site"),
                           F.lit(0).cast("bigint").alias("infringing"), F.lit(0).cast("bigint").alias("removed")))
        rows = reduce(DataFrame.unionByName, [hosting.select(*torrents.columns), others.select(*torrents.columns), torrents, missing])
        parts.append(rows.withColumn("period", F.lit(label)))
    known = t.read("site_ranks").where(F.col("top_country") != "unknown")
    seen = known.groupBy("site_id").agg(F.max(F.struct("day", "top_country"))["top_country"].alias("seen_country"))
    countries = (t.sites().select("site_id", "country_code").join(seen, "site_id", "left")
                 .select("site_id", F.coalesce("country_code", "seen_country").alias("country_code")))
    return (parts[0].unionByName(parts[1]).join(countries, "site_id", "left")
            .select("period", "channel", "row_kind", "position", "site_id", "site", F.col("infringing").cast("bigint").alias("infringing"),
                    F.least("removed", "infringing").cast("bigint").alias("removed"), "country_code"))


def publish_all_channel_sites(t: Tables, live: str, snapshots: str, month: str, tenant: int = 1) -> DataFrame:
    """Archives the live site report, then replaces only ``month`` in it; returns that month."""
    staging = all_channel_sites(t, month, tenant)
    publish_with_snapshot(t.spark, staging.withColumn("month", F.lit(month + "-01").cast("date")), live, snapshots, "month", month + "-01", month)
    return t.spark.read.parquet(live).where(F.col("month") == F.lit(month + "-01").cast("date")).select(*staging.columns)
