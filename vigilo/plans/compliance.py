"""Compliance reports: reported versus removed, removal latency and enforcement summaries.

These reports date a month on a UTC-7 business clock and count a removal
only when it happened before the month end ``E``.  Views gained come from
cumulative counter readings with the greatest earlier reading as baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.columns import business_day, norm, seconds_between, ts_lit, whole_hours
from vigilo.functions.periods import Period
from vigilo.plans.common import count_when, infringing
from vigilo.plans.daily import NOTICE_ROUNDS, notice_round, tracking_status
from vigilo.sources.tables import Tables


def tracked_titles(t: Tables, stopped_after: str) -> DataFrame:
    """Titles tracked now (they have a setting) or stopped on or after ``stopped_after``."""
    return t.titles().where(F.col("setting_id").isNotNull() | (F.col("stop_at") >= ts_lit(stopped_after)))


def active_titles(t: Tables, as_of: str) -> DataFrame:
    """Titles active at ``as_of``: not deleted, with a setting, started and not stopped a day or more before."""
    at = ts_lit(as_of)
    return t.titles().where(~F.col("deleted") & F.col("setting_id").isNotNull()
                            & (F.col("stop_at").isNull() | (F.col("stop_at") + F.expr("INTERVAL 1 DAY") > at))
                            & (F.col("start_at") <= at))


def period_view_gains(t: Tables, first_day: str, end_day: str) -> DataFrame:
    """Per match: greatest(max reading in [first_day, end_day) - max reading before first_day, 0).

    One grouped pass over the readings with two conditional maxima.
    """
    lo, hi = ts_lit(first_day), ts_lit(end_day)
    r = t.read("view_history").where(F.col("view_count").isNotNull() & (F.col("observed_at") < hi))
    agg = r.groupBy("match_id").agg(F.max(F.when(F.col("observed_at") >= lo, F.col("view_count"))).alias("_in"),
                                    F.max(F.when(F.col("observed_at") < lo, F.col("view_count"))).alias("_before"))
    gained = F.greatest(F.coalesce("_in", F.lit(0)) - F.coalesce("_before", F.lit(0)), F.lit(0))
    return agg.select("match_id", gained.cast("bigint").alias("views_gained"))


def _reported(t: Tables, period: Period, tenant: int, channels: list[str], extra: Column | None = None) -> DataFrame:
    m = t.current_matches().where((F.col("tenant_id") == tenant) & infringing() & period.contains("first_notice_at"))
    if extra is not None:
        m = m.where(extra)
    return t.hosted(m).where(F.col("channel").isin(channels))


def site_compliance_monthly(t: Tables, period: Period, stopped_after: str, views_month: tuple[str, str],
                            tenant: int = 1, long_form_seconds: int = 600) -> DataFrame:
    """By channel, site, long-form flag and host country: reported, removed by period end, by notice count, views gained."""
    m = _reported(t, period, tenant, ["ugc", "hybrid"], F.col("notice_count") > 0)
    m = m.join(tracked_titles(t, stopped_after).select("title_id"), "title_id", "left_semi")
    m = m.join(period_view_gains(t, *views_month), "match_id", "left")
    gone = F.col("removed_at") < ts_lit(period.end)
    return (m.groupBy("channel", "site_id", (F.col("clip_seconds") >= long_form_seconds).alias("long_form"),
                      F.col("site_country").alias("country_code"))
            .agg(F.count(F.lit(1)).alias("reported"), count_when(gone).alias("removed"),
                 count_when(gone & (F.col("notice_count") == 1)).alias("removed_one"),
                 count_when(gone & (F.col("notice_count") > 1)).alias("removed_several"),
                 F.coalesce(F.sum("views_gained"), F.lit(0)).cast("bigint").alias("views_gained")))


def title_compliance_monthly(t: Tables, period: Period, stopped_after: str, views_month: tuple[str, str],
                             tenant: int = 1, long_form_seconds: int = 600) -> DataFrame:
    """By content type, title, tier and long-form flag: reported, removed by period end and views gained."""
    m = _reported(t, period, tenant, ["ugc", "hybrid"], F.col("notice_count") > 0)
    m = m.join(tracked_titles(t, stopped_after).select("title_id", "tier"), "title_id")
    m = m.join(period_view_gains(t, *views_month), "match_id", "left")
    gone = F.col("removed_at") < ts_lit(period.end)
    return (m.groupBy(norm("content_type").alias("content_type"), norm("title").alias("title"),
                      F.col("tier").cast("int").alias("tier"), (F.col("clip_seconds") >= long_form_seconds).alias("long_form"))
            .agg(F.count(F.lit(1)).alias("reported"), count_when(gone).alias("removed"),
                 F.coalesce(F.sum("views_gained"), F.lit(0)).cast("bigint").alias("views_gained")))


LATENCY_BUCKETS = [("under_1d", None, 1), ("d1_3", 1, 3), ("d3_5", 3, 5), ("d5_7", 5, 7), ("d7_plus", 7, None)]


def latency_bucket(start: str, end: str, lo_days: int | None, hi_days: int | None) -> Column:
    """``end`` in ``[start + lo_days, start + hi_days)``; open ends are unbounded (negative latency lands first)."""
    cond = F.lit(True)
    if lo_days is not None:
        cond = cond & (F.col(end) >= F.col(start) + F.make_dt_interval(F.lit(lo_days)))
    if hi_days is not None:
        cond = cond & (F.col(end) < F.col(start) + F.make_dt_interval(F.lit(hi_days)))
    return cond


def removal_latency_monthly(t: Tables, period: Period, stopped_after: str, tenant: int = 1) -> DataFrame:
    """Removals before the period end by time from first notice, in five buckets, per channel and site."""
    m = _reported(t, period, tenant, ["ugc", "hybrid"], F.col("notice_count") > 0)
    m = m.join(tracked_titles(t, stopped_after).select("title_id"), "title_id", "left_semi")
    gone = F.col("removed_at") < ts_lit(period.end)
    buckets = [count_when(gone & latency_bucket("first_notice_at", "removed_at", lo, hi)).alias(name)
               for name, lo, hi in LATENCY_BUCKETS]
    return m.groupBy("channel", "site_id").agg(*buckets, count_when(gone).alias("removed"))


def compliance_year_to_date(t: Tables, period: Period, tenant: int = 1) -> DataFrame:
    """Year to date per channel and active title: reported, removed before the period end, and the removed share."""
    m = _reported(t, period, tenant, ["ugc", "hybrid"])
    m = m.join(active_titles(t, period.end).select("title_id"), "title_id", "left_semi")
    gone = F.col("removed_at") < ts_lit(period.end)
    agg = (m.groupBy("channel", norm("title").alias("title"))
           .agg(F.count(F.lit(1)).alias("reported"), count_when(gone).alias("removed")))
    return agg.withColumn("compliant", F.try_divide(F.col("removed").cast("double"), F.col("reported").cast("double")))


def compliance_ytd_long_form(t: Tables, period: Period, tenant: int = 1, offset_hours: int = 7,
                             long_form_seconds: int = 600) -> DataFrame:
    """Year to date per month, channel, site and title: clips over the long-form length reported and removed."""
    m = _reported(t, period, tenant, ["ugc", "hybrid"], F.col("clip_seconds") > long_form_seconds)
    gone = F.col("removed_at") < ts_lit(period.end)
    month = F.trunc(business_day("first_notice_at", offset_hours), "month")
    return (m.groupBy(month.alias("month"), "channel", "site_id", norm("title").alias("title"))
            .agg(F.count(F.lit(1)).alias("reported"), count_when(gone).alias("removed")))


def long_form_by_title(t: Tables, period: Period, tenant: int = 1, long_form_seconds: int = 600) -> DataFrame:
    """Infringing clips longer than the long-form length, by content type, tier and title, for active titles."""
    m = _reported(t, period, tenant, ["ugc", "hybrid"], F.col("clip_seconds") > long_form_seconds)
    m = m.join(active_titles(t, period.end).select("title_id", "tier"), "title_id")
    return (m.groupBy(norm("content_type").alias("content_type"), F.col("tier").cast("int").alias("tier"),
                      norm("title").alias("title"))
            .agg(F.count(F.lit(1)).alias("reported")))


def focus_site_summary(t: Tables, period: Period, site_ids: list[int], tenant: int = 1) -> DataFrame:
    """For chosen sites: reported, removed by period end and views, by content type."""
    m = t.current_matches().where((F.col("tenant_id") == tenant) & infringing() & period.contains("first_notice_at")
                                  & F.col("site_id").isin(site_ids))
    gone = F.col("removed_at") < ts_lit(period.end)
    return (m.groupBy("site_id", norm("content_type").alias("content_type"))
            .agg(F.count(F.lit(1)).alias("reported"), count_when(gone).alias("removed"),
                 F.sum("view_count").cast("bigint").alias("views")))


def site_scorecard(t: Tables, period: Period, site_ids: list[int]) -> DataFrame:
    """Per watched site: matches, mean hours to notice and to removal, notices by round, removed, not removed, ratio."""
    m = t.current_matches().where(F.col("site_id").isin(site_ids) & infringing() & period.contains("created_at"))
    was_noticed = F.col("notice_count") > 0
    gone = F.col("removed_at").isNotNull()

    def hours(a, b):
        return seconds_between(a, b) / F.lit(3600.0)

    per_site = (m.groupBy("site_id")
                .agg(F.count(F.lit(1)).alias("count"),
                     F.avg(F.when(was_noticed, hours("created_at", "first_notice_at"))).alias("hours_to_notice"),
                     F.avg(F.when(was_noticed & gone, hours("first_notice_at", "removed_at"))).alias("hours_to_removal"),
                     count_when(was_noticed & gone).alias("removed"),
                     count_when(was_noticed & ~gone).alias("not_removed")))
    notices = t.read("notices").join(m.select("match_id", "site_id"), "match_id")
    rounds = (notices.groupBy("site_id")
              .agg(*[F.count_distinct(F.when(notice_round(F.col("subject"), p), F.col("notice_id"))).alias(k)
                     for k, p in zip(["first", "second", "third"], NOTICE_ROUNDS.values())]))
    spine = t.spark.createDataFrame([(s,) for s in site_ids], "site_id bigint")
    out = spine.join(per_site, "site_id", "left").join(rounds, "site_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    ratio = F.try_divide(F.lit(100.0) * F.coalesce("removed", F.lit(0)), F.col("not_removed").cast("double"))
    return out.select("site_id", z("count"), "hours_to_notice", "hours_to_removal", z("first"), z("second"), z("third"),
                      z("removed"), z("not_removed"),
                      F.when(F.coalesce("not_removed", F.lit(0)) > 0, ratio).alias("ratio"))


def enforcement_summary(t: Tables, first_month: str, last_month: str, tenant: int = 1) -> DataFrame:
    """Monthly ugc enforcement: clips noticed, file-less clips removed, views and all-time views to each month end."""
    lo = F.lit(first_month + "-01").cast("date")
    hi = F.add_months(F.lit(last_month + "-01").cast("date"), 1)
    m = t.hosted(t.current_matches().where((F.col("tenant_id") == tenant) & (F.col("notice_count") > 0)))
    m = m.where((F.col("channel") == "ugc") & (F.col("first_notice_at") >= lo.cast("timestamp_ntz"))
                & (F.col("first_notice_at") < hi.cast("timestamp_ntz")))
    per_month = (m.groupBy(F.trunc(F.to_date("first_notice_at"), "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("noticed"),
                      count_when(F.col("removed_at").isNotNull() & F.col("file_id").isNull()).alias("removed"),
                      F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views")))
    months = t.spark.range(1).select(F.explode(F.sequence(lo, F.add_months(hi, -1), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = months.join(per_month, "month", "left").fillna(0, ["noticed", "removed", "views"])
    # One row per calendar month: the running window is bounded by the number of months.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return out.select("month", F.col("noticed").cast("bigint"), F.col("removed").cast("bigint"),
                      F.col("views").cast("bigint"), F.sum("views").over(w).cast("bigint").alias("all_time_views"))


def site_response_time(t: Tables, period: Period) -> DataFrame:
    """Per site: noticed, removed and mean whole hours from notice to removal over removed clips only."""
    m = t.current_matches().where(infringing() & period.contains("first_notice_at"))
    gone = F.col("removed_at").isNotNull()
    return (m.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("noticed"), count_when(gone).alias("removed"),
                 F.avg(F.when(gone, whole_hours("first_notice_at", "removed_at"))).alias("mean_hours")))


def tier_title_summary(t: Tables, as_of: str, tiers=(1, 2), content_types=("movie", "tv")) -> DataFrame:
    """Every tier 1 and 2 film and series with tracking status, noticed and removed infringements (0 when none)."""
    titles = t.titles().where(F.col("tier").isin(list(tiers)) & norm("content_type").isin(list(content_types)))
    m = t.current_matches().where(infringing() & (F.col("notice_count") > 0))
    per_title = (m.groupBy("title_id").agg(F.count(F.lit(1)).alias("noticed"),
                                          count_when(F.col("removed_at").isNotNull()).alias("removed")))
    out = titles.join(per_title, "title_id", "left")
    return out.select("title_id", "title", norm("content_type").alias("content_type"), F.col("tier").cast("int"),
                      tracking_status(as_of).alias("status"),
                      F.coalesce("noticed", F.lit(0)).cast("bigint").alias("noticed"),
                      F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"))


def _count_type(types: str, value: str) -> Column:
    return F.coalesce(F.size(F.filter(F.col(types), lambda x: F.lower(F.trim(x)) == value)), F.lit(0))


def filtering_volume(t: Tables) -> DataFrame:
    """Monthly recognition volume per region and for all regions: tasks, queries, TV and film matches."""
    tasks = t.read("tasks").select(F.trunc(F.to_date("created_at"), "month").alias("month"),
                                   norm("region").alias("region"), "query_count",
                                   _count_type("match_types", "tv").alias("tv"),
                                   _count_type("match_types", "film").alias("film"))
    agg = (tasks.rollup("month", "region")
           .agg(F.count(F.lit(1)).alias("tasks"), F.sum("query_count").cast("bigint").alias("queries"),
                F.sum("tv").cast("bigint").alias("tv_matches"), F.sum("film").cast("bigint").alias("film_matches"),
                F.grouping("month").alias("_gm"), F.grouping("region").alias("_gr")))
    return (agg.where(F.col("_gm") == 0)
            .select("month", F.when(F.col("_gr") == 1, F.lit("all")).otherwise(F.col("region")).alias("region"),
                    "tasks", "queries", "tv_matches", "film_matches"))
