"""End-to-end runs that compose the reports and write their tables.

Each run is a plain function: it reads, computes with the plan functions,
writes with the idempotent period writers and returns a summary of what it
wrote (one row per table and period, counted by Spark from the written
data).  Nothing here schedules anything.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.functions.columns import norm
from vigilo.functions.periods import business_month, trailing_year
from vigilo.plans import daily, quality, rankings
from vigilo.plans.common import estimate_value
from vigilo.sources.io import export_daily, publish_with_snapshot, replace_periods, write_table
from vigilo.sources.tables import Tables


def _days(first: str, last: str) -> list[dt.date]:
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]


def _summary(t: Tables, written: dict[str, str], period_col: str) -> DataFrame:
    parts = [t.spark.read.parquet(path).groupBy(F.col(period_col).cast("string").alias("period"))
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "period", "rows")
             for name, path in written.items()]
    return reduce(DataFrame.unionByName, parts)


def isp_daily_backfill(t: Tables, target: str, first_day: str, last_day: str, offset_hours: int = 8) -> DataFrame:
    """Recomputes the daily ISP facts for a range of business days and replaces exactly those days."""
    facts = daily.isp_daily(t, offset_hours, first_day, last_day)
    replace_periods(facts, target, "day", _days(first_day, last_day))
    return t.spark.read.parquet(target)


EXPORT_COLUMNS = ["match_id", "tenant_id", "title_id", "site_id", "classification", "notice_count", "view_count",
                  "created_at", "first_notice_at", "removed_at", "url", "clip_title"]


def match_daily_export(t: Tables, target: str, days: list | None = None, offset_hours: int = 8) -> DataFrame:
    """Current matches exported as one folder per business day of creation (line breaks flattened)."""
    export_daily(t.current_matches().select(*EXPORT_COLUMNS), target, "created_at", days, offset_hours, ["url", "clip_title"])
    return t.spark.read.parquet(target).select("day", *EXPORT_COLUMNS)


#: What estimate documents declare; fields that a document lacks are null.
ESTIMATE_DOCUMENT = ("doc_id string, kind string, day date, site_id bigint, match_id bigint, title string, channel string, values array<double>, "
                     "cms struct<claims: bigint, claim_views: bigint>")


def estimate_docs_load(t: Tables, target: str, rollup_target: str, days: list | None = None) -> DataFrame:
    """Loads estimate documents into a daily fact per match and estimator, and a site and title rollup.

    Documents are read with their declared schema, repeats counted once,
    each document's estimate is the exact decimal sum of its non-null
    values, and loaded days are replaced idempotently.
    """
    docs = t.spark.read.schema(ESTIMATE_DOCUMENT).parquet(t.path("estimate_docs")).where(norm("kind").isin("estimate", "estimate_v1")).dropDuplicates(["doc_id"])
    fact = (docs.groupBy("day", "site_id", "match_id", norm("kind").alias("estimator"))
            .agg(F.round(F.sum(estimate_value()), 8).cast("decimal(28,8)").alias("estimate")))
    by_title = (docs.withColumn("value", estimate_value())
                .groupBy("day", "site_id", F.lower(F.trim("title")).alias("title"))
                .agg(F.sum("value").cast("decimal(28,8)").alias("estimate")))
    if days is None:
        write_table(fact.hint("rebalance", "day"), target, "overwrite", ["day"])
        write_table(by_title.hint("rebalance", "day"), rollup_target, "overwrite", ["day"])
    else:
        replace_periods(fact, target, "day", days)
        replace_periods(by_title, rollup_target, "day", days)
    return t.spark.read.parquet(target).select("day", "site_id", "match_id", "estimator", "estimate")


def publish_site_ranking(t: Tables, live: str, snapshots: str, month: str, tenant: int = 1) -> DataFrame:
    """Publishes a month of the site ranking: archive the live table, then replace that month from staging."""
    period = business_month(month)
    last = (dt.date.fromisoformat(month + "-01") + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    staging = rankings.site_ranking(t, period, month + "-01", last.isoformat(), tenant).withColumn(
        "month", F.lit(month + "-01").cast("date"))
    publish_with_snapshot(t.spark, staging, live, snapshots, "month", month + "-01", f"{month}-published")
    return t.spark.read.parquet(live)


def monthly_report_pack(t: Tables, work: str, month: str, tenant: int = 1) -> DataFrame:
    """Monthly run: site, torrent, linking, search, ISP, title and consumption reports for the month and its trailing
    year; then the site ranking with platform claims among its removals is published, and what it replaces archived."""
    first = month + "-01"
    last = ((dt.date.fromisoformat(first) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)).isoformat()
    year_first = (dt.date.fromisoformat(first) - dt.timedelta(days=335)).replace(day=1).isoformat()
    m, y = business_month(month), trailing_year(month)
    # Every report reads the current state of each match: reduce the change extract once, write it to the
    # shared work folder (cutting the lineage) and let all reports read that table.
    state_path = f"{work}/current_matches"
    t.current_matches().write.mode("overwrite").parquet(state_path)
    t = t.using(t.spark.read.parquet(state_path))
    site_month = rankings.site_ranking(t, m, first, last, tenant)
    reports = {
        "site_ranking_monthly": site_month,
        "site_ranking_trailing_year": rankings.site_ranking(t, y, "1900-01-01", last, tenant),
        "torrent_host_ranking": rankings.torrent_host_ranking(t, m),
        "torrent_host_ranking_trailing_year": rankings.torrent_host_ranking(t, y),
        "linking_site_summary": rankings.linking_site_summary(t, m),
        "linking_site_summary_trailing_year": rankings.linking_site_summary(t, y),
        "search_engine_summary": rankings.search_engine_summary(t, m),
        "search_engine_summary_trailing_year": rankings.search_engine_summary(t, y),
        "isp_ranking_monthly": rankings.isp_ranking(t, m),
        "isp_ranking_trailing_year": rankings.isp_ranking(t, y),
        "title_ranking_monthly": rankings.title_ranking(t, m, tenant),
        "title_ranking_trailing_year": rankings.title_ranking(t, y, tenant),
        "title_consumption_monthly": rankings.title_consumption(t, first, last, m),
        "title_consumption_trailing_year": rankings.title_consumption(t, year_first, last, y),
        "blend_platform_claims": rankings.blend_platform_claims(
            site_month.where((F.col("channel") == "ugc") & (F.col("row_kind") == "top")),
            rankings.site_claims(t, first, last)),
    }
    written = {}
    for name, df in reports.items():
        path = f"{work}/{name}"
        replace_periods(df.withColumn("month", F.lit(first).cast("date")), path, "month", [first])
        written[name] = path
    stored = {name: t.spark.read.parquet(written[name]).where(F.col("month") == F.lit(first).cast("date"))
              for name in ("site_ranking_monthly", "blend_platform_claims")}
    written["published_sites"] = f"{work}/published_sites"
    publish_with_snapshot(t.spark, corrected_ranking(stored["site_ranking_monthly"], stored["blend_platform_claims"]), written["published_sites"],
                          f"{work}/archive", "month", first, month)
    return _summary(t, written, "month")


def corrected_ranking(ranking: DataFrame, blended: DataFrame) -> DataFrame:
    """The site ranking with the ugc removals of ``blended``; the ugc total grows as its top rows do."""
    more = blended.select("site_id", (F.col("removed") - F.col("removed_raw")).alias("_more"))
    added = more.agg(F.coalesce(F.sum("_more"), F.lit(0)).alias("_added"))  # one row
    ugc = F.col("channel") == "ugc"
    change = F.when(ugc & (F.col("row_kind") == "top"), F.coalesce("_more", F.lit(0))).when(ugc & (F.col("row_kind") == "total"), F.col("_added")).otherwise(0)
    out = ranking.join(more, "site_id", "left").join(F.broadcast(added))
    return out.withColumn("removed", (F.col("removed") + change).cast("bigint")).select(*ranking.columns)


def quality_monitor_daily(t: Tables, day: str, as_of: str, drop_grains: list, offset_hours: int = 8) -> DataFrame:
    """Runs the has-data, not-all-zero, drop, freshness and removal-bound checks; returns the failures."""
    d = dt.date.fromisoformat(day)
    month_first = d.replace(day=1).isoformat()
    bound = quality.check_rate_bound(t, offset_hours)
    bound_rows = bound.select(F.lit("rate_bound").alias("check"),
                              F.concat_ws("/", F.col("site_id").cast("string"), F.col("title")).alias("subject"),
                              F.col("day").alias("period"), F.col("rate").alias("value"), F.lit(False).alias("passed"))
    checks = [
        quality.check_has_data(t, day),
        quality.check_not_all_zero(t, month_first, day, offset_hours=offset_hours),
        quality.check_drop(t, drop_grains, offset_hours=offset_hours),
        quality.check_freshness(t, as_of),
        bound_rows,
    ]
    return reduce(DataFrame.unionByName, checks).where(~F.col("passed"))
