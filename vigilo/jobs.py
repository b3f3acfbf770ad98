"""Standard report runs: one function per report, taking ``(spark, data_dir)``.

Each job reads the input tables under ``data_dir`` and returns the report as
a lazy DataFrame with the standard parameters of the monthly cycle (report
month June 2024 on the 08:00 UTC business clock, tenant 1).  The underlying
plan functions take every parameter explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions.columns import ts_lit
from vigilo.functions.periods import Period, business_month, month_period, trailing_year
from vigilo.plans import compliance, daily, dashboard, enrichment, files, history, marts, operations, pipelines, quality, rankings, refresh
from vigilo.session import prepare, work_dir
from vigilo.streaming import jobs as streams
from vigilo.streaming import replica
from vigilo.sources.tables import Tables, current_matches

__all__ = [
    "site_ranking_monthly", "site_ranking_trailing_year",
    "title_site_daily", "removal_cohorts", "daily_views", "site_daily", "isp_daily", "isp_daily_wide",
    "country_daily", "noticed_cube", "title_tracking_daily", "notice_activity_daily", "duration_distribution",
    "match_listing", "match_notice_listing", "unactioned_links_weekly",
    "linking_site_summary", "search_engine_summary", "torrent_host_ranking", "title_ranking_monthly",
    "title_ranking_trailing_year", "isp_ranking_monthly", "isp_ranking_trailing_year", "title_consumption_monthly",
    "title_consumption_trailing_year", "channel_consumption", "title_month_to_date", "blend_platform_claims",
    "site_title_by_class", "title_by_class_zero_filled", "isp_totals_rollup",
    "site_compliance_monthly", "title_compliance_monthly", "removal_latency_monthly", "compliance_year_to_date",
    "compliance_ytd_long_form", "long_form_by_title", "focus_site_summary", "site_scorecard", "enforcement_summary",
    "site_response_time", "tier_title_summary", "filtering_volume",
    "match_status_and_type", "title_alias_merge", "site_rank_asof", "site_rank_filled_daily", "views_gained_monthly",
    "title_trailing_year_totals", "match_url_hosts", "site_display_names", "estimate_splice",
    "ops_kpi_sheet", "low_compliance_sites", "trailing_compliance", "channel_funnel_daily", "task_sla_daily",
    "throughput_daily", "distinct_peers_approx", "site_day_matrix",
    "check_has_data", "check_not_all_zero", "check_drop", "check_freshness", "check_rate_bound", "profile_tables",
    "match_replica_sync", "match_replica_stream", "stream_isp_daily_counts", "stream_trailing_compliance",
    "stream_restate_views", "stream_peer_dedup", "match_daily_export", "estimate_docs_load", "site_ranking_publish",
    "p2p_dashboard_backfill", "daily_dashboard_refresh", "monthly_report_pack", "quality_monitor_daily",
    "discovery_listing", "page_rank_extract", "alert_counts", "host_utilisation", "check_error_rate",
    "reappearance_after_removal", "lifetime_views", "dashboard_restatement", "all_channel_site_mart",
    "title_dashboard_mart", "warehouse_load", "client_report_export", "peer_reach_rollup", "title_families",
    "match_status_history", "open_copies_daily", "pre_release_leaks",
]

REPORT_MONTH = "2024-06"
TENANT = 1
AS_OF = "2024-07-01 00:00:00"
WATCHED_SITES = list(range(1, 13))
MAIN_VIDEO_SITE = 1
FOCUS_SITES = [1, 4]
# The compliance reports run on a UTC-7 business clock.
COMPLIANCE_MONTH = month_period(REPORT_MONTH, 7)
COMPLIANCE_YEAR = Period("2024-01-01 07:00:00", "2024-07-01 07:00:00")
STOPPED_AFTER = "2024-01-01 07:00:00"
VIEWS_MONTH = ("2024-06-01 00:00:00", "2024-07-01 00:00:00")
CHECK_DAY = "2024-06-30"
# Daily, weekly and monthly drop checks: (check, unit, first period, last period, periods compared, floor).
DROP_GRAINS = [
    ("drop_daily", "day", "2024-06-01", "2024-06-30", 20, 15.0),
    ("drop_weekly", "week", "2024-06-03", "2024-06-24", 2, 5.0),
    ("drop_monthly", "month", "2024-01-01", "2024-06-01", 3, 40.0),
]


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(prepare(spark), data_dir)


def site_ranking_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.site_ranking(_tables(spark, data_dir), business_month(REPORT_MONTH), "2024-06-01", "2024-06-30",
                                 tenant=TENANT)


def site_ranking_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.site_ranking(_tables(spark, data_dir), trailing_year(REPORT_MONTH), "1900-01-01", "2024-06-30",
                                 tenant=TENANT)


def title_site_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.title_site_daily(_tables(spark, data_dir))


def removal_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.removal_cohorts(_tables(spark, data_dir))


def daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_views(_tables(spark, data_dir))


def site_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.site_daily(_tables(spark, data_dir))


def isp_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.isp_daily(_tables(spark, data_dir))


def isp_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.isp_daily_wide(_tables(spark, data_dir))


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.country_daily(_tables(spark, data_dir))


def noticed_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.noticed_cube(_tables(spark, data_dir))


def title_tracking_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.title_tracking_daily(_tables(spark, data_dir), AS_OF)


def notice_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.notice_activity_daily(_tables(spark, data_dir), WATCHED_SITES, "2024-06-01", "2024-06-30")


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.duration_distribution(_tables(spark, data_dir))


def match_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.match_listing(_tables(spark, data_dir), TENANT, 1, month_period(REPORT_MONTH))


def match_notice_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.match_notice_listing(_tables(spark, data_dir), MAIN_VIDEO_SITE, month_period(REPORT_MONTH))


def unactioned_links_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.unactioned_links_weekly(_tables(spark, data_dir), Period("2024-06-24 00:00:00", "2024-07-01 00:00:00"))


def linking_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.linking_site_summary(_tables(spark, data_dir), business_month(REPORT_MONTH))


def search_engine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.search_engine_summary(_tables(spark, data_dir), business_month(REPORT_MONTH))


def torrent_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.torrent_host_ranking(_tables(spark, data_dir), business_month(REPORT_MONTH))


def title_ranking_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.title_ranking(_tables(spark, data_dir), business_month(REPORT_MONTH), tenant=TENANT)


def title_ranking_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.title_ranking(_tables(spark, data_dir), trailing_year(REPORT_MONTH), tenant=TENANT)


def isp_ranking_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.isp_ranking(_tables(spark, data_dir), business_month(REPORT_MONTH))


def isp_ranking_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.isp_ranking(_tables(spark, data_dir), trailing_year(REPORT_MONTH))


def title_consumption_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.title_consumption(_tables(spark, data_dir), "2024-06-01", "2024-06-30", business_month(REPORT_MONTH))


def title_consumption_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.title_consumption(_tables(spark, data_dir), "2023-07-01", "2024-06-30", trailing_year(REPORT_MONTH))


def channel_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.channel_consumption(_tables(spark, data_dir), "2023-01", "2024-12", tenant=TENANT)


def title_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.title_month_to_date(_tables(spark, data_dir), Period("2024-06-01 08:00:00", "2024-06-20 08:00:00"),
                                        tenant=TENANT)


def blend_platform_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    ranking = rankings.site_ranking(t, business_month(REPORT_MONTH), "2024-06-01", "2024-06-30", tenant=TENANT)
    tops = ranking.where((ranking.channel == "ugc") & (ranking.row_kind == "top"))
    return rankings.blend_platform_claims(tops, rankings.site_claims(t, "2024-06-01", "2024-06-30"))


def site_title_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.site_title_by_class(_tables(spark, data_dir), business_month(REPORT_MONTH))


def title_by_class_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.title_by_class_zero_filled(_tables(spark, data_dir), business_month(REPORT_MONTH), tenant=TENANT)


def isp_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.isp_totals_rollup(_tables(spark, data_dir), month_period(REPORT_MONTH))


def site_compliance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.site_compliance_monthly(_tables(spark, data_dir), COMPLIANCE_MONTH, STOPPED_AFTER, VIEWS_MONTH,
                                              tenant=TENANT)


def title_compliance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.title_compliance_monthly(_tables(spark, data_dir), COMPLIANCE_MONTH, STOPPED_AFTER, VIEWS_MONTH,
                                               tenant=TENANT)


def removal_latency_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.removal_latency_monthly(_tables(spark, data_dir), COMPLIANCE_MONTH, STOPPED_AFTER, tenant=TENANT)


def compliance_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.compliance_year_to_date(_tables(spark, data_dir), COMPLIANCE_YEAR, tenant=TENANT)


def compliance_ytd_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.compliance_ytd_long_form(_tables(spark, data_dir), COMPLIANCE_YEAR, tenant=TENANT)


def long_form_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.long_form_by_title(_tables(spark, data_dir), COMPLIANCE_MONTH, tenant=TENANT)


def focus_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.focus_site_summary(_tables(spark, data_dir), COMPLIANCE_MONTH, FOCUS_SITES, tenant=TENANT)


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.site_scorecard(_tables(spark, data_dir), business_month(REPORT_MONTH), WATCHED_SITES)


def enforcement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.enforcement_summary(_tables(spark, data_dir), "2023-01", "2024-12", tenant=TENANT)


def site_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.site_response_time(_tables(spark, data_dir), business_month(REPORT_MONTH))


def tier_title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.tier_title_summary(_tables(spark, data_dir), AS_OF)


def filtering_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.filtering_volume(_tables(spark, data_dir))


def match_status_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.match_status_and_type(_tables(spark, data_dir))


def title_alias_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.title_alias_merge(_tables(spark, data_dir))


def site_rank_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.site_rank_asof(_tables(spark, data_dir), "2023-01", "2024-12")


def site_rank_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.site_rank_filled_daily(_tables(spark, data_dir), "2024-06-01", "2024-06-30")


def views_gained_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.views_gained_monthly(_tables(spark, data_dir))


def title_trailing_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.title_trailing_year_totals(_tables(spark, data_dir), "2023-01", "2024-12", "2024-01")


def match_url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.match_url_hosts(_tables(spark, data_dir))


def site_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.site_display_names(_tables(spark, data_dir))


def estimate_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.estimate_splice(_tables(spark, data_dir), "2024-01-01")


def ops_kpi_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.ops_kpi_sheet(_tables(spark, data_dir), "2024-05-31", "2024-06-30")


def low_compliance_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.low_compliance_sites(_tables(spark, data_dir), Period("2024-06-23 00:00:00", "2024-06-30 00:00:00"))


def trailing_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.trailing_compliance(_tables(spark, data_dir), Period("2024-06-24 00:00:00", "2024-07-01 00:00:00"))


def channel_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.channel_funnel_daily(_tables(spark, data_dir))


def task_sla_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.task_sla_daily(_tables(spark, data_dir), CHECK_DAY, AS_OF)


def throughput_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.throughput_daily(_tables(spark, data_dir))


def distinct_peers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.distinct_peers_approx(_tables(spark, data_dir))


def site_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.site_day_matrix(_tables(spark, data_dir), WATCHED_SITES, "2024-06-01", 30)


def check_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_has_data(_tables(spark, data_dir), CHECK_DAY)


def check_not_all_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_all_zero(_tables(spark, data_dir), "2024-06-01", "2024-06-30")


def check_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_drop(_tables(spark, data_dir), DROP_GRAINS)


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_freshness(_tables(spark, data_dir), "2025-01-01")


def check_rate_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_rate_bound(_tables(spark, data_dir))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_tables(_tables(spark, data_dir))


# Jobs that write: each run gets a fresh folder under the session's shared checkpoint folder.

def match_replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return replica.sync(spark, t.read("matches"), work_dir(spark, "match-replica"))


def match_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    root = work_dir(spark, "match-replica-stream")
    path = t.path("matches")
    return replica.stream_into(spark, path, spark.read.parquet(path).schema, f"{root}/replica", f"{root}/checkpoint")


def stream_isp_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return streams.stream_isp_daily_counts(spark, t.path("peer_sightings"), work_dir(spark, "isp-daily-stream"))


def stream_trailing_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return streams.stream_trailing_compliance(spark, t, work_dir(spark, "trailing-compliance-stream"),
                                              "2024-06-01", "2024-06-30")


def stream_restate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return streams.stream_restate_views(spark, t.path("view_history"), work_dir(spark, "restate-views-stream"))


def stream_peer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    path = t.path("peer_sightings")
    return streams.stream_peer_dedup(spark, path, work_dir(spark, "peer-dedup-stream"), spark.read.parquet(path).schema)


def match_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.match_daily_export(_tables(spark, data_dir), work_dir(spark, "match-export"))


def estimate_docs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "estimate-load")
    return pipelines.estimate_docs_load(_tables(spark, data_dir), f"{root}/by_match", f"{root}/by_title")


def site_ranking_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "site-ranking-publish")
    return pipelines.publish_site_ranking(_tables(spark, data_dir), f"{root}/live", f"{root}/snapshots", REPORT_MONTH,
                                          tenant=TENANT)


def p2p_dashboard_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.isp_daily_backfill(_tables(spark, data_dir), work_dir(spark, "isp-daily-backfill"),
                                        "2024-01-01", "2024-03-31").select(
        "day", "title_id", "isp", "country_code", "cas", "us", "noticed", "ips", "hashes", "max_tier")


def daily_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily facts as of 30 December 2024, then the run that takes in everything that arrived later; returns the days it restated."""
    t, root = _tables(spark, data_dir), work_dir(spark, "daily-dashboard")
    arrived = {"matches": "loaded_at", "peer_sightings": "received_at", "view_history": "observed_at"}
    refresh.refresh(t.using(**{name: t.read(name).where(F.col(at) < ts_lit("2024-12-30 00:00:00")) for name, at in arrived.items()}), root, f"{root}/run-0")
    return refresh.refresh(t, root, f"{root}/run-1")


def monthly_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.monthly_report_pack(_tables(spark, data_dir), work_dir(spark, "monthly-pack"), REPORT_MONTH,
                                         tenant=TENANT)


def quality_monitor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.quality_monitor_daily(_tables(spark, data_dir), CHECK_DAY, "2024-07-01", DROP_GRAINS)


def discovery_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.discovery_listing(_tables(spark, data_dir))


# Rank pages state the rank on the line after its heading, and the top country as the first area of a map.
RANK_PATTERN = r"<!-- traffic rank -->[^\n]*\n\s*([0-9][0-9,]*)"
COUNTRY_PATTERN = r'map\.areas=\[\s*\{title:"([^:"]*):'


def page_rank_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.extract_page_fields(_tables(spark, data_dir).read("saved_pages"), RANK_PATTERN, COUNTRY_PATTERN)


# Monitor pages mark each alert as unanswered or answered; what follows the heading lists other things.
UNANSWERED, ANSWERED, ALERT_STOP = "未响应", "已响应", "Active down"


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.alert_counts(_tables(spark, data_dir).read("saved_pages"), UNANSWERED, ANSWERED, ALERT_STOP)


def host_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return operations.host_utilisation(t.read("host_metrics"), t.read("hosts"))


def check_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.check_error_rate(quality.error_samples(t.read("host_metrics"), t.read("hosts")), "2025-01-01 00:00:00")


def reappearance_after_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.reappearance_after_removal(_tables(spark, data_dir))


def lifetime_views(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return marts.lifetime_views(t, marts.archive_views(t, work_dir(spark, "opening-views"), "2024-01-01"), "2024-01")


def dashboard_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title fact as published from what had arrived by July 2024, then restated with all later arrivals."""
    t, root, published = _tables(spark, data_dir), work_dir(spark, "title-fact"), "2024-07-01 00:00:00"
    matches = t.read("matches")
    marts.publish_title_fact(t.using(current_matches(matches.where(matches.loaded_at < published))), f"{root}/fact")
    return marts.restate_title_fact(t, f"{root}/fact", f"{root}/run", published)


def all_channel_site_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    t, root = _tables(spark, data_dir), work_dir(spark, "site-mart")
    t.current_matches().write.parquet(f"{root}/current_matches")  # every channel and period reads it
    t = t.using(spark.read.parquet(f"{root}/current_matches"))
    return marts.publish_all_channel_sites(t, f"{root}/live", f"{root}/snapshots", REPORT_MONTH, tenant=TENANT)


def title_dashboard_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title dashboard's table after its units, its views and the site names were loaded."""
    t, root = _tables(spark, data_dir), work_dir(spark, "title-dashboard")
    t.current_matches().write.parquet(f"{root}/current_matches")  # both facts read it
    t = t.using(spark.read.parquet(f"{root}/current_matches"))
    dashboard.load_columns(t, f"{root}/table", f"{root}/units", daily.title_site_daily(t), dashboard.UNIT_COLUMNS)
    dashboard.load_columns(t, f"{root}/table", f"{root}/views", daily.daily_views(t), dashboard.VIEW_COLUMNS)
    dashboard.refresh_names(t, f"{root}/table", f"{root}/names")
    return dashboard.read_dashboard(t, f"{root}/table")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with their file items, written as text extracts and loaded from them under declared types."""
    t, root = _tables(spark, data_dir), work_dir(spark, "warehouse")
    files.write_extracts(t, root)
    return files.load_warehouse(t, root)


def client_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client's report files for June 2024, one per hosting channel, read back."""
    t, root = _tables(spark, data_dir), work_dir(spark, "client-report")
    files.client_report_files(t, f"{root}/reports", root, TENANT, 1, month_period(REPORT_MONTH))
    return files.read_report_files(t, f"{root}/reports")


def peer_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t, path = _tables(spark, data_dir), work_dir(spark, "peer-reach")
    operations.store_daily_reach(t, path)
    return operations.peer_reach_rollup(t, path)


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.title_families(_tables(spark, data_dir))


def match_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status history as of July 2024, then with the versions that arrived later."""
    t, path = _tables(spark, data_dir), work_dir(spark, "status-history")
    history.load_status_history(t.using(matches=t.read("matches").where(F.col("loaded_at") < ts_lit(AS_OF))), path)
    return history.load_status_history(t, path)


def open_copies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.open_copies_daily(_tables(spark, data_dir), "2023-01-01", "2024-12-31")


def pre_release_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.pre_release_leaks(_tables(spark, data_dir))
