"""Per-row enrichments and per-entity series: status labels, names, hosts, ranks, counters and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.columns import (business_day, display_domain, match_status, match_type, norm, percent_of,
                                      sentence_case, url_host)
from vigilo.plans.common import estimate_documents, infringing
from vigilo.plans.daily import daily_counter_gains
from vigilo.sources.tables import Tables

# Channel words that some site names carry as a suffix.
CHANNEL_WORDS = ["ugc", "cyberlocker", "hybrid", "p2p", "linking", "search"]


def match_status_and_type(t: Tables) -> DataFrame:
    """Each current match with its enforcement status, match type and matched video and audio percents."""
    m = t.current_matches()
    return m.select("match_id", match_status().alias("status"), match_type().alias("match_type"),
                    percent_of("video_seconds", "clip_seconds").alias("video_pct"),
                    percent_of("audio_seconds", "clip_seconds").alias("audio_pct"))


def canonicalize(df: DataFrame, aliases: DataFrame, name_col: str, measures: dict) -> DataFrame:
    """Maps names through an alias table, keeps unmapped names and re-aggregates per lower-cased name."""
    raw = F.trim(F.col(name_col))
    mapped = (df.where(F.col(name_col).isNotNull())
              .withColumn("_key", F.lower(raw))
              .join(aliases, F.col("_key") == F.col("alias_key"), "left")
              .withColumn("_name", F.lower(F.coalesce(F.col("canonical"), raw))))
    return mapped.groupBy(F.col("_name").alias(name_col)).agg(*[v.alias(k) for k, v in measures.items()])


def title_alias_merge(t: Tables) -> DataFrame:
    """Match counts and views per canonical title name (aliases mapped, unmapped names kept)."""
    return canonicalize(t.current_matches(), t.aliases(), "title",
                        {"matches": F.count(F.lit(1)),
                         "views": F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint")})


def _site_month_spine(t: Tables, first_month: str, last_month: str) -> DataFrame:
    months = F.sequence(F.lit(first_month + "-01").cast("date"), F.lit(last_month + "-01").cast("date"),
                        F.expr("INTERVAL 1 MONTH"))
    return t.sites().select("site_id", F.explode(months).alias("month"))


def site_rank_asof(t: Tables, first_month: str, last_month: str) -> DataFrame:
    """Each site and month with the rank on the month's latest snapshot day (one date for all sites)."""
    ranks = t.read("site_ranks")
    snaps = ranks.groupBy(F.trunc("day", "month").alias("month")).agg(F.max("day").alias("snapshot_day"))
    on_day = (ranks.groupBy("site_id", F.col("day").alias("snapshot_day"))
              .agg(F.min(F.when(F.col("rank") != 0, F.col("rank"))).alias("rank"),
                   F.min(F.when(F.col("top_country") != "unknown", F.col("top_country"))).alias("top_country")))
    spine = _site_month_spine(t, first_month, last_month)
    out = spine.join(t.dim(snaps, "site_ranks"), "month", "left").join(t.dim(on_day, "site_ranks"),
                                                                       ["site_id", "snapshot_day"], "left")
    return out.select("site_id", "month", "snapshot_day", "rank", "top_country")


def site_rank_filled_daily(t: Tables, first_day: str, last_day: str) -> DataFrame:
    """Daily rank per site, copying the site's newest usable snapshot onto days without one of their own."""
    usable = (t.read("site_ranks").where(F.col("rank").isNotNull() & (F.col("rank") != 0))
              .groupBy("site_id", "day").agg(F.min("rank").alias("day_rank")))
    newest = usable.groupBy("site_id").agg(F.max_by("day_rank", "day").alias("newest_rank"))
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    spine = t.sites().select("site_id", F.explode(days).alias("day"))
    out = spine.join(t.dim(usable, "site_ranks"), ["site_id", "day"], "left").join(t.dim(newest, "site_ranks"),
                                                                                   "site_id", "left")
    return out.select("site_id", "day", F.coalesce("day_rank", "newest_rank").alias("rank"),
                      (F.col("day_rank").isNull() & F.col("newest_rank").isNotNull()).alias("filled"))


def views_gained_monthly(t: Tables) -> DataFrame:
    """Views gained per match and calendar month, against the greatest reading of earlier months."""
    g = daily_counter_gains(t.read("view_history"), "match_id", "observed_at", "view_count",
                            F.trunc(F.to_date("observed_at"), "month"))
    return g.select("match_id", F.col("day").alias("month"), F.col("max_reading").alias("max_in_month"),
                    "baseline", "gained")


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def title_trailing_year_totals(t: Tables, first_month: str, last_month: str, report_first: str, n: int = 12,
                               offset_hours: int = 8) -> DataFrame:
    """Trailing n-month totals of noticed infringements per title for each report month (missing months count 0)."""
    lo = F.lit(first_month + "-01").cast("date")
    hi = F.add_months(F.lit(last_month + "-01").cast("date"), 1)
    month = F.trunc(business_day("first_notice_at", offset_hours), "month")
    m = t.current_matches().where(infringing()).withColumn("month", month).where((F.col("month") >= lo) & (F.col("month") < hi))
    counts = m.groupBy("title_id", "month").agg(F.count(F.lit(1)).alias("month_count"))
    report_months = F.sequence(F.lit(report_first + "-01").cast("date"), F.add_months(hi, -1), F.expr("INTERVAL 1 MONTH"))
    spine = (counts.select("title_id").distinct()
             .select("title_id", F.explode(report_months).alias("month"), F.lit(0).cast("bigint").alias("month_count")))
    dense = counts.unionByName(spine).groupBy("title_id", "month").agg(F.sum("month_count").alias("month_count"))
    w = Window.partitionBy("title_id").orderBy(_month_index(F.col("month"))).rangeBetween(-(n - 1), 0)
    out = dense.withColumn("trailing", F.sum("month_count").over(w))
    return (out.where((F.col("month") >= F.lit(report_first + "-01").cast("date")) & (F.col("trailing") != 0))
            .select("title_id", "month", F.col("month_count").cast("bigint"), F.col("trailing").cast("bigint")))


def match_url_hosts(t: Tables) -> DataFrame:
    """Host (port kept, case kept) and display domain of each current match's URL."""
    m = t.current_matches().select("match_id", url_host("url").alias("host"))
    return m.select("match_id", "host", display_domain(F.col("host")).alias("display_domain"))


def site_display_names(t: Tables) -> DataFrame:
    """Report labels for sites: display name or name, channel suffix removed once, sentence case."""
    s = t.read("sites")
    shown = F.trim(F.col("display_name"))
    base = F.when(shown.isNotNull() & (shown != ""), shown).otherwise(F.trim(F.col("name")))
    suffix = "(?i) (" + "|".join(CHANNEL_WORDS) + ")$"
    return s.select("site_id", sentence_case(F.regexp_replace(base, suffix, "")).alias("label"),
                    norm("channel").alias("channel"))


def estimate_splice(t: Tables, cutover: str) -> DataFrame:
    """One daily estimate per match: the older estimator before the cutover day, the newer one from it."""
    docs = estimate_documents(t)
    cut = F.lit(cutover).cast("date")
    chosen = docs.where(((F.col("kind") == "estimate_v1") & (F.col("day") < cut))
                        | ((F.col("kind") == "estimate") & (F.col("day") >= cut)))
    return (chosen.groupBy("match_id", "day", F.col("kind").alias("estimator"))
            .agg(F.sum("value").cast("decimal(28,8)").alias("estimate"))
            .select("match_id", "day", "estimator", "estimate"))


def extract_page_fields(pages: DataFrame, rank_pattern: str, country_pattern: str,
                        default_country: str = "unknown") -> DataFrame:
    """Traffic rank and top country of stored rank pages; a miss gives NULL rank and the default country."""
    digits = F.regexp_replace(F.regexp_extract("html", rank_pattern, 1), ",", "")
    country = F.initcap(F.trim(F.regexp_extract("html", country_pattern, 1)))
    return pages.where(norm("kind") == "rank").select(
        "saved_id", "site_id", "saved_at", digits.try_cast("bigint").alias("rank"),
        F.when(country != "", country).otherwise(F.lit(default_country)).alias("top_country"))
