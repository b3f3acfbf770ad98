"""Daily facts and listings.

Facts are keyed by business day (``date(t - offset)``, 8 hours by default)
and built from the current state of each match.  Measures from different
sources are merged by a zero-padded union and one aggregation (a full outer
merge without a full outer join).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.columns import (business_day, cas_brand, country_label, is_cas, isp_label, match_status,
                                      match_type, norm, percent_of, shift_hours, whole_minutes)
from vigilo.functions.periods import Period
from vigilo.operators.units import expand_units, file_summary
from vigilo.plans.common import (HOSTING, MIB, catalogue_title, cms_documents, count_when, estimate_documents,
                                 infringing, name_raw_title, sum_when)
from vigilo.sources.tables import Tables


def merge_measures(frames: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Zero-padded union of partial measure frames, summed per key (a full outer merge)."""
    padded = []
    for f in frames:
        cols = [F.col(k) for k in keys]
        for m in measures:
            value = F.coalesce(F.col(m).cast("bigint"), F.lit(0).cast("bigint")) if m in f.columns else F.lit(0).cast("bigint")
            cols.append(value.alias(m))
        padded.append(f.select(*cols))
    return reduce(DataFrame.unionByName, padded).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def daily_units(t: Tables, matches: DataFrame) -> DataFrame:
    """Units of the daily facts: ugc one per match; cyberlocker one per item; hybrid one per item if it has a file.

    ``duration`` is the clip length of match units and 0 for item units;
    ``size`` is the item bytes of cyberlocker units.
    """
    ch = F.col("channel")
    itemized = (ch == "cyberlocker") | ((ch == "hybrid") & F.col("file_id").isNotNull())
    u = expand_units(matches, file_summary(t.read("file_items")), itemized)
    return (u.withColumn("duration", F.when(F.col("per_item"), F.lit(0)).otherwise(F.col("clip_seconds")))
            .withColumn("size", F.when(F.col("per_item") & (ch == "cyberlocker"), F.col("item_bytes")).otherwise(F.lit(0))))


def _named_hosting(t: Tables, matches: DataFrame | None = None, keep_tier: bool = False) -> DataFrame:
    m = t.hosted(matches).where(F.col("channel").isin(HOSTING))
    m = t.named(m)
    if keep_tier:
        m = m.join(t.titles().select("title_id", "tier"), "title_id", "left")
    return m


def title_site_daily(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Per created business day, site and title name: units, infringing units, durations, MiB and best tier."""
    u = daily_units(t, _named_hosting(t, keep_tier=True))
    inf = infringing()
    has_duration = F.col("duration") > 0
    return (u.groupBy(business_day("created_at", offset_hours).alias("day"), "site_id",
                      F.col("title_name").alias("title"), "channel")
            .agg(F.sum("units").alias("units"),
                 sum_when(inf, F.col("units")).alias("infringing_units"),
                 sum_when(has_duration, F.col("units")).alias("with_duration"),
                 sum_when(inf & has_duration, F.col("units")).alias("infringing_with_duration"),
                 F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("duration_seconds"),
                 sum_when(inf, F.col("duration")).alias("infringing_duration_seconds"),
                 (F.coalesce(F.sum("size"), F.lit(0)) / F.lit(MIB)).alias("mib"),
                 F.min("tier").cast("int").alias("min_tier"))
            .where(F.col("units") > 0))


def removal_cohorts(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Removed units and whole minutes from first notice, by created day, removal day, site and title."""
    m = t.current_matches().where(infringing() & (F.col("notice_count") > 0)
                                  & (F.col("first_notice_at") < F.col("removed_at")))
    u = daily_units(t, _named_hosting(t, m))
    return (u.groupBy(business_day("created_at", offset_hours).alias("created_day"),
                      business_day("removed_at", offset_hours).alias("removed_day"),
                      "site_id", F.col("title_name").alias("title"))
            .agg(F.sum("units").alias("removed_units"),
                 F.sum(F.col("units") * whole_minutes("first_notice_at", "removed_at")).cast("bigint").alias("minutes")))


def daily_counter_gains(readings: DataFrame, key: str, ts: str, value: str, day: Column) -> DataFrame:
    """Per key and day: the day's greatest reading and the gain over the greatest reading of earlier days."""
    daily = (readings.where(F.col(value).isNotNull())
             .groupBy(key, day.alias("day")).agg(F.max(value).alias("max_reading")))
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (daily.withColumn("baseline", F.coalesce(F.max("max_reading").over(w), F.lit(0)).cast("bigint"))
            .withColumn("gained", F.greatest(F.col("max_reading") - F.col("baseline"), F.lit(0)).cast("bigint")))


def daily_views(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Views gained per business day, ugc or hybrid site and title, with platform-claimed counts and views."""
    gains = daily_counter_gains(t.read("view_history"), "match_id", "observed_at", "view_count",
                                business_day("observed_at", offset_hours))
    m = t.named(t.hosted().where(F.col("channel").isin("ugc", "hybrid")))
    views = (gains.join(m.select("match_id", "site_id", "title_name", "classification"), "match_id")
             .groupBy("day", "site_id", F.col("title_name").alias("title"))
             .agg(F.sum("gained").alias("views"), sum_when(infringing(), F.col("gained")).alias("infringing_views")))
    sites = t.sites().where(F.col("channel").isin("ugc", "hybrid")).select("site_id")
    cms = name_raw_title(t, cms_documents(t).join(sites, "site_id"))
    claims = (cms.groupBy("day", "site_id", F.col("title_name").alias("title"))
              .agg(F.sum("claims").alias("claims"), F.sum("claim_views").alias("claim_views")))
    return merge_measures([views, claims], ["day", "site_id", "title"],
                          ["views", "infringing_views", "claims", "claim_views"])


def snapshot_day_map(t: Tables) -> tuple[DataFrame, DataFrame]:
    """For every day, the latest rank snapshot day on or before it, over all sites.

    Returns ``(intervals, last)``: ``intervals`` maps each day from the first
    snapshot to the day before the last one to its snapshot day (each gap
    between consecutive snapshots is exploded into its days); ``last`` is
    the one-row frame holding the latest snapshot day, which covers every
    later day.  Only distinct snapshot days are ordered, so the window sees a
    few hundred rows whatever the size of the facts.
    """
    snaps = t.read("site_ranks").select("day").distinct()
    w = Window.orderBy("day")
    gaps = snaps.withColumn("next_day", F.lead("day").over(w)).where(F.col("next_day").isNotNull())
    intervals = gaps.select(F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"),
                            F.col("day").alias("snap_day"))
    last = snaps.agg(F.max("day").alias("last_snap"))
    return intervals, last


def removal_counts(u: DataFrame) -> Column:
    """Whether a unit's removal is counted: infringing, noticed, and noticed strictly before removal."""
    return infringing() & (F.col("notice_count") > 0) & (F.col("first_notice_at") < F.col("removed_at"))


def unit_events(t: Tables, units: DataFrame, keys: list[str], offset_hours: int = 8) -> DataFrame:
    """Creations by created day and counted removals by removal day, from one pass over the units.

    Each unit yields a 'created' event and, when its removal counts, a
    'removed' event; one aggregation per day and key then gives units,
    infringing units, removed units and whole minutes from first notice.
    """
    events = F.array(
        F.struct(F.lit(True).alias("created"), business_day("created_at", offset_hours).alias("day")),
        F.when(F.coalesce(removal_counts(units), F.lit(False)),
               F.struct(F.lit(False).alias("created"), business_day("removed_at", offset_hours).alias("day"))),
    )
    ev = (units.select(*keys, "units", "classification", "first_notice_at", "removed_at", F.explode(events).alias("e"))
          .where(F.col("e").isNotNull()))
    made, gone = F.col("e.created"), ~F.col("e.created")
    return (ev.groupBy(F.col("e.day").alias("day"), *keys)
            .agg(sum_when(made, F.col("units")).alias("units"),
                 sum_when(made & infringing(), F.col("units")).alias("infringing_units"),
                 sum_when(gone, F.col("units")).alias("removed_units"),
                 sum_when(gone, F.col("units") * whole_minutes("first_notice_at", "removed_at")).alias("minutes")))


def site_daily(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Per site and business day: units, infringing units and removals, with domain, host country and rank."""
    merged = unit_events(t, daily_units(t, t.hosted().where(F.col("channel").isin(HOSTING))), ["site_id"], offset_hours)
    sites = (t.sites().where(F.col("channel").isin(HOSTING) & F.col("country_code").isNotNull())
             .select("site_id", "channel", "domain", "country_code"))
    facts = merged.join(sites, "site_id")
    intervals, last = snapshot_day_map(t)
    # Both frames are bounded by the calendar (one row per day, and one row).
    dated = (facts.join(F.broadcast(intervals), "day", "left")
             .join(F.broadcast(last), F.col("day") >= F.col("last_snap"), "left")
             .withColumn("snap_day", F.coalesce("snap_day", "last_snap")))
    ranks = t.dim(t.read("site_ranks").groupBy("site_id", F.col("day").alias("snap_day"))
                  .agg(F.min("rank").alias("_rank")), "site_ranks")
    out = dated.join(ranks, ["site_id", "snap_day"], "left")
    rank = F.when(F.col("_rank") != 0, F.col("_rank"))
    return out.select("day", "site_id", "channel", "domain", "country_code", "units", "infringing_units",
                      "removed_units", "minutes", rank.alias("rank"))


def peer_events(t: Tables, offset_hours: int = 8, period: Period | None = None) -> DataFrame:
    """Each sighting as up to two events: seen (``noticed`` false) and first noticed (``noticed`` true).

    One scan; ``explode`` yields both row sets, so the aggregation runs once.
    With ``period``, only sightings seen or noticed in it are read.
    """
    p = t.read("peer_sightings")
    if period is not None:
        p = p.where(period.contains("seen_at") | period.contains("first_notice_at"))
    events = F.array(
        F.struct(F.lit(False).alias("noticed"), business_day("seen_at", offset_hours).alias("day")),
        F.struct(F.lit(True).alias("noticed"), business_day("first_notice_at", offset_hours).alias("day")),
    )
    return (p.select("title_id", "content_key", "ip", "isp", "country_code", F.explode(events).alias("e"))
            .where(F.col("e.day").isNotNull())
            .select("title_id", "content_key", "ip", "isp", "country_code", F.col("e.noticed").alias("noticed"),
                    F.col("e.day").alias("day")))


def isp_daily(t: Tables, offset_hours: int = 8, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """P2P fact by business day, title, ISP, country, CAS, US and noticed flags: rows, distinct hashes, tier."""
    period = None
    if first_day is not None:
        lo = dt.datetime.fromisoformat(first_day) + dt.timedelta(hours=offset_hours)
        hi = dt.datetime.fromisoformat(last_day) + dt.timedelta(days=1, hours=offset_hours)
        period = Period(lo.strftime("%Y-%m-%d %H:%M:%S"), hi.strftime("%Y-%m-%d %H:%M:%S"))
    ev = peer_events(t, offset_hours, period)
    if first_day is not None:
        ev = ev.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    ev = ev.withColumn("isp", isp_label("isp")).withColumn("country_code", country_label("country_code"))
    agg = (ev.groupBy("day", "title_id", "isp", "country_code", "noticed")
           .agg(F.count(F.lit(1)).alias("ips"), F.count_distinct("content_key").alias("hashes")))
    us = F.col("country_code") == "US"
    tiers = t.titles().select("title_id", F.col("tier").alias("max_tier"))
    return (agg.join(tiers, "title_id", "left")
            .select("day", "title_id", "isp", "country_code", (us & cas_brand(F.col("isp")).isNotNull()).alias("cas"),
                    us.alias("us"), "noticed", "ips", "hashes", F.col("max_tier").cast("int").alias("max_tier")))


def isp_daily_wide(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Older P2P layout per business day and title: all and noticed rows, hashes summed over ISPs, p2p matches."""
    ev = peer_events(t, offset_hours).withColumn("isp", isp_label("isp"))
    per_isp = (ev.groupBy("day", "title_id", "isp", "noticed")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("content_key").alias("hashes")))
    n = F.col("noticed")
    peers = (per_isp.groupBy("day", "title_id")
             .agg(sum_when(~n, F.col("rows")).alias("all_ips"), sum_when(n, F.col("rows")).alias("noticed_ips"),
                  sum_when(~n, F.col("hashes")).alias("all_hashes"), sum_when(n, F.col("hashes")).alias("noticed_hashes")))
    m = t.hosted().where((F.col("channel") == "p2p") & infringing())
    found = (m.groupBy(business_day("created_at", offset_hours).alias("day"), "title_id")
             .agg(F.count(F.lit(1)).alias("matches"), F.sum("clip_seconds").alias("duration_seconds")))
    measures = ["all_ips", "noticed_ips", "all_hashes", "noticed_hashes", "matches", "duration_seconds"]
    merged = merge_measures([peers, found], ["day", "title_id"], measures)
    return merged.where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in measures]))


def country_daily(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Per business day, country and title: hosted matches by host country and peer rows by peer country."""
    m = catalogue_title(t, t.hosted().where(F.col("channel").isin(HOSTING)), "catalogue_title")
    hosted = (m.groupBy(business_day("created_at", offset_hours).alias("day"),
                        country_label("site_country").alias("country_code"), F.col("catalogue_title").alias("title"))
              .agg(F.count(F.lit(1)).alias("matches"), count_when(infringing()).alias("infringing")))
    ev = peer_events(t, offset_hours).where(~is_cas("country_code", "isp"))
    ev = catalogue_title(t, ev, "title")
    n = F.col("noticed")
    peers = (ev.groupBy("day", country_label("country_code").alias("country_code"), "title")
             .agg(count_when(~n).alias("all_ips"), count_when(n).alias("noticed_ips")))
    measures = ["matches", "infringing", "all_ips", "noticed_ips"]
    merged = merge_measures([hosted, peers], ["day", "country_code", "title"], measures)
    return merged.where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in measures]))


def noticed_cube(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Cube by first-notice business day, site, title name and host country feeding the monthly reports."""
    m = t.current_matches().where(infringing() & (F.col("notice_count") > 0))
    m = _named_hosting(t, m)
    u = expand_units(m, file_summary(t.read("file_items")), F.col("channel") == "cyberlocker")
    est = estimate_documents(t).groupBy("match_id").agg(F.sum("value").alias("estimate"))
    u = u.join(est, "match_id", "left")
    removed_units = F.when(F.col("per_item"), F.col("n_items_removed")).when(F.col("removed_at").isNotNull(), 1).otherwise(0)
    return (u.groupBy(business_day("first_notice_at", offset_hours).alias("day"), "site_id",
                      F.col("title_name").alias("title"),
                      F.coalesce(F.col("site_country"), F.lit("unknown")).alias("country_code"), "channel")
            .agg(F.sum("units").alias("units"),
                 F.sum(removed_units).cast("bigint").alias("removed_units"),
                 F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views"),
                 F.coalesce(F.sum("estimate"), F.lit(0)).cast("decimal(28,8)").alias("estimate"),
                 F.coalesce(F.sum("clip_seconds"), F.lit(0)).cast("bigint").alias("duration_seconds"),
                 (F.coalesce(F.sum("item_bytes"), F.lit(0)) / F.lit(MIB)).alias("mib"))
            .select("day", "site_id", "title", "country_code", "channel", "units", "removed_units", "views",
                    "estimate", "duration_seconds", "mib"))


def tracking_status(as_of: str) -> Column:
    """Catalogue status as of a time, first hit wins: deleted, inactive, requested, active."""
    at = F.lit(as_of).cast("timestamp_ntz")
    return (F.when(F.col("deleted"), F.lit("deleted"))
            .when(F.col("setting_id").isNull() | (F.col("stop_at") + F.expr("INTERVAL 1 DAY") <= at), F.lit("inactive"))
            .when(F.col("start_at") > at, F.lit("requested"))
            .otherwise(F.lit("active")))


def title_tracking_daily(t: Tables, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Titles and days tracked by content type, title, tier, tracking status and release date."""
    at = F.lit(as_of).cast("timestamp_ntz")
    titles = t.read("titles").withColumn("status", tracking_status(as_of))
    return (titles.groupBy(norm("content_type").alias("content_type"), "title", "tier", "status", "release_date")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.datediff(F.max(F.coalesce(F.col("stop_at"), at)), F.min("start_at")).cast("int").alias("days_tracked"))
            .select("content_type", "title", F.col("tier").cast("int").alias("tier"), "status", "release_date",
                    "titles", "days_tracked"))


def site_day_spine(spark, site_ids: list[int], first_day: str, last_day: str) -> DataFrame:
    """Every watched site with every day of the range (generated, no join)."""
    sites = spark.createDataFrame([(s,) for s in site_ids], "site_id bigint")
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return sites.select("site_id", F.explode(days).alias("day"))


NOTICE_ROUNDS = {"first_notices": "dmca", "second_notices": "2nd", "third_notices": "3rd"}


def notice_round(subject: Column, prefix: str) -> Column:
    return F.startswith(F.lower(F.trim(subject)), F.lit(prefix))


def notice_activity_daily(t: Tables, site_ids: list[int], first_day: str, last_day: str,
                          offset_hours: int = 8) -> DataFrame:
    """Per watched site and business day: found, removed and unremoved noticed matches, notices by round."""
    cur = t.current_matches().where(F.col("site_id").isin(site_ids))
    found = (cur.where(infringing())
             .groupBy("site_id", business_day("created_at", offset_hours).alias("day"))
             .agg(F.count(F.lit(1)).alias("found")))
    gone = F.col("removed_at").isNotNull()
    outcome = (cur.where(F.col("notice_count") > 0)
               .groupBy("site_id", business_day("first_notice_at", offset_hours).alias("day"))
               .agg(count_when(gone).alias("removed"), count_when(~gone).alias("not_removed")))
    notices = t.read("notices").join(cur.select("match_id", "site_id"), "match_id")
    rounds = (notices.groupBy("site_id", business_day("sent_at", offset_hours).alias("day"))
              .agg(*[F.count_distinct(F.when(notice_round(F.col("subject"), p), F.col("notice_id"))).alias(k)
                     for k, p in NOTICE_ROUNDS.items()]))
    spine = site_day_spine(t.spark, site_ids, first_day, last_day)
    out = spine.join(found, ["site_id", "day"], "left").join(outcome, ["site_id", "day"], "left").join(rounds, ["site_id", "day"], "left")
    cols = ["found", "removed", "not_removed", *NOTICE_ROUNDS]
    return out.select("site_id", "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


DURATION_BUCKETS = [(30, "under_30"), (60, "to_1m"), (120, "to_2m"), (180, "to_3m"), (240, "to_4m"), (300, "to_5m")]


def duration_bucket(c: Column) -> Column:
    expr = None
    for limit, name in DURATION_BUCKETS:
        expr = F.when(c < limit, F.lit(name)) if expr is None else expr.when(c < limit, F.lit(name))
    return expr.when(c >= 300, F.lit("over_5m"))


def duration_distribution(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Daily infringing-match counts by clip length bucket and by matched length bucket."""
    m = t.current_matches().where(infringing())
    measures = F.array(
        F.struct(F.lit("clip").alias("measure"), duration_bucket(F.col("clip_seconds")).alias("bucket")),
        F.struct(F.lit("matched").alias("measure"),
                 duration_bucket(F.greatest("video_seconds", "audio_seconds")).alias("bucket")),
    )
    ev = m.select(business_day("created_at", offset_hours).alias("day"), F.explode(measures).alias("e"))
    return (ev.where(F.col("e.bucket").isNotNull())
            .groupBy("day", F.col("e.measure").alias("measure"), F.col("e.bucket").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("matches")))


def watched_matches(t: Tables, tenant: int, tier: int, created: Period) -> DataFrame:
    """Infringing matches of a tenant's watch list (titles of one tier) with their site and ``catalogue_title``."""
    m = t.current_matches().where((F.col("tenant_id") == tenant) & infringing() & created.contains("created_at"))
    watch = t.titles().where(F.col("tier") == tier).select("title_id", F.col("title").alias("catalogue_title"))
    return t.hosted(m).join(watch, "title_id")


def match_listing(t: Tables, tenant: int, tier: int, created: Period) -> DataFrame:
    """The watch list's infringing matches with status, type and peer countries."""
    m = watched_matches(t, tenant, tier, created)
    p2p_keys = m.where(F.col("channel") == "p2p").select("title_id", "content_key").distinct()
    peers = (t.read("peer_sightings").join(p2p_keys, ["title_id", "content_key"], "left_semi")
             .groupBy("title_id", "content_key")
             .agg(F.array_join(F.array_sort(F.collect_set(F.upper(F.trim("country_code")))), ",").alias("_pc")))
    m = m.join(peers, ["title_id", "content_key"], "left")
    peer_countries = F.when((F.col("channel") == "p2p") & (F.col("_pc") != ""), F.col("_pc"))
    return m.select("match_id", "channel", "url", match_status().alias("status"), match_type().alias("match_type"),
                    percent_of("video_seconds", "clip_seconds").alias("video_pct"),
                    percent_of("audio_seconds", "clip_seconds").alias("audio_pct"),
                    "site", F.col("site_country").alias("country_code"), F.col("catalogue_title").alias("title"),
                    peer_countries.alias("peer_countries"))


NOTICE_STATES = ["sent", "saved", "removed", "submitted"]


def match_notice_listing(t: Tables, site_id: int, created: Period, shift: int = -5) -> DataFrame:
    """One row per match of a site with its notice times, shifted to the site's business clock."""
    m = t.current_matches().where((F.col("site_id") == site_id) & created.contains("created_at"))
    fmt = F.date_format(shift_hours("sent_at", shift), "yyyy-MM-dd HH:mm:ss")
    times = (t.read("notices").where(norm("status").isin(NOTICE_STATES))
             .join(m.select("match_id"), "match_id", "left_semi")
             .groupBy("match_id").agg(F.array_sort(F.collect_set(fmt)).alias("_times")))
    out = m.join(times, "match_id", "left")
    return out.select("match_id", match_status().alias("status"),
                      F.when(F.size("_times") > 0, F.array_join("_times", ",")).alias("notice_times"),
                      F.coalesce(F.size("_times"), F.lit(0)).cast("bigint").alias("notices"),
                      shift_hours("created_at", shift).alias("created_local"))


def unactioned_links_weekly(t: Tables, week: Period) -> DataFrame:
    """Last week's links to infringing P2P matches with no removal, notice or queue entry."""
    links = t.read("links").where(week.contains("created_at") & F.col("first_notice_at").isNull()
                                  & F.col("removed_at").isNull())
    m = t.hosted().where((F.col("channel") == "p2p") & infringing() & (F.col("notice_count") == 0)
                         & F.col("removed_at").isNull() & ~F.coalesce(F.col("queued"), F.lit(False)))
    sites = t.sites().select("site_id", F.col("name").alias("site"))
    out = (links.join(m.select("match_id", F.col("url").alias("match_url")), "match_id")
           .join(sites, "site_id", "left"))
    return (out.select("link_id", "url", "site", "match_id", "match_url", "created_at")
            .orderBy("created_at", "link_id"))
