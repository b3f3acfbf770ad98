"""Monthly and trailing-year rankings (sites, torrent hosts, titles, ISPs, consumption).

Every ranking takes a ``Period``; the trailing-year form passes a twelve
month period and ranks again from the year's detail rather than adding
monthly top lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.functions.columns import (business_day, cas_brand, country_label, is_cas, is_us, isp_label, norm,
                                      url_host, whole_minutes)
from vigilo.functions.periods import Period
from vigilo.operators.ranking import all_with_other_total, segment_frame, top_n_distinct, top_n_other_total
from vigilo.operators.units import expand_units, file_summary
from vigilo.plans.common import (HOSTING, catalogue_title, cms_documents, estimate_documents, infringing,
                                 name_raw_title, rank_snapshot, sum_when)
from vigilo.sources.tables import Tables

SITE_RANKING_COLUMNS = ["channel", "row_kind", "position", "site_id", "site", "infringing", "removed", "minutes",
                        "views", "country_code", "rank"]


def site_ranking(t: Tables, period: Period, rank_first_day: str, rank_last_day: str, tenant: int = 1,
                 n: int = 10) -> DataFrame:
    """Top ``n`` sites per hosting channel by infringing units noticed in ``period``, with Other and Total.

    Units: ugc and hybrid one per match, cyberlocker one per distinct file
    item.  Removals and minutes to removal use the match's removal time.
    Site, host country and traffic rank are attached to top rows only.
    """
    m = (t.current_matches()
         .where((F.col("tenant_id") == tenant) & infringing() & period.contains("first_notice_at")))
    m = t.hosted(m).where(F.col("channel").isin(HOSTING))
    u = expand_units(m, file_summary(t.read("file_items")), F.col("channel") == "cyberlocker")
    is_removed = F.col("removed_at").isNotNull()
    per_site = (u.groupBy("channel", "site_id", "site", "site_country")
                .agg(F.sum("units").alias("infringing"),
                     sum_when(is_removed, F.col("units")).alias("removed"),
                     sum_when(is_removed, F.col("units") * whole_minutes("first_notice_at", "removed_at")).alias("minutes"),
                     F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views"))
                .withColumnRenamed("site_country", "country_code"))
    channels = segment_frame(t.spark, ["channel"], [(c,) for c in HOSTING])
    ranked = top_n_other_total(per_site, ["channel"], [F.col("infringing").desc(), F.col("site").asc(), F.col("site_id").asc()],
                               ["infringing", "removed", "minutes", "views"], n, ["site_id", "site", "country_code"],
                               segments=channels)
    ranks = t.dim(rank_snapshot(t, rank_first_day, rank_last_day).select("site_id", F.col("rank").alias("_rank")),
                  "site_ranks")
    out = ranked.join(ranks, "site_id", "left")
    return out.select(*[F.col("_rank").alias("rank") if c == "rank" else F.col(c) for c in SITE_RANKING_COLUMNS])


def linking_site_summary(t: Tables, period: Period) -> DataFrame:
    """Per linking site: link-by-item rows of noticed infringing matches and how many were removed.

    A link counts once per distinct item it points at, or once when it
    points at none; it is dated and removed by its parent match.
    """
    sites = t.sites()
    linking = sites.where(F.col("channel") == "linking").select("site_id", F.col("name").alias("site"))
    m = t.hosted(t.current_matches().where(infringing() & period.contains("first_notice_at")))
    links = (t.read("links").join(linking, "site_id")
             .join(m.select("match_id", F.col("removed_at").alias("match_removed_at")), "match_id"))
    distinct_items = F.size(F.array_distinct(F.filter(F.coalesce("item_ids", F.array().cast("array<bigint>")),
                                                      lambda x: x.isNotNull())))
    rows = F.greatest(distinct_items, F.lit(1))
    return (links.groupBy("site_id", "site")
            .agg(F.sum(rows).cast("bigint").alias("links"),
                 sum_when(F.col("match_removed_at").isNotNull(), rows).alias("removed")))


def search_engine_summary(t: Tables, period: Period) -> DataFrame:
    """Per search engine: noticed hits, removed hits, distinct (URL, title) pairs and scaled removals.

    The URL of a hit is its parent link's, else its file item's, else its
    match's; hits whose referenced row does not exist are dropped.
    """
    engines = t.sites().where(F.col("channel") == "search").select("site_id")
    links = t.read("links")
    hits = links.where(period.contains("first_notice_at")).join(engines, "site_id")
    parents = links.select(F.col("link_id").alias("parent_link_id"), F.col("url").alias("parent_url"))
    items = (t.read("file_items").groupBy("item_id").agg(F.min("url").alias("item_url")))
    cur = t.current_matches().select("match_id", "title_id", F.col("url").alias("match_url"))
    h = (hits.join(cur, "match_id")
         .join(parents, "parent_link_id", "left")
         .join(items, "item_id", "left"))
    url = (F.when(F.col("parent_link_id").isNotNull(), F.col("parent_url"))
           .when(F.col("item_id").isNotNull(), F.col("item_url"))
           .otherwise(F.col("match_url")))
    h = h.withColumn("hit_url", url).where(F.col("hit_url").isNotNull())
    agg = (h.groupBy("site_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("removed_at").isNotNull()).alias("removed_rows"),
                F.count_distinct("hit_url", "title_id").alias("distinct")))
    removals = F.expr("(2 * removed_rows * `distinct` + `rows`) div (2 * `rows`)")  # halves up, exactly
    return agg.select("site_id", "rows", "removed_rows", "distinct", removals.alias("removals"))


def torrent_host_ranking(t: Tables, period: Period, n: int = 10) -> DataFrame:
    """Top torrent hosts by distinct hash, with Other and Total recounted from detail, and removals."""
    m = t.hosted(t.current_matches().where(infringing() & period.contains("first_notice_at")))
    detail = (m.where(F.col("channel") == "p2p")
              .select(F.lit("all").alias("_seg"), F.lower(url_host("url")).alias("host"), "content_key", "removed_at"))
    ranked = top_n_distinct(detail, ["_seg"], "host", "content_key", n,
                            extra={"removed": F.count_if(F.col("removed_at").isNotNull())})
    return ranked.select("row_kind", "position", "host", F.col("_distinct").alias("hashes"),
                         F.col("removed").cast("bigint").alias("removed"))


P2P_SEGMENTS = ["p2p_global", "p2p_non_us", "p2p_us_non_cas", "p2p_us_cas"]


def title_ranking(t: Tables, period: Period, tenant: int = 1, n: int = 5) -> DataFrame:
    """Top titles per hosting channel and P2P segment, with Other and Total; missing and 'unknown' titles count but don't rank."""
    m = t.current_matches().where((F.col("tenant_id") == tenant) & infringing() & period.contains("first_notice_at"))
    m = t.named(t.hosted(m).where(F.col("channel").isin(HOSTING)))
    u = expand_units(m, file_summary(t.read("file_items")), F.col("channel") == "cyberlocker")
    hosted = (u.groupBy(F.col("channel").alias("segment"), F.col("title_name").alias("title"))
              .agg(F.sum("units").alias("infringing")))
    p = catalogue_title(t, t.read("peer_sightings").where(period.contains("first_notice_at")), "title")
    us, cas = is_us("country_code"), is_cas("country_code", "isp")
    segment = F.array(F.lit("p2p_global"),
                      F.when(~us, F.lit("p2p_non_us")).when(cas, F.lit("p2p_us_cas")).otherwise(F.lit("p2p_us_non_cas")))
    peers = (p.select("title", F.explode(segment).alias("segment"))
             .groupBy("segment", "title").agg(F.count(F.lit(1)).alias("infringing")))
    per_title = hosted.unionByName(peers)
    segments = segment_frame(t.spark, ["segment"], [(s,) for s in HOSTING + P2P_SEGMENTS])
    return top_n_other_total(per_title, ["segment"], [F.col("infringing").desc(), F.col("title").asc_nulls_last()],
                             ["infringing"], n, ["title"], rankable=F.col("title") != "unknown", segments=segments).select(
        "segment", "row_kind", "position", "title", "infringing")


ISP_SEGMENTS = ["non_us", "us_non_cas", "cas", "countries"]


def isp_ranking(t: Tables, period: Period, n: int = 10, download_factor: float = 0.8) -> DataFrame:
    """P2P ISP report: top ISPs outside the US and in the US without CAS, every CAS brand, top countries."""
    p = t.read("peer_sightings").where(period.contains("first_notice_at"))
    p = p.select(isp_label("isp").alias("isp"), country_label("country_code").alias("country"))
    us = F.col("country") == "US"
    brand = F.when(us, cas_brand(F.col("isp")))
    pick = F.array(
        F.struct(F.lit("countries").alias("segment"), F.col("country").alias("label")),
        F.when(~us, F.struct(F.lit("non_us").alias("segment"), F.col("isp").alias("label")))
        .when(brand.isNull(), F.struct(F.lit("us_non_cas").alias("segment"), F.col("isp").alias("label")))
        .otherwise(F.struct(F.lit("cas").alias("segment"), brand.alias("label"))),
    )
    per_label = (p.select(F.explode(pick).alias("e"))
                 .groupBy(F.col("e.segment").alias("segment"), F.col("e.label").alias("label"))
                 .agg(F.count(F.lit(1)).alias("ips")))
    segments = segment_frame(t.spark, ["segment"], [(s,) for s in ISP_SEGMENTS])
    ranked = top_n_other_total(per_label, ["segment"], [F.col("ips").desc(), F.col("label").asc()], ["ips"], n,
                               ["label"], rankable=F.col("label") != "unknown", segments=segments)
    ranked = ranked.where(~((F.col("segment") == "cas") & (F.col("row_kind") == "other")))
    return ranked.select("segment", "row_kind", "position", "label", "ips",
                         (F.col("ips") * F.lit(download_factor)).alias("downloads"))


def title_consumption(t: Tables, first_day: str, last_day: str, peer_period: Period, n: int = 5,
                      download_factor: float = 0.8) -> DataFrame:
    """Top titles by streams, then their locker and P2P downloads; consumption is the sum."""
    docs = t.read("estimate_docs").where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    docs = docs.dropDuplicates(["doc_id"]).withColumn("kind", norm("kind")).withColumn("channel", norm("channel"))
    value = F.aggregate(F.coalesce("values", F.array().cast("array<double>")), F.lit(0.0),
                        lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    streams_value = F.when(F.col("kind") == "cms", F.coalesce(F.col("cms.claim_views").cast("double"), F.lit(0.0))).otherwise(value)
    streaming = F.col("channel").isin("ugc", "hybrid")
    d = name_raw_title(t, docs.where(F.col("kind").isin("estimate", "estimate_v1", "cms")))
    docs_per_title = (d.groupBy("title_name")
                      .agg(F.coalesce(F.sum(F.when(streaming, streams_value)), F.lit(0.0)).alias("streams"),
                           F.coalesce(F.sum(F.when((F.col("channel") == "cyberlocker") & (F.col("kind") != "cms"), value)),
                                      F.lit(0.0)).alias("locker")))
    peers = catalogue_title(t, t.read("peer_sightings").where(peer_period.contains("first_notice_at")))
    p2p = peers.groupBy("title_name").agg((F.count(F.lit(1)) * F.lit(download_factor)).alias("p2p"))
    merged = (docs_per_title.withColumn("p2p", F.lit(0.0))
              .unionByName(p2p.withColumn("streams", F.lit(0.0)).withColumn("locker", F.lit(0.0)))
              .groupBy("title_name").agg(F.sum("streams").alias("streams"), F.sum("locker").alias("locker"),
                                         F.sum("p2p").alias("p2p"))
              .withColumn("consumption", F.col("streams") + F.col("locker") + F.col("p2p"))
              .withColumn("_seg", F.lit("all"))
              .withColumnRenamed("title_name", "title"))
    ranked = top_n_other_total(merged, ["_seg"], [F.col("streams").desc(), F.col("title").asc_nulls_last()],
                               ["streams", "locker", "p2p", "consumption"], n, ["title"])
    return ranked.select("row_kind", "position", "title", "streams", "locker", "p2p", "consumption")


def channel_consumption(t: Tables, first_month: str, last_month: str, tenant: int = 1, offset_hours: int = 8) -> DataFrame:
    """Reported views and estimates per business month and hosting channel (the Total rows of the site ranking)."""
    lo = F.lit(first_month + "-01").cast("date")
    hi = F.add_months(F.lit(last_month + "-01").cast("date"), 1)
    month = F.trunc(business_day("first_notice_at", offset_hours), "month")
    m = t.hosted(t.current_matches().where((F.col("tenant_id") == tenant) & infringing()))
    m = (m.where(F.col("channel").isin(HOSTING)).withColumn("month", month)
         .where((F.col("month") >= lo) & (F.col("month") < hi)))
    docs = estimate_documents(t).where((F.col("day") >= lo) & (F.col("day") < hi))
    est = docs.groupBy("match_id", F.trunc("day", "month").alias("month")).agg(F.sum("value").alias("estimate"))
    joined = m.select("match_id", "month", "channel", "view_count").join(est, ["match_id", "month"], "left")
    agg = (joined.groupBy("month", "channel")
           .agg(F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views"),
                F.coalesce(F.sum("estimate"), F.lit(0)).cast("decimal(28,8)").alias("estimate")))
    months = F.sequence(lo, F.add_months(hi, -1), F.expr("INTERVAL 1 MONTH"))
    spine = (segment_frame(t.spark, ["channel"], [(c,) for c in HOSTING])
             .select("channel", F.explode(months).alias("month")))
    out = spine.join(agg, ["month", "channel"], "left")
    return out.select("month", "channel", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                      F.coalesce("estimate", F.lit(0)).cast("decimal(28,8)").alias("estimate"))


def title_month_to_date(t: Tables, period: Period, tenant: int = 1, n: int = 5) -> DataFrame:
    """Files, views and noticed peers for every title per channel so far in the month, with Other and Total."""
    m = t.current_matches().where((F.col("tenant_id") == tenant) & infringing() & period.contains("first_notice_at"))
    m = t.named(t.hosted(m).where(F.col("channel").isin(HOSTING)))
    u = expand_units(m, file_summary(t.read("file_items")), F.col("channel") == "cyberlocker")
    hosted = (u.groupBy(F.col("channel").alias("segment"), F.col("title_name").alias("title"))
              .agg(F.sum("units").alias("files"), F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views")))
    p = catalogue_title(t, t.read("peer_sightings").where(period.contains("first_notice_at")), "title")
    seg = F.when(is_us("country_code"), F.lit("p2p_us")).otherwise(F.lit("p2p_non_us"))
    peers = p.groupBy(seg.alias("segment"), "title").agg(F.count(F.lit(1)).alias("files"),
                                                         F.lit(0).cast("bigint").alias("views"))
    per_title = hosted.unionByName(peers)
    segments = segment_frame(t.spark, ["segment"], [(s,) for s in HOSTING + ["p2p_us", "p2p_non_us"]])
    out = all_with_other_total(per_title, ["segment"], "title", [F.col("files").desc(), F.col("title").asc_nulls_last()],
                               ["files", "views"], n, segments=segments)
    return out.select("segment", "row_kind", "title", F.col("files").cast("bigint"), F.col("views").cast("bigint"))


def blend_platform_claims(ranking: DataFrame, claims: DataFrame, overflow_share: float = 0.97) -> DataFrame:
    """Adds platform claims to removals of ranking top rows; on overflow removals become a share of infringing.

    Opt-in correction: the raw removals stay in ``removed_raw`` and
    ``capped`` flags rows where the blended value was replaced.
    """
    r = ranking.select("site_id", "infringing", F.col("removed").alias("removed_raw"))
    out = r.join(claims, "site_id", "left").withColumn("claims", F.coalesce("claims", F.lit(0)).cast("bigint"))
    blended = F.col("removed_raw") + F.col("claims")
    over = blended > F.col("infringing")
    return out.select("site_id", "infringing", "removed_raw", "claims",
                      F.when(over, F.round(F.col("infringing") * F.lit(overflow_share), 0)).otherwise(blended)
                      .cast("bigint").alias("removed"),
                      over.alias("capped"))


def site_claims(t: Tables, first_day: str, last_day: str) -> DataFrame:
    """Platform claims per site over a day range (documents repeated once)."""
    docs = cms_documents(t).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return docs.groupBy("site_id").agg(F.sum("claims").alias("claims"))


CLASSES = {"infringing": [2], "second": [23, 63]}


def class_units(t: Tables, period: Period, tenant: int | None = None) -> DataFrame:
    """Units per match by class: infringing dated by first notice, second class dated by creation.

    ugc and hybrid count per match and are removed by the match's removal
    time; cyberlocker counts per distinct item, removed by the item's.
    """
    m = t.current_matches()
    if tenant is not None:
        m = m.where(F.col("tenant_id") == tenant)
    cls = (F.when(infringing() & period.contains("first_notice_at"), F.lit("infringing"))
           .when(F.col("classification").isin(CLASSES["second"]) & period.contains("created_at"), F.lit("second")))
    m = m.withColumn("class", cls).where(F.col("class").isNotNull())
    m = t.hosted(m).where(F.col("channel").isin(HOSTING))
    u = expand_units(m, file_summary(t.read("file_items")), F.col("channel") == "cyberlocker")
    removed_units = F.when(F.col("per_item"), F.col("n_items_removed")).when(F.col("removed_at").isNotNull(), 1).otherwise(0)
    return u.withColumn("removed_units", removed_units.cast("bigint"))


def site_title_by_class(t: Tables, period: Period, n: int = 10) -> DataFrame:
    """Per channel and class, top sites by units plus Other and Total; lockers use item removal times."""
    u = class_units(t, period)
    per_site = (u.groupBy("channel", "class", "site_id", "site")
                .agg(F.sum("units").alias("units"), F.sum("removed_units").alias("removed")))
    segments = segment_frame(t.spark, ["channel", "class"], [(c, k) for c in HOSTING for k in CLASSES])
    ranked = top_n_other_total(per_site, ["channel", "class"],
                               [F.col("units").desc(), F.col("site").asc(), F.col("site_id").asc()],
                               ["units", "removed"], n, ["site_id"], segments=segments)
    return ranked.select("channel", "class", "row_kind", "position", "site_id", "units", "removed")


def title_by_class_zero_filled(t: Tables, period: Period, tenant: int = 1) -> DataFrame:
    """Every catalogue title of the tenant per channel and class, with units and removals (0 when none)."""
    u = class_units(t, period, tenant)
    per_title = (u.groupBy("channel", "class", "title_id")
                 .agg(F.sum("units").alias("units"), F.sum("removed_units").alias("removed")))
    combos = F.array(*[F.struct(F.lit(c).alias("channel"), F.lit(k).alias("class")) for c in HOSTING for k in CLASSES])
    catalogue = (t.titles().where(F.col("tenant_id") == tenant)
                 .select("title_id", "title", F.explode(combos).alias("e"))
                 .select("title_id", "title", F.col("e.channel").alias("channel"), F.col("e.class").alias("class")))
    out = catalogue.join(per_title, ["channel", "class", "title_id"], "left")
    return out.select("channel", "class", "title_id", "title",
                      F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                      F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"))


def isp_totals_rollup(t: Tables, period: Period) -> DataFrame:
    """Noticed sightings by country and ISP with country subtotals and a grand total marked 'all'."""
    p = (t.read("peer_sightings").where(period.contains("first_notice_at"))
         .select(country_label("country_code").alias("country"), isp_label("isp").alias("isp"), "content_key"))
    agg = (p.rollup("country", "isp")
           .agg(F.count(F.lit(1)).alias("ips"), F.count_distinct("content_key").alias("hashes"),
                F.grouping("country").alias("_gc"), F.grouping("isp").alias("_gi")))
    return agg.select(F.when(F.col("_gc") == 1, F.lit("all")).otherwise(F.col("country")).alias("country"),
                      F.when(F.col("_gi") == 1, F.lit("all")).otherwise(F.col("isp")).alias("isp"),
                      "ips", "hashes")


def title_families(t: Tables) -> DataFrame:
    """Noticed infringements per family of related titles.

    A name belongs to the shortest name, word by word, that it contains, so that seasons, editions and spin-offs share a
    row.  Names are found in one another by their runs of words, of those lengths only that some name has.
    """
    m = t.named(t.current_matches().where(infringing() & (F.col("notice_count") > 0)))
    words = F.regexp_extract_all("title_name", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    names = (m.select(F.array_join(words, " ").alias("name"), "removed_at").where(F.col("name") != "")
             .groupBy("name").agg(F.count(F.lit(1)).alias("noticed"), F.count("removed_at").alias("removed"))
             .withColumn("words", F.split("name", " ")).withColumn("length", F.size("words")))
    lengths = names.select(F.col("length").alias("part_length")).distinct()
    places = F.explode(F.sequence(F.lit(1), F.col("length") - F.col("part_length") + 1))
    parts = (names.join(lengths, F.col("part_length") <= F.col("length")).withColumn("place", places)
             .withColumn("part", F.array_join(F.slice("words", F.col("place"), F.col("part_length")), " ")))
    contained = parts.join(names.select(F.col("name").alias("part")), "part")
    family = F.min(F.struct("part_length", "place", "part"))["part"]
    return (contained.groupBy("name", "noticed", "removed").agg(family.alias("family"))
            .groupBy("family").agg(F.count(F.lit(1)).alias("names"), F.sum("noticed").alias("noticed"), F.sum("removed").alias("removed")))
