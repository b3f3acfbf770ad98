"""Hand-worked cases for the operators and column rules (small inputs built by the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tiny import build, match, ts
from vigilo.functions import columns as C
from vigilo.functions.periods import business_month
from vigilo.operators import ranking
from vigilo.plans import compliance, daily, enrichment, quality, rankings


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_business_month_is_half_open_on_the_shifted_clock(spark):
    df = spark.createDataFrame([(ts("2024-01-01 07:59:59"),), (ts("2024-01-01 08:00:00"),),
                                (ts("2024-02-01 07:59:59"),), (ts("2024-02-01 08:00:00"),)], "t timestamp_ntz")
    kept = df.where(business_month("2024-01").contains("t")).collect()
    assert sorted(r.t for r in kept) == [ts("2024-01-01 08:00:00"), ts("2024-02-01 07:59:59")]


def test_status_sent_outranks_queued(spark):
    df = spark.createDataFrame([(None, 1, True, False)],
                               "removed_at timestamp_ntz, notice_count bigint, queued boolean, rule_applied boolean")
    assert df.select(C.match_status()).first()[0] == "sent"


def test_tracking_status_stop_boundary(spark):
    df = spark.createDataFrame(
        [(False, 1, ts("2024-01-01 00:00:00"), ts("2024-01-09 00:00:00")),
         (False, 1, ts("2024-01-01 00:00:00"), ts("2024-01-09 00:01:00")),
         (False, 1, ts("2024-01-01 00:00:00"), None)],
        "deleted boolean, setting_id bigint, start_at timestamp_ntz, stop_at timestamp_ntz")
    got = [r[0] for r in df.select(daily.tracking_status("2024-01-10 00:00:00")).collect()]
    assert got == ["inactive", "active", "active"]


def test_url_host_keeps_port_and_display_domain(spark):
    df = spark.createDataFrame([("https://www.a.example:8080/x",), ("plain.example/y",)], "url string")
    out = df.select(C.url_host("url").alias("h")).select("h", C.display_domain(F.col("h")).alias("d")).collect()
    assert [(r.h, r.d) for r in out] == [("www.a.example:8080", "a.example"), ("plain.example", "plain.example")]


def test_whole_minutes_truncate_per_row(spark):
    df = spark.createDataFrame([(ts("2024-01-01 00:00:00"), ts("2024-01-01 00:01:30"))] * 2,
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.agg(F.sum(C.whole_minutes("a", "b"))).first()[0] == 2


def test_daily_units_per_channel(spark, data_root):
    # Made-up catalogue: site 1 ugc-free hybrid, site 2 cyberlocker.
    t = build(spark, data_root, {
        "sites": [dict(site_id=1, name="h", domain="h", channel="hybrid"),
                  dict(site_id=2, name="c", domain="c", channel="cyberlocker")],
        "matches": [match(1, site_id=1, clip_seconds=100), match(2, site_id=1, file_id=20),
                    match(3, site_id=2, file_id=30), match(4, site_id=2, file_id=40)],
        "file_items": [dict(item_id=i, file_id=20, file_bytes=1, url="u") for i in (201, 202, 203)]
        + [dict(item_id=301, file_id=30, file_bytes=1048576, url="u"), dict(item_id=302, file_id=30, file_bytes=2097152, url="u"),
           dict(item_id=302, file_id=30, file_bytes=2097152, url="u")],
    })
    u = daily.daily_units(t, t.hosted())
    got = rows(u.groupBy("match_id").agg(F.sum("units").alias("u"), F.sum("duration").alias("d"),
                                         F.sum("size").alias("s")), "match_id", "u", "d", "s")
    assert got == [(1, 1, 100, 0), (2, 3, 0, 0), (3, 2, 0, 3 * 1048576)]


def test_alias_merge_is_case_insensitive(spark, data_root):
    t = build(spark, data_root, {
        "title_aliases": [dict(raw="a", canonical="X"), dict(raw="a", canonical="X")],
        "matches": [match(i, title="a") for i in (1, 2)] + [match(i, title="A ") for i in (3, 4, 5)]
        + [match(i, title="b") for i in (6, 7, 8, 9)],
    })
    assert rows(enrichment.title_alias_merge(t), "title", "matches") == [("b", 4), ("x", 5)]


def test_top_n_other_total_skips_unknown_and_pads_other(spark):
    df = spark.createDataFrame([("s", "unknown", 9), ("s", "a", 5), ("s", "b", 3), ("s", "c", 3), ("t", "a", 5)],
                               "seg string, label string, n bigint")
    out = ranking.top_n_other_total(df, ["seg"], [F.col("n").desc(), F.col("label").asc()], ["n"], 2, ["label"],
                                    rankable=F.col("label") != "unknown")
    assert rows(out, "seg", "row_kind", "label", "n") == [
        ("s", "other", None, 12), ("s", "top", "a", 5), ("s", "top", "b", 3), ("s", "total", None, 20),
        ("t", "other", None, 0), ("t", "top", "a", 5), ("t", "total", None, 5)]


def test_top_n_distinct_recounts_other_and_total(spark):
    df = spark.createDataFrame([("x", "a", k) for k in (1, 2, 3)] + [("x", "b", 1), ("x", "b", 4), ("x", "c", 4)],
                               "seg string, host string, key bigint")
    out = ranking.top_n_distinct(df, ["seg"], "host", "key", 1)
    assert rows(out, "row_kind", "host", "_distinct") == [("other", None, 2), ("top", "a", 3), ("total", None, 4)]


def test_all_with_other_total(spark):
    df = spark.createDataFrame([("s", "a", 5), ("s", "b", 3), ("s", "c", 1)], "seg string, title string, n bigint")
    out = ranking.all_with_other_total(df, ["seg"], "title", [F.col("n").desc()], ["n"], 1)
    assert rows(out, "row_kind", "title", "n") == [("other", None, 4), ("title", "a", 5), ("title", "b", 3),
                                                   ("title", "c", 1), ("total", None, 9)]


def test_latency_buckets(spark):
    f = ts("2024-06-10 00:00:00")
    lat = [dt.timedelta(hours=-1), dt.timedelta(hours=23, minutes=59), dt.timedelta(hours=24),
           dt.timedelta(hours=72), dt.timedelta(hours=168)]
    df = spark.createDataFrame([(f, f + d) for d in lat], "first_notice_at timestamp_ntz, removed_at timestamp_ntz")
    got = df.agg(*[F.count_if(compliance.latency_bucket("first_notice_at", "removed_at", lo, hi)).alias(n)
                   for n, lo, hi in compliance.LATENCY_BUCKETS]).first()
    assert list(got) == [2, 1, 1, 0, 1]


def test_counter_gain_uses_greatest_earlier_reading(spark):
    r = spark.createDataFrame([(1, 1, 100), (1, 1, 90), (1, 2, 130), (2, 1, 100), (2, 2, 80), (3, 2, 40)],
                              "match_id bigint, m int, view_count bigint")
    g = daily.daily_counter_gains(r, "match_id", "m", "view_count", F.col("m"))
    assert rows(g.where(F.col("day") == 2), "match_id", "gained") == [(1, 30), (2, 0), (3, 40)]


def test_search_removals_scale_with_removed_share(spark, data_root):
    june = ts("2024-06-10 12:00:00")
    t = build(spark, data_root, {
        "sites": [dict(site_id=9, name="se", domain="se", channel="Search "), dict(site_id=1, name="u", domain="u", channel="ugc")],
        "matches": [match(1, url="http://a"), match(2, url="http://b", title_id=2)],
        "links": [dict(link_id=1, match_id=1, site_id=9, url="l", created_at=june, first_notice_at=june, removed_at=june),
                  dict(link_id=2, match_id=1, site_id=9, url="l", created_at=june, first_notice_at=june, removed_at=june),
                  dict(link_id=3, match_id=2, site_id=9, url="l", created_at=june, first_notice_at=june),
                  dict(link_id=4, match_id=1, site_id=9, url="l", created_at=june, first_notice_at=june, parent_link_id=3)],
    })
    got = rankings.search_engine_summary(t, business_month("2024-06")).first()
    assert (got["rows"], got["removed_rows"], got["distinct"], got["removals"]) == (4, 2, 3, 2)


def test_blend_claims_caps_on_overflow(spark):
    ranking_rows = spark.createDataFrame([(1, 100, 60), (2, 100, 60)], "site_id bigint, infringing bigint, removed bigint")
    claims = spark.createDataFrame([(1, 40), (2, 41)], "site_id bigint, claims bigint")
    out = rankings.blend_platform_claims(ranking_rows, claims)
    assert rows(out, "site_id", "removed", "capped") == [(1, 100, False), (2, 97, True)]


def test_drop_check_floor(spark):
    s = spark.createDataFrame([("c", p, n) for p, n in [(1, 100), (2, 100), (3, 100), (4, 39)]]
                              + [("d", p, n) for p, n in [(1, 100), (2, 100), (3, 100), (4, 40)]]
                              + [("e", p, n) for p, n in [(1, 0), (2, 0), (3, 0), (4, 40)]],
                              "channel string, period int, n bigint")
    scored = s.withColumn("v", quality.vs_baseline(s, ["channel"], "period", "n", 3)).where(F.col("period") == 4)
    got = {r.channel: (r.v is not None and r.v >= 40) for r in scored.collect()}
    assert got == {"c": False, "d": True, "e": False}


def test_site_display_names(spark, data_root):
    t = build(spark, data_root, {"sites": [
        dict(site_id=1, name="vidzone", display_name="VidZone CYBERLOCKER", domain="d", channel=" Cyberlocker"),
        dict(site_id=2, name="  tubex ugc ugc", display_name="  ", domain="d", channel="ugc")]})
    assert rows(enrichment.site_display_names(t), "site_id", "label", "channel") == [
        (1, "Vidzone", "cyberlocker"), (2, "Tubex ugc", "ugc")]
