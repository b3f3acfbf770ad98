"""The published title fact after a restatement, and the published site report."""

from pyspark.sql import functions as F

from tiny import build, match, ts
from vigilo import jobs
from vigilo.functions.periods import business_month
from vigilo.plans import marts, pipelines, quality, rankings
from vigilo.sources.tables import Tables, current_matches


def rows(df):
    return sorted(map(repr, df.select(*marts.TITLE_FACT_KEYS, *marts.TITLE_FACT_MEASURES).collect()))


def test_restated_fact_equals_a_full_rebuild_and_a_rerun_changes_nothing(spark, small_dir, tmp_path):
    t, since = Tables(spark, small_dir), "2024-07-01 00:00:00"
    matches = t.read("matches")
    old = marts.publish_title_fact(t.using(current_matches(matches.where(F.col("loaded_at") < since))), f"{tmp_path}/fact")
    before = rows(old)
    changes = marts.restate_title_fact(t, f"{tmp_path}/fact", f"{tmp_path}/first", since)
    now = rows(spark.read.parquet(f"{tmp_path}/fact"))
    assert now == rows(marts.title_fact(t)) != before
    assert changes.count() > 0
    assert marts.restate_title_fact(t, f"{tmp_path}/fact", f"{tmp_path}/second", since).count() == 0
    assert rows(spark.read.parquet(f"{tmp_path}/fact")) == now


def test_site_report_agrees_with_the_reports_it_joins(spark, small_dir):
    found = jobs.all_channel_site_mart(spark, small_dir).collect()
    assert len({(r["period"], r["channel"], r["row_kind"], r["position"]) for r in found}) == len(found)
    ends = {(r["period"], r["channel"], r["row_kind"]): r for r in found if r["row_kind"] != "top"}
    assert len(ends) == 2 * len(marts.CHANNELS) * 2
    assert all(r["removed"] <= r["infringing"] for r in found)
    links = jobs.linking_site_summary(spark, small_dir).agg(F.sum("links")).first()[0] or 0
    assert ends["month", "linking", "total"]["infringing"] == links
    ranked = {(r["channel"], r["position"]): r["infringing"] for r in jobs.site_ranking_monthly(spark, small_dir).collect() if r["row_kind"] == "top"}
    assert ranked == {(r["channel"], r["position"]): r["infringing"] for r in found
                      if r["period"] == "month" and r["row_kind"] == "top" and r["channel"] in ("ugc", "cyberlocker", "hybrid")}


def test_missing_and_unknown_titles_count_but_do_not_rank(spark, data_root):
    site = dict(site_id=1, name="One", domain="one", channel="ugc")
    named = [None, None, None, "Unknown ", "unknown", "b", "a"]
    t = build(spark, data_root, {"sites": [site], "matches": [match(i, title=v, title_id=99, first_notice_at=ts("2024-06-10 12:00:00")) for i, v in enumerate(named)]})
    found = [(r["row_kind"], r["title"], r["infringing"]) for r in rankings.title_ranking(t, business_month("2024-06"), n=2).collect() if r["segment"] == "ugc"]
    assert sorted(found, key=str) == [("other", None, 5), ("top", "a", 1), ("top", "b", 1), ("total", None, 7)]


def test_profile_reports_types_as_stored(spark, small_dir):
    found = {(r["column"], r["type"], r["rows"] > 0, r["nulls"]) for r in quality.profile_tables(Tables(spark, small_dir), ["matches"]).collect()}
    assert ("created_at", "timestamp_ntz", True, 0) in found and ("match_id", "bigint", True, 0) in found


def test_monthly_pack_publishes_corrected_removals_and_archives_the_last_publication(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    for _ in range(2):
        pack = {r["table"]: r["rows"] for r in pipelines.monthly_report_pack(t, str(tmp_path), "2024-06").collect()}
    assert {"linking_site_summary", "search_engine_summary_trailing_year", "torrent_host_ranking_trailing_year", "published_sites"} <= set(pack)
    kinds = lambda name: {(r["channel"], r["row_kind"]): r["removed"] for r in
                          spark.read.parquet(f"{tmp_path}/{name}").groupBy("channel", "row_kind").agg(F.sum("removed").alias("removed")).collect()}
    raw, published = kinds("site_ranking_monthly"), kinds("published_sites")
    claims = spark.read.parquet(f"{tmp_path}/blend_platform_claims").agg(F.sum(F.col("removed") - F.col("removed_raw"))).first()[0]
    assert published["ugc", "total"] == raw["ugc", "total"] + claims == published["ugc", "top"] + published["ugc", "other"]
    assert published["hybrid", "total"] == raw["hybrid", "total"]
    assert len(list((tmp_path / "archive").iterdir())) == 1


def test_claims_raise_top_rows_and_total_alike(spark):
    ranking = spark.createDataFrame([("ugc", "top", 1, 10, 4), ("ugc", "top", 2, 5, 1), ("ugc", "other", None, 3, 1), ("ugc", "total", None, 18, 6), ("hybrid", "total", None, 9, 2)],
                                    "channel string, row_kind string, site_id long, infringing long, removed long")
    blended = spark.createDataFrame([(1, 4, 7), (2, 1, 1)], "site_id long, removed_raw long, removed long")
    found = pipelines.corrected_ranking(ranking, blended).collect()
    assert sorted(r["removed"] for r in found) == [1, 1, 2, 7, 9]
    assert {r["removed"] for r in found if r["row_kind"] == "total"} == {9, 2}
