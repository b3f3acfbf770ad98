"""General shaping operators on small inputs built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from vigilo.operators import shaping


def test_enforced_filters_tenant_class_channel_notice_and_whitelist(spark):
    df = spark.createDataFrame(
        [(1, 1, 2, "ugc", 1, 5, False), (2, 1, 2, "ugc", 0, 5, False), (3, 2, 2, "ugc", 1, 5, False),
         (4, 1, 23, "ugc", 1, 5, False), (5, 1, 2, "p2p", 1, 5, False), (6, 1, 2, "ugc", 1, 5, True)],
        "match_id int, tenant_id int, classification int, channel string, notice_count int, site_id int, "
        "poster_whitelisted boolean")
    out = shaping.enforced(df, tenant=1, channels=["ugc"], skip_whitelisted=True)
    assert [r.match_id for r in out.collect()] == [1]


def test_classify_by_rules_first_hit_wins(spark):
    df = spark.createDataFrame([(" Northwire Cable ",), ("bluepeak",), ("other",), (None,)], "isp string")
    rules = [("contains", "northwire", "NW"), ("equals", "bluepeak", "BP"), ("regex", "^oth", "OT")]
    got = [r[0] for r in df.select(shaping.classify_by_rules("isp", rules, "none")).collect()]
    assert got == ["NW", "BP", "OT", "none"]


def test_sentinels_and_fallback(spark):
    df = spark.createDataFrame([(0, "", "unknown", None, "name")], "file_id int, s string, c string, d string, n string")
    r = shaping.normalize_sentinels(df, ["file_id"], ["s"], {"c": "unknown"}, {"d": "n"}).first()
    assert (r.file_id, r.s, r.c, r.d) == (None, None, None, "name")


def test_lookup_defaults(spark):
    df = spark.createDataFrame([(1,), (2,)], "site_id int")
    dim = spark.createDataFrame([(1, "US")], "site_id int, country string")
    assert sorted(tuple(r) for r in shaping.lookup(df, dim, "site_id", {"country": "unknown"}).collect()) == [
        (1, "US"), (2, "unknown")]


def test_union_sources_tags_rows(spark):
    a = spark.createDataFrame([(1,)], "id int")
    b = spark.createDataFrame([(2,)], "id int")
    assert sorted(tuple(r) for r in shaping.union_sources({"live": a, "archive": b}).collect()) == [
        (1, "live"), (2, "archive")]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 7, 0),)], "t timestamp_ntz")
    r = shaping.calendar_columns(df, "t", 8).first()
    assert (r.day, r.month_end, r.weekday, r.week, r.month_label) == (
        dt.date(2024, 2, 29), True, 4, dt.date(2024, 2, 26), "2024-02")


def test_format_columns(spark):
    df = spark.createDataFrame([(3725, 1048576 * 3, 1234567, 12.345, 0)], "s bigint, b bigint, n bigint, p double, z bigint")
    r = shaping.format_columns(df, {"s": "clock", "b": "mb", "n": "thousands", "p": "percent", "z": "thousands"},
                               zero_text="-").first()
    assert (r.s, r.b, r.n, r.p, r.z) == ("01:02:05", "3.00 MB", "1,234,567", "12.35%", "-")


def test_metrics_to_sheet_pivots_listed_days(spark):
    long = spark.createDataFrame([("m", dt.date(2024, 6, 1), 3), ("m", dt.date(2024, 6, 2), 4)],
                                 "metric string, day date, value bigint")
    sheet = shaping.metrics_to_sheet(long, "metric", "day", "value", [dt.date(2024, 6, 1), dt.date(2024, 6, 2),
                                                                       dt.date(2024, 6, 3)])
    assert sheet.columns == ["metric", "2024-06-01", "2024-06-02", "2024-06-03"]
    assert tuple(sheet.first()) == ("m", 3, 4, None)


def test_roll_up_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 1, 1), 2), (dt.datetime(2024, 6, 20, 1), 3)], "t timestamp_ntz, v int")
    r = shaping.roll_up_time(df, "t", "month", [], {"v": F.sum("v")}).first()
    assert (r.month, r.v) == (dt.date(2024, 6, 1), 5)
