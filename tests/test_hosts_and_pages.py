"""Stored pages and host readings; all pages, hosts and readings here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from vigilo import jobs
from vigilo.plans import enrichment, quality

NOW = dt.datetime(2024, 6, 1, 12, 0)
PAGES = "saved_id long, kind string, site_id long, saved_at timestamp_ntz, html string"


def test_rank_pages_give_rank_and_country_or_defaults(spark):
    hit = '<strong><!-- traffic rank -->\n1,968,833  </strong>\n<script>map.areas=[\n{title:"south KOREA: 74%"}]</script>'
    pages = spark.createDataFrame([(1, " Rank", 5, NOW, hit), (2, "rank", 6, NOW, "<p>12</p>"), (3, "rank", 7, NOW, None),
                                   (4, "monitor", None, NOW, hit)], PAGES)
    found = enrichment.extract_page_fields(pages, jobs.RANK_PATTERN, jobs.COUNTRY_PATTERN)
    assert {(r.saved_id, r.rank, r.top_country) for r in found.collect()} == {
        (1, 1968833, "South Korea"), (2, None, "unknown"), (3, None, "unknown")}


INVENTORY = [("a", " Crawler", "Harbor", "m3.xlarge"), ("a", " Crawler", "Harbor", "m3.xlarge"), ("b", "crawler", "harbor ", "m3.2xlarge"),
             ("c", "matcher", None, None), ("d", "matcher", "Beacon", "t1.micro")]


def test_error_rates_of_the_last_minutes(spark):
    hosts = spark.createDataFrame(INVENTORY, "host string, service string, product string, instance_type string")
    minute = dt.timedelta(minutes=1)
    readings = spark.createDataFrame([("a", "error.rate", NOW - minute, 0.5), ("b", "error.rate", NOW - 2 * minute, 0.01), ("a", "error.rate", NOW - 11 * minute, 0.9),
                                      ("d", "Error.rate", NOW - minute, 0.0), ("a", "cpu.busy", NOW - minute, 0.7)],
                                     "host string, metric string, sampled_at timestamp_ntz, value double")
    found = quality.check_error_rate(quality.error_samples(readings, hosts), str(NOW))
    assert {(r.subject, int(r.value), r.passed) for r in found.collect()} == {("crawler", 1, False), ("matcher", 0, True)}
