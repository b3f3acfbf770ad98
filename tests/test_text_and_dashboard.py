"""Stored dashboard columns under reloads and renames, and text files that keep every value."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tiny import build, match, ts
from vigilo.functions.periods import month_period
from vigilo.plans import files

SITES = [dict(site_id=1, name="One", domain="one", channel="UGC "), dict(site_id=2, name="Two", domain="two", channel="hybrid")]
DAY = dt.date(2024, 6, 1)
UNITS = "day date, site_id bigint, title string, units bigint, infringing_units bigint, duration_seconds bigint, min_tier int"
VIEWS = "day date, site_id bigint, title string, views bigint, infringing_views bigint, claims bigint, claim_views bigint"


# Made-up texts that are hard to keep in delimited files.
TEXTS = ["", None, " outer ", "\ttab\t", 'quo"te', '"', '""', "back\\slash\\", "a,b;c|d", "漢字 🙂 é", "\\N", "\\\\N", "null", "#x", '\\"', "'", " ", "x\\"]


def test_extracts_keep_every_value(spark, data_root, tmp_path):
    rows = [match(i, clip_title=v, file_id=i % 3, created_at=ts("2024-06-10 12:00:00.000001")) for i, v in enumerate(TEXTS)]
    items = [dict(item_id=k, file_id=1, file_bytes=5, url=v or "", removed_at=ts("2024-01-01 00:00:00.123456") if k % 2 else None) for k, v in enumerate(TEXTS)]
    t = build(spark, data_root, {"matches": rows, "file_items": items + items[:3]})
    files.write_extracts(t, str(tmp_path))
    found = {r["match_id"]: r for r in files.load_warehouse(t, str(tmp_path)).collect()}
    assert {k: r["clip_title"] for k, r in found.items()} == dict(enumerate(TEXTS))
    assert found[0]["file_id"] is None and found[0]["items"] == [] == found[2]["items"]
    assert [tuple(x) for x in found[1]["items"]] == [(x["item_id"], 5, x["url"], x["removed_at"]) for x in items]
    assert found[1]["created_at"] == ts("2024-06-10 12:00:00.000001")


@pytest.mark.parametrize("rows_per_file", [1_000_000, 5])
def test_report_files_are_sorted_and_keep_one_record_per_match(spark, data_root, tmp_path, monkeypatch, rows_per_file):
    monkeypatch.setattr(files.export_report, "__defaults__", (",", rows_per_file))
    rows = [match(i, clip_title=f"{v}\r\n{v}", created_at=ts(f"2024-06-{28 - i} 12:00:00"), clip_seconds=360_061) for i, v in enumerate(TEXTS)]
    t = build(spark, data_root, {"matches": rows, "sites": SITES, "titles": [dict(title_id=1, tenant_id=1, title='A\n"B", C', content_type="tv", tier=1,
                                                                                  deleted=False, start_at=ts("2023-01-01"))]})
    files.client_report_files(t, f"{tmp_path}/reports", str(tmp_path), 1, 1, month_period("2024-06"))
    found = files.read_report_files(t, f"{tmp_path}/reports").withColumn("file", F.input_file_name()).collect()
    assert {int(r["match_id"]): r["clip_title"] for r in found} == {i: f"{v}\r\n{v}".replace("\r", " ").replace("\n", " ").replace("\t", " ") for i, v in enumerate(TEXTS)}
    assert {(r["title"], r["clip_duration"], r["views"], r["removed_at"]) for r in found} == {('A\n"B", C', "100:01:01", "-", "")}
    by_file = {}
    for r in found:
        by_file.setdefault(r["file"], []).append(int(r["match_id"]))
    assert (len(by_file) > 1) == (rows_per_file == 5)
    assert [k for f in sorted(by_file) for k in by_file[f]] == sorted(range(len(TEXTS)), reverse=True)
