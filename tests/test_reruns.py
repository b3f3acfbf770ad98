"""Loads and publications that run twice into the same folder, and incremental loads whose rows share a time."""

import datetime as dt
import glob

from pyspark.sql import functions as F
from vigilo.sources.io import export_daily, publish_with_snapshot
from vigilo.streaming import replica


def test_full_export_drops_days_that_became_empty(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 5, 1, 12)), (2, dt.datetime(2024, 5, 2, 12))], "match_id long, at timestamp_ntz")
    export_daily(rows, f"{tmp_path}/out", "at")
    export_daily(rows.where("match_id = 2"), f"{tmp_path}/out", "at")
    assert [r["match_id"] for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [2]


def test_every_publication_keeps_its_archive(spark, tmp_path):
    for value in (1, 2, 3):
        staging = spark.createDataFrame([(value, "2024-06")], "value int, month string")
        publish_with_snapshot(spark, staging, f"{tmp_path}/live", f"{tmp_path}/old", "month", "2024-06", "june")
    assert sorted(spark.read.parquet(p).first()["value"] for p in glob.glob(f"{tmp_path}/old/*")) == [1, 2]


def test_replica_takes_late_rows_that_share_the_last_arrival(spark, small_dir, tmp_path):
    source = spark.read.parquet(f"{small_dir}/matches.parquet").withColumns(
        {c: F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") for c in ("loaded_at", "created_at", "updated_at")})
    ids = sorted(r[0] for r in source.select("match_id").distinct().limit(2).collect())
    replica.sync(spark, source.where(F.col("match_id") == ids[0]), f"{tmp_path}/replica")
    found = replica.sync(spark, source.where(F.col("match_id").isin(ids)), f"{tmp_path}/replica")
    assert sorted(r["match_id"] for r in found.collect()) == ids
