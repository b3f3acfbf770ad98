"""Idempotent loads, incremental replicas and streams: reruns, restarts and batch cuts change nothing."""

import os
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from support import normalize, same_rows
from vigilo.sources.io import replace_periods
from vigilo.sources.tables import MATCH_COLUMNS, current_matches
from vigilo.streaming import jobs as streams
from vigilo.streaming import replica


def _folder(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def _chunked_copy(df, order_col, chunks):
    """Writes ``df`` into a fresh folder as ``chunks`` files, in ``order_col`` order, one append per file."""
    folder = _folder("vigilo-chunks-")
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


def test_replace_periods_reruns_and_empties(spark):
    target = os.path.join(_folder("vigilo-periods-"), "t")
    df = spark.createDataFrame([("2024-06-01", 1), ("2024-06-02", 2), ("2024-06-03", 3)], "day string, v int")
    replace_periods(df, target, "day", ["2024-06-01", "2024-06-02", "2024-06-03"])
    replace_periods(df, target, "day", ["2024-06-01", "2024-06-02", "2024-06-03"])
    assert sorted(r.v for r in spark.read.parquet(target).collect()) == [1, 2, 3]
    changed = spark.createDataFrame([("2024-06-01", 10)], "day string, v int")
    replace_periods(changed, target, "day", ["2024-06-01", "2024-06-02"])
    got = sorted((str(r.day), r.v) for r in spark.read.parquet(target).collect())
    assert got == [("2024-06-01", 10), ("2024-06-03", 3)]


def test_replica_by_growing_prefixes_equals_one_run(spark, small_dir):
    matches = spark.read.parquet(os.path.join(small_dir, "matches.parquet"))
    full = replica.sync(spark, matches, _folder("vigilo-replica-full-"))
    root = _folder("vigilo-replica-steps-")
    for cut in ["2023-09-01", "2024-03-01", "2024-08-01", "2026-01-01"]:
        step = replica.sync(spark, matches.where(F.col("loaded_at") < F.lit(cut).cast("timestamp_ntz")), root)
    rerun = replica.sync(spark, matches, root)
    expected = current_matches(matches).select(*MATCH_COLUMNS)
    assert same_rows(_rows(expected), _rows(full))
    assert same_rows(_rows(full), _rows(step))
    assert same_rows(_rows(full), _rows(rerun))


def test_replica_compaction_keeps_the_result(spark, small_dir):
    matches = spark.read.parquet(os.path.join(small_dir, "matches.parquet"))
    root = _folder("vigilo-replica-compact-")
    for i, cut in enumerate(["2023-09-01", "2024-03-01", "2024-08-01", "2026-01-01"]):
        step = replica.sync(spark, matches.where(F.col("loaded_at") < F.lit(cut).cast("timestamp_ntz")), root)
        if i == 1:
            old, root = root, _folder("vigilo-replica-compacted-")
            replica.compact(spark, old, matches.schema, root)
            assert same_rows(_rows(step), _rows(replica.current(spark, root, matches.schema)))
    expected = current_matches(matches).select(*MATCH_COLUMNS)
    assert same_rows(_rows(expected), _rows(step))


def test_replica_stream_restart_equals_one_run(spark, small_dir):
    matches = spark.read.parquet(os.path.join(small_dir, "matches.parquet"))
    source = _chunked_copy(matches, "loaded_at", 4)
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    first_half = _folder("vigilo-stream-src-")
    for f in files[:2]:
        os.link(os.path.join(source, f), os.path.join(first_half, f))
    root = _folder("vigilo-stream-")
    ckpt = os.path.join(root, "checkpoint")
    replica.stream_into(spark, first_half, matches.schema, os.path.join(root, "replica"), ckpt)
    for f in files[2:]:
        os.link(os.path.join(source, f), os.path.join(first_half, f))
    resumed = replica.stream_into(spark, first_half, matches.schema, os.path.join(root, "replica"), ckpt)
    expected = current_matches(matches).select(*MATCH_COLUMNS)
    assert same_rows(_rows(expected), _rows(resumed))


def test_stream_counts_equal_batch_counts(spark, small_dir):
    peers = spark.read.parquet(os.path.join(small_dir, "peer_sightings.parquet"))
    source = _chunked_copy(peers, "received_at", 3)
    got = streams.stream_isp_daily_counts(spark, source, _folder("vigilo-isp-stream-"))
    day = F.to_date(F.col("seen_at") - F.expr("INTERVAL 8 HOURS"))
    expected = peers.groupBy(day.alias("day"), "title_id").agg(
        F.count(F.lit(1)).alias("sightings"), F.count("first_notice_at").alias("noticed"),
        F.count_distinct("content_key").alias("hashes"))
    assert same_rows(_rows(expected), _rows(got))


def _restate_brute_force(readings, horizon_days=10):
    """Sequential reference: drop late readings in file order, then daily maxima and gains."""
    import datetime as dt

    high, kept = None, []
    for match_id, observed_at, view_count in readings:
        if view_count is None:
            continue
        if high is not None and high > observed_at + dt.timedelta(days=horizon_days):
            continue
        kept.append((match_id, observed_at.date(), view_count))
        high = observed_at if high is None else max(high, observed_at)
    best = {}
    for m, d, v in kept:
        best[(m, d)] = max(v, best.get((m, d), v))
    out = []
    for (m, d), v in best.items():
        earlier = [x for (mm, dd), x in best.items() if mm == m and dd < d]
        out.append((m, d, v, max(v - (max(earlier) if earlier else 0), 0)))
    return out


def test_restated_views_match_sequential_reference_for_any_batch_cut(spark, small_dir):
    views = spark.read.parquet(os.path.join(small_dir, "view_history.parquet"))
    reference = normalize(_restate_brute_force([tuple(r) for r in views.select("match_id", "observed_at", "view_count").collect()]))
    one = streams.stream_restate_views(spark, os.path.join(small_dir, "view_history.parquet"), _folder("vigilo-restate-"))
    assert same_rows(reference, _rows(one.select("match_id", "day", "max_reading", "gained")))


def test_restated_views_do_not_depend_on_files_per_batch(spark, tmp_path):
    # Made-up readings in six files: some arrive weeks late, behind newer ones of other matches.
    import datetime as dt
    import random

    random.seed(6)
    rows = [(random.randrange(8), dt.datetime(2024, 1, 1) + dt.timedelta(days=i // 4 - random.choice([0, 0, 0, 5, 12, 30]), minutes=i), random.choice([None, i, 2 * i]))
            for i in range(360)]
    for k in range(6):
        part = rows[60 * k:60 * (k + 1)]
        spark.createDataFrame(part, "match_id long, observed_at timestamp_ntz, view_count long").coalesce(1).write.mode("append").parquet(f"{tmp_path}/views")
        time.sleep(0.05)
    reference = normalize(_restate_brute_force(rows))
    for files in (1, 2, 6):
        found = streams.stream_restate_views(spark, f"{tmp_path}/views", f"{tmp_path}/out-{files}", files_per_batch=files)
        assert same_rows(reference, _rows(found))


def test_peer_dedup_keeps_least_id_across_restarts(spark, small_dir):
    peers = spark.read.parquet(os.path.join(small_dir, "peer_sightings.parquet"))
    source = _chunked_copy(peers, "received_at", 3)
    root = _folder("vigilo-dedup-")
    streams.stream_peer_dedup(spark, source, root, peers.schema)
    got = streams.stream_peer_dedup(spark, source, root, peers.schema)
    expected = peers.groupBy("ip", "content_key", "seen_at").agg(F.min("sighting_id").alias("sighting_id"))
    assert sorted(r.sighting_id for r in got.collect()) == sorted(r.sighting_id for r in expected.collect())


def test_streams_cut_micro_batches_by_bytes_not_by_files(spark, small_dir, tmp_path, monkeypatch):
    peers = spark.read.parquet(os.path.join(small_dir, "peer_sightings.parquet"))
    peers.repartition(5).write.parquet(f"{tmp_path}/peers")
    batches = lambda root: len([f for f in os.listdir(f"{tmp_path}/{root}/counts") if f.startswith("batch=")])
    one = streams.stream_isp_daily_counts(spark, f"{tmp_path}/peers", f"{tmp_path}/one")
    monkeypatch.setattr("vigilo.sources.tables.STREAM_BATCH_BYTES", 1)
    five = streams.stream_isp_daily_counts(spark, f"{tmp_path}/peers", f"{tmp_path}/five")
    assert (batches("one"), batches("five")) == (1, 5)
    assert same_rows(_rows(five), _rows(one))
