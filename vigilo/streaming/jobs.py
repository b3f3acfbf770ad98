"""Structured Streaming forms of the incremental jobs.

Every stream writes through ``foreachBatch`` into one partition per
micro-batch, with a checkpoint on the shared folder: a restart resumes after
the last committed micro-batch and a replayed micro-batch replaces its own
partition, so nothing is lost or applied twice.  Results are read from all
partitions, so they do not depend on how the stream was cut into
micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from vigilo.plans.common import HOSTING, infringing
from vigilo.sources.io import not_there, replace_periods
from vigilo.sources.tables import Tables, clean_sites, latest_versions, stream_parquet
from vigilo.streaming import replica
from vigilo.streaming.store import put_batch, read_batches


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _source(spark: SparkSession, path: str, files_per_batch: int | None) -> DataFrame:
    return stream_parquet(spark, path, files_per_batch)


ISP_COUNTS = StructType([StructField("day", DateType()), StructField("title_id", LongType()),
                         StructField("content_key", StringType()), StructField("sightings", LongType()),
                         StructField("noticed", LongType())])


def stream_isp_daily_counts(spark: SparkSession, source_path: str, root: str, files_per_batch: int | None = None,
                            start_hour: int = 8) -> DataFrame:
    """Tumbling business-day windows ``[d 08:00, d+1 08:00)`` of peer sightings per title, late rows included.

    Each micro-batch adds partial counts per day, title and hash; distinct
    hashes are counted over the union of batches, so they stay exact.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        w = F.window(F.col("seen_at"), "1 day", startTime=f"{start_hour} hours")
        part = (batch.groupBy(F.to_date(w.start).alias("day"), "title_id", "content_key")
                .agg(F.count(F.lit(1)).alias("sightings"),
                     F.count_if(F.col("first_notice_at").isNotNull()).alias("noticed")))
        put_batch(part, f"{root}/counts", epoch)

    _run(_source(spark, source_path, files_per_batch), handle, f"{root}/checkpoint")
    return (read_batches(spark, f"{root}/counts", ISP_COUNTS).groupBy("day", "title_id")
            .agg(F.sum("sightings").cast("bigint").alias("sightings"), F.sum("noticed").cast("bigint").alias("noticed"),
                 F.count_distinct("content_key").alias("hashes")))


def trailing_window_compliance(matches: DataFrame, sites: DataFrame, first_day: str, last_day: str,
                               days: int = 7) -> DataFrame:
    """Per window end d and hosting channel: noticed infringing matches of ``[d-days+1, d+1)``, removed before d+1."""
    m = (matches.where(infringing() & F.col("first_notice_at").isNotNull())
         .join(F.broadcast(sites.select("site_id", "channel")), "site_id").where(F.col("channel").isin(HOSTING)))
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    noticed_day = F.to_date("first_notice_at")
    ends = F.sequence(F.greatest(noticed_day, first), F.least(F.date_add(noticed_day, days - 1), last))
    windows = (m.where((noticed_day <= last) & (F.date_add(noticed_day, days - 1) >= first))
               .select("channel", "removed_at", F.explode(ends).alias("day")))
    end_ts = F.to_timestamp_ntz(F.date_add("day", 1).cast("string"))
    agg = windows.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("noticed"), F.count_if(F.col("removed_at") < end_ts).alias("removed"))
    spine = (sites.sparkSession.createDataFrame([(c,) for c in HOSTING], "channel string")
             .select("channel", F.explode(F.sequence(first, last)).alias("day")))
    out = spine.join(agg, ["day", "channel"], "left")
    return out.select("day", "channel", F.coalesce("noticed", F.lit(0)).cast("bigint").alias("noticed"),
                      F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
                      F.try_divide(F.col("removed").cast("double"), F.col("noticed").cast("double")).alias("rate"))


def stream_trailing_compliance(spark: SparkSession, t: Tables, root: str, first_day: str, last_day: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Seven-day compliance per hosting channel, advanced daily, over the replica kept current by the matches stream."""
    path = t.path("matches")
    schema = spark.read.parquet(path).schema
    state = replica.stream_into(spark, path, schema, f"{root}/replica", f"{root}/checkpoint", files_per_batch)
    return trailing_window_compliance(state, clean_sites(t.read("sites")), first_day, last_day)


READINGS = StructType([StructField("match_id", LongType()), StructField("observed_at", TimestampNTZType()),
                       StructField("view_count", LongType()), StructField("file_at", TimestampType()),
                       StructField("file", StringType()), StructField("seen", TimestampNTZType())])
FILES = StructType([StructField("file_at", TimestampType()), StructField("file", StringType()), StructField("newest", TimestampNTZType())])
DAILY = StructType([StructField("match_id", LongType()), StructField("max_reading", LongType()),
                    StructField("gained", LongType()), StructField("day", DateType())])


def _in_horizon(readings: DataFrame, files: DataFrame, horizon_days: int) -> DataFrame:
    """Drops readings observed more than ``horizon_days`` before an earlier one, in the order of files and of rows within each.

    ``seen`` is the newest reading before a row in its own file; ``files`` has one row per file with its newest reading.
    """
    before = F.max("newest").over(Window.orderBy("file_at", "file").rowsBetween(Window.unboundedPreceding, -1))
    marked = readings.join(files.select("file_at", "file", before.alias("_before")), ["file_at", "file"])
    late = F.greatest("seen", "_before") > F.col("observed_at") + F.make_dt_interval(F.lit(horizon_days))
    return marked.where(~F.coalesce(late, F.lit(False))).select("match_id", "observed_at", "view_count", "batch")


def stream_restate_views(spark: SparkSession, source_path: str, root: str, horizon_days: int = 10,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per-match daily views from a stream of counter readings, restating only days inside the horizon.

    Which readings are too late depends on the order of the source's files and rows, never on the micro-batch that
    brings them.  Each micro-batch recomputes the days from its earliest kept reading onward and replaces exactly those.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        inside = Window.partitionBy("file_at", "file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
        rows = batch.where(F.col("view_count").isNotNull()).withColumn("seen", F.max("observed_at").over(inside))
        put_batch(rows.select(*READINGS.fieldNames()), f"{root}/readings", epoch)
        readings = read_batches(spark, f"{root}/readings", READINGS).where(F.col("batch") <= epoch)
        put_batch(readings.where(F.col("batch") == epoch).groupBy("file_at", "file").agg(F.max("observed_at").alias("newest")), f"{root}/files", epoch)
        files = read_batches(spark, f"{root}/files", FILES).where(F.col("batch") <= epoch)
        order = F.struct("file_at", "file")
        ends = files.agg(F.max(F.when(F.col("batch") < epoch, order)).alias("last"), F.min(F.when(F.col("batch") == epoch, order)).alias("first"),
                         F.max(F.to_date("newest")).alias("newest")).first()
        kept = _in_horizon(readings, files, horizon_days)
        # A file that sorts before those already read can make readings of theirs late: then all days are restated.
        in_turn = ends["last"] is None or ends["first"] is None or tuple(ends["last"]) < tuple(ends["first"])
        day = F.to_date("observed_at")
        touched = (kept.where(F.col("batch") == epoch) if in_turn else readings).agg(F.min(day)).first()[0]
        if touched is None:
            return
        recent = kept.where(day >= F.lit(touched)).groupBy("match_id", day.alias("day")).agg(F.max("view_count").alias("max_reading"))
        earlier = _daily(spark, root).where(F.col("day") < F.lit(touched)).groupBy("match_id").agg(F.max("max_reading").alias("_before"))
        w = Window.partitionBy("match_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        base = F.greatest(F.coalesce(F.max("max_reading").over(w), F.lit(0)), F.coalesce("_before", F.lit(0)))
        restated = (recent.join(earlier, "match_id", "left")
                    .select("match_id", "max_reading",
                            F.greatest(F.col("max_reading") - base, F.lit(0)).cast("bigint").alias("gained"), "day"))
        put_batch(restated, f"{root}/restated", epoch)  # the daily table can't be read and replaced at once
        restated = read_batches(spark, f"{root}/restated", DAILY).where(F.col("batch") == epoch).drop("batch")
        # Later days' gains depend on earlier maxima: restate through the newest day.
        replace_periods(restated, f"{root}/daily", "day", [d.date() for d in _day_range(touched, ends["newest"])])

    order = {"file_at": "_metadata.file_modification_time", "file": "_metadata.file_path", "row": "_metadata.row_index"}
    stream = _source(spark, source_path, files_per_batch)
    _run(stream.select("match_id", "observed_at", "view_count", *[F.col(c).alias(name) for name, c in order.items()]), handle, f"{root}/checkpoint")
    return _daily(spark, root).select("match_id", "day", "max_reading", "gained")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(DAILY).parquet(f"{root}/daily")
    except AnalysisException as error:
        if not not_there(error):
            raise
        return spark.createDataFrame([], DAILY)  # nothing was kept


def _day_range(first, last):
    cur = dt.datetime.combine(first, dt.time())
    while cur.date() <= last:
        yield cur
        cur += dt.timedelta(days=1)


def stream_peer_dedup(spark: SparkSession, source_path: str, root: str, schema: StructType,
                      files_per_batch: int | None = None) -> DataFrame:
    """Keeps one row per (ip, content_key, seen_at): the least ``sighting_id``, re-reports dropped however late.

    Each micro-batch emits only sightings not already emitted with a
    smaller or equal id, so a restart never re-emits rows.  The lookup of
    emitted keys is limited to the batch's span of sighting times.
    """
    key = ["ip", "content_key", "seen_at"]
    path = f"{root}/sightings"

    def handle(batch: DataFrame, epoch: int) -> None:
        first = latest_versions(batch, key, [F.col("sighting_id").asc()])
        # The sighting time is part of the key, so only emitted rows inside the batch's
        # seen_at range can match; Parquet statistics skip the rest of the log.
        span = batch.agg(F.min("seen_at").alias("lo"), F.max("seen_at").alias("hi")).first()
        if span["lo"] is None:
            put_batch(first, path, epoch)
            return
        emitted = (read_batches(spark, path, schema).where((F.col("batch") < epoch) & F.col("seen_at").between(F.lit(span["lo"]).cast("timestamp_ntz"),
                                                                                      F.lit(span["hi"]).cast("timestamp_ntz")))
                   .groupBy(*key).agg(F.min("sighting_id").alias("_seen_id")))
        fresh = (first.join(emitted, key, "left")
                 .where(F.col("_seen_id").isNull() | (F.col("sighting_id") < F.col("_seen_id")))
                 .drop("_seen_id"))
        put_batch(fresh, path, epoch)

    _run(_source(spark, source_path, files_per_batch), handle, f"{root}/checkpoint")
    return latest_versions(read_batches(spark, path, schema), key, [F.col("sighting_id").asc()]).select(*schema.fieldNames())
