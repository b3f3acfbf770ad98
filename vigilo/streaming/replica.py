"""A replica of the matches change extract: newest version per match, kept current incrementally.

Each load reads only rows newer than the replica's high-water marks:
created after its newest creation, updated after its newest update, or
arrived (``loaded_at``) since its newest arrival, which is what catches
late rows whose update time is older than the marks.  A load is one batch;
the current table keeps, per ``match_id``, the version with the greatest
``updated_at``, so a late old version never overwrites a newer one and
replaying a load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilo.sources.tables import MATCH_COLUMNS, current_matches, latest_versions, stream_parquet
from vigilo.streaming.store import put_batch, read_batches

__all__ = ["new_rows", "apply_changes", "current", "compact", "sync", "stream_into"]

STORED = [*MATCH_COLUMNS, "loaded_at"]


def _loads(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return read_batches(spark, root, StructType([schema[c] for c in STORED]))


def apply_changes(rows: DataFrame, root: str, batch: int) -> None:
    """Reduces change rows to the newest version per match and stores them as one batch."""
    put_batch(current_matches(rows).select(*STORED), root, batch)


def current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The replica: per match the loaded version with the greatest ``updated_at``."""
    loads = _loads(spark, root, schema)
    return latest_versions(loads, ["match_id"], [F.col("updated_at").desc(), F.col("batch").desc()]).select(*MATCH_COLUMNS)


def compact(spark: SparkSession, root: str, schema: StructType, new_root: str) -> None:
    """Writes the replica to ``new_root`` as a single batch; later loads go there and no longer read the old ones."""
    loads = _loads(spark, root, schema)
    last = loads.agg(F.max("batch")).first()[0]
    if last is not None:
        put_batch(latest_versions(loads, ["match_id"], [F.col("updated_at").desc(), F.col("batch").desc()]).select(*STORED), new_root, last)


def new_rows(spark: SparkSession, source: DataFrame, root: str) -> tuple[DataFrame, int]:
    """The rows of ``source`` that the replica's marks don't rule out, and the number of the next load."""
    marks = _loads(spark, root, source.schema).agg(F.max("batch").alias("batch"), *[F.max(c).alias(c) for c in ("loaded_at", "created_at", "updated_at")]).first()
    if marks["batch"] is None:
        return source, 0
    mark = {c: F.lit(marks[c]).cast("timestamp_ntz") for c in ("loaded_at", "created_at", "updated_at")}
    # Rows may share their arrival time with the mark; reading a row again changes nothing.
    newer = (F.col("loaded_at") >= mark["loaded_at"]) | (F.col("created_at") > mark["created_at"]) | (F.col("updated_at") > mark["updated_at"])
    return source.where(newer), int(marks["batch"]) + 1


def sync(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """One incremental load of the replica from the change extract ``source``; returns the replica."""
    rows, batch = new_rows(spark, source, root)
    apply_changes(rows, root, batch)
    return current(spark, root, source.schema)


def stream_into(spark: SparkSession, source_path: str, schema: StructType, root: str, checkpoint: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Streams the extract into the replica (each micro-batch upserted) and returns the replica once drained.

    ``availableNow`` processes everything present and stops; restarting with
    the same checkpoint continues after the last committed micro-batch.
    """
    stream = stream_parquet(spark, source_path, files_per_batch)
    query = (stream.writeStream.foreachBatch(lambda df, epoch: apply_changes(df, root, epoch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current(spark, root, schema)
