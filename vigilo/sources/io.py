"""Readers and writers: typed scans, idempotent period loads, exports and published snapshots.

Every writer goes through Spark's own write path, so output files are
staged by the job commit protocol: a task lost half-way leaves no partial
files, and a rerun of the same write replaces what the earlier attempt
produced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilo.functions.columns import business_day, strip_line_breaks

__all__ = [
    "scan_key_ranges", "scan_incremental", "write_delimited", "scan_delimited", "write_documents", "scan_documents",
    "write_table", "replace_periods", "export_daily", "export_report", "publish_with_snapshot",
]


def scan_key_ranges(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int, partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """JDBC read split into ``partitions`` key ranges, each read by its own task."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def scan_incremental(source: DataFrame, target: DataFrame, created: str = "created_at", updated: str = "updated_at",
                     floor: str = "2015-03-01 00:00:00") -> DataFrame:
    """Rows created after the target's newest creation, or older rows updated after its newest update.

    The two high-water marks come from a one-row aggregate of the target
    (a default floor when it is empty) and are joined as a broadcast scalar.
    """
    marks = target.agg(F.coalesce(F.max(created), F.lit(floor).cast("timestamp_ntz")).alias("_c"),
                       F.coalesce(F.max(updated), F.lit(floor).cast("timestamp_ntz")).alias("_u"))
    cond = (F.col(created) > F.col("_c")) | ((F.col(created) <= F.col("_c")) & (F.col(updated) > F.col("_u")))
    return source.join(F.broadcast(marks), cond, "inner").drop("_c", "_u")


#: Writes and reads text so that every value comes back: outer spaces, quotes, backslashes, microseconds, and '' apart from null.
LOSSLESS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


#: Stands for null in delimited text; a text that reads so gets one more backslash.
NULL = r"\N"


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null: str = NULL) -> None:
    """Delimited text with a header line in each file."""
    if null == NULL:
        df = df.withColumns({c: F.regexp_replace(c, r"^(\\+N)\z", r"\\$1") for c, kind in df.dtypes if kind == "string"})
    df.write.options(**LOSSLESS).option("nullValue", null).option("header", True).option("sep", sep).csv(path)


def scan_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = "\t", null: str = NULL, line_breaks: bool = False) -> DataFrame:
    """Typed load of delimited text with a header line; a row that does not fit ``schema`` fails the load.

    With ``line_breaks`` values may hold line breaks, and each file is read by one task.
    """
    rows = (spark.read.schema(schema).options(**LOSSLESS).option("nullValue", null).option("header", True).option("sep", sep)
            .option("mode", "FAILFAST").option("multiLine", line_breaks).csv(path))
    if null == NULL:
        rows = rows.withColumns({c: F.regexp_replace(c, r"^\\(\\+N)\z", "$1") for c, kind in rows.dtypes if kind == "string"})
    return rows


def write_documents(df: DataFrame, path: str) -> None:
    """One JSON document per row and line, nested columns included."""
    df.write.option("timestampNTZFormat", LOSSLESS["timestampNTZFormat"]).json(path)


def scan_documents(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """JSON lines read with a declared nested schema (never inferred); a document that does not fit fails the load."""
    return spark.read.schema(schema).option("mode", "FAILFAST").option("timestampNTZFormat", LOSSLESS["timestampNTZFormat"]).json(path)


def not_there(error: AnalysisException) -> bool:
    """Whether a read failed because the table does not exist or holds no file yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@contextmanager
def _small_tasks(spark: SparkSession) -> Iterator[None]:
    """Keeps small shuffle partitions apart during a write with a folder per period, where creating the files, not their rows, takes the time."""
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4k")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Append to, or truncate and load, a Parquet table."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        with _small_tasks(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)


def replace_periods(df: DataFrame, path: str, period_col: str, periods: list) -> None:
    """Idempotent load of whole periods: each listed period is replaced by the rows ``df`` has for it.

    Non-empty periods are written in one job with dynamic partition
    overwrite, which leaves every other period untouched.  A listed period
    that has no rows any more, but exists in the table, is overwritten with
    an empty partition, so a rerun of a day that became empty clears it.
    Which periods were written is read from the table's file names before
    and after the write (Spark names every output file with its job's
    unique id), so ``df`` is computed once and no data reaches the driver.
    """
    spark = df.sparkSession
    wanted = [p.isoformat() if isinstance(p, (dt.date, dt.datetime)) else str(p) for p in periods]
    before = period_files(spark, path, period_col)
    rows = df.where(F.col(period_col).cast("string").isin(wanted))
    # Rows of a period go to few tasks; adaptive execution splits a large period over several.
    with _small_tasks(spark):
        (rows.hint("rebalance", period_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(period_col).parquet(path))
    after = period_files(spark, path, period_col)
    stale = [p for p in wanted if p in before and after.get(p) == before[p]]
    empty_schema = StructType([f for f in df.schema.fields if f.name != period_col])
    for p in sorted(stale):
        spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(f"{path}/{period_col}={p}")


def period_files(spark: SparkSession, path: str, period_col: str) -> dict[str, frozenset]:
    """The data files of each period folder of a partitioned table (a listing; no job runs)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as error:
        if not_there(error):
            return {}
        raise
    marker = f"/{period_col}="
    found: dict[str, set] = {}
    for f in files:
        if marker in f:
            found.setdefault(f.split(marker, 1)[1].split("/", 1)[0], set()).add(f)
    return {k: frozenset(v) for k, v in found.items()}


def export_daily(df: DataFrame, path: str, ts: str, days: list | None = None, offset_hours: int = 8,
                 text_cols: list[str] = ()) -> None:
    """One extract folder per business day of ``ts``; line breaks in text columns become spaces.

    With ``days`` only those days are replaced (emptied when they have no
    rows); without, the whole export is rewritten.
    """
    out = df.withColumn("day", business_day(ts, offset_hours))
    for c in text_cols:
        out = out.withColumn(c, strip_line_breaks(c))
    if days is None:
        write_table(out.hint("rebalance", "day"), path, "overwrite", ["day"])
    else:
        replace_periods(out, path, "day", days)


def export_report(df: DataFrame, path: str, order: list[str], sep: str = ",", rows_per_file: int = 1_000_000) -> None:
    """A delimited report with a header line, sorted by ``order``: one file, or several in order beyond ``rows_per_file`` rows."""
    files = max(1, -(-df.count() // rows_per_file))
    ranges = df.repartitionByRange(files, *order) if files > 1 else df.coalesce(1)
    write_delimited(ranges.sortWithinPartitions(*order).drop(*[c for c in order if c.startswith("_")]), path, sep, null="")


def publish_with_snapshot(spark: SparkSession, staging: DataFrame, live_path: str, snapshot_root: str,
                          period_col: str, period, tag: str) -> None:
    """Archives the live table under ``snapshot=<tag>-<unique id>``, so no publication replaces an older archive, then replaces one period of it from staging."""
    try:
        live = spark.read.parquet(live_path)
    except AnalysisException as error:
        if not not_there(error):
            raise
        live = None
    if live is not None:
        live.write.parquet(f"{snapshot_root}/snapshot={tag}-{uuid.uuid4().hex[:12]}")
    replace_periods(staging, live_path, period_col, [period])
