"""Matches exchanged as text files: extracts loaded into a typed warehouse table, and report files for clients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions.columns import business_day, match_status, match_type, strip_line_breaks
from vigilo.functions.periods import Period
from vigilo.plans.common import HOSTING
from vigilo.plans.daily import watched_matches
from vigilo.plans.pipelines import EXPORT_COLUMNS
from vigilo.sources.io import export_report, scan_delimited, scan_documents, write_delimited, write_documents
from vigilo.sources.tables import Tables

__all__ = ["write_extracts", "load_warehouse", "client_report_files", "read_report_files"]

#: What the extracts declare; a file's items are one document.
MATCH_EXTRACT = {"day": "date", "match_id": "bigint", "tenant_id": "bigint", "title_id": "bigint", "site_id": "bigint", "file_id": "bigint",
                 "classification": "int", "notice_count": "bigint", "view_count": "bigint", "created_at": "timestamp_ntz",
                 "first_notice_at": "timestamp_ntz", "removed_at": "timestamp_ntz", "url": "string", "clip_title": "string"}
ITEMS = "array<struct<item_id: bigint, file_bytes: bigint, url: string, removed_at: timestamp_ntz>>"


def write_extracts(t: Tables, path: str, offset_hours: int = 8) -> None:
    """Writes ``matches`` as tab-delimited text (line breaks in texts become spaces) and ``files`` as JSON lines under ``path``."""
    matches = t.current_matches().select("file_id", *EXPORT_COLUMNS).withColumn("day", business_day("created_at", offset_hours))
    for c in ("url", "clip_title"):
        matches = matches.withColumn(c, strip_line_breaks(c))
    write_delimited(matches.select(*MATCH_EXTRACT), f"{path}/matches")
    item = F.struct("item_id", "file_bytes", "url", "removed_at")
    files = t.read("file_items").where("file_id is not null").groupBy("file_id").agg(F.array_sort(F.collect_set(item)).alias("items"))
    write_documents(files, f"{path}/files")


def load_warehouse(t: Tables, path: str) -> DataFrame:
    """The extracts under ``path`` as one typed table: a row per match, with the items of its file (none: an empty list)."""
    matches = scan_delimited(t.spark, f"{path}/matches", ", ".join(f"{name} {kind}" for name, kind in MATCH_EXTRACT.items()))
    files = scan_documents(t.spark, f"{path}/files", f"file_id bigint, items {ITEMS}")
    none = F.array().cast(ITEMS)
    return matches.join(files, "file_id", "left").select(*MATCH_EXTRACT, F.coalesce("items", none).alias("items"))


CLIENT_COLUMNS = ["match_id", "channel", "title", "url", "clip_title", "site", "status", "match_type", "views", "clip_duration",
                  "posted_on", "last_notice_at", "removed_at"]


def _one_line(c: str) -> Column:
    return F.regexp_replace(c, r"[\r\n\t]", " ")


def _clock(c: str) -> Column:
    """Seconds as HH:MM:SS; hours go on beyond 24 and 99."""
    parts = [F.floor(F.col(c) / 3600), F.floor(F.col(c) / 60) % 60, F.col(c) % 60]
    return F.concat_ws(":", *[F.when(p < 10, F.concat(F.lit("0"), p.cast("string"))).otherwise(p.cast("string")) for p in parts])


def client_report_files(t: Tables, path: str, work: str, tenant: int, tier: int, created: Period) -> None:
    """Writes a client's watch list as one comma-delimited report per hosting channel, in order of creation, with readable values."""
    stamp = "yyyy-MM-dd HH:mm:ss"
    m = watched_matches(t, tenant, tier, created).where(F.col("channel").isin(HOSTING))
    rows = m.select(
        "match_id", "channel", F.col("catalogue_title").alias("title"), _one_line("url").alias("url"), _one_line("clip_title").alias("clip_title"), "site",
        match_status().alias("status"), match_type().alias("match_type"),
        F.when(F.col("view_count") != 0, F.col("view_count").cast("string")).otherwise("-").alias("views"), _clock("clip_seconds").alias("clip_duration"),
        F.date_format("posted_at", "MM/dd/yyyy").alias("posted_on"), F.date_format("last_notice_at", stamp).alias("last_notice_at"),
        F.date_format("removed_at", stamp).alias("removed_at"), F.col("created_at").alias("_created_at"))
    rows.write.parquet(f"{work}/client_rows")  # each channel reads it
    rows = t.spark.read.parquet(f"{work}/client_rows")
    for channel in HOSTING:
        export_report(rows.where(F.col("channel") == channel), f"{path}/{channel}", ["_created_at", "match_id"])


def read_report_files(t: Tables, path: str) -> DataFrame:
    """What the client's report files hold, all as text; a missing value is ''."""
    schema = ", ".join(f"{c} string" for c in CLIENT_COLUMNS)
    files = [scan_delimited(t.spark, f"{path}/{channel}", schema, ",", null="", line_breaks=True) for channel in HOSTING]
    return reduce(DataFrame.unionByName, files).fillna("")
