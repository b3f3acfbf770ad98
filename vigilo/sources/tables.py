"""Input tables and the adapters every report starts from.

``Tables`` reads one folder of Parquet tables (``<root>/<name>.parquet``).
Dimension tables are broadcast only after their row count is checked
against a bound; the check runs once per table and session.  Fact tables
are never collected.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.functions.columns import norm

__all__ = [
    "Tables", "stream_parquet", "latest_versions", "current_matches", "clean_sites", "alias_lookup", "with_title_name",
    "BROADCAST_MAX_ROWS", "MATCH_COLUMNS",
]

# Largest dimension (in rows) that is shipped to every executor.
BROADCAST_MAX_ROWS = 2_000_000
#: Bytes of files that a stream reads in one micro-batch (a larger file is one of its own).
STREAM_BATCH_BYTES = 512 << 20

MATCH_COLUMNS = [
    "match_id", "tenant_id", "title_id", "site_id", "file_id", "content_key", "classification", "notice_count",
    "view_count", "created_at", "updated_at", "posted_at", "first_notice_at", "last_notice_at", "removed_at",
    "clip_seconds", "video_seconds", "audio_seconds", "clip_bytes", "queued", "rule_applied",
    "poster_whitelisted", "url", "clip_title", "poster", "title", "content_type",
]

_ROW_COUNTS: dict[tuple[str, str], int] = {}


class Tables:
    """The input tables of one data set, read lazily from ``root``."""

    def __init__(self, spark: SparkSession, root: str, current: DataFrame | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current = current
        self._frames = frames or {}

    def using(self, current: DataFrame | None = None, **frames: DataFrame) -> "Tables":
        """The same tables, with ``current`` (such as a maintained replica) as the current matches, and ``frames`` in place of the tables so named."""
        return Tables(self.spark, self.root, self._current if current is None else current, self._frames | frames)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """The table as a file stream, in file order; micro-batches are cut as in ``stream_parquet``."""
        return stream_parquet(self.spark, self.path(name), files_per_batch)

    def is_small(self, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
        """Whether a table has at most ``max_rows`` rows (counted once per session, with a limit)."""
        key = (self.spark.sparkContext.applicationId, self.path(name))
        if key not in _ROW_COUNTS:
            _ROW_COUNTS[key] = self.read(name).limit(max_rows + 1).count()
        return _ROW_COUNTS[key] <= max_rows

    def dim(self, df: DataFrame, name: str) -> DataFrame:
        """Mark a frame derived from dimension ``name`` for broadcast when the table is small.

        Larger dimensions are left to the planner (sort-merge join, or a
        runtime broadcast that adaptive execution sizes from real data).
        """
        return F.broadcast(df) if self.is_small(name) else df

    # Adapters -----------------------------------------------------------
    def current_matches(self) -> DataFrame:
        if self._current is not None:
            return self._current
        return current_matches(self.read("matches"))

    def sites(self) -> DataFrame:
        return self.dim(clean_sites(self.read("sites")), "sites")

    def titles(self) -> DataFrame:
        return self.dim(self.read("titles"), "titles")

    def aliases(self) -> DataFrame:
        return self.dim(alias_lookup(self.read("title_aliases")), "title_aliases")

    def hosted(self, matches: DataFrame | None = None) -> DataFrame:
        """Current matches joined to their site: adds ``channel``, ``site``, ``site_country``.

        Matches of unknown sites drop out (inner join).
        """
        m = self.current_matches() if matches is None else matches
        s = self.sites().select("site_id", "channel", F.col("name").alias("site"),
                                F.col("country_code").alias("site_country"), "domain")
        return m.join(s, "site_id")

    def named(self, matches: DataFrame) -> DataFrame:
        """Adds ``title_name``: the alias canonical, else the raw title, else the catalogue title; lower-cased."""
        return with_title_name(matches, self.aliases(), self.titles())


def stream_parquet(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream with its stored schema.

    A micro-batch takes ``files_per_batch`` files or, by default, as many as ``STREAM_BATCH_BYTES`` allows: each one costs
    seconds whatever it holds, so a table of many small files must not become as many micro-batches.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", STREAM_BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if os.path.isfile(path):
        # A single-file table: stream its folder, restricted to that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def latest_versions(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    ``row_number() = 1`` is planned as a window group limit, so each map task
    keeps only its newest row per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_matches(matches: DataFrame) -> DataFrame:
    """A match's state is its row with the greatest ``updated_at``; ``file_id`` 0 means no file."""
    cur = latest_versions(matches, ["match_id"], [F.col("updated_at").desc()])
    return cur.withColumn("file_id", F.when(F.col("file_id") == 0, F.lit(None).cast("bigint")).otherwise(F.col("file_id")))


def clean_sites(sites: DataFrame) -> DataFrame:
    return sites.withColumn("channel", norm("channel"))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """``(alias_key, canonical)`` with one canonical per normalised raw name."""
    return aliases.groupBy(norm("raw").alias("alias_key")).agg(F.min("canonical").alias("canonical"))


def with_title_name(matches: DataFrame, aliases: DataFrame, titles: DataFrame) -> DataFrame:
    t = titles.select("title_id", F.col("title").alias("_catalogue_title"))
    out = (matches.withColumn("_alias_key", norm("title"))
           .join(aliases, F.col("_alias_key") == F.col("alias_key"), "left")
           .join(t, "title_id", "left"))
    name = F.coalesce(F.col("canonical"), F.trim(F.col("title")), F.col("_catalogue_title"))
    return out.withColumn("title_name", F.lower(name)).drop("_alias_key", "alias_key", "canonical", "_catalogue_title")
