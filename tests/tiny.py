"""Builds small input folders for tests: rows given as dicts, schemas taken from the real tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Row

from vigilo.sources.tables import Tables

TABLES = ["matches", "file_items", "links", "notices", "peer_sightings", "view_history", "estimate_docs", "tasks",
          "sites", "titles", "title_aliases", "site_ranks", "discoveries"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def build(spark, data_root: str, rows: dict[str, list[dict]]) -> Tables:
    """Writes each table (empty when not given) into a fresh folder and returns its ``Tables``."""
    folder = tempfile.mkdtemp(prefix="vigilo-tiny-")
    reference = os.path.join(data_root, "sf0.001")
    for name in TABLES:
        schema = spark.read.parquet(os.path.join(reference, f"{name}.parquet")).schema
        data = [Row(**{f.name: r.get(f.name) for f in schema.fields}) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return Tables(spark, folder)


def match(match_id: int, **kw) -> dict:
    """A match row with the never-null columns filled in."""
    base = dict(match_id=match_id, tenant_id=1, title_id=1, site_id=1, file_id=None, content_key=f"k{match_id}",
                classification=2, notice_count=0, view_count=0, created_at=ts("2024-06-10 12:00:00"),
                updated_at=ts("2024-06-10 12:00:00"), loaded_at=ts("2024-06-10 12:00:00"), clip_seconds=0,
                video_seconds=0, audio_seconds=0, clip_bytes=0, queued=False, rule_applied=False, url="http://x/a",
                title="t")
    base.update(kw)
    return base
