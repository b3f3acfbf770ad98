"""How matches stood in the past: status periods, the daily backlog of open copies, and copies before a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilo.functions.columns import business_day, match_status
from vigilo.plans.common import infringing
from vigilo.sources.tables import Tables
from vigilo.streaming.store import put_batch, read_batches

__all__ = ["status_periods", "load_status_history", "open_copies_daily", "pre_release_leaks"]

PERIOD = ["match_id", "valid_from", "valid_to", "status", "classification", "versions"]


def status_periods(versions: DataFrame) -> DataFrame:
    """One row per period in which a match kept its status and classification, with its newest arrival as ``loaded_at``."""
    v = (versions.dropDuplicates(["match_id", "updated_at"])
         .select("match_id", "updated_at", "loaded_at", F.struct(match_status().alias("status"), "classification").alias("state")))
    by_match = Window.partitionBy("match_id").orderBy("updated_at")
    starts = (~F.col("state").eqNullSafe(F.lag("state").over(by_match))).cast("int")
    periods = (v.withColumn("starts", starts).withColumn("period", F.sum("starts").over(by_match))
               .groupBy("match_id", "period").agg(F.min("updated_at").alias("valid_from"), F.first("state").alias("state"),
                                                  F.count(F.lit(1)).alias("versions"), F.max("loaded_at").alias("loaded_at")))
    ends = F.lead("valid_from").over(Window.partitionBy("match_id").orderBy("valid_from"))
    return periods.select("match_id", "valid_from", ends.alias("valid_to"), "state.status", "state.classification", "versions", "loaded_at")


def load_status_history(t: Tables, path: str) -> DataFrame:
    """Works versions that arrived since the last load into the history table at ``path`` and returns the table.

    The periods of every match with new versions are found anew from all its versions, so a late one changes the
    periods around it; of each match the rows of its last load count.
    """
    matches = t.read("matches")
    schema = StructType([f for f in status_periods(matches).schema.fields])
    loads = read_batches(t.spark, path, schema)
    last = loads.agg(F.max("batch").alias("batch"), F.max("loaded_at").alias("loaded_at")).first()
    if last["batch"] is None:
        put_batch(status_periods(matches), path, 0)
    else:
        arrived = matches.where(F.col("loaded_at") >= F.lit(last["loaded_at"]).cast("timestamp_ntz")).select("match_id").distinct()
        put_batch(status_periods(matches.join(arrived, "match_id", "left_semi")), path, last["batch"] + 1)
    newest = F.max("batch").over(Window.partitionBy("match_id"))
    return read_batches(t.spark, path, schema).withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).select(*PERIOD)


def open_copies_daily(t: Tables, first_day: str, last_day: str, offset_hours: int = 8) -> DataFrame:
    """Per site and business day: noticed infringing copies still up at its end, and the mean days since their first notice.

    Each copy opens on one day and closes on another; running sums of both events and of their notice days give the
    backlog, so no copy is repeated for the days that it stays up.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    copies = (t.current_matches().where(infringing() & F.col("first_notice_at").isNotNull())
              .select("site_id", business_day("first_notice_at", offset_hours).alias("noticed"), business_day("removed_at", offset_hours).alias("gone"))
              .where(F.col("noticed") <= last))
    stays = F.col("gone").isNull() | (F.col("gone") > F.col("noticed"))
    age = F.datediff("noticed", first).cast("bigint")
    events = F.array(F.struct(F.greatest("noticed", first).alias("day"), stays.cast("bigint").alias("n"), F.when(stays, age).otherwise(0).alias("noticed")),
                     F.when(stays & (F.col("gone") <= last), F.struct(F.greatest("gone", first).alias("day"), F.lit(-1).cast("bigint").alias("n"), (-age).alias("noticed"))))
    changes = (copies.select("site_id", F.explode(events).alias("e")).where(F.col("e").isNotNull())
               .groupBy("site_id", "e.day").agg(F.sum("e.n").alias("n"), F.sum("e.noticed").alias("noticed")))
    spine = changes.select("site_id").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy("site_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = (spine.join(changes, ["site_id", "day"], "left").withColumn("open", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
            .withColumn("noticed", F.sum("noticed").over(so_far)))
    return sums.select("site_id", "day", "open", (F.datediff("day", first) - F.try_divide("noticed", "open")).alias("mean_age_days"))


def pre_release_leaks(t: Tables) -> DataFrame:
    """Titles with infringing copies or peers before their release date, and the earliest copy."""
    titles = t.titles().where(F.col("release_date").isNotNull()).select("title_id", F.col("title").alias("name"), "release_date")
    early = lambda at: F.col(at) < F.col("release_date").cast("timestamp_ntz")
    found = F.min(F.struct("created_at", "match_id", "site_id"))
    copies = (t.current_matches().where(infringing()).select("title_id", "match_id", "site_id", "created_at").join(titles, "title_id").where(early("created_at"))
              .groupBy("title_id").agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("site_id").alias("sites"), found.alias("first")))
    peers = (t.read("peer_sightings").select("title_id", "ip", "seen_at").join(titles, "title_id").where(early("seen_at"))
             .groupBy("title_id").agg(F.count_distinct("ip").alias("peers")))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (copies.join(peers, "title_id", "full").join(titles, "title_id")
            .select("title_id", F.col("name").alias("title"), "release_date", none("copies"), none("sites"), none("peers"), F.col("first.match_id").alias("first_match_id"),
                    F.col("first.site_id").alias("first_site_id"), F.col("first.created_at").alias("first_at"),
                    F.datediff("release_date", F.to_date("first.created_at")).alias("lead_days")))
