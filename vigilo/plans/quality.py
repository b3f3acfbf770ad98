"""Data-quality checks.  Every check returns ``(check, subject, period, value, passed)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.columns import business_day, norm
from vigilo.plans.common import HOSTING, infringing
from vigilo.plans.daily import daily_units, unit_events
from vigilo.sources.tables import Tables

CHECK_COLUMNS = ["check", "subject", "period", "value", "passed"]

# Each source table and the column that dates its rows.
SOURCE_DATES = {
    "matches": "created_at", "links": "created_at", "notices": "sent_at", "peer_sightings": "seen_at",
    "view_history": "observed_at", "estimate_docs": "day", "tasks": "created_at",
}

CHANNELS = ["ugc", "cyberlocker", "hybrid", "p2p"]


def _result(df: DataFrame, check: str, subject: Column, period: Column, value: Column, passed: Column) -> DataFrame:
    return df.select(F.lit(check).alias("check"), subject.alias("subject"), period.alias("period"),
                     value.cast("double").alias("value"), passed.alias("passed"))


def check_has_data(t: Tables, day: str, sources: dict[str, str] = SOURCE_DATES) -> DataFrame:
    """Every source table has rows dated on ``day`` (repeats included)."""
    d = F.lit(day).cast("date")
    parts = []
    for name, col in sources.items():
        df = t.read(name)
        dated = F.col(col) if dict(df.dtypes)[col] == "date" else F.to_date(col)
        if dict(df.dtypes)[col] != "date":
            lo = d.cast("timestamp_ntz")
            df = df.where((F.col(col) >= lo) & (F.col(col) < lo + F.expr("INTERVAL 1 DAY")))
        else:
            df = df.where(dated == d)
        n = df.agg(F.count(F.lit(1)).alias("n"))
        parts.append(_result(n, "has_data", F.lit(name), d, F.col("n"), F.col("n") > 0))
    return reduce(DataFrame.unionByName, parts)


def check_not_all_zero(t: Tables, first_day: str, last_day: str, channels: list[str] = CHANNELS,
                       offset_hours: int = 8) -> DataFrame:
    """Per business day and channel, the rounded sum of views of matches created that day is neither 0 nor NULL."""
    m = t.hosted().where(F.col("channel").isin(channels))
    sums = m.groupBy(business_day("created_at", offset_hours).alias("day"), "channel").agg(
        F.round(F.sum("view_count")).alias("v"))
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    spine = t.spark.createDataFrame([(c,) for c in channels], "channel string").select("channel", F.explode(days).alias("day"))
    out = spine.join(sums, ["day", "channel"], "left")
    return _result(out, "not_all_zero", F.col("channel"), F.col("day"), F.col("v"),
                   F.col("v").isNotNull() & (F.col("v") != 0))


def vs_baseline(series: DataFrame, key: list[str], period: str, value: str, n: int) -> Column:
    """``round(100 * n * current / sum of the previous n periods)``; NULL when that sum is 0.

    ``series`` must be dense (one row per key and period).
    """
    w = Window.partitionBy(*key).orderBy(period).rowsBetween(-n, -1)
    base = F.sum(value).over(w)
    return F.when(base != 0, F.round(F.lit(100.0 * n) * F.col(value) / base))


def _dense_periods(t: Tables, counts: DataFrame, starts: Column, channels: list[str]) -> DataFrame:
    spine = t.spark.createDataFrame([(c,) for c in channels], "channel string").select("channel", F.explode(starts).alias("period"))
    return spine.join(counts, ["channel", "period"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


def check_drop(t: Tables, grains: list[tuple[str, str, str, str, int, float]], channels: list[str] = CHANNELS,
               offset_hours: int = 8) -> DataFrame:
    """Flags drops of infringing matches found against the sum of the previous ``n`` periods.

    ``grains`` holds ``(check, unit, first_period, last_period, n, floor)``
    with unit ``day``, ``week`` (Monday weeks) or ``month``.  Spikes pass.
    """
    m = t.hosted().where(infringing() & F.col("channel").isin(channels))
    daily = m.groupBy("channel", business_day("created_at", offset_hours).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for check, unit, first, last, n, floor in grains:
        start = {"day": F.col("day"), "week": F.date_trunc("week", "day").cast("date"),
                 "month": F.trunc("day", "month")}[unit]
        counts = daily.groupBy("channel", start.alias("period")).agg(F.sum("n").alias("n"))
        step = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY", "month": "INTERVAL 1 MONTH"}[unit]
        back = {"day": f"INTERVAL {n} DAY", "week": f"INTERVAL {7 * n} DAY", "month": f"INTERVAL {n} MONTH"}[unit]
        f0 = F.lit(first).cast("date")
        starts = F.sequence((f0 - F.expr(back)).cast("date"), F.lit(last).cast("date"), F.expr(step))
        dense = _dense_periods(t, counts, starts, channels)
        scored = dense.withColumn("score", vs_baseline(dense, ["channel"], "period", "n", n)).where(F.col("period") >= f0)
        parts.append(_result(scored, check, F.col("channel"), F.col("period"), F.col("score"),
                             F.col("score").isNotNull() & (F.col("score") >= floor)))
    return reduce(DataFrame.unionByName, parts)


def check_freshness(t: Tables, as_of: str, sources: dict[str, str] = SOURCE_DATES) -> DataFrame:
    """The newest date in each source table equals the day before ``as_of``."""
    period = F.date_sub(F.lit(as_of).cast("date"), 1)
    parts = []
    for name, col in sources.items():
        newest = t.read(name).agg(F.max(F.to_date(col)).alias("newest"))
        value = F.datediff(period, F.col("newest"))
        parts.append(_result(newest, "freshness", F.lit(name), period, value, F.coalesce(value == 0, F.lit(False))))
    return reduce(DataFrame.unionByName, parts)


def check_rate_bound(t: Tables, offset_hours: int = 8) -> DataFrame:
    """Day, site and title groups reporting more removals than infringements."""
    named = t.named(t.hosted().where(F.col("channel").isin(HOSTING))).withColumnRenamed("title", "_raw_title")
    units = daily_units(t, named).withColumnRenamed("title_name", "title")
    merged = (unit_events(t, units, ["site_id", "title"], offset_hours)
              .select("day", "site_id", "title", F.col("infringing_units").alias("infringing"),
                      F.col("removed_units").alias("removed")))
    return (merged.where(F.col("removed") > F.col("infringing"))
            .withColumn("rate", F.try_divide(F.col("removed").cast("double"), F.col("infringing").cast("double"))))


INPUT_TABLES = ["matches", "file_items", "links", "notices", "peer_sightings", "view_history", "estimate_docs", "tasks",
                "sites", "titles", "title_aliases", "site_ranks"]


def profile_tables(t: Tables, names: list[str] = INPUT_TABLES) -> DataFrame:
    """Per table and column, in schema order: type, position, the table's row count and the column's null count.

    One aggregation pass per table; the schema comes from metadata.
    """
    parts = []
    for name in names:
        df = t.read(name)
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
        cols = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                                  F.lit(f.dataType.simpleString()).alias("type"), F.col(f"_n{i}").alias("nulls"))
                         for i, f in enumerate(fields)])
        parts.append(counts.select(F.lit(name).alias("table"), F.explode(cols).alias("c"), "_rows")
                     .select("table", "c.column", F.col("c.position").cast("int").alias("position"), "c.type",
                             F.col("_rows").cast("bigint").alias("rows"), F.col("c.nulls").cast("bigint").alias("nulls")))
    return reduce(DataFrame.unionByName, parts)


def error_samples(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """``service, ts, error_rate`` from host readings; hosts that the inventory no longer lists form the service ``unlisted``."""
    services = inventory.where(F.col("host").isNotNull()).dropDuplicates(["host"]).select("host", norm("service").alias("service"))
    return (samples.where(norm("metric") == "error.rate").join(services, "host", "left")
            .select(F.coalesce("service", F.lit("unlisted")).alias("service"), F.col("sampled_at").alias("ts"), F.col("value").alias("error_rate")))


def check_error_rate(samples: DataFrame, as_of: str, lookback_minutes: int = 10, low: float = 0.05,
                     high: float = 1.0) -> DataFrame:
    """Per service: samples of the last ``lookback_minutes`` before ``as_of`` whose error rate is in ``[low, high]``.

    ``samples`` has ``service, ts, error_rate``.  Passes when there is none.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lookback_minutes))
    recent = samples.where((F.col("ts") >= start) & (F.col("ts") < end))
    counts = recent.groupBy("service").agg(F.count_if(F.col("error_rate").between(low, high)).alias("n"))
    return _result(counts, "error_rate", F.col("service"), F.to_date(end), F.col("n"), F.col("n") == 0)
