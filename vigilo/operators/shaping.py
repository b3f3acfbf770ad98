"""General-purpose shaping operators: filters, lookups, unions, calendar and display columns, sheets.

All are thin compositions of built-in DataFrame operations; reports call
them with their own column names and parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions.columns import business_day, col_of, norm

__all__ = ["enforced", "classify_by_rules", "normalize_sentinels", "lookup", "union_sources", "sorted_limit",
           "calendar_columns", "format_columns", "metrics_to_sheet", "roll_up_time", "summarize"]


def enforced(df: DataFrame, tenant: int | None = None, classes: list[int] | None = (2,),
             channels: list[str] | None = None, noticed: bool = True, site_ids: list[int] | None = None,
             skip_whitelisted: bool = False) -> DataFrame:
    """Matches of a tenant, in the given classes and channels, noticed, on chosen sites, posters not whitelisted."""
    cond = F.lit(True)
    if tenant is not None:
        cond = cond & (F.col("tenant_id") == tenant)
    if classes:
        cond = cond & F.col("classification").isin(list(classes))
    if channels:
        cond = cond & F.col("channel").isin(list(channels))
    if noticed:
        cond = cond & (F.col("notice_count") > 0)
    if site_ids:
        cond = cond & F.col("site_id").isin(list(site_ids))
    if skip_whitelisted:
        cond = cond & ~F.coalesce(F.col("poster_whitelisted"), F.lit(False))
    return df.where(cond)


def classify_by_rules(c: str | Column, rules: list[tuple[str, str, str]], default: str | None = None) -> Column:
    """Ordered rules, first hit wins: ``(kind, pattern, label)`` with kind ``contains``, ``equals`` or ``regex``.

    Matching is on ``lower(trim(c))``.
    """
    value = norm(c)
    expr = None
    for kind, pattern, label in rules:
        test = {"contains": value.contains(pattern.lower()), "equals": value == pattern.lower(),
                "regex": value.rlike(pattern)}[kind]
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def normalize_sentinels(df: DataFrame, zero_as_null: list[str] = (), empty_as_null: list[str] = (),
                        missing_words: dict[str, str] | None = None, fallbacks: dict[str, str] | None = None) -> DataFrame:
    """Sentinels to NULL: 0 ("no file", "no rank"), empty strings, words such as 'unknown'; then fallbacks.

    ``fallbacks`` maps a column to the column that fills it when NULL (a
    display name falling back to the name).
    """
    out = df
    for c in zero_as_null:
        out = out.withColumn(c, F.when(F.col(c) != 0, F.col(c)))
    for c in empty_as_null:
        out = out.withColumn(c, F.when(F.trim(F.col(c)) != "", F.col(c)))
    for c, word in (missing_words or {}).items():
        out = out.withColumn(c, F.when(norm(c) != word.lower(), F.col(c)))
    for c, other in (fallbacks or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(other)))
    return out


def lookup(df: DataFrame, dim: DataFrame, key: str | list[str], defaults: dict[str, object]) -> DataFrame:
    """Left join to a dimension; attributes of keys it lacks take the given defaults (such as 'unknown')."""
    out = df.join(dim, key, "left")
    for c, value in defaults.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value)))
    return out


def union_sources(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """UNION ALL of same-shaped frames (live and archived, regions, tenants) with the source name as a column."""
    tagged = [f.withColumn(tag, F.lit(name)) for name, f in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def sorted_limit(df: DataFrame, order: list[Column], n: int | None = None, tie_break: list[str] = ()) -> DataFrame:
    """Multi-key sort with an optional limit; ``tie_break`` columns make the order total."""
    out = df.orderBy(*order, *[F.col(c).asc() for c in tie_break])
    return out.limit(n) if n is not None else out


def calendar_columns(df: DataFrame, ts: str, offset_hours: int = 0, prefix: str = "") -> DataFrame:
    """Business day, month, year, weekday (Monday = 1), Monday week start, month-end flag and labels of a time."""
    day = business_day(ts, offset_hours)
    return (df.withColumn(f"{prefix}day", day)
            .withColumn(f"{prefix}month", F.trunc(day, "month"))
            .withColumn(f"{prefix}year", F.year(day))
            .withColumn(f"{prefix}weekday", F.weekday(day) + 1)
            .withColumn(f"{prefix}week", F.date_trunc("week", day).cast("date"))
            .withColumn(f"{prefix}month_end", day == F.last_day(day))
            .withColumn(f"{prefix}month_label", F.date_format(day, "yyyy-MM"))
            .withColumn(f"{prefix}month_name", F.date_format(day, "MMMM")))


def _clock(seconds: Column) -> Column:
    s = seconds.cast("bigint")
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)


def format_columns(df: DataFrame, spec: dict[str, str], null_text: str = "-", zero_text: str | None = None) -> DataFrame:
    """Display formats for export: ``clock`` (seconds as HH:MM:SS), ``mb`` (bytes as 'n.nn MB'), ``us_date``
    (MM/dd/yyyy), ``thousands`` (1,234,567), ``percent`` (12.34%), ``text``.  NULL shows ``null_text`` and,
    when ``zero_text`` is given, 0 shows it.
    """
    out = df
    for c, kind in spec.items():
        v = F.col(c)
        shown = {"clock": _clock(v),
                 "mb": F.concat(F.format_number(v / F.lit(1048576.0), 2), F.lit(" MB")),
                 "us_date": F.date_format(v, "MM/dd/yyyy"),
                 "thousands": F.format_number(v, 0),
                 "percent": F.concat(F.format_number(v, 2), F.lit("%")),
                 "text": v.cast("string")}[kind]
        if zero_text is not None and kind not in ("us_date", "text"):
            shown = F.when(v == 0, F.lit(zero_text)).otherwise(shown)
        out = out.withColumn(c, F.coalesce(shown, F.lit(null_text)))
    return out


def metrics_to_sheet(long: DataFrame, metric: str, day: str, value: str, days: list) -> DataFrame:
    """One row per metric and one column per listed day (pivot with explicit values, so no extra job)."""
    labels = [d.isoformat() if hasattr(d, "isoformat") else str(d) for d in days]
    return long.withColumn("_d", F.col(day).cast("string")).groupBy(metric).pivot("_d", labels).agg(F.sum(value))


def roll_up_time(df: DataFrame, ts: str, grain: str, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Raw rows to daily, monthly or yearly sums per key (``grain`` is day, month or year)."""
    period = {"day": F.to_date(col_of(ts)), "month": F.trunc(F.to_date(col_of(ts)), "month"),
              "year": F.trunc(F.to_date(col_of(ts)), "year")}[grain]
    return df.groupBy(period.alias(grain), *keys).agg(*[m.alias(k) for k, m in measures.items()])


def summarize(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Grouped (or, with no keys, global) count, sum, min, max and average measures."""
    aggs = [m.alias(k) for k, m in measures.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
